"""Encode texts with byte-level BPE by replaying merges over the words of a corpus, and decode.

A task lays out the distinct words of all its texts as linked symbols, in slices of bounded
size. An inverted index leads from the rank of each adjacent pair to the places where it
occurs. Merges are replayed in rank order: each is applied to all its places at once, and
touches only the index entries of the merged symbols' neighbours. Token ids are remembered
per word within a task.

No string of a text is taken as a special token. A NULL or empty text gives no ids and
decodes to no bytes. Repeated rows are encoded one by one. An empty table gives an empty
result. Other columns pass through, but one named ``token_ids`` or ``decoded`` is replaced.
"""

from __future__ import annotations

import functools
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from quotelake.llm.bpe_vocabulary import pre_tokenizer, read_ranks, vocabulary_path
from quotelake.llm.text_columns import ROWS_AT_ONCE, WORDS_REMEMBERED, WordIds, map_texts, table, text_of

VOCABULARY = "byte_bpe_50k.tiktoken"
GONE = -1
#: Merges are replayed once so many words, repeats included, have been read.
SLICE_WORDS = 2_000_000
#: Pairs are first looked up so many at a time, which bounds the 64-bit numbers this takes.
PAIRS_AT_ONCE = 100_000


class MergeReplay:
    """Encodes lists of words with one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.byte_ranks = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        merged = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    merged[left << 32 | right] = rank
        self.pairs = np.array(sorted(merged), dtype=np.int64)
        self.merged = np.array([merged[p] for p in self.pairs.tolist()], dtype=np.int64)
        self.no_rank = max(ranks.values()) + 1

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair merges to, or ``no_rank``."""
        if not len(self.pairs):
            return np.full(len(left), self.no_rank)
        pairs = (left.astype(np.int64) << 32) | right
        at = np.minimum(self.pairs.searchsorted(pairs), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pairs) & (left != GONE), self.merged[at], self.no_rank)

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words end to end, and the number of ids of each word."""
        if not words:
            return np.zeros(0, "<u4"), np.zeros(0, np.int64)
        encoded = [w.encode("utf-8") for w in words]
        lengths = np.array([len(w) for w in encoded], dtype=np.int64)
        ends = np.cumsum(lengths + 1) - 1  # a gone symbol ends each word, as no pair reaches across it
        symbols = np.zeros(ends[-1] + 1, dtype=np.int32)
        symbols[ends] = GONE
        symbols[symbols != GONE] = self.byte_ranks[np.frombuffer(b"".join(encoded), dtype=np.uint8)]
        after = np.minimum(np.arange(1, len(symbols) + 1, dtype=np.int32), len(symbols) - 1)
        before = np.arange(-1, len(symbols) - 1, dtype=np.int32)
        ranks = np.full(len(symbols), self.no_rank, dtype=np.int32)
        for start in range(0, len(symbols) - 1, PAIRS_AT_ONCE):
            right = symbols[start + 1 : start + 1 + PAIRS_AT_ONCE]
            ranks[start : start + len(right)] = self.rank_of(symbols[start : start + len(right)], right)
        places: dict[int, list[np.ndarray]] = {}
        waiting: list[int] = []

        def file(at: np.ndarray) -> None:
            at = at[ranks[at] < self.no_rank]
            at = at[ranks[at].argsort(kind="stable")]
            found = ranks[at]
            cuts = [0, *(np.flatnonzero(found[1:] != found[:-1]) + 1).tolist(), len(at)]
            for start, end in zip(cuts, cuts[1:]):
                if start < end:
                    rank = int(found[start])
                    if rank not in places:
                        places[rank] = []
                        heapq.heappush(waiting, rank)
                    places[rank].append(at[start:end])

        file(np.arange(len(symbols), dtype=np.int32))
        while waiting:
            merged = heapq.heappop(waiting)
            listed = np.unique(np.concatenate(places.pop(merged)))
            listed = listed[ranks[listed] == merged]  # an earlier merge may have taken a symbol
            if not len(listed):
                continue
            spots = every_second(listed, after)
            late = self._late(merged, spots, symbols, before, after, ends)
            if late.any():  # a lower rank is about to appear in front of these: it goes first
                places[merged] = [listed]
                heapq.heappush(waiting, merged)
                spots = spots[~late]
            right = after[spots]
            symbols[spots], symbols[right], ranks[right] = merged, GONE, self.no_rank
            after[spots] = after[right]
            before[after[spots]] = spots
            touched = np.unique(np.concatenate([before[spots], spots]))
            ranks[touched] = self.rank_of(symbols[touched], symbols[after[touched]])
            file(touched)
        kept = symbols != GONE
        counts = np.add.reduceat(kept, ends - lengths, dtype=np.int64)
        return symbols[kept].astype("<u4"), counts

    def _late(self, merged, spots, symbols, before, after, ends) -> np.ndarray:
        """Which spots stand behind one of the same word whose merge makes a pair of lower rank."""
        if len(spots) == 1:
            return np.zeros(1, dtype=bool)
        new, next_ones = np.full(len(spots), merged), after[after[spots]]
        left = symbols[before[spots]]
        left[1:][next_ones[:-1] == spots[1:]] = merged
        lower = (self.rank_of(left, new) < merged) | (self.rank_of(new, symbols[next_ones]) < merged)
        if not lower.any():
            return lower
        word, earlier = ends.searchsorted(spots), np.cumsum(lower) - lower
        first = np.append(True, word[1:] != word[:-1])
        return earlier > np.maximum.accumulate(np.where(first, earlier, 0))


def every_second(spots: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of pairs that overlap in a row (x x x), every second one, from the left."""
    chained = np.append(False, after[spots[:-1]] == spots[1:])
    if not chained.any():
        return spots
    numbers = np.arange(len(spots))
    since = numbers - np.maximum.accumulate(np.where(chained, 0, numbers))
    return spots[since % 2 == 0]


@functools.cache
def merge_replay(path: str) -> MergeReplay:
    """The replay of a vocabulary file; a worker process reads each file once."""
    return MergeReplay(read_ranks(path))


def gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The pieces ``flat[start : start + length]`` end to end."""
    ends = np.cumsum(lengths)
    return flat[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]


def _encode_batches(batches: Iterator[pa.RecordBatch], path: str, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` with ``token_ids``, once the words of a slice have been replayed."""
    replay, split = merge_replay(path), pre_tokenizer()
    known, flat, counts = WordIds(), np.zeros(0, "<u4"), np.zeros(0, np.int64)
    waiting: list[tuple[pa.RecordBatch, list[np.ndarray]]] = []
    read = 0

    def encoded() -> Iterator[pa.RecordBatch]:
        starts = np.cumsum(counts) - counts
        for batch, texts in waiting:
            ids = pa.array([gather(flat, starts[w], counts[w]).tobytes() for w in texts], schema.field("token_ids").type)
            arrays = [ids if name == "token_ids" else batch.column(name) for name in schema.names]
            yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    for whole in batches:
        for start in range(0, whole.num_rows, ROWS_AT_ONCE):
            batch = whole.slice(start, ROWS_AT_ONCE)
            texts = [known.of(split(text)).astype(np.int32) for text in batch.column("text").to_pylist()]
            others = batch.drop_columns(["text"])
            # A copy, as a slice would keep the texts of its whole batch in memory.
            waiting.append((others.take(pa.array(np.arange(others.num_rows))), texts))
            read += sum(map(len, texts))
            if read >= SLICE_WORDS or len(known) - len(counts) >= WORDS_REMEMBERED // 2:
                ids, lengths = replay.encode(list(known)[len(counts) :])
                flat, counts = np.append(flat, ids), np.append(counts, lengths)
                yield from encoded()
                waiting, read = [], 0
                if len(known) >= WORDS_REMEMBERED // 2:
                    known, flat, counts = WordIds(), np.zeros(0, "<u4"), np.zeros(0, np.int64)
    ids, lengths = replay.encode(list(known)[len(counts) :])
    flat, counts = np.append(flat, ids), np.append(counts, lengths)
    yield from encoded()


def _new_decoder(path: str):
    tokens = {rank: token for token, rank in read_ranks(path).items()}
    pieces = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
    flat = np.frombuffer(b"".join(pieces), dtype=np.uint8)
    lengths = np.array([len(p) for p in pieces], dtype=np.int64)
    starts = np.cumsum(lengths) - lengths

    def step(encoded: list[bytes]) -> dict[str, object]:
        ids = (np.frombuffer(e, dtype="<u4") for e in encoded)
        return {"decoded": [gather(flat, starts[i], lengths[i]).tobytes() for i in ids]}

    return step


def encode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, little-endian unsigned 32-bit integers.

    ``vocabulary`` is a path that every executor can open.
    """
    texts = docs.drop("token_ids").withColumn("text", text_of("text"))
    schema = T.StructType([*[f for f in texts.schema if f.name != "text"], T.StructField("token_ids", T.BinaryType())])
    arrow = to_arrow_schema(schema)
    return texts.mapInArrow(lambda batches: _encode_batches(batches, vocabulary, arrow), schema)


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``decoded``, the bytes that ``token_ids`` stand for."""
    return map_texts(
        encoded, lambda: _new_decoder(vocabulary), [T.StructField("decoded", T.BinaryType())], column="token_ids", keep=True
    )


def round_trip(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per document: number of tokens, and digests of its ids and of the decoded bytes."""
    return decode(encode(docs.select("doc_id", "text"), vocabulary), vocabulary).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document."""
    return round_trip(table(spark, tables_dir, "documents"), vocabulary_path(VOCABULARY))
