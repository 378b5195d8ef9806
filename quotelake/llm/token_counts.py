"""Count the tokens of texts by merging many pre-tokens at once in numpy arrays.

New pre-tokens of a batch lie end to end in one array of symbols. In each step every
pre-token merges the pair with its own lowest rank, wherever it occurs, until no pair of
the vocabulary is left. The surviving symbols are its tokens. Counts are remembered per
pre-token within a task.

A special token of the vocabulary counts as one token wherever its string occurs in a
text, as the tokenizer does by default. A NULL or empty text has no tokens. Repeated rows
are counted one by one.
"""

from __future__ import annotations

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.llm.bpe_vocabulary import MergeTable, pre_tokenizer, vocabulary_path
from quotelake.llm.text_columns import WORDS_REMEMBERED, WordIds, map_texts, table, text_of

VOCABULARY = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
NO_RANK = np.iinfo(np.int64).max


def count_symbols(words: list[str], merges: MergeTable) -> np.ndarray:
    """Number of tokens of each word after all merges."""
    encoded = [w.encode("utf-8") for w in words]
    counts = np.array([len(w) for w in encoded], dtype=np.int64)
    symbols = merges.byte_ids[np.frombuffer(b"".join(encoded), dtype=np.uint8)]
    owner = np.repeat(np.arange(len(words)), counts)
    while len(symbols) > 1:
        at, known = merges.find(symbols[:-1], symbols[1:])
        rank = np.where(known & (owner[:-1] == owner[1:]), merges.ranks[at], NO_RANK)
        rank = np.append(rank, NO_RANK)
        starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        lengths = np.diff(np.append(starts, len(owner)))
        lowest = np.repeat(np.minimum.reduceat(rank, starts), lengths)
        hit = np.flatnonzero((rank == lowest) & (rank < NO_RANK))
        if not len(hit):
            break
        # In a run of overlapping pairs (x x x), every second one merges, from the left.
        run_start = np.append(True, np.diff(hit) != 1)
        since = np.arange(len(hit)) - np.maximum.accumulate(np.where(run_start, np.arange(len(hit)), 0))
        hit = hit[since % 2 == 0]
        symbols[hit] = merges.merged[at[hit]]
        counts -= np.bincount(owner[hit], minlength=len(counts))
        stays = lowest < NO_RANK  # finished words leave the arrays
        stays[hit + 1] = False
        symbols, owner = symbols[stays], owner[stays]
    return counts


def _new_counter(path: str):
    merges, split = MergeTable(path), pre_tokenizer()
    specials = regex.compile("|".join(map(regex.escape, merges.specials))) if merges.specials else None
    known, counts = WordIds(), np.zeros(0, dtype=np.int64)

    def step(texts: list[str]) -> dict[str, object]:
        nonlocal known, counts
        if len(known) > WORDS_REMEMBERED:
            known, counts = WordIds(), np.zeros(0, dtype=np.int64)
        words, extra = [], np.zeros(len(texts), dtype=np.int64)
        for i, text in enumerate(texts):
            parts = specials.split(text) if specials else [text]
            extra[i] = len(parts) - 1
            words.append(np.concatenate([known.of(split(part)) for part in parts]))
        fresh = list(known)[len(counts) :]
        counts = np.append(counts, count_symbols(fresh, merges))
        return {"n_tokens": extra + np.array([counts[w].sum() for w in words], dtype=np.int64)}

    return step


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``n_tokens``, the number of tokens of each whole text.

    ``vocabulary`` is a path that every executor can open.
    """
    texts = docs.withColumn("text", text_of("text"))
    return map_texts(texts, lambda: _new_counter(vocabulary), [T.StructField("n_tokens", T.LongType())])


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length."""
    docs = table(spark, tables_dir, "documents").select(
        "doc_id", "text", F.octet_length(text_of("text")).cast("long").alias("n_bytes")
    )
    return count_tokens(docs, vocabulary_path(VOCABULARY)).withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
