"""Token counts and encodings against the public tokenizer libraries."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quotelake.llm import bpe_codec, token_counts
from quotelake.llm.bpe_vocabulary import read_ranks, vocabulary_path
from quotelake.llm.text_columns import ROWS_AT_ONCE

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
COUNTS, CODEC = vocabulary_path(token_counts.VOCABULARY), vocabulary_path(bpe_codec.VOCABULARY)
# Made-up texts with odd spaces, long runs, special strings and several scripts.
TEXTS = [
    "",
    "It's the end.  We'll   see\n\n\tyou're",
    "a" * 5000,
    "aaa aaaa ababababab " * 40,
    "x<|endoftext|> y <|endoftext|><|endoftext|>",
    "Straße für Élève 漢字かな 👩‍👩‍👧   x\u0085y\x1c\x1dz",
    " \n ",
    "12345 6789,00 --- ***&&&",
    "thonthe" * 300,
]
reference_codec = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=read_ranks(CODEC), special_tokens={})
reference_counts = Tokenizer.from_file(COUNTS)
decoder, counter = bpe_codec._new_decoder(CODEC), token_counts._new_counter(COUNTS)


def encoder(texts):
    batches = [pa.RecordBatch.from_pydict({"text": pa.array(texts[at : at + 3], pa.string())}) for at in range(0, len(texts), 3)]
    made = bpe_codec._encode_batches(iter(batches), CODEC, pa.schema([("token_ids", pa.binary())]))
    return [i for batch in made for i in batch.column("token_ids").to_pylist()]


def check(texts):
    encoded = encoder(texts)
    assert [list(memoryview(e).cast("I")) for e in encoded] == [reference_codec.encode_ordinary(t) for t in texts]
    assert decoder(encoded)["decoded"] == [t.encode() for t in texts]
    counted = counter(texts)["n_tokens"]
    assert list(counted) == [len(e.ids) for e in reference_counts.encode_batch(texts, add_special_tokens=False)]


def test_odd_texts():
    check(TEXTS)
    check(TEXTS)  # again, from the remembered words


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.characters(exclude_categories=["Cs"]), max_size=60) | st.text("abe th\n's", max_size=80), max_size=5))
def test_any_text(texts):
    check(texts)


@pytest.mark.parametrize("slice_words", [1, 7])
def test_slices_of_any_size(monkeypatch, slice_words):
    monkeypatch.setattr(bpe_codec, "SLICE_WORDS", slice_words)
    monkeypatch.setattr(bpe_codec, "WORDS_REMEMBERED", 5)
    check(TEXTS)


def one_merge_at_a_time(word, ranks):
    parts = [bytes([b]) for b in word.encode()]
    while True:
        found = [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]
        if not found:
            return [ranks[p] for p in parts]
        at = min(found)[1]
        parts[at : at + 2] = [parts[at] + parts[at + 1]]


def test_vocabularies_whose_merges_make_lower_ranks():
    rng = random.Random(5)
    for _ in range(40):
        tokens = {"".join(rng.choices("abc", k=rng.choice([2, 2, 3, 4, 5]))).encode() for _ in range(30)}
        ranks = {bytes([b]): b for b in range(256)} | {t: 256 + i for i, t in enumerate(rng.sample(sorted(tokens), len(tokens)))}
        words = ["".join(rng.choices("abc", k=rng.randrange(1, 40))) for _ in range(30)]
        ids, counts = bpe_codec.MergeReplay(ranks).encode(words)
        got = [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]
        assert got == [one_merge_at_a_time(word, ranks) for word in words]


def test_columns_nulls_repeats_and_clashing_names(spark):
    rows = [(1, "the theme", 7), (1, "the theme", 7), (None, None, None), (2, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    ids = reference_codec.encode_ordinary("the theme")
    counted = token_counts.count_tokens(docs, COUNTS).collect()
    assert sorted((r["doc_id"] or 0, r["n_tokens"]) for r in counted) == [(0, 0), (1, len(ids)), (1, len(ids)), (2, 0)]
    got = {r["doc_id"]: r for r in bpe_codec.round_trip(docs, CODEC).collect()}
    assert got[1]["decoded_sha256"] == hashlib.sha256(b"the theme").hexdigest()
    assert got[None]["n_tokens"] == 0 and got[None]["ids_sha256"] == hashlib.sha256(b"").hexdigest()
    assert bpe_codec.round_trip(docs.limit(0), CODEC).count() == 0


def test_encoded_rows_do_not_hold_the_memory_of_their_whole_batch():
    rows = 4 * ROWS_AT_ONCE
    batch = pa.RecordBatch.from_pydict({"doc_id": pa.array(range(rows), pa.int64()), "text": ["a text"] * rows})
    schema = pa.schema([("doc_id", pa.int64()), ("token_ids", pa.binary())])
    made = list(bpe_codec._encode_batches(iter([batch]), CODEC, schema))
    assert [i for part in made for i in part.column("doc_id").to_pylist()] == list(range(rows))
    assert all(part.column("doc_id").get_total_buffer_size() < 2 * 8 * ROWS_AT_ONCE for part in made)
