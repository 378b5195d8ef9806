"""Exact and near copies against brute-force versions on small made-up texts."""

import hashlib
import random
import re
import zlib

import numpy as np
import pytest

from quotelake.llm import exact_dedup, jaccard_join, shingle_sets
from quotelake.llm.cuckoo_index import CuckooIndex
from quotelake.llm.graph_components import connected_components
from quotelake.operators.sizing import work_dir


@pytest.fixture
def texts():
    """Made-up rows: near and exact copies in chains, odd texts, NULLs and repeated rows."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    rows = [(1, None, "a"), (2, "", None), (None, "one two", "a"), (3, "One\tTWO", "a"), (4, " one two ", "b")]
    rows += [(5, "repeated row of five words", "a")] * 3 + [(None, None, None)]
    for group in range(12):
        text = [rng.choice(words) for _ in range(60)]
        for _ in range(rng.choice([1, 2, 5, 30])):
            rows.append((100 + len(rows), " ".join(text), f"s{group % 3}"))
            text = list(text)
            text[rng.randrange(60)] = rng.choice(words)  # each copy differs a little from the one before
    rows.append((9000, "long " * 30_000, "a"))
    return rows


def test_index_keeps_live_keys_over_growth_and_deletion():
    index, keys = CuckooIndex(buckets=2), [hashlib.sha256(bytes([i % 256, i // 256])).digest() for i in range(3000)]
    numbers = [index.insert(k) for k in keys]
    assert [index.find(k) for k in keys] == numbers
    assert all(index.delete(k) for k in keys[::2]) and not index.delete(keys[0])
    assert [index.find(k) is not None for k in keys] == [i % 2 == 1 for i in range(3000)]
    index.insert(keys[0])
    assert len(index) == 1501 and index.find(keys[0]) is not None


def test_exact_copies(spark, documents, texts):
    groups = {}
    for doc_id, text, _ in texts:
        digest = hashlib.sha256(re.sub(r"[\x20\x09-\x0D]", "", text or "").encode()).hexdigest()
        groups.setdefault(digest, []).append((-len(text or ""), doc_id is None, doc_id or 0))
    expected = []
    for digest, ranks in groups.items():
        ranks.sort()
        best = None if ranks[0][1] else ranks[0][2]
        expected += [(None if r[1] else r[2], best, len(ranks), i == 0, digest) for i, r in enumerate(ranks)]
    got = exact_dedup.exact_copies(documents(texts)).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)
    kept = exact_dedup.without_copies(documents(texts)).collect()
    assert sorted((r["doc_id"] for r in kept), key=repr) == sorted((e[0] for e in expected if e[3]), key=repr)


def test_withdrawn_texts_leave_the_index(spark, documents):
    signed = exact_dedup.sign(documents([(1, "a b", "s"), (2, "ab", "s"), (3, "c", "s")]))
    withdrawn = signed.filter("doc_id = 2").select("digest")
    assert [r["doc_id"] for r in exact_dedup.copy_groups(signed, withdrawn).collect()] == [3]


def brute_force_components(rows):
    sets = []
    for _, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and group[i] != group[j] and 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {}
    for g, (doc_id, _, _) in zip(group, rows, strict=True):
        if doc_id is not None:
            smallest[g] = min(doc_id, smallest.get(g, doc_id))
    return [(r[0], len(s), smallest.get(g)) for r, s, g in zip(rows, sets, group, strict=True)]


@pytest.mark.parametrize("block", [256, 8])
def test_near_duplicates(spark, documents, texts, monkeypatch, block):
    monkeypatch.setattr(jaccard_join, "BLOCK", block)  # small blocks cut groups of copies apart
    found = jaccard_join.near_duplicates(documents(texts)).select("doc_id", "n_shingles", "component_id").collect()
    expected = brute_force_components(texts)
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)


def test_one_document_of_each_group_stays(spark, documents, texts):
    kept = [r["doc_id"] for r in jaccard_join.one_per_group(documents(texts)).collect()]
    expected = {c for _, n, c in brute_force_components(texts) if n}
    assert {k for k in kept if k not in (None, 1, 2)} == {e for e in expected if e is not None}
    assert {1, 2} <= set(kept)  # texts without words are no copies


def test_empty_tables(spark, documents):
    nothing = documents([(1, "x", "s")]).limit(0)
    for function in (exact_dedup.exact_copies, exact_dedup.without_copies, jaccard_join.near_duplicates, jaccard_join.one_per_group):
        assert function(nothing).count() == 0


def test_columns_of_any_name_pass_through(spark):
    names = ["digest", "n_code_points", "alike", "best_id", "document", "key", "text_key", "worded", "kept"]
    columns = ", ".join(f"{n} string" for n in names)
    rows = [(i, text, *[f"{n}{i}" for n in names]) for i, text in [(1, "a b"), (2, "a  b"), (2, "a  b"), (3, "c d e f g h"), (4, None)]]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, {columns}")
    for function, ids in [(exact_dedup.without_copies, {2, 3, 4}), (jaccard_join.one_per_group, {1, 3, 4})]:
        kept = {r["doc_id"]: r for r in function(docs).collect()}
        assert set(kept) == ids
        for i, row in kept.items():
            assert [row[n] for n in names] == [f"{n}{i}" for n in names]


def passage_texts(spark, count):
    """Made-up texts of four stock passages each; no two texts are similar."""
    rng = random.Random(count)
    passages = [" ".join(f"p{p}w{rng.randrange(10**6)}" for _ in range(30)) for p in range(count // 10)]
    chosen = set()
    while len(chosen) < count:
        chosen.add(tuple(sorted(rng.sample(range(len(passages)), 4))))
    rows = [(i, " ".join(passages[p] for p in four)) for i, four in enumerate(sorted(chosen))]
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_rows_compared_grow_with_texts_that_share_passages(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 16)
    link, compared = jaccard_join._link, []

    def counting(cells, keys):
        compared[-1] += cells.count()
        return link(cells, keys)

    monkeypatch.setattr(jaccard_join, "_link", counting)
    for count in (400, 800):
        compared.append(0)
        assert jaccard_join.near_duplicates(passage_texts(spark, count)).filter("doc_id != component_id").isEmpty()
    assert compared[1] <= 2.5 * compared[0]


def test_near_copies_do_not_meet_once_for_each_shared_shingle(spark, monkeypatch):
    """Made-up copies of one text, each with a few words changed; about a third link with none."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(120)]
    texts = []
    for _ in range(160):
        changed = set(rng.sample(range(120), rng.randint(1, 5)))
        texts.append(" ".join(f"x{rng.randrange(10**6)}" if i in changed else w for i, w in enumerate(words)))
    monkeypatch.setattr(jaccard_join, "BLOCK", 16)
    link, compared = jaccard_join._link, []

    def counting(cells, keys):
        compared.append(cells.count())
        return link(cells, keys)

    monkeypatch.setattr(jaccard_join, "_link", counting)
    rows = [(i, text, None) for i, text in enumerate(texts)]
    found = jaccard_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    found = found.select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, found)) == sorted(brute_force_components(rows))
    assert sum(compared) <= 3 * len(texts) * len(texts) / 16 + 10 * len(texts)


def test_components_of_a_long_chain_and_a_hot_node(spark):
    edges = [(i, i + 1) for i in range(300)] + [(1000, i) for i in range(1001, 1500)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    components = {}
    for r in found:
        components.setdefault(r["component"], set()).add(r["node"])
    assert sorted(map(len, components.values())) == [301, 500]


def test_texts_without_a_possible_key_are_not_shuffled(spark):
    """Made-up texts; keys are compared as a bitmap before any text moves."""
    rows = spark.range(20_000).selectExpr("id", "unhex(md5(cast(id AS string))) AS text_key")
    keys = rows.filter("id % 100 = 0").select("text_key")
    found = {r["id"] for r in jaccard_join.likely_among(rows, keys, "text_key").collect()}
    assert set(range(0, 20_000, 100)) <= found and len(found) < 3000
    assert jaccard_join.likely_among(rows, keys.limit(0), "text_key").isEmpty()


def test_shingles_are_shuffled_once_to_find_their_holders(spark):
    sets = spark.range(50).selectExpr("id", "array(id, id + 1, id + 2) AS shingles")
    path = work_dir(spark, "test-shingles")
    sets.write.parquet(path)
    prefixed = jaccard_join.with_prefixes(spark.read.parquet(path))
    prefixed.collect()
    plan = prefixed._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    assert plan.count("REPARTITION_BY_COL") >= 1 and "ReusedExchange" in plan


def test_counts_of_shared_shingles_take_few_bytes_for_many_tasks():
    """Made-up sets of which a task gets about one shingle each, as over large tables."""
    rng = np.random.default_rng(5)
    sets = [rng.integers(0, 2**63, 200, dtype=np.uint64) for _ in range(2000)]
    keys = [i.to_bytes(16, "big") for i in range(2000)]
    rows = [r for r in shingle_sets._sheets(0, keys, sets, 1000) if "owners" in r]
    apart = sum(len(zlib.compress(r["owners"], 1)) + len(zlib.compress(r["counts"], 1)) for r in rows)
    assert apart <= 200 * 2000  # a byte for each shingle
