"""Near-duplicate vectors against a comparison of all pairs, on made-up vectors."""

import numpy as np
import pytest

from quotelake.llm import pivot_index


def all_pairs(rows):
    usable = [i for i, (_, v, label) in enumerate(rows) if label is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    group, links = list(range(len(rows))), [0] * len(rows)
    for i in usable:
        for j in usable:
            a, b = np.array(rows[i][1], np.float32).astype(float), np.array(rows[j][1], np.float32).astype(float)
            if i < j and rows[i][2] == rows[j][2] and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.93:
                links[i] += 1
                links[j] += 1
                group = [group[i] if g == group[j] else g for g in group]
    smallest = {}
    for g, row in zip(group, rows):
        if row[0] is not None:
            smallest[g] = min(row[0], smallest.get(g, row[0]))
    return [(r[0], n, smallest.get(g), r[0] == smallest.get(g)) for r, n, g in zip(rows, links, group)]


@pytest.mark.parametrize("block", [1024, 7])
def test_links_and_components(spark, monkeypatch, block):
    monkeypatch.setattr(pivot_index, "BLOCK", block)
    rng = np.random.default_rng(2)
    rows = [(1, None, 1), (2, [0.0] * 16, 1), (3, [1.0, None] * 8, 1), (4, [float("nan")] * 16, 1), (5, [float("inf")] * 16, 1)]
    rows += [(6, [1.0] * 16, None), (7, [1.0] * 16, 1), (7, [1.0] * 16, 1), (None, [2.0] * 16, 1), (8, [1.0] * 16, 2), (9, [], 1)]
    for copies in (1, 1, 1, 2, 3, 20, 40):
        centre = rng.normal(size=16)
        rows += [(100 + len(rows) + k, (centre + rng.normal(size=16) * 0.12).tolist(), 1) for k in range(copies)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = pivot_index.near_vectors(vectors).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(all_pairs(rows), key=repr)
    assert pivot_index.near_vectors(vectors.limit(0)).count() == 0
