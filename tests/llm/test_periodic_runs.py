"""Periodic runs against a search over every period, on made-up texts."""

import hashlib
import random

import pytest

from quotelake.llm import periodic_runs


def every_period(words):
    found = []
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(24, 3 * period):
                stretch = words[start : start + length]
                if not any(all(x == y for x, y in zip(stretch, stretch[q:])) for q in range(1, period)):
                    found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_texts():
    rng = random.Random(3)
    texts = [[], [7] * 23, [7] * 24, [7] * 500, [1, 2] * 12, [1, 2, 1] * 40]
    for _ in range(150):
        words = []
        while len(words) < rng.choice([30, 200, 900]):
            unit = [rng.randrange(rng.choice([2, 3, 50])) for _ in range(rng.choice([1, 5, 30, 33, 40, 41, 64, 100, 170, 250]))]
            length = int(len(unit) * rng.choice([1, 1, 2.9, 3, 3.1, 4.5]))
            words += (unit * 5)[:length]
        texts.append(words)
    return texts


@pytest.mark.parametrize("at_once", [500_000, 1000])
def test_runs_of_every_period(monkeypatch, at_once):
    monkeypatch.setattr(periodic_runs, "WORDS_AT_ONCE", at_once)
    texts = made_up_texts()
    assert periodic_runs.find_runs(texts) == [every_period(t) for t in texts]


def test_report_and_odd_rows(spark):
    long_text = "x y z " * 50_000
    rows = [(1, "a  b\n" * 12 + "end", "r"), (1, "a  b\n" * 12 + "end", "r"), (2, None, None), (None, " ", "s"), (3, long_text, "t")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = periodic_runs.run_report(docs).collect()
    assert len(found) == 5 and periodic_runs.run_report(docs.limit(0)).count() == 0
    by_id = {r["doc_id"]: r for r in found}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(by_id[1]) == (1, 1, 0, 24, 2, 12000, digest("0,24,2\n"), digest("a b end"))
    assert tuple(by_id[2]) == (2, 0, None, None, None, None, digest(""), digest(""))
    assert by_id[None]["collapsed_sha256"] == digest("")
    assert by_id[3]["length"] == 150_000 and by_id[3]["collapsed_sha256"] == digest("x y z")


def test_most_repeated_run_is_reported(spark):
    text = " ".join(["a b"] * 15 + ["gap"] + ["c"] * 24 + ["gap"] + ["d"] * 24)
    row = periodic_runs.run_report(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row["n_runs"], row["start"], row["period"], row["exponent_milli"]) == (3, 31, 1, 24000)
