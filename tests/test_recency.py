"""Jobs with no single fixed answer, checked against brute force over the silver rows.

Silver comes from its reference SQL in DuckDB; the checks are Python over those rows.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from quotelake.operators.quality import quote_gaps
from quotelake.plans import models

FOLDERS = ("sf0.001", "odd")


def _desc_nulls_last(value):
    # Sort key: larger values first, NULL after every value.
    if value is None:
        return (1, 0)
    if isinstance(value, dt.datetime):
        return (0, -value.timestamp())
    return (0, -value)


def _recency(row):
    return tuple(_desc_nulls_last(row[k]) for k in ("fetched_at", "market_timestamp", "current_price", "change_amount"))


def test_quote_gaps_with_one_symbol_holding_most_quotes(spark):
    # Made-up quotes: one busy symbol spans several range partitions, with repeated
    # timestamps, plus two quiet symbols and rows without a time or a symbol.
    start = dt.datetime(2025, 6, 2, 9, 30)
    rows = []
    clock = start
    for i in range(3000):
        # Mostly a few seconds apart; every 500th quote comes an hour after the one before.
        clock += dt.timedelta(seconds=3600 if i % 500 == 499 else 11 + 7 * (i % 5))
        rows.append(("HOT", clock))
    rows += [("HOT", rows[10][1]), ("HOT", rows[10][1])]
    rows += [("QUIET", start), ("QUIET", start + dt.timedelta(hours=5)), ("ONE", start)]
    rows += [("QUIET", None), (None, start), (None, start + dt.timedelta(days=1))]
    silver = spark.createDataFrame(rows, "symbol string, market_timestamp timestamp_ntz")

    expected = []
    per_symbol = defaultdict(list)
    for symbol, ts in rows:
        if symbol is not None and ts is not None:
            per_symbol[symbol].append(ts)
    for symbol, times in per_symbol.items():
        times.sort()
        for before, after in zip(times, times[1:]):
            seconds = int((after - before).total_seconds())
            if seconds > 1800:
                expected.append((symbol, before, after, seconds))

    actual = [tuple(r) for r in quote_gaps(silver).collect()]
    assert sorted(actual) == sorted(expected)
    assert expected
