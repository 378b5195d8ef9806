"""Stored tables that are kept current: each run takes what is new, and restarts add nothing.

All rows that are written here are made up for the test.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from quotelake.operators import candles, ingest, layers
from quotelake.operators.changes import derived_price_changes
from quotelake.operators.sizing import work_dir
from quotelake.plans import ingestion, maintenance, models
from quotelake.sources import tables
from quotelake.streaming import compaction, maintained
from quotelake.streaming.day_table import merge_stream
from quotelake.streaming.files import run_to_completion, stream_parquet
from tests.compare import diff_rows
from tests.conftest import tables_dir

T0 = dt.datetime(2025, 6, 2, 14, 0, 0)
OBJECTS = "object_key string, body string, last_modified timestamp, size_bytes long"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_candles_equal_the_batch_result(spark, folder):
    where, work = tables_dir(folder), work_dir(spark, "test-candles")
    kept = maintenance.maintained_candles(spark, where, work)
    silver = layers.silver_from_raw(tables.raw_quotes(spark, where), keep=("loaded_at",))
    counts = candles.with_candle_time(silver).groupBy("symbol", "candle_time").agg(F.count("*").alias("quotes"), F.max("loaded_at").alias("at"))
    counts = {(r["symbol"], r["candle_time"]): (r["quotes"], r["at"]) for r in counts.collect()}
    expected = [(*r, *counts[r["symbol"], r["candle_time"]]) for r in models.daily_candles(spark, where).collect()]
    assert not diff_rows(kept.collect(), expected)
    again = maintenance.maintained_candles(spark, where, work)
    assert not diff_rows(again.collect(), expected)


def _raw(symbol, price, quoted, loaded):
    quote = {"ticker": symbol, "current_price": price, "high_price": price, "low_price": price, "timestamp": int(quoted.replace(tzinfo=dt.timezone.utc).timestamp())}
    return json.dumps(quote), None, loaded


def test_late_quotes_revise_only_their_day(spark):
    work = work_dir(spark, "test-late")
    table = maintained.candle_table(spark, f"{work}/candles")
    day = dt.timedelta(days=1)
    loads = [
        [_raw("A", 10.0, T0, T0), _raw("A", 12.0, T0 + day, T0 + day), _raw("B", 5.0, T0, T0)],
        [_raw("A", 8.0, T0 - dt.timedelta(hours=1), T0 + 3 * day)],
    ]
    folders = []
    for load in loads:
        spark.createDataFrame(load, "data string, source_key string, loaded_at timestamp").coalesce(1).write.mode("append").parquet(f"{work}/raw")
        for _ in range(2):  # the second run finds nothing new
            raw = stream_parquet(spark, f"{work}/raw")
            run_to_completion(lambda: merge_stream(raw, table, maintained.summarize_candles, maintained.merge_candles, f"{work}/checkpoint"))
        folders.append({r["day"]: r["folder"] for r in table._current() if r["day"]})
    found = {(r["symbol"], r["candle_time"].day): (r["candle_open"], r["candle_close"], r["quotes"]) for r in maintained.read_candles(table).collect()}
    assert found == {("A", 2): (8.0, 10.0, 2), ("A", 3): (12.0, 12.0, 1), ("B", 2): (5.0, 5.0, 1)}
    assert [d for d in folders[0] if folders[0][d] != folders[1][d]] == ["2025-06-02"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_alerts_equal_the_batch_result(spark, folder):
    where, work = tables_dir(folder), work_dir(spark, "test-alerts")
    threshold = 1.0  # the small tables hold few greater moves
    accepted = ingest.require_ticker(ingest.classify_messages(tables.quote_messages(spark, where)))
    first = {}
    for r in derived_price_changes(layers.silver_from_raw(accepted.withColumnRenamed("payload", "data"))).collect():
        if r["market_timestamp"] and r["current_price"] > 0 and (r["prev_close"] or 0) > 0 and abs(r["change_percent"]) >= threshold:
            key = r["symbol"], r["market_timestamp"].date(), "up" if r["change_percent"] > 0 else "down"
            rank = r["market_timestamp"], -abs(r["change_percent"]), -r["current_price"], -r["prev_close"]
            first[key] = min(first.get(key, (rank, r["change_percent"])), (rank, r["change_percent"]))
    expected = [(*key, rank[0], -rank[2], -rank[3], change) for key, (rank, change) in first.items()]
    assert expected
    for _ in range(2):
        assert not diff_rows(maintenance.price_alerts(spark, where, work, threshold=threshold).collect(), expected)


def test_compaction_follows_the_lake(spark):
    table = compaction.compacted_lake(spark, work_dir(spark, "test-compact"))
    day = dt.timedelta(days=1)
    rows = [("A/A_1.json", "{}", T0, 2), ("A/A_2.json", "", T0, 0), ("A/", "", T0, 0), ("B.json", "no json", T0 + day, 7)]

    def compact(rows):
        return compaction.compact_objects(spark.createDataFrame(rows, OBJECTS), table)

    assert compact(rows) == {"2025-06-02", "2025-06-03"}
    assert compact(rows) == set()
    assert {tuple(r)[:3] for r in table.read().collect()} == {("A/A_1.json", "A", "{}"), ("A/A_2.json", "A", ""), ("B.json", "B.json", "no json")}
    rows[0] = ("A/A_1.json", '{"new": 1}', T0 + 2 * day, 10)
    assert compact(rows) == {"2025-06-02", "2025-06-04"}
    found = {r["object_key"]: (r["body"], r["written_day"].day) for r in table.read().collect()}
    assert found == {"A/A_1.json": ('{"new": 1}', 4), "A/A_2.json": ("", 2), "B.json": ("no json", 3)}
    assert compact(rows[1:]) == {"2025-06-04"}
    assert table.read().count() == 2


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_compacted_lake_holds_every_object(spark, folder):
    where, work = tables_dir(folder), work_dir(spark, "test-compact")
    for _ in range(2):
        compacted = maintenance.compact_lake(spark, where, work)
        expected = tables.lake_objects(spark, where).where("object_key LIKE '%.json'").select("object_key", "body", "last_modified")
        found = compacted.select("object_key", "body", "last_modified")
        assert found.exceptAll(expected).isEmpty() and found.count() == expected.count()


def test_rejects_are_written_with_the_accepted_messages(spark):
    where, work = tables_dir("sf0.001"), work_dir(spark, "test-rejects")
    ingestion.require_ticker(spark, where, work)
    rejects = spark.read.parquet(f"{work}/messages/accepted=false").select("partition", "offset", "reason", "payload")
    assert not diff_rows(rejects.collect(), ingestion.message_rejects(spark, where).collect())


def test_raw_load_appends(spark):
    where, work = tables_dir("sf0.001"), work_dir(spark, "test-append")
    once = ingestion.raw_load(spark, where, work).count()
    assert once and ingestion.raw_load(spark, where, work).count() == 2 * once


def test_scheduled_loader_refreshes_the_layers(spark):
    work = work_dir(spark, "test-schedule")

    def archive(number):
        body, _, _ = _raw("A", float(number), T0, T0)
        spark.createDataFrame([(f"A/A_{number}.json", body, T0, 1)], OBJECTS).write.mode("append").parquet(f"{work}/objects")

    archive(1)
    query = ingestion.start_loader(spark, f"{work}/objects", work, {"processingTime": "1 second"})
    try:
        for number in (1, 2):
            query.processAllAvailable()
            assert spark.table(models.LAYER_VIEWS["silver"]).count() == number
            archive(number + 1)
    finally:
        query.stop()
