"""Restarted streams: a stream stopped and started again from its checkpoint takes each
input exactly once, and a restart with no new input adds nothing.

Every row here is made up for the test: small quote documents, broken message bytes and
lake bodies that are not JSON objects.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.operators.sizing import work_dir
from quotelake.plans import flows, ingestion
from quotelake.streaming import archive, loader, refresh, topic
from quotelake.streaming.files import run_to_completion, stream_parquet
from tests.compare import diff_rows

OBJECT_SCHEMA = "object_key string, body string, last_modified timestamp, size_bytes long"
RAW_SCHEMA = "data string, source_key string, loaded_at timestamp"

T0 = dt.datetime(2025, 6, 2, 14, 0, 0)


def _quote(ticker, price, ts):
    return json.dumps(
        {
            "ticker": ticker,
            "current_price": price,
            "high_price": price + 1,
            "low_price": price - 1,
            "open_price": price,
            "previous_close_price": price,
            "timestamp": ts,
        }
    )


def _append(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def _loadable(key, body):
    if not key.endswith(".json") or body is None:
        return False
    try:
        return isinstance(json.loads(body), dict)
    except ValueError:
        return False


def test_loader_restart_loads_each_object_once(spark):
    work = work_dir(spark, "test-loader")
    lake, raw_dir, failures, checkpoint = f"{work}/objects", f"{work}/raw", f"{work}/failures", f"{work}/cp"
    first = [
        ("AAA/AAA_1.json", _quote("AAA", 10.0, 1), T0, 10),
        ("AAA/AAA_2.json", "not json", T0, 8),
        ("BBB/BBB_1.json", _quote("BBB", 20.5, 2), T0, 10),
        ("notes.txt", "{}", T0, 2),
        ("CCC/CCC_1.json", "[1, 2]", T0, 6),
    ]
    second = [
        ("BBB/BBB_2.json", _quote("BBB", 21.0, 3), T0, 10),
        ("DDD/DDD_1.json", "", T0, 0),
    ]

    def run():
        objects = stream_parquet(spark, lake, spark.createDataFrame([], OBJECT_SCHEMA).schema)
        run_to_completion(
            lambda: loader.load_objects_stream(objects, raw_dir, failures, checkpoint, trigger={"availableNow": True})
        )

    _append(spark, first, OBJECT_SCHEMA, lake)
    run()
    _append(spark, second, OBJECT_SCHEMA, lake)
    run()
    run()

    every = first + second
    loaded = sorted(r[0] for r in loader.read_raw(spark, raw_dir).select("source_key").collect())
    assert loaded == sorted(k for k, b, _, _ in every if _loadable(k, b))
    failed = sorted(r[0] for r in loader.read_failures(spark, failures).select("object_key").collect())
    assert failed == sorted(k for k, b, _, _ in every if k.endswith(".json") and not _loadable(k, b))


def _message(value, offset, seconds, partition=0):
    return (None, value, "stock-quotes", partition, offset, T0 + dt.timedelta(seconds=seconds), 0)


def test_consumer_restart_archives_each_message_once(spark):
    work = work_dir(spark, "test-consumer")
    topic_dir, lake, rejects, checkpoint = f"{work}/topic", f"{work}/lake", f"{work}/rejects", f"{work}/cp"
    first = [
        _message(_quote("AAA", 10.0, 100).encode(), 0, 0),
        _message(b"\xff\xfe not text", 1, 1),
        _message(json.dumps({"current_price": 1.0}).encode(), 2, 2),
        _message(_quote("BBB", 5.0, 200).encode(), 3, 3),
    ]
    second = [
        # Same ticker and second as offset 0, received later: it replaces that object.
        _message(_quote("AAA", 11.0, 100).encode(), 4, 10),
        # A redelivered copy of offset 3.
        _message(_quote("BBB", 5.0, 200).encode(), 3, 3),
        _message(b"[1, 2, 3]", 5, 11),
    ]

    def run():
        stream = topic.subscribe(spark, path=topic_dir)
        run_to_completion(lambda: archive.archive_stream(stream, lake, rejects, checkpoint))

    _append(spark, first, topic.MESSAGE_SCHEMA, topic_dir)
    run()
    _append(spark, second, topic.MESSAGE_SCHEMA, topic_dir)
    run()
    run()

    objects = archive.read_lake_objects(spark, lake).select("object_key", "offset", "payload")
    expected = [
        ("AAA/AAA_100.json", 4, _quote("AAA", 11.0, 100)),
        ("BBB/BBB_200.json", 3, _quote("BBB", 5.0, 200)),
    ]
    assert not diff_rows([tuple(r) for r in objects.collect()], expected)
    log = archive.read_lake_log(spark, lake)
    assert sorted(r[0] for r in log.select("offset").collect()) == [0, 3, 4]
    reasons = archive.read_rejects(spark, rejects).select("offset", "reason")
    assert not diff_rows([tuple(r) for r in reasons.collect()], [(1, "not_json"), (2, "no_ticker"), (5, "not_json")])


def test_silver_refresh_restart_appends_each_raw_row_once(spark):
    work = work_dir(spark, "test-silver")
    raw_dir, silver_dir, checkpoint = f"{work}/raw", f"{work}/silver", f"{work}/cp"
    first = [
        (_quote("AAA", 10.0, 1748822400), "AAA/AAA_1.json", T0),
        (json.dumps({"ticker": "AAA", "current_price": None, "timestamp": 1748822401}), "AAA/AAA_2.json", T0),
        # The same document loaded twice stays twice: silver does not deduplicate.
        (_quote("BBB", 3.456, 1748822402), "BBB/BBB_1.json", T0),
        (_quote("BBB", 3.456, 1748822402), "BBB/BBB_1.json", T0),
    ]
    second = [(_quote("CCC", 7.25, 1748822500), "CCC/CCC_1.json", T0)]
    schema = spark.createDataFrame([], RAW_SCHEMA).schema

    def run():
        raw = stream_parquet(spark, raw_dir, schema)
        run_to_completion(lambda: refresh.silver_stream(raw, silver_dir, checkpoint))

    _append(spark, first, RAW_SCHEMA, raw_dir)
    run()
    _append(spark, second, RAW_SCHEMA, raw_dir)
    run()
    run()

    stored = refresh.read_silver_table(spark, silver_dir).select("symbol", "current_price", "day_high")
    expected = [("AAA", 10.0, 11.0), ("BBB", 3.456, 4.46), ("BBB", 3.456, 4.46), ("CCC", 7.25, 8.25)]
    assert not diff_rows([tuple(r) for r in stored.collect()], expected)
    assert stored.where(F.col("symbol").isNull()).count() == 0


def _offsets(spark, lake):
    files = spark.read.schema(archive.LAKE_RECORD_SCHEMA).json(lake)
    return sorted(r[0] for r in files.select("offset").collect())


def test_a_new_checkpoint_keeps_the_lake_and_repeats_nothing(spark):
    work = work_dir(spark, "test-new-checkpoint")
    topic_dir, lake, raw = f"{work}/topic", f"{work}/lake", f"{work}/raw"

    def run(checkpoint):
        stream = topic.subscribe(spark, path=topic_dir)
        run_to_completion(lambda: archive.archive_stream(stream, lake, f"{work}/rejects", f"{work}/{checkpoint}"))
        log = loader.stream_lake_log(spark, lake)
        run_to_completion(
            lambda: loader.load_log_stream(
                log, raw, f"{work}/failures", f"{work}/{checkpoint}-load", trigger={"availableNow": True}
            )
        )

    _append(spark, [_message(_quote(t, 1.0, 9).encode(), i, i) for i, t in enumerate("AB")], topic.MESSAGE_SCHEMA, topic_dir)
    run("first")
    _append(spark, [_message(_quote("C", 2.0, 9).encode(), 2, 2)], topic.MESSAGE_SCHEMA, topic_dir)
    run("second")
    assert _offsets(spark, lake) == [0, 1, 2]
    assert sorted(r[0] for r in spark.read.parquet(raw).select("offset").collect()) == [0, 1, 2]
    one = archive.read_lake_objects(spark, lake, symbol="C")
    assert [r["object_key"] for r in one.collect()] == ["C/C_9.json"]
    assert "PartitionFilters: [isnotnull(symbol" in one._jdf.queryExecution().toString()


def test_publishers_with_own_checkpoints_share_a_topic(spark):
    work = work_dir(spark, "test-publishers")
    bodies = f"{work}/bodies"
    _append(spark, [(b"one",), (b"two",)], "value binary", bodies)
    for checkpoint in ("first", "second"):
        values = stream_parquet(spark, bodies)
        run_to_completion(lambda: topic.publish_stream(values, f"{work}/{checkpoint}", path=f"{work}/topic"))
    sent = topic.read_topic(spark, f"{work}/topic").collect()
    assert len({(r["partition"], r["offset"]) for r in sent}) == len(sent) == 4


def test_the_whole_flow_resumes_in_its_work_folder(spark):
    tables, work = work_dir(spark, "test-tables"), work_dir(spark, "test-flow")
    _append(spark, [("AAA",)], "symbol string", f"{tables}/watchlist.parquet")

    def poll(poll_id, price, day):
        row = (poll_id, "AAA", json.dumps({"c": price, "h": price, "l": price, "o": price}), T0 + dt.timedelta(days=day))
        _append(spark, [row], "poll_id long, ticker string, response string, polled_at timestamp", f"{tables}/quote_polls.parquet")

    def closes():
        return [(r["candle_time"].day, r["candle_close"]) for r in flows.quotes_end_to_end(spark, tables, work).collect()]

    poll(1, 10.0, 0)
    assert closes() == [(2, 10.0)]
    assert closes() == [(2, 10.0)]
    poll(2, 11.0, 1)
    assert closes() == [(2, 10.0), (3, 11.0)]
    assert _offsets(spark, f"{work}/lake") == [1, 2]
    assert spark.table("silver_clean_stock").count() == 2
    assert spark.table("gold_treechart").count() == 1


def test_the_loader_refreshes_the_layers(spark):
    tables, work = work_dir(spark, "test-tables"), work_dir(spark, "test-load")
    for n in (1, 2):
        row = (f"AAA/AAA_{n}.json", _quote("AAA", 10.0, n), T0, 10)
        _append(spark, [row], OBJECT_SCHEMA, f"{tables}/lake_objects.parquet")
        assert ingestion.load_lake_to_raw(spark, tables, work).count() == n
        assert spark.table("bronze_stg_stock_quotes").count() == n


def test_objects_never_loaded_loaded_twice_and_deleted(spark):
    tables = work_dir(spark, "test-tables")
    late = dt.datetime(2025, 6, 2, 23, 59, 59)
    objects = [("A/A_1.json", "{}", T0, 2), ("A/A_2.json", "{}", late, 2), ("B/B_1.json", "{}", T0, 2), ("A/", "", T0, 0)]
    loads = [("A/A_1.json", True), ("A/A_1.json", True), ("A/A_2.json", False), ("A/A_2.json", True)]
    loads += [("B/B_1.json", False), ("C/C_1.json", True), ("A/", True)]
    _append(spark, objects, OBJECT_SCHEMA, f"{tables}/lake_objects.parquet")
    _append(spark, loads, "object_key string, loaded boolean", f"{tables}/lake_loads.parquet")
    day = dt.date(2025, 6, 2)
    expected = [("A", day, 2, 2, 1), ("B", day, 1, 0, 0), ("C", None, 0, 1, 0)]
    found = ingestion.lake_objects_per_symbol_day(spark, tables)
    assert not diff_rows([tuple(r) for r in found.collect()], expected)


def test_a_lake_of_many_small_files_costs_few_tasks_and_raw_files(spark):
    """Made-up quotes of a hundred symbols, each in a folder of its own."""
    work = work_dir(spark, "test-small-files")
    lake, context = f"{work}/lake", spark.sparkContext
    quotes = [(f"S{i}/S{i}_9.json", _quote(f"S{i}", 1.0, 9), None, 0, i, f"S{i}", "quotes", f"S{i}") for i in range(100)]
    schema = T.StructType([*archive.LAKE_RECORD_SCHEMA.fields, T.StructField("symbol", T.StringType())])
    spark.createDataFrame(quotes, schema).coalesce(1).write.partitionBy("symbol").json(lake)
    context.setJobGroup("list-lake", "list the lake")
    try:
        objects = archive.read_lake_objects(spark, lake)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    status = context.statusTracker()
    stages = [status.getStageInfo(s) for job in status.getJobIdsForGroup("list-lake") for s in status.getJobInfo(job).stageIds]
    assert stages and all(s.numTasks <= 4 * context.defaultParallelism for s in stages)
    assert objects.count() == 100

    records = spark.read.schema(archive.LAKE_RECORD_SCHEMA).json(lake).repartition(40)
    loader.load_log_batch(records, 0, f"{work}/raw", f"{work}/failures")
    raw = spark.read.parquet(f"{work}/raw")
    assert raw.count() == 100 and len(raw.inputFiles()) <= 10


def _watch_writes(monkeypatch, module):
    """The columns that are kept in memory for each later ``overwrite_batch`` of a module."""
    kept, write = [], module.overwrite_batch

    def watched(df, *args, **kwargs):
        plan = df._jdf.queryExecution().withCachedData().toString()
        kept.append({c.strip().split("#")[0] for c in plan.split("InMemoryRelation [")[1].split("]")[0].split(",")})
        write(df, *args, **kwargs)

    monkeypatch.setattr(module, "overwrite_batch", watched)
    return kept


def test_the_loader_keeps_finished_rows_and_no_parsed_documents(spark, monkeypatch):
    """Made-up lake records: one whole document, one resent, and payloads that do not load."""
    work = work_dir(spark, "test-finished-rows")
    payloads = ['{"ticker": "A", "x": 1.50}', '{"ticker": "A", "x": 1.50}', "[1]", '{"ticker": ', "", None]
    rows = [(f"A/A_{i}.json", p, T0 if i else None, 0, i, "A", "quotes") for i, p in enumerate(payloads)]
    kept = _watch_writes(monkeypatch, loader)
    records = spark.createDataFrame(rows, archive.LAKE_RECORD_SCHEMA)
    loader.load_log_batch(records, 0, f"{work}/raw", f"{work}/failures")
    loaded = spark.read.parquet(f"{work}/raw").select("offset", "source_key", "data", "received_at").collect()
    document = '{"ticker":"A","x":1.5}'
    assert not diff_rows([tuple(r) for r in loaded], [(0, "A/A_0.json", document, None), (1, "A/A_1.json", document, T0)])
    failed = loader.read_failures(spark, f"{work}/failures").collect()
    assert not diff_rows([tuple(r) for r in failed], [(f"A/A_{i}.json", payloads[i], T0) for i in range(2, 6)])
    assert kept == [{"data", "body", "object_key", "received_at", "partition", "offset"}]


def test_the_consumer_keeps_finished_rows_and_no_parsed_documents(spark, monkeypatch):
    """Made-up messages: three with a ticker, one of them sent twice, and four to reject."""
    work = work_dir(spark, "test-finished-messages")
    values = [b'{"ticker": "A", "timestamp": 1.0}', b'{"ticker": 7}', b'{"ticker": "", "timestamp": null}', b"[1]", b'{"timestamp": 5}', b"\xff", None]
    messages = [_message(v, i, i) for i, v in enumerate(values)]
    kept = _watch_writes(monkeypatch, archive)
    batch = spark.createDataFrame([*messages, messages[0]], topic.MESSAGE_SCHEMA)
    archive.archive_batch(batch, 0, f"{work}/lake", f"{work}/rejects")
    second = int(T0.replace(tzinfo=dt.timezone.utc).timestamp())
    expected = [("A/A_1.0.json", 0), ("A/A_1.0.json", 0), (f"7/7_{second + 1}.json", 1), (f"/_{second + 2}.json", 2)]
    lake = spark.read.schema(archive.LAKE_RECORD_SCHEMA).json(f"{work}/lake")
    assert not diff_rows([tuple(r) for r in lake.select("object_key", "offset").collect()], expected)
    rejects = archive.read_rejects(spark, f"{work}/rejects").select("offset", "reason", "payload")
    expected = [(3, "not_json", "[1]"), (4, "no_ticker", '{"timestamp": 5}'), (5, "not_json", "\ufffd"), (6, "not_json", None)]
    assert not diff_rows([tuple(r) for r in rejects.collect()], expected)
    assert kept == [{"object_key", "payload", "received_at", "partition", "offset", "ticker", "topic", "reason"}]
