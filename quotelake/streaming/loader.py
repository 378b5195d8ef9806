"""Scheduled loader: lake objects to the raw table, each object once.

The loader is a file stream over the lake. Spark's file source records every file it
has handed to a batch in the checkpoint, so an object is loaded once however many runs
list it, and a stopped loader resumes with the files it has not seen. The default
trigger fires every five minutes; Spark runs one batch at a time and does not replay
intervals it missed while a batch was running or the loader was down.

A batch parses each object once: JSON objects become raw rows, everything else is
written to a failures table for inspection. Both writes are keyed by stream and batch id,
so a retried batch replaces its own output. A loader that starts over with a new
checkpoint skips what an earlier one has loaded.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.functions.json_fields import parse_document
from quotelake.operators import ingest
from quotelake.streaming.archive import JSON_OPTIONS, LAKE_RECORD_SCHEMA
from quotelake.streaming.files import ANY_AGE, limited, overwrite_batch
from quotelake.streaming.written_keys import append_new

LOAD_INTERVAL = "5 minutes"

RAW_SCHEMA = T.StructType(
    [
        T.StructField("data", T.StringType()),
        T.StructField("source_key", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("last_modified", T.TimestampType()),
    ]
)

# Raw rows loaded from the append-only lake log also keep the message position, which
# orders versions of the same object key.
RAW_LOG_SCHEMA = T.StructType(
    [
        T.StructField("data", T.StringType()),
        T.StructField("source_key", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
    ]
)

FAILURE_SCHEMA = T.StructType(
    [
        T.StructField("object_key", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("last_modified", T.TimestampType()),
    ]
)


def load_objects_batch(
    objects: DataFrame, batch_id: int, raw_dir: str, failures_dir: str, loaded_at: Column | None = None
) -> None:
    """Load one batch of lake objects (object_key, body, last_modified)."""
    parsed = ingest.parse_lake_bodies(objects).persist()
    try:
        stamp = F.current_timestamp() if loaded_at is None else loaded_at
        rows = parsed.where("loadable").select(
            F.to_json(F.col("doc")).alias("data"),
            F.col("object_key").alias("source_key"),
            stamp.alias("loaded_at"),
            "last_modified",
        )
        append_new(rows, raw_dir, batch_id, RAW_SCHEMA, ("source_key", "last_modified"), "last_modified")
        failures = parsed.where(~F.col("loadable")).select("object_key", "body", "last_modified")
        overwrite_batch(failures, failures_dir, batch_id)
    finally:
        parsed.unpersist()


def load_objects_stream(
    objects: DataFrame,
    raw_dir: str,
    failures_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
    loaded: Callable[[], None] | None = None,
):
    """Start the loader over a stream of lake objects; every five minutes by default.

    ``loaded`` is called after each batch, for example to refresh what reads the raw table.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        load_objects_batch(batch, batch_id, raw_dir, failures_dir)
        if loaded:
            loaded()

    return (
        objects.writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": LOAD_INTERVAL}))
        .start()
    )


def stream_lake_log(spark: SparkSession, lake_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of the records appended to a JSON-lines lake."""
    reader = spark.readStream.schema(LAKE_RECORD_SCHEMA).options(**JSON_OPTIONS).option("maxFileAge", ANY_AGE)
    return limited(reader, max_files_per_trigger).json(lake_dir)


def load_log_batch(records: DataFrame, batch_id: int, raw_dir: str, failures_dir: str) -> None:
    """Load one batch of lake records: every record becomes a raw row (versions kept).

    The lake has a file for each symbol. Its rows are dealt anew, so that the raw table gets
    files by size and not one for every few symbols.
    """
    doc = F.col("doc")
    parsed = records.hint("rebalance").withColumn("doc", parse_document("payload"))
    parsed = parsed.withColumn("data", F.when(ingest.is_json_object(doc), F.to_json(doc)))
    # Three writes read these rows: they hold finished text, a document or else what did not load.
    read = parsed.select(
        "data",
        F.when(F.col("data").isNull(), F.col("payload")).alias("body"),
        "object_key",
        "received_at",
        "partition",
        "offset",
    ).persist()
    try:
        rows = read.where(F.col("data").isNotNull()).select(
            "data",
            F.col("object_key").alias("source_key"),
            F.current_timestamp().alias("loaded_at"),
            "received_at",
            "partition",
            "offset",
        )
        keys = ("source_key", "received_at", "partition", "offset")
        append_new(rows, raw_dir, batch_id, RAW_LOG_SCHEMA, keys, "received_at")
        failures = read.where(F.col("data").isNull()).select(
            "object_key", "body", F.col("received_at").alias("last_modified")
        )
        overwrite_batch(failures, failures_dir, batch_id)
    finally:
        read.unpersist()


def load_log_stream(
    records: DataFrame, raw_dir: str, failures_dir: str, checkpoint: str, trigger: dict | None = None
):
    """Start the loader over a stream of lake-log records; every five minutes by default."""

    def each(batch: DataFrame, batch_id: int) -> None:
        load_log_batch(batch, batch_id, raw_dir, failures_dir)

    return (
        records.writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": LOAD_INTERVAL}))
        .start()
    )


def read_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The raw table written by ``load_objects_batch``."""
    return spark.read.schema(RAW_SCHEMA).parquet(raw_dir).select(*RAW_SCHEMA.fieldNames())


def read_failures(spark: SparkSession, failures_dir: str) -> DataFrame:
    return spark.read.schema(FAILURE_SCHEMA).parquet(failures_dir).select(*FAILURE_SCHEMA.fieldNames())


def latest_versions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw rows loaded from the lake log, one per object key: the last write wins.

    Versions are ordered by receive time, then topic partition, then offset; the
    aggregate keeps one candidate per key and map task before the shuffle.
    """
    log = spark.read.schema(RAW_LOG_SCHEMA).parquet(raw_dir)
    latest = log.groupBy("source_key").agg(
        F.max(F.struct("received_at", "partition", "offset", "data", "loaded_at")).alias("w")
    )
    return latest.select(
        F.col("w.data").alias("data"),
        "source_key",
        F.col("w.loaded_at").alias("loaded_at"),
    )
