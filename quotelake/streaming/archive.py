"""Consumer stream: topic records to the JSON lake, with a quarantine for bad messages.

Each micro-batch is decoded once and split: rejected messages go to the reject table
with their reason, accepted ones are appended to the lake as JSON-lines records that
carry their object key and whole document. The lake is append-only; replacing an object
by a later write of the same key happens when the lake is read (``read_lake_objects``).

Lake files are partitioned by symbol. Before writing, a batch is range-partitioned on
``(symbol, partition, offset)``: each task receives a contiguous run of symbols, so a
quiet symbol lands in one file, while the rows of a busy symbol are cut into several
ranges by message position and written by several tasks. Adaptive execution sizes the
ranges, so a batch writes about one file per symbol plus one per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.operators import ingest
from quotelake.streaming.files import overwrite_batch, shared_listing
from quotelake.streaming.written_keys import append_new

LAKE_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("object_key", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("topic", T.StringType()),
    ]
)

REJECT_SCHEMA = T.StructType(
    [
        T.StructField("payload", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
    ]
)

# Receive times order versions of an object; JSON keeps them to the microsecond.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def archive_batch(
    batch: DataFrame,
    batch_id: int,
    lake_dir: str,
    rejects_dir: str,
) -> None:
    """Archive one micro-batch of topic records: rejects and lake records.

    Messages that an earlier stream archived to the same lake are not appended again.
    """
    classified = ingest.classify_messages(batch)
    # Several writes read these rows: they hold finished columns and no parsed documents.
    keyed = classified.select(
        ingest.object_key(F.col("ticker"), ingest.key_time(classified)).alias("object_key"),
        "payload",
        F.col("timestamp").alias("received_at"),
        "partition",
        "offset",
        "ticker",
        "topic",
        "reason",
    ).persist()
    try:
        rejects = keyed.where(F.col("reason").isNotNull()).select("payload", "reason", "topic", "partition", "offset")
        overwrite_batch(rejects, rejects_dir, batch_id)
        records = ingest.require_ticker(keyed).drop("reason").withColumn("symbol", F.col("ticker"))
        append_new(
            records, lake_dir, batch_id, LAKE_RECORD_SCHEMA, ("topic", "partition", "offset"), "received_at", "json",
            spread_by=("symbol", "partition", "offset"), partition_by=("symbol",), options=JSON_OPTIONS,
        )
    finally:
        keyed.unpersist()


def archive_stream(
    records: DataFrame,
    lake_dir: str,
    rejects_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
):
    """Start the checkpointed consumer over a stream of topic records; returns the query."""

    def each(batch: DataFrame, batch_id: int) -> None:
        archive_batch(batch, batch_id, lake_dir, rejects_dir)

    return (
        records.writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def _lake_files(spark: SparkSession, lake_dir: str, symbol: str | None = None) -> DataFrame:
    # The records carry the symbol as ticker; the folder column only picks the folders to read.
    with_folder = T.StructType([*LAKE_RECORD_SCHEMA.fields, T.StructField("symbol", T.StringType())])
    with shared_listing(spark):
        files = spark.read.schema(with_folder).options(**JSON_OPTIONS).json(lake_dir)
    if symbol is not None:
        files = files.where(F.col("symbol") == symbol)
    return files.select(*LAKE_RECORD_SCHEMA.fieldNames())


def read_lake_log(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every record written to the lake, one per distinct message.

    A message delivered twice is archived twice with the same position; the copies are
    identical, so one is kept per (topic, partition, offset).
    """
    log = _lake_files(spark, lake_dir)
    once = log.groupBy("topic", "partition", "offset").agg(
        F.max(F.struct("received_at", "object_key", "payload", "ticker")).alias("r")
    )
    return once.select(
        F.col("r.object_key").alias("object_key"),
        F.col("r.payload").alias("payload"),
        F.col("r.received_at").alias("received_at"),
        "partition",
        "offset",
        F.col("r.ticker").alias("symbol"),
    )


def read_lake_objects(spark: SparkSession, lake_dir: str, symbol: str | None = None) -> DataFrame:
    """The lake as objects: one record per object key, the last write replacing earlier ones.

    With ``symbol`` only the folders of that symbol are read.
    """
    records = _lake_files(spark, lake_dir, symbol).withColumnRenamed("ticker", "symbol")
    return ingest.last_write_wins(records)


def read_rejects(spark: SparkSession, rejects_dir: str) -> DataFrame:
    """Rejected messages, one row per distinct (topic, partition, offset)."""
    rejects = spark.read.schema(REJECT_SCHEMA).parquet(rejects_dir)
    once = rejects.groupBy("topic", "partition", "offset").agg(
        F.max(F.struct("reason", "payload")).alias("r")
    )
    return once.select("partition", "offset", F.col("r.reason").alias("reason"), F.col("r.payload").alias("payload"))
