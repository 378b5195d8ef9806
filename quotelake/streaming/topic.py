"""The quote topic: publish and subscribe over Kafka, or over a file transport.

With ``brokers`` the topic is a Kafka topic read and written by Spark's Kafka connector.
Without it, the topic is a folder of Parquet files holding Kafka's record columns
(key, value, topic, partition, offset, timestamp, timestampType); publishing appends
files and subscribing is a file stream. Both transports start at the earliest record,
keep their position in the query checkpoint and cap a backlog per micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.streaming.files import other_streams, overwrite_batch, stream_parquet

DEFAULT_TOPIC = "stock-quotes"

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

MESSAGE_COLUMNS = tuple(f.name for f in MESSAGE_SCHEMA.fields)

# Offsets of the file transport: the batch number above the row's position in its task.
_ROW_BITS = 33


def subscribe(
    spark: SparkSession,
    *,
    topic: str = DEFAULT_TOPIC,
    brokers: str | None = None,
    path: str | None = None,
    max_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the topic's records from the earliest offset, with the topic's columns.

    Kafka: ``maxOffsetsPerTrigger`` caps a batch. File transport: ``maxFilesPerTrigger``.
    """
    if brokers:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", brokers)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
            .option("failOnDataLoss", "true")
        )
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", int(max_per_trigger))
        return reader.load()
    if path is None:
        raise ValueError("either brokers or a file-transport path is required")
    return stream_parquet(spark, path, MESSAGE_SCHEMA, max_per_trigger)


def messages(
    values: DataFrame,
    *,
    topic: str = DEFAULT_TOPIC,
    batch_id: int = 0,
    first_offset: int = 0,
    timestamp: Column | None = None,
    partition: Column | None = None,
    offset: Column | None = None,
) -> DataFrame:
    """Records for a ``value`` column: no key, the given topic, file-transport positions.

    When the caller does not supply them, ``partition`` is the writing task and
    ``offset`` is the batch number followed by the row's position in that task, so
    positions are unique and rise with each batch, and ``timestamp`` is the append time.
    ``first_offset`` is added to every offset.
    """
    position = F.lit(first_offset + (int(batch_id) << _ROW_BITS)).cast("long") + (
        F.monotonically_increasing_id() % F.lit(1 << _ROW_BITS)
    )
    return values.select(
        F.lit(None).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        (partition if partition is not None else F.spark_partition_id()).cast("int").alias("partition"),
        (offset if offset is not None else position).cast("long").alias("offset"),
        (timestamp if timestamp is not None else F.current_timestamp()).alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def publish(
    records: DataFrame,
    *,
    topic: str = DEFAULT_TOPIC,
    brokers: str | None = None,
    path: str | None = None,
    batch_id: int = 0,
) -> None:
    """Append a batch of records (``key``, ``value``) to the topic.

    Kafka assigns partitions, offsets and times itself; the file transport keeps the
    columns of ``records`` and files the batch under its id, so a retried batch replaces
    its own files.
    """
    if brokers:
        (
            records.select("key", "value")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", brokers)
            .option("topic", topic)
            .save()
        )
        return
    if path is None:
        raise ValueError("either brokers or a file-transport path is required")
    overwrite_batch(records.select(*MESSAGE_COLUMNS), path, batch_id)


def next_offset(spark: SparkSession, path: str) -> int:
    """The first offset after everything that other streams published to a file-transport topic."""
    folders = other_streams(spark, path)
    if not folders:
        return 0
    last = spark.read.schema(MESSAGE_SCHEMA).parquet(*folders).agg(F.max("offset")).first()[0]
    return 0 if last is None else last + 1


def publish_stream(
    values: DataFrame,
    checkpoint: str,
    *,
    topic: str = DEFAULT_TOPIC,
    brokers: str | None = None,
    path: str | None = None,
    trigger: dict | None = None,
    records: Callable[[DataFrame], DataFrame] | None = None,
):
    """Start a checkpointed stream that publishes a streaming ``value`` column.

    The checkpoint records which input was sent, so a restarted stream sends nothing
    twice. In the file transport ``records`` may turn a batch into topic records; by default
    they get the next free offsets, for which one stream at a time may publish. Returns the
    started query.
    """
    trigger = trigger or {"availableNow": True}
    if brokers:
        writer = (
            values.select(F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary"))
            .writeStream.format("kafka")
            .option("kafka.bootstrap.servers", brokers)
            .option("topic", topic)
        )
    else:
        if path is None:
            raise ValueError("either brokers or a file-transport path is required")

        def send(batch: DataFrame, batch_id: int) -> None:
            if records:
                made = records(batch)
            else:
                start = next_offset(batch.sparkSession, path)
                made = messages(batch, topic=topic, batch_id=batch_id, first_offset=start)
            publish(made, topic=topic, path=path, batch_id=batch_id)

        writer = values.writeStream.foreachBatch(send)
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """The whole file-transport topic as a batch DataFrame with the topic's columns."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path).select(*MESSAGE_COLUMNS)


def decoded_value(value: Column | str = "value") -> Column:
    """Message bytes as UTF-8 text, invalid bytes replaced by U+FFFD, NULL kept."""
    col = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(col.cast("string"))
