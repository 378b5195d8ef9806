"""Ingest jobs over the quote tables: producer, topic, consumer, lake and loader.

Each job takes a folder of quote tables and returns a DataFrame. The streaming jobs run
their stream to completion over the whole input (``availableNow``), then return a batch
read of what the stream wrote. ``work`` names the folder for their state and output: a
second call with the same folder resumes and takes only new input. Without it they use a
fresh folder under the session's shared checkpoint folder. With ``brokers`` the topic is a
Kafka topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.json_fields import QUOTE_FIELDS, encode_quote
from quotelake.operators import ingest, quality
from quotelake.operators.sizing import work_dir
from quotelake.plans.models import publish_layers
from quotelake.sources import tables
from quotelake.streaming import archive, loader, topic
from quotelake.streaming.files import next_batch, run_to_completion, stream_parquet

# ---------------------------------------------------------------- producer


def watchlist_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed responses whose ticker is on the watchlist, exactly as written."""
    return ingest.watchlist_filter(tables.quote_polls(spark, tables_dir), tables.watchlist(spark, tables_dir))


def drop_empty_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed responses that are JSON objects with at least one key."""
    return ingest.drop_empty_responses(tables.quote_polls(spark, tables_dir))


def normalize_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-empty responses renamed to quote fields and stamped with the poll second."""
    return ingest.normalize_response(ingest.drop_empty_responses(tables.quote_polls(spark, tables_dir)))


def stamp_poll_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every poll with its poll time in whole epoch seconds."""
    return ingest.stamp_poll_time(tables.quote_polls(spark, tables_dir))


def json_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized quotes serialized as JSON message values that keep NULL fields."""
    return ingest.json_encode(normalize_response(spark, tables_dir))


def producer_records(values: DataFrame) -> DataFrame:
    """Producer values as topic records for the file transport.

    The record time is the poll time, as a producer stamps a message when it sends it
    right after the poll, and the poll id is the producer's send sequence.
    """
    return topic.messages(values, timestamp=F.col("polled_at"), partition=F.lit(0), offset=F.col("poll_id"))


def publish_polls(spark: SparkSession, tables_dir: str, work: str, brokers: str | None = None) -> None:
    """Publish every listed, non-empty poll that this ``work`` folder has not sent yet.

    Messages go to the brokers, or else to the file-transport topic ``{work}/topic``.
    """
    polls = stream_parquet(spark, tables.table_path(tables_dir, "quote_polls"))
    quotes = ingest.polled_quotes(polls, tables.watchlist(spark, tables_dir), keep=("polled_at",))
    values = quotes.select(encode_quote(*QUOTE_FIELDS).alias("value"), "poll_id", "polled_at")
    run_to_completion(
        lambda: topic.publish_stream(
            values, f"{work}/checkpoints/publish", brokers=brokers, path=f"{work}/topic", records=producer_records
        )
    )


def publish_polled_quotes(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Producer job: publish every listed, non-empty poll as a quote message.

    The result is the published quotes decoded back from the topic, keyed by poll id.
    """
    work = work or work_dir(spark, "publish")
    publish_polls(spark, tables_dir, work)
    sent = topic.read_topic(spark, f"{work}/topic")
    decoded = F.from_json(topic.decoded_value("value"), quote_value_schema())
    return sent.select(F.col("offset").alias("poll_id"), decoded.alias("q")).select(
        "poll_id", *[F.col(f"q.{name}").alias(name) for name in QUOTE_FIELDS]
    )


def quote_value_schema():
    from pyspark.sql import types as T

    fields = [T.StructField("ticker", T.StringType())]
    fields += [T.StructField(name, T.DoubleType()) for name in QUOTE_FIELDS[1:6]]
    fields.append(T.StructField("timestamp", T.LongType()))
    return T.StructType(fields)


# ---------------------------------------------------------------- topic


def message_stream(
    spark: SparkSession, tables_dir: str, brokers: str | None = None, max_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the quote topic: of the brokers, or else of the ``quote_messages`` table."""
    path = tables.table_path(tables_dir, "quote_messages")
    return topic.subscribe(spark, brokers=brokers, path=path, max_per_trigger=max_per_trigger)


def _decoded(stream: DataFrame) -> DataFrame:
    return stream.select("topic", "partition", "offset", "timestamp", topic.decoded_value("value").alias("value"))


def subscribe_to_folder(stream: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Run a subscriber that copies decoded topic records to ``out_dir`` until caught up."""
    run_to_completion(
        lambda: _decoded(stream).writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def _one_per_message(df: DataFrame, *cols: str) -> DataFrame:
    # Copies of a record share (topic, partition, offset) and are identical.
    picked = df.groupBy("topic", "partition", "offset").agg(F.max(F.struct(*cols)).alias("m"))
    return picked.select("topic", "partition", "offset", *[F.col(f"m.{c}").alias(c) for c in cols])


def topic_subscribe(
    spark: SparkSession, tables_dir: str, work: str | None = None, brokers: str | None = None
) -> DataFrame:
    """Consume the whole topic from the earliest offset; one row per message."""
    work = work or work_dir(spark, "subscribe")
    subscribe_to_folder(message_stream(spark, tables_dir, brokers), f"{work}/out", f"{work}/checkpoint")
    return _one_per_message(spark.read.parquet(f"{work}/out"), "timestamp", "value")


def resume_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consume, stop after the first micro-batch, restart from the checkpoint until caught up."""
    work = work_dir(spark, "resume")
    out, checkpoint = f"{work}/out", f"{work}/checkpoint"
    first = (
        _decoded(message_stream(spark, tables_dir, max_per_trigger=1))
        .writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime="1 second")
        .start()
    )
    while first.lastProgress is None and first.isActive:
        first.awaitTermination(1)
    first.stop()
    subscribe_to_folder(message_stream(spark, tables_dir), out, checkpoint)
    once = _one_per_message(spark.read.parquet(out), "value")
    return once.select("partition", "offset", "value")


def topic_publish(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Replay non-empty lake bodies onto the topic, one keyless message per object."""
    work = work or work_dir(spark, "replay-topic")
    objects = stream_parquet(spark, tables.table_path(tables_dir, "lake_objects"))
    bodies = objects.where(F.col("body").isNotNull() & (F.col("body") != "")).select(
        F.encode("body", "UTF-8").alias("value")
    )
    run_to_completion(lambda: topic.publish_stream(bodies, f"{work}/checkpoint", path=f"{work}/topic"))
    return topic.read_topic(spark, f"{work}/topic").select("key", "value", "topic")


# ---------------------------------------------------------------- consumer


def _classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    messages = ingest.distinct_messages(tables.quote_messages(spark, tables_dir))
    return ingest.classify_messages(messages)


def json_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct message parsed as JSON, with a flag for those that do not parse."""
    return ingest.json_decode(tables.quote_messages(spark, tables_dir))


def require_ticker(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Accepted messages: JSON objects with a non-null ticker.

    Messages are classified once and written to ``{work}/messages``: those accepted under
    ``accepted=true``, and the reject table, with a reason for each, under ``accepted=false``.
    """
    out = f"{work or work_dir(spark, 'require-ticker')}/messages"
    classified = _classified(spark, tables_dir).select("partition", "offset", "ticker", "payload", "reason")
    classified = classified.withColumn("accepted", F.col("reason").isNull())
    classified.write.mode("overwrite").partitionBy("accepted").parquet(out)
    return spark.read.schema(classified.schema).parquet(out).where("accepted").select("partition", "offset", "ticker", "payload")


def message_rejects(
    spark: SparkSession, tables_dir: str, work: str | None = None, brokers: str | None = None
) -> DataFrame:
    """The consumer's quarantine: every rejected message with its reason."""
    work = work or work_dir(spark, "rejects")
    archive_messages(message_stream(spark, tables_dir, brokers), work)
    return archive.read_rejects(spark, f"{work}/rejects")


def key_time_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The time in each accepted message's lake key: its timestamp, else the receive second."""
    accepted = ingest.require_ticker(_classified(spark, tables_dir))
    return accepted.select("partition", "offset", ingest.key_time(accepted).alias("key_time"))


def object_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each accepted message's lake object key."""
    accepted = ingest.require_ticker(_classified(spark, tables_dir))
    key = ingest.object_key(F.col("ticker"), ingest.key_time(accepted))
    return accepted.select("partition", "offset", key.alias("object_key"))


def archive_messages(messages: DataFrame, work: str) -> None:
    """Archive a stream of topic records to ``{work}/lake`` until caught up."""
    run_to_completion(
        lambda: archive.archive_stream(messages, f"{work}/lake", f"{work}/rejects", f"{work}/checkpoints/archive")
    )


def lake_write(
    spark: SparkSession, tables_dir: str, work: str | None = None, brokers: str | None = None
) -> DataFrame:
    """Archive the topic; every accepted message appears once in the lake log."""
    work = work or work_dir(spark, "lake")
    archive_messages(message_stream(spark, tables_dir, brokers), work)
    return archive.read_lake_log(spark, f"{work}/lake").select(*ingest.LAKE_COLUMNS)


def last_write_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One lake record per object key, the latest write replacing earlier ones."""
    accepted = ingest.require_ticker(_classified(spark, tables_dir))
    latest = ingest.last_write_wins(ingest.lake_records(accepted))
    return latest.select("object_key", "partition", "offset", "payload")


def archive_topic_to_lake(
    spark: SparkSession, tables_dir: str, work: str | None = None, brokers: str | None = None
) -> DataFrame:
    """The consumer job: archive the topic to the lake and read it back as objects."""
    work = work or work_dir(spark, "archive")
    archive_messages(message_stream(spark, tables_dir, brokers), work)
    objects = archive.read_lake_objects(spark, f"{work}/lake")
    return objects.select("object_key", "symbol", "payload", "received_at", "partition", "offset")


# ---------------------------------------------------------------- lake and raw


def lake_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lake objects with a .json key, with the symbol from the key prefix."""
    return ingest.lake_scan(tables.lake_objects(spark, tables_dir)).select("object_key", "symbol", "body")


def raw_load(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Parse every loadable lake object and append it to the raw table of ``work``.

    Each call appends, also objects that were loaded before; ``load_lake_to_raw`` loads only
    new ones. Returns the whole raw table.
    """
    work = work or work_dir(spark, "raw-load")
    objects = tables.lake_objects(spark, tables_dir)
    loader.load_objects_batch(objects, next_batch(spark, f"{work}/raw"), f"{work}/raw", f"{work}/failures")
    return loader.read_raw(spark, f"{work}/raw").select("source_key", "data", "loaded_at")


def start_loader(spark: SparkSession, objects_path: str, work: str, trigger: dict | None = None):
    """Start the scheduled loader over a folder of lake objects; returns its query.

    It runs every five minutes until it is stopped, one run at a time, and publishes the
    model layers again after each load.
    """
    return loader.load_objects_stream(
        stream_parquet(spark, objects_path),
        f"{work}/raw",
        f"{work}/failures",
        f"{work}/checkpoints/load",
        trigger=trigger,
        loaded=lambda: publish_layers(spark, loader.read_raw(spark, f"{work}/raw")) and None,
    )


def load_lake_to_raw(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """The scheduled loader, run until it has loaded every object that is new to ``work``.

    ``start_loader`` keeps it running on its schedule instead.
    """
    work = work or work_dir(spark, "loader")
    path = tables.table_path(tables_dir, "lake_objects")
    run_to_completion(lambda: start_loader(spark, path, work, {"availableNow": True}))
    raw = loader.read_raw(spark, f"{work}/raw")
    publish_layers(spark, raw)
    return raw.select("source_key", "data", "last_modified")


def lake_objects_per_symbol_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects written to the lake against objects loaded, per symbol and day of writing."""
    return quality.lake_objects_per_symbol_day(
        tables.lake_objects(spark, tables_dir), tables.lake_loads(spark, tables_dir)
    )
