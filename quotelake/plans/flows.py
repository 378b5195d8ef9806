"""Whole flows: producer to gold, topic to gold, lake replays and streaming refreshes.

Each flow wires the checkpointed streams of ``quotelake.streaming`` together, runs them until
they have caught up with their input, publishes the five model layers over the resulting
raw table and returns the flow's gold result. ``work`` names the folder for the state, lake
and raw table: a second call with the same folder takes only new input. Without it a flow
uses a fresh folder under the session's shared checkpoint folder. With ``brokers`` the topic
is a Kafka topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators.sizing import materialize, work_dir
from quotelake.plans import ingestion
from quotelake.plans.models import LAYER_VIEWS, publish_layers
from quotelake.sources import tables
from quotelake.streaming import loader, refresh, topic
from quotelake.streaming.files import run_to_completion, shared_listing, stream_parquet


def archive_and_load(spark: SparkSession, messages: DataFrame, work: str) -> DataFrame:
    """Consumer then loader: topic records to the lake log to raw, last write per key.

    ``messages`` is a stream of topic records. Returns the raw table with one row per
    object key (data, source_key, loaded_at), stored once for all layers.
    """
    ingestion.archive_messages(messages, work)
    with shared_listing(spark):
        records = loader.stream_lake_log(spark, f"{work}/lake")
        run_to_completion(
            lambda: loader.load_log_stream(
                records, f"{work}/raw", f"{work}/failures", f"{work}/checkpoints/load", trigger={"availableNow": True}
            )
        )
    return materialize(loader.latest_versions(spark, f"{work}/raw"))


def quotes_end_to_end(
    spark: SparkSession, tables_dir: str, work: str | None = None, brokers: str | None = None
) -> DataFrame:
    """Polls to topic to lake to raw to the five layers; returns the candlestick."""
    work = work or work_dir(spark, "end-to-end")
    ingestion.publish_polls(spark, tables_dir, work, brokers)
    messages = topic.subscribe(spark, brokers=brokers, path=f"{work}/topic")
    raw = archive_and_load(spark, messages, work)
    publish_layers(spark, raw)
    return spark.table(LAYER_VIEWS["candlestick"])


def topic_to_candlestick(
    spark: SparkSession, tables_dir: str, work: str | None = None, brokers: str | None = None
) -> DataFrame:
    """The quote topic through archiving, loading and the layers to the candlestick."""
    work = work or work_dir(spark, "topic-to-gold")
    raw = archive_and_load(spark, ingestion.message_stream(spark, tables_dir, brokers), work)
    publish_layers(spark, raw)
    return spark.table(LAYER_VIEWS["candlestick"])


def replay_lake_to_gold(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Rebuild the raw table from the whole lake, refresh the layers, return the treechart.

    A second replay in the same ``work`` folder replaces the raw table of the first.
    """
    work = work or work_dir(spark, "replay")
    raw_dir = f"{work}/raw"
    # A replay replaces the raw table as a whole: one batch over every lake object.
    loader.load_objects_batch(tables.lake_objects(spark, tables_dir), 0, raw_dir, f"{work}/failures")
    publish_layers(spark, loader.read_raw(spark, raw_dir))
    return spark.table(LAYER_VIEWS["treechart"])


def incremental_silver_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the raw table into a stored silver table; returns that table."""
    work = work_dir(spark, "silver-refresh")
    raw = stream_parquet(spark, tables.table_path(tables_dir, "raw_quotes"))
    run_to_completion(lambda: refresh.silver_stream(raw, f"{work}/silver", f"{work}/checkpoint"))
    return refresh.read_silver_table(spark, f"{work}/silver")


def intraday_candles_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-minute bars per symbol kept current from the raw stream, late quotes included."""
    work = work_dir(spark, "bars")
    raw = stream_parquet(spark, tables.table_path(tables_dir, "raw_quotes"))
    run_to_completion(lambda: refresh.intraday_bar_stream(raw, f"{work}/bars", f"{work}/checkpoint"))
    return refresh.read_bars(spark, f"{work}/bars")
