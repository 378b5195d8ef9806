"""Jobs that keep stored tables current: the compacted lake, daily candles and price alerts.

``work`` names the folder of a job's table and state. A second call with the same folder
takes only what is new. Without it a job uses a fresh folder under the session's shared
checkpoint folder.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators.sizing import work_dir
from quotelake.plans.ingestion import message_stream
from quotelake.sources import tables
from quotelake.streaming import compaction, maintained
from quotelake.streaming.day_table import merge_stream
from quotelake.streaming.files import run_to_completion, stream_parquet


def compact_lake(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Copy the lake's small objects into few large files by day, and read the copy."""
    table = compaction.compacted_lake(spark, f"{work or work_dir(spark, 'compact')}/lake")
    compaction.compact_objects(tables.lake_objects(spark, tables_dir), table)
    return table.read()


def maintained_candles(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Daily candles kept current from the raw table, redoing only the days a load touches."""
    work = work or work_dir(spark, "candles")
    table = maintained.candle_table(spark, f"{work}/candles")
    raw = stream_parquet(spark, tables.table_path(tables_dir, "raw_quotes"))
    run_to_completion(
        lambda: merge_stream(raw, table, maintained.summarize_candles, maintained.merge_candles, f"{work}/checkpoint")
    )
    return maintained.read_candles(table)


def price_alerts(
    spark: SparkSession,
    tables_dir: str,
    work: str | None = None,
    brokers: str | None = None,
    threshold: float = maintained.ALERT_PERCENT,
) -> DataFrame:
    """The first quote of each symbol and day that is ``threshold`` per cent off its last close."""
    work = work or work_dir(spark, "alerts")
    table = maintained.alert_table(spark, f"{work}/alerts")
    summarize = partial(maintained.summarize_alerts, threshold=threshold)
    messages = message_stream(spark, tables_dir, brokers)
    run_to_completion(lambda: merge_stream(messages, table, summarize, maintained.first_alerts, f"{work}/checkpoint"))
    return table.read()
