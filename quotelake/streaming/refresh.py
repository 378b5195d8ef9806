"""Streams that keep derived tables current as raw rows arrive.

``silver_stream`` types and cleans each new raw row with the same row-local operators as
the batch silver model and appends it to a stored silver table through Spark's file
sink, whose commit log makes every raw row land exactly once across restarts.

``intraday_bar_stream`` maintains five-minute price bars. A late quote must revise an
old bar, so no watermark is used, and keeping every bar in streaming state would grow
without bound. Instead each micro-batch aggregates its own quotes into partial bars and
appends them, keyed by batch id, to a bar log; ``read_bars`` merges the partials. Every
bar statistic is decomposable (first and last by (time, price), max, min, count), so the
merge is exact whatever the arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.operators import layers
from quotelake.streaming.files import overwrite_batch

BAR_LENGTH = "5 minutes"

BAR_COLUMNS = ("symbol", "window_start", "window_end", "open", "high", "low", "close", "quotes")


def silver_stream(raw: DataFrame, silver_dir: str, checkpoint: str, trigger: dict | None = None):
    """Start appending the silver form of a raw-row stream to a Parquet table."""
    silver = layers.silver_from_raw(raw)
    return (
        silver.writeStream.format("parquet")
        .option("path", silver_dir)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_silver_table(spark: SparkSession, silver_dir: str) -> DataFrame:
    """The stored silver table, as committed by the file sink."""
    return spark.read.parquet(silver_dir).select(*layers.SILVER_COLUMNS)


def partial_bars(silver: DataFrame, length: str = BAR_LENGTH) -> DataFrame:
    """Bars over a set of silver rows; quotes without a timestamp are left out."""
    timed = silver.where(F.col("market_timestamp").isNotNull())
    sample = F.struct("market_timestamp", "current_price")
    bars = timed.groupBy("symbol", F.window("market_timestamp", length).alias("w")).agg(
        F.min(sample).alias("first"),
        F.max(sample).alias("last"),
        F.max("current_price").alias("high"),
        F.min("current_price").alias("low"),
        F.count(F.lit(1)).alias("quotes"),
    )
    return bars.select(
        "symbol",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "first",
        "last",
        "high",
        "low",
        "quotes",
    )


def merge_bars(partials: DataFrame) -> DataFrame:
    """Combine partial bars of the same symbol and window into final bars."""
    merged = partials.groupBy("symbol", "window_start", "window_end").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.sum("quotes").alias("quotes"),
    )
    return merged.select(
        "symbol",
        "window_start",
        "window_end",
        F.col("first.current_price").alias("open"),
        "high",
        "low",
        F.col("last.current_price").alias("close"),
        F.col("quotes").cast("long").alias("quotes"),
    )


def intraday_bar_stream(
    raw: DataFrame, bars_dir: str, checkpoint: str, trigger: dict | None = None, length: str = BAR_LENGTH
):
    """Start maintaining the bar log from a raw-row stream."""

    def each(batch: DataFrame, batch_id: int) -> None:
        overwrite_batch(partial_bars(layers.silver_from_raw(batch), length), bars_dir, batch_id)

    return (
        raw.writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_bars(spark: SparkSession, bars_dir: str) -> DataFrame:
    """The current bars: every partial in the log merged."""
    return merge_bars(spark.read.parquet(bars_dir))
