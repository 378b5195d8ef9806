"""Tables kept current from a stream: daily candles and price alerts.

Both are summaries that can be merged: a micro-batch is summarized by itself, and merged
with the stored rows of the days it touches. No earlier quote is read again, a late quote
revises its day however old it is, and the result does not depend on how quotes arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.functions.timefns import trade_date
from quotelake.operators import ingest, layers
from quotelake.operators.candles import CANDLE_COLUMNS
from quotelake.operators.changes import derived_price_changes
from quotelake.streaming.day_table import DayTable

ALERT_PERCENT = 5.0

_SAMPLE = T.StructType([T.StructField("market_timestamp", T.TimestampNTZType()), T.StructField("current_price", T.DoubleType())])
CANDLE_STATE = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("candle_time", T.DateType()),
        T.StructField("candle_low", T.DoubleType()),
        T.StructField("candle_high", T.DoubleType()),
        T.StructField("first", _SAMPLE),
        T.StructField("last", _SAMPLE),
        T.StructField("price_sum", T.DoubleType()),
        T.StructField("quotes", T.LongType()),
        T.StructField("last_loaded_at", T.TimestampType()),
    ]
)
ALERT_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("direction", T.StringType()),
        T.StructField("market_timestamp", T.TimestampNTZType()),
        T.StructField("current_price", T.DoubleType()),
        T.StructField("prev_close", T.DoubleType()),
        T.StructField("change_percent", T.DoubleType()),
    ]
)


def candle_table(spark: SparkSession, root: str) -> DayTable:
    """The stored state of the daily candles."""
    return DayTable(spark, root, CANDLE_STATE, "candle_time")


def summarize_candles(raw: DataFrame) -> DataFrame:
    """Raw rows as the state of their candles."""
    silver = layers.silver_from_raw(raw, keep=("loaded_at",)).withColumn("candle_time", trade_date("market_timestamp"))
    sample = F.struct("market_timestamp", "current_price")
    return silver.groupBy("symbol", "candle_time").agg(
        F.min("day_low").alias("candle_low"),
        F.max("day_high").alias("candle_high"),
        F.min(sample).alias("first"),
        F.max(sample).alias("last"),
        F.sum("current_price").alias("price_sum"),
        F.count("*").alias("quotes"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def merge_candles(states: DataFrame) -> DataFrame:
    """One state for each symbol and day."""
    return states.groupBy("symbol", "candle_time").agg(
        F.min("candle_low").alias("candle_low"),
        F.max("candle_high").alias("candle_high"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("price_sum").alias("price_sum"),
        F.sum("quotes").alias("quotes"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    )


def read_candles(table: DayTable) -> DataFrame:
    """The current daily candles, with the number of quotes behind each."""
    return table.read().select(
        "symbol",
        "candle_time",
        "candle_low",
        "candle_high",
        F.col("first.current_price").alias("candle_open"),
        F.col("last.current_price").alias("candle_close"),
        (F.col("price_sum") / F.col("quotes")).alias("trend_line"),
        "quotes",
        "last_loaded_at",
    ).select(*CANDLE_COLUMNS, "quotes", "last_loaded_at")


def alert_table(spark: SparkSession, root: str) -> DayTable:
    """The stored price alerts."""
    return DayTable(spark, root, ALERT_SCHEMA, "trade_date")


def first_alerts(alerts: DataFrame) -> DataFrame:
    """Of each symbol, day and direction the earliest alert.

    Ties go to the greatest change, then to the greatest price, then to the greatest close.
    """
    order = F.struct(
        "market_timestamp",
        (-F.abs("change_percent")).alias("by_change"),
        (-F.col("current_price")).alias("by_price"),
        (-F.col("prev_close")).alias("by_close"),
        "change_percent",
    )
    first = alerts.groupBy("symbol", "trade_date", "direction").agg(F.min(order).alias("a"))
    return first.select(
        "symbol",
        "trade_date",
        "direction",
        "a.market_timestamp",
        (-F.col("a.by_price")).alias("current_price"),
        (-F.col("a.by_close")).alias("prev_close"),
        "a.change_percent",
    )


def summarize_alerts(messages: DataFrame, threshold: float = ALERT_PERCENT) -> DataFrame:
    """Topic messages as alerts: quotes ``threshold`` per cent or more off their previous close."""
    accepted = ingest.require_ticker(ingest.classify_messages(messages))
    quotes = derived_price_changes(layers.silver_quotes(layers.bronze_quotes(accepted, "payload")))
    usable = quotes.filter("market_timestamp IS NOT NULL AND current_price > 0 AND prev_close > 0")
    change = F.col("change_percent")
    direction = F.when(change >= threshold, "up").when(change <= -threshold, "down")
    alerts = usable.withColumns({"trade_date": trade_date("market_timestamp"), "direction": direction})
    return first_alerts(alerts.filter("direction IS NOT NULL"))
