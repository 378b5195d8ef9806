"""Daily candles: low/high, open/close, trend line, recency rank and the last n days.

All candle statistics come from one ``groupBy(symbol, candle_time)``. Every aggregate is
decomposable, so Spark computes partial candles on the map side and shuffles one row per
(symbol, day, map task): a symbol holding a large share of all quotes costs no more
shuffle than any other. Open and close are the price of the least and greatest
(market_timestamp, current_price) pair; taking ``min``/``max`` of that struct breaks
timestamp ties by price and makes the NULL-date group open at its lowest price and close
at its highest.

The per-symbol steps after the aggregate (rank, top n, sort) run on candles, whose count
grows with symbols times days of history, not with quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.timefns import trade_date

CANDLE_COLUMNS = (
    "symbol",
    "candle_time",
    "candle_low",
    "candle_high",
    "candle_open",
    "candle_close",
    "trend_line",
)

DEFAULT_CANDLES = 12


def _sample_key() -> Column:
    return F.struct("market_timestamp", "current_price")


def with_candle_time(silver: DataFrame) -> DataFrame:
    """Attach candle_time, the UTC calendar date of market_timestamp."""
    return silver.withColumn("candle_time", trade_date("market_timestamp"))


def daily_low_high(silver: DataFrame) -> DataFrame:
    """Lowest day_low and highest day_high per symbol and day (the API's day fields)."""
    return with_candle_time(silver).groupBy("symbol", "candle_time").agg(
        F.min("day_low").alias("candle_low"), F.max("day_high").alias("candle_high")
    )


def daily_open_close(silver: DataFrame) -> DataFrame:
    """First and last sampled price of each symbol's day, one row per symbol and day."""
    return with_candle_time(silver).groupBy("symbol", "candle_time").agg(
        F.min(_sample_key())["current_price"].alias("candle_open"),
        F.max(_sample_key())["current_price"].alias("candle_close"),
    )


def daily_trend_line(silver: DataFrame) -> DataFrame:
    """Unweighted mean of each symbol's sampled prices per day."""
    return with_candle_time(silver).groupBy("symbol", "candle_time").agg(
        F.avg("current_price").alias("trend_line")
    )


def daily_candles(silver: DataFrame) -> DataFrame:
    """Every (symbol, day) candle in one aggregation; no order."""
    return with_candle_time(silver).groupBy("symbol", "candle_time").agg(
        F.min("day_low").alias("candle_low"),
        F.max("day_high").alias("candle_high"),
        F.min(_sample_key())["current_price"].alias("candle_open"),
        F.max(_sample_key())["current_price"].alias("candle_close"),
        F.avg("current_price").alias("trend_line"),
    )


def candle_recency_rank(candles: DataFrame) -> DataFrame:
    """Number each symbol's candles from the newest date back, the NULL date first."""
    w = Window.partitionBy("symbol").orderBy(F.desc_nulls_first("candle_time"))
    return candles.withColumn("rn", F.row_number().over(w))


def last_n_candles(candles: DataFrame, n: int = DEFAULT_CANDLES) -> DataFrame:
    """Keep each symbol's n most recent candles (dates with data; NULL date counts as latest)."""
    return candle_recency_rank(candles).where(F.col("rn") <= n).drop("rn")


def sort_candles(candles: DataFrame) -> DataFrame:
    """Order candles by symbol, then date, both ascending with NULLs last."""
    return candles.orderBy(F.asc_nulls_last("symbol"), F.asc_nulls_last("candle_time"))


def daily_close_returns(candles: DataFrame) -> DataFrame:
    """Each dated candle's close beside the symbol's previous dated close and the return.

    close_return = (close - previous close) / previous close; NULL on a symbol's first
    date and when the previous close is 0. The NULL-date candle has no place in the
    order and is left out. The window holds one row per date of a symbol's history,
    not one per quote, so even a symbol with most of the quotes fits one task.
    """
    dated = candles.where(F.col("candle_time").isNotNull())
    w = Window.partitionBy("symbol").orderBy("candle_time")
    previous = F.lag("candle_close").over(w)
    change = F.col("candle_close") - F.col("prev_candle_close")
    return dated.select("symbol", "candle_time", "candle_close", previous.alias("prev_candle_close")).select(
        "*", F.try_divide(change, F.nullif(F.col("prev_candle_close"), F.lit(0.0))).alias("close_return")
    )


def gold_candlestick(silver: DataFrame, n: int = DEFAULT_CANDLES) -> DataFrame:
    """The last n daily candles per symbol with a trend line, sorted for charting."""
    return sort_candles(last_n_candles(daily_candles(silver), n)).select(*CANDLE_COLUMNS)
