"""The treechart: latest-day average price beside all-history volatility.

``gold_treechart`` reads silver once. One ``groupBy(symbol, day)`` with decomposable
aggregates (count, sum, population variance) yields a small per-symbol-day table, whose
size grows with symbols times days, not with quotes. It is written once to the shared
checkpoint folder; the latest day, the latest-day mean and the all-history population
standard deviation are all derived from that copy, so the quotes are scanned and parsed
once however many branches read the daily table. Daily moments are combined with the parallel-variance formula
(total M2 = sum of daily M2 + sum of n * (daily mean - overall mean)^2), which equals
``stddev_pop`` over the rows without the cancellation of a sum-of-squares form.

The single-purpose operators (``latest_day``, ``latest_day_join``, ``volatility`` ...)
compute each step on its own for callers who need only that step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.mathfns import guarded_ratio, safe_cast_price_column
from quotelake.functions.timefns import local_date, trade_date
from quotelake.operators.sizing import materialize

TREECHART_COLUMNS = ("symbol", "avg_price", "volatility", "relative_volatility")


def valid_price_filter(silver: DataFrame) -> DataFrame:
    """symbol, price as a double and timestamp, for rows whose price is a valid double."""
    return silver.select(
        "symbol",
        safe_cast_price_column(F.col("current_price")).alias("current_price_dbl"),
        "market_timestamp",
    ).where(F.col("current_price_dbl").isNotNull())


def latest_day(prices: DataFrame) -> DataFrame:
    """One row: the date of the greatest market_timestamp over all symbols (NULL if none)."""
    return prices.agg(trade_date(F.max("market_timestamp")).alias("max_day"))


def latest_day_join(prices: DataFrame, day: DataFrame | None = None) -> DataFrame:
    """Rows dated on the latest day, by an inner join with the one-row latest day.

    The latest day is a global aggregate with exactly one row, so broadcasting it is
    bounded by construction. NULL dates and a NULL latest day never match.
    """
    day = latest_day(prices) if day is None else day
    joined = prices.join(F.broadcast(day), local_date("market_timestamp") == F.col("max_day"), "inner")
    return joined.select(*prices.columns)


def latest_day_avg_price(prices: DataFrame, price_col: str = "current_price_dbl") -> DataFrame:
    """Mean price per symbol (NULL symbol included) over the latest day's rows."""
    daily = materialize(daily_moments(prices, price_col))
    return latest_day_means(daily)


def volatility(prices: DataFrame, price_col: str = "current_price_dbl") -> DataFrame:
    """Population standard deviation of each symbol's prices over all history."""
    return prices.groupBy("symbol").agg(F.stddev_pop(price_col).alias("volatility"))


def relative_volatility(prices: DataFrame, price_col: str = "current_price_dbl") -> DataFrame:
    """Population standard deviation over the all-history mean; NULL for a zero mean."""
    return prices.groupBy("symbol").agg(
        guarded_ratio(F.stddev_pop(price_col), F.avg(price_col)).alias("relative_volatility")
    )


def daily_moments(prices: DataFrame, price_col: str = "current_price_dbl") -> DataFrame:
    """Per (symbol, day): row count, price sum and population M2, combinable later."""
    return (
        prices.groupBy("symbol", local_date("market_timestamp").alias("day"))
        .agg(
            F.count(price_col).alias("n"),
            F.sum(price_col).alias("price_sum"),
            F.var_pop(price_col).alias("var_pop"),
        )
        .withColumn("m2", F.col("var_pop") * F.col("n"))
    )


def latest_day_means(daily: DataFrame) -> DataFrame:
    """Mean price per symbol on the latest day, from daily moments."""
    day = daily.agg(F.max("day").alias("max_day"))
    on_day = daily.join(F.broadcast(day), F.col("day") == F.col("max_day"), "inner")
    return on_day.select("symbol", (F.col("price_sum") / F.col("n")).alias("avg_price"))


def history_volatility(daily: DataFrame) -> DataFrame:
    """All-history population stddev and relative volatility per symbol, from daily moments."""
    w = Window.partitionBy("symbol")
    total_n = F.sum("n").over(w)
    mean = F.sum("price_sum").over(w) / total_n
    spread = daily.withColumn("mean", mean).withColumn(
        "between", F.col("n") * (F.col("price_sum") / F.col("n") - F.col("mean")) ** 2
    )
    per_symbol = spread.groupBy("symbol").agg(
        F.sum("n").alias("n"),
        F.first("mean").alias("mean"),
        (F.sum("m2") + F.sum("between")).alias("m2"),
    )
    vol = F.sqrt(F.greatest(F.col("m2"), F.lit(0.0)) / F.col("n"))
    return per_symbol.select(
        "symbol",
        vol.alias("volatility"),
        guarded_ratio(vol, F.col("mean")).alias("relative_volatility"),
    )


def symbol_join(avg_prices: DataFrame, vol: DataFrame, rel: DataFrame | None = None) -> DataFrame:
    """Inner join by symbol; NULL symbols never match and symbols off the latest day vanish."""
    joined = avg_prices.join(vol, "symbol", "inner")
    if rel is not None:
        joined = joined.join(rel, "symbol", "inner")
    return joined.select(*TREECHART_COLUMNS)


def sort_symbols(df: DataFrame) -> DataFrame:
    """Order rows by symbol ascending (code-point order)."""
    return df.orderBy(F.asc_nulls_last("symbol"))


def treechart_rows(prices: DataFrame, price_col: str = "current_price_dbl", store: bool = True) -> DataFrame:
    """Treechart rows, unordered.

    The daily moments are stored, so that one pass over the prices serves all branches. With
    ``store=False`` nothing is computed before the result is read.
    """
    daily = daily_moments(prices, price_col)
    if store:
        daily = materialize(daily)
    return symbol_join(latest_day_means(daily), history_volatility(daily))


def gold_treechart(silver: DataFrame, store: bool = True) -> DataFrame:
    """Per symbol on the latest day: mean price that day, all-history volatility, sorted."""
    return sort_symbols(treechart_rows(valid_price_filter(silver), store=store))
