"""Model-layer jobs over the raw quote table: bronze, silver, the gold models and their steps.

Each job reads the whole raw table from ``tables_dir`` and returns a lazy DataFrame.
Jobs that correspond to a published layer also register it as a temporary view under the
layer's name, so SQL clients and later models can read it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.json_fields import decimal_text_to_double, quote_fields_as_text
from quotelake.functions.timefns import local_date as local_date_col
from quotelake.functions.timefns import trade_date as trade_date_col
from quotelake.operators import candles, changes, ingest, layers, quality, recency, treechart
from quotelake.sources import tables

LAYER_VIEWS = {
    "bronze": "bronze_stg_stock_quotes",
    "silver": "silver_clean_stock",
    "kpi": "gold_kpi",
    "candlestick": "gold_candlestick",
    "treechart": "gold_treechart",
}


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.raw_quotes(spark, tables_dir)


def _bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layers.bronze_quotes(_raw(spark, tables_dir))


def _silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layers.silver_quotes(_bronze(spark, tables_dir))


def _published(df: DataFrame, view: str) -> DataFrame:
    df.createOrReplaceTempView(view)
    return df


# ------------------------------------------------------------------ layers


def raw_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row unchanged: data, source_key, loaded_at."""
    return _raw(spark, tables_dir).select("data", "source_key", "loaded_at")


def bronze_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze: every raw document typed into ten columns; published as a view."""
    return _published(_bronze(spark, tables_dir), LAYER_VIEWS["bronze"])


def silver_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver: priced bronze rows, renamed and rounded; published as a view."""
    return _published(_silver(spark, tables_dir), LAYER_VIEWS["silver"])


def null_placeholders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layers.null_placeholders(_raw(spark, tables_dir).select("data"))


def silver_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layers.silver_projection(_bronze(spark, tables_dir))


def drop_null_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layers.drop_null_price(_bronze(spark, tables_dir))


def json_price_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir)
    return raw.select("data", *layers.price_fields("data"))


def json_ticker_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _raw(spark, tables_dir).select("data", layers.ticker_field("data"))


def epoch_to_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _raw(spark, tables_dir).select("data", layers.market_timestamp_field("data"))


def round_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    bronze = layers.bronze_quotes(_raw(spark, tables_dir), keep=("data",))
    rounded = layers.round_prices(bronze)
    return rounded.select("data", "day_high", "day_low", "day_open", "prev_close", "change_percent")


def safe_cast_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir)
    price = decimal_text_to_double(quote_fields_as_text("data")["current_price"])
    return raw.select("data", price.alias("current_price_dbl"))


def trade_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    silver = _silver(spark, tables_dir)
    return silver.select("symbol", "market_timestamp", trade_date_col("market_timestamp").alias("trade_date"))


def local_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    silver = _silver(spark, tables_dir)
    return silver.select("symbol", "market_timestamp", local_date_col("market_timestamp").alias("local_date"))


def guarded_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes.price_to_close_ratio(_silver(spark, tables_dir))


def derived_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes.derived_price_changes(_silver(spark, tables_dir))


def kpi_with_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes.kpi_with_changes(_silver(spark, tables_dir))


def dedup_raw_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.dedup_raw_loads(_raw(spark, tables_dir))


# ------------------------------------------------------------------ candles


def daily_low_high(spark: SparkSession, tables_dir: str) -> DataFrame:
    return candles.daily_low_high(_silver(spark, tables_dir))


def daily_open_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    return candles.daily_open_close(_silver(spark, tables_dir))


def daily_trend_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    return candles.daily_trend_line(_silver(spark, tables_dir))


def daily_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return candles.daily_candles(_silver(spark, tables_dir))


def daily_close_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-over-day close-to-close return per symbol over its full candle history."""
    return candles.daily_close_returns(candles.daily_candles(_silver(spark, tables_dir)))


def _day_price(spark: SparkSession, tables_dir: str, column: str) -> DataFrame:
    # Per-(symbol, day) open/close aggregated before the shuffle, then joined back to
    # each row; a hot symbol's day never lands in a single task.
    silver = candles.with_candle_time(_silver(spark, tables_dir))
    per_day = candles.daily_open_close(_silver(spark, tables_dir)).select(
        F.col("symbol").alias("_s"), F.col("candle_time").alias("_d"), column
    )
    cond = silver["symbol"].eqNullSafe(per_day["_s"]) & silver["candle_time"].eqNullSafe(per_day["_d"])
    # Shuffle join on (symbol, day); adaptive execution broadcasts the per-day side when
    # small and splits a hot day's partition of silver when large.
    joined = silver.join(per_day, cond, "left")
    return joined.select("symbol", "market_timestamp", "current_price", column)


def day_first_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _day_price(spark, tables_dir, "candle_open")


def day_last_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _day_price(spark, tables_dir, "candle_close")


def candle_recency_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    ranked = candles.candle_recency_rank(candles.daily_candles(_silver(spark, tables_dir)))
    return ranked.select("symbol", "candle_time", "rn")


def last_n_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return candles.last_n_candles(candles.daily_candles(_silver(spark, tables_dir)))


def sort_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return candles.sort_candles(candles.daily_candles(_silver(spark, tables_dir)))


def gold_candlestick(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship: last 12 daily candles per symbol, sorted; published as a view."""
    return _published(candles.gold_candlestick(_silver(spark, tables_dir)), LAYER_VIEWS["candlestick"])


# ------------------------------------------------------------------ treechart


def _prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return treechart.valid_price_filter(_silver(spark, tables_dir))


def valid_price_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _prices(spark, tables_dir)


def latest_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return treechart.latest_day(_prices(spark, tables_dir))


def latest_day_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return treechart.latest_day_join(_prices(spark, tables_dir))


def latest_day_avg_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return treechart.latest_day_avg_price(_prices(spark, tables_dir))


def volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    return treechart.volatility(_prices(spark, tables_dir))


def relative_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    return treechart.relative_volatility(_prices(spark, tables_dir))


def symbol_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return treechart.treechart_rows(_prices(spark, tables_dir))


def sort_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    return treechart.sort_symbols(treechart.treechart_rows(_prices(spark, tables_dir)))


def gold_treechart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest-day mean price beside all-history volatility; published as a view."""
    return _published(treechart.gold_treechart(_silver(spark, tables_dir)), LAYER_VIEWS["treechart"])


# ------------------------------------------------------------------ recency


def gold_kpi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest quote per symbol; published as a view."""
    return _published(recency.gold_kpi(_silver(spark, tables_dir)), LAYER_VIEWS["kpi"])


def latest_per_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recency.latest_per_symbol(_silver(spark, tables_dir))


def quote_recency_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    ranked = recency.quote_recency_rank(_silver(spark, tables_dir))
    return ranked.select("symbol", "market_timestamp", "current_price", "rn")


# ------------------------------------------------------------------ quality


def quote_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.quote_quality_summary(_bronze(spark, tables_dir))


def late_quotes_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    silver = layers.silver_from_raw(_raw(spark, tables_dir), keep=("loaded_at",))
    return quality.late_quotes_by_day(silver)


def raw_duplicate_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.raw_duplicate_loads(_raw(spark, tables_dir))


def approx_distinct_symbols_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.approx_distinct_symbols_per_day(_silver(spark, tables_dir))


def quote_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of more than thirty minutes without a quote, per symbol."""
    return quality.quote_gaps(_silver(spark, tables_dir))


def stale_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.stale_symbols(_silver(spark, tables_dir), tables.watchlist(spark, tables_dir))


# ------------------------------------------------------------------ all layers


def publish_layers(spark: SparkSession, raw: DataFrame) -> dict[str, DataFrame]:
    """Build the five layers from a raw table; each later layer reads the earlier by name.

    A view computes its rows when it is read. Loaders publish again after each load, so that
    the views list the new files of the raw table.
    """
    bronze = layers.bronze_quotes(raw)
    bronze.createOrReplaceTempView(LAYER_VIEWS["bronze"])
    silver = layers.silver_quotes(spark.table(LAYER_VIEWS["bronze"]))
    silver.createOrReplaceTempView(LAYER_VIEWS["silver"])
    from_silver = spark.table(LAYER_VIEWS["silver"])
    gold = {
        "kpi": recency.gold_kpi(from_silver),
        "candlestick": candles.gold_candlestick(from_silver),
        "treechart": treechart.gold_treechart(from_silver, store=False),
    }
    for key, df in gold.items():
        df.createOrReplaceTempView(LAYER_VIEWS[key])
    return {name: spark.table(name) for name in LAYER_VIEWS.values()}


def layer_row_counts(spark: SparkSession, views: dict[str, DataFrame]) -> DataFrame:
    """One row per layer: its name and row count (repeats counted)."""
    counts = None
    for name, df in views.items():
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("name"), "row_count")
        counts = one if counts is None else counts.unionByName(one)
    return counts


def layer_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish all five layers over the raw table and report their row counts."""
    return layer_row_counts(spark, publish_layers(spark, _raw(spark, tables_dir)))
