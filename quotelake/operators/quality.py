"""Data-quality and feed-coverage reports over the raw and silver layers.

Each report is one or two decomposable aggregations with map-side partial results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.timefns import loaded_after_day, trade_date
from quotelake.operators.recency import rank_within_key
from quotelake.operators.sizing import materialize

DEFAULT_GAP_SECONDS = 30 * 60
MICROS_PER_DAY = 86_400_000_000


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def quote_quality_summary(bronze: DataFrame) -> DataFrame:
    """Per ticker: rows, NULL/zero/negative prices, NULL times, first and last quote."""
    price = F.col("current_price")
    ts = F.col("market_timestamp")
    return bronze.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(price.isNull()).alias("null_price"),
        _count_if(price == 0).alias("zero_price"),
        _count_if(price < 0).alias("negative_price"),
        _count_if(ts.isNull()).alias("null_timestamp"),
        F.min(ts).alias("first_quote_at"),
        F.max(ts).alias("last_quote_at"),
    )


def late_quotes_by_day(silver_loaded: DataFrame) -> DataFrame:
    """Per symbol and day: quotes, quotes loaded after the day ended, last load time.

    Input: silver rows that carry ``loaded_at``. Only days with a late quote are kept.
    """
    rows = silver_loaded.where(F.col("market_timestamp").isNotNull() & F.col("symbol").isNotNull())
    rows = rows.withColumn("trade_date", trade_date("market_timestamp"))
    per_day = rows.groupBy("symbol", "trade_date").agg(
        F.count(F.lit(1)).alias("quotes"),
        _count_if(loaded_after_day(F.col("loaded_at"), F.col("trade_date"))).alias("late_quotes"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return per_day.where(F.col("late_quotes") >= 1)


def raw_duplicate_loads(raw: DataFrame) -> DataFrame:
    """Lake objects loaded more than once: loads, distinct documents, first and last load.

    Two aggregations: by (source_key, data), which spreads a heavily reloaded key over
    many tasks, then by source_key over the already-collapsed documents.
    """
    per_doc = (
        raw.where(F.col("source_key").isNotNull())
        .groupBy("source_key", "data")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("loaded_at").alias("first"),
            F.max("loaded_at").alias("last"),
        )
    )
    per_key = per_doc.groupBy("source_key").agg(
        F.sum("n").alias("loads"),
        F.count(F.lit(1)).alias("distinct_documents"),
        F.min("first").alias("first_loaded_at"),
        F.max("last").alias("last_loaded_at"),
    )
    return per_key.where(F.col("loads") >= 2)


def approx_distinct_symbols_per_day(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day with timed quotes, a HyperLogLog++ estimate of distinct symbols."""
    rows = silver.where(F.col("market_timestamp").isNotNull())
    return rows.groupBy(trade_date("market_timestamp").alias("trade_date")).agg(
        F.approx_count_distinct("symbol", rsd).cast("bigint").alias("symbols")
    )


def stale_symbols(silver: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Watchlist symbols with no silver row on the latest day, with their last quote time.

    One pass over silver: the per-symbol latest timestamp also decides staleness, since a
    symbol has a row on the global latest day exactly when its own latest row is dated so.
    That per-symbol table, one row per symbol, is written once to the shared checkpoint
    folder and read by both the latest-day aggregate and the join.
    """
    last = materialize(silver.groupBy("symbol").agg(F.max("market_timestamp").alias("last_quote_at")))
    day = last.agg(trade_date(F.max("last_quote_at")).alias("max_day"))
    listed = watchlist.select("symbol").where(F.col("symbol").isNotNull()).distinct()
    joined = listed.join(last, "symbol", "left")
    # Anti-join on the one-row latest day (bounded by construction): symbols whose last
    # quote is dated that day drop out; NULL dates and a NULL day match nothing.
    fresh = trade_date(joined["last_quote_at"]) == day["max_day"]
    return joined.join(F.broadcast(day), fresh, "left_anti").select("symbol", "last_quote_at")


def quote_gaps(silver: DataFrame, min_gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Per symbol, each stretch between consecutive quotes longer than ``min_gap_seconds``.

    Quotes with a symbol and a timestamp are numbered per symbol in time order by
    ``rank_within_key``, which range-partitions instead of holding a symbol in one task.
    The numbered quotes are written once to the shared checkpoint folder, then each quote
    is joined to the quote numbered just before it. The join key (symbol, number) is
    unique, so a busy symbol spreads over all tasks. Repeated timestamps give gaps of 0
    and are never reported.
    """
    timed = silver.where(F.col("symbol").isNotNull() & F.col("market_timestamp").isNotNull())
    ranked = materialize(
        rank_within_key(timed.select("symbol", "market_timestamp"), "symbol", [F.col("market_timestamp").asc()])
    )
    previous = ranked.select(
        F.col("symbol").alias("_symbol"),
        (F.col("rn") + F.lit(1)).alias("_next"),
        F.col("market_timestamp").alias("gap_start"),
    )
    pairs = ranked.join(
        previous, (ranked["symbol"] == previous["_symbol"]) & (ranked["rn"] == previous["_next"]), "inner"
    )
    gap = F.timestamp_diff("SECOND", F.col("gap_start"), F.col("market_timestamp"))
    return pairs.select(
        "symbol", "gap_start", F.col("market_timestamp").alias("gap_end"), gap.alias("gap_seconds")
    ).where(F.col("gap_seconds") > F.lit(int(min_gap_seconds)))


def lake_objects_per_symbol_day(objects: DataFrame, loads: DataFrame) -> DataFrame:
    """Reconcile lake objects with the loader's log, per symbol and UTC day of writing.

    A key counts as loaded if any attempt loaded it, and as reloaded if two or more did. Loaded
    keys that the lake no longer holds count under a NULL day. Both sides are reduced to one row
    per key before the join, so no symbol or day is a join key.
    """
    is_object = F.col("object_key").endswith(".json")
    written = objects.where(is_object).groupBy("object_key").agg(F.max(F.unix_micros("last_modified")).alias("at"))
    loaded = loads.where(is_object & F.col("loaded")).groupBy("object_key").agg(F.count("*").alias("times"))
    day = F.date_from_unix_date(F.floor(F.col("at") / F.lit(MICROS_PER_DAY)).cast("int"))
    keys = written.withColumn("held", F.lit(1)).join(loaded, "object_key", "full")
    return keys.groupBy(F.substring_index("object_key", "/", 1).alias("symbol"), day.alias("written_day")).agg(
        F.count("held").alias("objects_written"),
        F.count("times").alias("objects_loaded"),
        _count_if(F.col("times") > 1).alias("objects_reloaded"),
    )
