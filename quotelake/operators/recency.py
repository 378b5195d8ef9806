"""The latest quote per symbol and the numbering of quotes from newest to oldest.

``gold_kpi`` and ``latest_per_symbol`` are top-1 per symbol. They aggregate with ``max``
of a struct whose first fields are the order keys, so each map task keeps one candidate
per symbol before the shuffle and a hot symbol costs one row per task.

``quote_recency_rank`` numbers every quote of a symbol, an inherently ordered task. It
does not put a symbol's quotes in one task: rows are range-partitioned on
(symbol, order keys), so a hot symbol spans several partitions, numbered locally, and a
small table of per-partition counts turns local positions into global ranks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.operators.sizing import materialize

KPI_COLUMNS = ("symbol", "current_price", "change_amount", "change_percent")

# Newest first: these keys descending, NULLs last.
RECENCY_KEYS = ("fetched_at", "market_timestamp", "current_price", "change_amount")


def _recency_struct(extra: tuple[str, ...] = ()) -> Column:
    # max() over a struct compares field by field with NULL lowest: exactly
    # "descending, NULLs last" on each key.
    return F.struct(*RECENCY_KEYS, *extra)


def gold_kpi(silver: DataFrame) -> DataFrame:
    """One row per symbol (NULL is a group): the latest quote's price and change columns."""
    chosen = silver.groupBy("symbol").agg(F.max(_recency_struct(("change_percent",))).alias("q"))
    return chosen.select(
        "symbol",
        F.col("q.current_price").alias("current_price"),
        F.col("q.change_amount").alias("change_amount"),
        F.col("q.change_percent").alias("change_percent"),
    )


def latest_per_symbol(silver: DataFrame) -> DataFrame:
    """The top-ranked silver row of each symbol, with all silver columns."""
    others = tuple(c for c in silver.columns if c not in RECENCY_KEYS and c != "symbol")
    chosen = silver.groupBy("symbol").agg(F.max(_recency_struct(others)).alias("q"))
    return chosen.select("symbol", *[F.col(f"q.{c}").alias(c) for c in silver.columns if c != "symbol"])


def rank_within_key(
    df: DataFrame, key: str, order: list[Column], partitions: int | None = None
) -> DataFrame:
    """Number rows 1, 2, ... within each ``key`` value in ``order``, without one task per key.

    1. Range-partition on (key, order) and sort within partitions: each partition holds
       a contiguous slice of the global order, and a hot key spans several partitions.
    2. ``monotonically_increasing_id`` then grows with the order inside each partition.
    3. Per (partition, key): row count and first id, a table of at most
       partitions + keys rows; a window over it gives each slice's start rank.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(key).asc_nulls_first(), *order]
    # Stored once: range bounds come from a sample, so a second layout could differ.
    laid_out = materialize(
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    slices = laid_out.groupBy("_part", key).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_pos").alias("_first")
    )
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.withColumn("_start", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    starts = starts.select("_part", F.col(key).alias("_key"), "_start", "_first")
    # ``starts`` has at most partitions + keys rows; adaptive execution broadcasts it
    # once its measured size is known to be small.
    joined = laid_out.join(
        starts,
        (laid_out["_part"] == starts["_part"]) & laid_out[key].eqNullSafe(starts["_key"]),
    )
    rank = (F.col("_start") + F.col("_pos") - F.col("_first") + F.lit(1)).cast("int")
    return joined.select(*[laid_out[c] for c in df.columns], rank.alias("rn"))


def quote_recency_rank(silver: DataFrame) -> DataFrame:
    """Number each symbol's quotes newest first by fetched_at, market_timestamp, price, change."""
    order = [F.col(k).desc_nulls_last() for k in RECENCY_KEYS]
    return rank_within_key(silver, "symbol", order)
