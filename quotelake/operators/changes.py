"""Change columns derived from the previous close, which silver leaves NULL."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.mathfns import guarded_ratio, round_half_up
from quotelake.operators.layers import SILVER_COLUMNS
from quotelake.operators.recency import gold_kpi


def derived_price_changes(silver: DataFrame) -> DataFrame:
    """Silver rows with change_amount = price - prev_close and change_percent in percent.

    change_percent is 100 * change_amount / prev_close rounded to 4 decimals, NULL when
    prev_close is NULL or 0.
    """
    amount = F.col("current_price") - F.col("prev_close")
    percent = round_half_up(guarded_ratio(F.lit(100.0) * amount, F.col("prev_close")), 4)
    return silver.withColumns({"change_amount": amount, "change_percent": percent}).select(*SILVER_COLUMNS)


def kpi_with_changes(silver: DataFrame) -> DataFrame:
    """The KPI tile over silver rows whose change columns are derived."""
    return gold_kpi(derived_price_changes(silver))


def price_to_close_ratio(silver: DataFrame) -> DataFrame:
    """current_price / prev_close per silver row, NULL instead of a division by zero."""
    return silver.select(
        "symbol",
        "market_timestamp",
        "current_price",
        "prev_close",
        guarded_ratio(F.col("current_price"), F.col("prev_close")).alias("ratio"),
    )
