"""Numeric helpers: silver's rounding, a never-failing cast and guarded division."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(value: Column, scale: int) -> Column:
    """Round a double to ``scale`` decimals, halves away from zero on its shortest form.

    Spark rounds a double through its shortest decimal representation, so 1.005 gives
    1.01 (not the 1.0 of binary-exact rounding). NULL stays NULL.
    """
    return F.round(value, scale)


def safe_cast_double(value: Column) -> Column:
    """Cast to double, NULL instead of a failure."""
    return value.try_cast("double")


def guarded_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator, F.nullif(denominator, F.lit(0.0)))


def safe_cast_price_column(value: Column) -> Column:
    """The treechart's defensive cast of a price that is already a double."""
    return safe_cast_double(value)
