"""Date and time helpers.

Quote times are zone-less (TIMESTAMP_NTZ) UTC wall-clock values, so their calendar date
is the UTC date and never moves with the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trade_date(ts: Column | str) -> Column:
    """Calendar date of a zone-less timestamp: the candle day."""
    return F.col(ts).cast("date") if isinstance(ts, str) else ts.cast("date")


def local_date(ts: Column | str) -> Column:
    """The treechart's date of a zone-less timestamp, whatever the session time zone.

    The value is never read as local time: some zones have skipped whole days.
    """
    return trade_date(ts)


def epoch_seconds_floor(ts: Column | str) -> Column:
    """Whole epoch seconds of an instant (TIMESTAMP), fraction cut off."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_seconds(col)


def loaded_after_day(instant: Column, day: Column) -> Column:
    """True when an instant is at or after 00:00 UTC of the day after ``day``.

    Compared in epoch microseconds, so the session time zone plays no part.
    """
    next_midnight_us = (F.unix_date(day) + F.lit(1)).cast("bigint") * F.lit(86_400_000_000)
    return F.unix_micros(instant) >= next_midnight_us
