"""Results do not move with the session time zone: candle days, the latest day and late loads."""

import pytest

from quotelake.plans import models
from tests.conftest import tables_dir

JOBS = ("gold_candlestick", "gold_treechart", "late_quotes_by_day", "stale_symbols", "daily_close_returns")


@pytest.mark.parametrize("name", JOBS)
def test_same_result_in_any_session_zone(spark, name):
    where = tables_dir("odd")
    results = []
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            rows = getattr(models, name)(spark, where).collect()
            results.append(sorted(repr(tuple(r)) for r in rows))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert results[0] == results[1] == results[2]
