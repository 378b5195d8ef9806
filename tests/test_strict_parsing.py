"""Texts that look like a number or a JSON value but are not, made up for the test."""

import pytest
from pyspark.sql import functions as F

from quotelake.functions.json_fields import decimal_text_to_double, epoch_text_to_ntz, parse_document, value_as_written
from quotelake.functions.timefns import local_date


def results(spark, values, function):
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x string")
    return [r[0] for r in rows.orderBy("i").select(function(F.col("x"))).collect()]


def test_only_decimal_numbers_become_prices(spark):
    texts = ["12.5", " -3 ", "1e2", ".5", "12.5d", "12.5f", "0x1p3", "NaN", "Infinity", "1e999", "", None]
    assert results(spark, texts, decimal_text_to_double) == [12.5, -3.0, 100.0, 0.5] + [None] * 8


def test_epoch_seconds_round_half_up_within_range(spark):
    texts = ["0", "1.5", "-1.5", "1.749e9", "1e13", "1749000000000000", "x", None]
    found = results(spark, texts, lambda x: epoch_text_to_ntz(x).cast("string"))
    assert found == ["1970-01-01 00:00:00", "1970-01-01 00:00:02", "1969-12-31 23:59:59", "2025-06-04 01:20:00"] + [None] * 4


def test_a_document_is_one_json_value(spark):
    one = ['{"ticker":"A"}', ' [1, 2] ', '"x"', "5", "null"]
    more = ['{"ticker":"A"} trailing', '{"a":1}{"a":2}', '1,"b":2', "1],[2", "1,2", "", '{"a":', "NaN", None]
    found = results(spark, one + more, lambda x: F.to_json(parse_document(x)))
    assert found == ['{"ticker":"A"}', "[1,2]", '"x"', "5", "null"] + [None] * 9


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Apia"])
def test_local_date_on_a_day_that_a_zone_skipped(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        found = results(spark, ["2011-12-30 10:00:00"], lambda x: local_date(x.cast("timestamp_ntz")).cast("string"))
        assert found == ["2011-12-30"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_numbers_keep_their_spelling(spark):
    written = ["1749000000.0", "1.749e9", "-0.50", "17", "1E+3"]
    texts = [f'{{"note":"\\"timestamp\\": 5, [6", "a":[1,{{"timestamp":2}}],"timestamp" : {n}}}' for n in written]
    texts += ['{"timestamp":"1.0"}', '{"timestamp":null}', '{"other":1.0}', '{"timestamp":{"b":1}}']
    texts.append('{"note":"' + "x\\n" * 100_000 + '","timestamp":2.50}')
    found = results(spark, texts, lambda x: value_as_written(x, parse_document(x), "timestamp"))
    assert found == [*written, "1.0", None, None, '{"b":1}', "2.50"]
