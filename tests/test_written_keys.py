"""A stream with a new checkpoint finds what others wrote, and reads no more than it must.

All rows are made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quotelake.operators.sizing import work_dir
from quotelake.streaming.files import overwrite_batch
from quotelake.streaming.written_keys import append_new, written_keys

SCHEMA = "source_key string, at_time timestamp, data string"
KEYS = ("source_key", "at_time")


@pytest.fixture
def as_stream(spark):
    """Write as the stream of the given id, as within one of its micro-batches."""

    def name(stream):
        spark.sparkContext.setLocalProperty("sql.streaming.queryId", stream)

    yield name
    name(None)


def rows_of(spark, days, names="abc"):
    times = [None if d is None else dt.datetime(2025, 6, d, 12) for d in days]
    return spark.createDataFrame([(f"{n}{t}", t, "{}") for t in times for n in names], SCHEMA)


def write(rows, root, batch_id):
    append_new(rows, root, batch_id, rows.schema, KEYS, "at_time")


def files_read(batch, root):
    return [f for known in written_keys(batch, root, batch.schema, KEYS, "at_time", "parquet") for f in known.inputFiles()]


def test_only_the_days_of_a_batch_are_read(spark, as_stream):
    root = work_dir(spark, "test-keys")
    as_stream("first")
    for batch_id, days in enumerate([(1, 2), (2, 3), (4, 5), (None, 6)]):
        write(rows_of(spark, days, "abc" if batch_id != 1 else "def"), root, batch_id)
    as_stream("second")
    assert files_read(rows_of(spark, [9]), root) == []
    read = files_read(rows_of(spark, [2]), root)
    assert {f.rpartition("/")[0].rpartition("/stream=first/")[2] for f in read} == {"batch_id=0/day=20241", "batch_id=1/day=20241"}
    assert all("/_keys/" in f for f in read)
    assert files_read(rows_of(spark, [2]).limit(0), root) == []

    write(rows_of(spark, [None, 2, 5, 7], "cdx"), root, 0)
    write(rows_of(spark, [None, 2, 5, 7], "cdx"), root, 0)
    stored = spark.read.parquet(root)
    new = sorted(r[0] for r in stored.filter("stream = 'second'").select(F.left("source_key", F.lit(11))).collect())
    expected = ["dNone", "xNone", "x2025-06-02", "d2025-06-05", "x2025-06-05", "c2025-06-07", "d2025-06-07", "x2025-06-07"]
    assert new == sorted(expected)
    assert stored.count() == stored.select("source_key").distinct().count()


def test_batches_without_an_index_are_read_themselves(spark, as_stream):
    root = work_dir(spark, "test-keys")
    as_stream("first")
    overwrite_batch(rows_of(spark, [1]), root, 0)
    write(rows_of(spark, [2]), root, 1)
    as_stream("second")
    write(rows_of(spark, [1, 2, 3]), root, 0)
    assert spark.read.parquet(root).count() == 9
    assert spark.read.parquet(root).filter("stream = 'second'").count() == 3
