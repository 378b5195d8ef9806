"""An index of the keys that streams have written to a table, by day.

A stream's own checkpoint keeps it from taking an input twice. A stream that starts over
with a new checkpoint reads everything again, so it must find out what others have written.
Each micro-batch therefore leaves its keys beside its rows, in a folder for each day of the
rows' time, in order of that time. A later stream reads the keys of the days in its batch,
within the times of its batch, and no documents.

The keys are written after the rows. A batch that was cut short between the two, or that was
written without an index, is read itself, so no key is missed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from quotelake.streaming.files import BATCH_COLUMN, STREAM_COLUMN, hadoop_path, overwrite_batch, stream_id

#: Readers of a table skip folders whose name starts with an underscore.
INDEX = "_keys"
DAY_MICROS = 86_400_000_000


def _micros(time: str):
    return F.coalesce(F.unix_micros(F.col(time).cast("timestamp")), F.lit(0))


def _folders(spark: SparkSession, root: str, below: str) -> set[str]:
    """``stream=S/batch_id=N`` of the other streams' batches that have ``below`` in them."""
    fs, pattern = hadoop_path(spark, f"{root}/{STREAM_COLUMN}=*/{BATCH_COLUMN}=*{below}")
    own = stream_id(spark)
    found = set()
    for status in fs.globStatus(pattern) or []:
        parts = status.getPath().toString().split("/")
        at = next(i for i in reversed(range(len(parts))) if parts[i].startswith(f"{STREAM_COLUMN}="))
        if parts[at] != f"{STREAM_COLUMN}={own}":
            found.add("/".join(parts[at:]))
    return found


def written_keys(batch: DataFrame, root: str, schema: StructType, keys: tuple[str, ...], time: str, fmt: str) -> list[DataFrame]:
    """Tables of ``keys`` that together hold every row of ``batch`` that is already in ``root``."""
    spark, index = batch.sparkSession, f"{root}/{INDEX}"
    batches = _folders(spark, root, "")
    if not batches:
        return []
    done = "/_SUCCESS"
    indexed = {f.removesuffix(done) for f in _folders(spark, root, done) & _folders(spark, index, done)}
    tables = []
    unindexed = sorted(batches - indexed)
    if unindexed:
        tables.append(spark.read.schema(schema).format(fmt).load([f"{root}/{f}" for f in unindexed]).select(*keys))
    if indexed:
        at = _micros(time)
        spans = batch.groupBy(F.floor(at / DAY_MICROS).alias("day")).agg(F.min(at).alias("first"), F.max(at).alias("last")).collect()
        folders = _folders(spark, index, "/day={" + ",".join(str(r["day"]) for r in spans) + "}") if spans else ()
        folders = sorted(f for f in folders if f.rpartition("/")[0] in indexed)
        if folders:
            stored = StructType([*(schema[k] for k in keys), StructField("at", LongType())])
            found = spark.read.schema(stored).parquet(*(f"{index}/{f}" for f in folders))
            first, last = min(r["first"] for r in spans), max(r["last"] for r in spans)
            tables.append(found.filter(F.col("at").between(first, last)).select(*keys))
    return tables


def append_new(
    rows: DataFrame,
    root: str,
    batch_id: int,
    schema: StructType,
    keys: tuple[str, ...],
    time: str,
    fmt: str = "parquet",
    spread_by: tuple[str, ...] = (),
    **layout,
) -> None:
    """Write the rows of a micro-batch whose ``keys`` no other stream has written, and index them.

    Copies of a key have the same ``time``. A retried batch replaces its own rows and keys.
    ``spread_by`` names columns to range-partition by, and ``layout`` goes to ``overwrite_batch``.
    """
    root = root.rstrip("/")
    new = rows
    for known in written_keys(rows, root, schema, keys, time, fmt):
        new = new.join(known, [new[k].eqNullSafe(known[k]) for k in keys], "left_anti")
    overwrite_batch(new.repartitionByRange(*spread_by) if spread_by else new, root, batch_id, fmt=fmt, **layout)
    index = rows.select(*keys, _micros(time).alias("at")).withColumn("day", F.floor(F.col("at") / DAY_MICROS))
    index = index.repartitionByRange("day", "at", *keys).sortWithinPartitions("day", "at")
    overwrite_batch(index, f"{root}/{INDEX}", batch_id, partition_by=("day",))
