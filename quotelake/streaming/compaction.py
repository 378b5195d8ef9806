"""Compaction of a lake with one small object per quote into few large files by day.

The lake itself is only read. A compaction compares the keys and times of its objects with
those of the compacted copy and rewrites the days that differ, so a run over an unchanged
lake writes nothing, and an object that was replaced leaves the day of its old version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.operators.ingest import lake_scan
from quotelake.streaming.day_table import DayTable, day_name

COMPACTED_SCHEMA = T.StructType(
    [
        T.StructField("object_key", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("last_modified", T.TimestampType()),
        T.StructField("written_day", T.DateType()),
    ]
)


def compacted_lake(spark: SparkSession, root: str) -> DayTable:
    """The compacted copy of a lake under ``root``."""
    return DayTable(spark, root, COMPACTED_SCHEMA, "written_day")


def compact_objects(objects: DataFrame, table: DayTable) -> set[str]:
    """Bring the compacted copy up to date with the lake; returns the days written again.

    Where a lake lists several versions of a key, the newest counts.
    """
    utc_day = F.date_from_unix_date(F.floor(F.unix_micros("last_modified") / 86_400_000_000).cast("int"))
    lake = lake_scan(objects).withColumn("written_day", utc_day)
    newest = lake.groupBy("object_key").agg(F.max("last_modified").alias("last_modified"), F.max("written_day").alias("written_day"))
    stored = table.read().select("object_key", F.col("last_modified").alias("old_time"), day_name(F.col("written_day")).alias("old_day"))
    both = newest.withColumn("new_day", day_name(F.col("written_day"))).join(stored, "object_key", "full")
    same = F.col("last_modified").eqNullSafe(F.col("old_time")) & F.col("new_day").eqNullSafe(F.col("old_day"))
    days = both.filter(~same).select(F.explode(F.array("new_day", "old_day")).alias("day")).filter("day IS NOT NULL")
    days = {r["day"] for r in days.distinct().collect()}
    if days:
        rows = lake.filter(day_name(F.col("written_day")).isin(*days))
        current = (lake["object_key"] == newest["object_key"]) & lake["last_modified"].eqNullSafe(newest["last_modified"])
        rows = rows.join(newest, current, "left_semi")
        table.replace(rows.dropDuplicates(["object_key"]), days, bytes_of=F.octet_length("body") + F.octet_length("object_key"))
    return days
