"""A stored table that is kept current by replacing whole days.

Each change writes the new rows of the days it touches into a folder of its own, and then a
small commit that names the folder of every day. Readers take the newest complete commit, so
they see a change as a whole or not at all, and a run that fails halfway changes nothing.
A commit also names the micro-batch behind it, so a batch that is tried again after a crash
is not applied twice. Folders of earlier states stay until their owner removes them.

One writer at a time may change a table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotelake.streaming.files import hadoop_path, stream_id

#: Folder of the rows without a day.
NO_DAY = "none"
FILE_BYTES = 128 * 1024**2
COMMIT_SCHEMA = "day string, folder string, stream string, batch_id long"


def day_name(day: Column) -> Column:
    """The name under which the rows of a day are kept."""
    return F.coalesce(F.date_format(day, "yyyy-MM-dd"), F.lit(NO_DAY))


class DayTable:
    """Rows of ``schema`` under the folder ``root``, kept by the date in ``day_column``."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType, day_column: str):
        self.spark, self.root, self.schema, self.day_column = spark, root.rstrip("/"), schema, day_column

    def _commits(self) -> list[int]:
        fs, folder = hadoop_path(self.spark, f"{self.root}/commits")
        if not fs.exists(folder):
            return []
        path = self.spark._jvm.org.apache.hadoop.fs.Path
        complete = (s.getPath() for s in fs.listStatus(folder) if fs.exists(path(s.getPath(), "_SUCCESS")))
        return sorted(int(p.getName()) for p in complete)

    def _current(self) -> list:
        commits = self._commits()
        if not commits:
            return []
        return self.spark.read.schema(COMMIT_SCHEMA).json(f"{self.root}/commits/{commits[-1]}").collect()

    def applied(self, batch_id: int) -> bool:
        """True if the running stream has already committed this micro-batch."""
        stream = stream_id(self.spark)
        return any(r["stream"] == stream and r["batch_id"] >= batch_id for r in self._current())

    def read(self, days: set[str] | None = None) -> DataFrame:
        """The current rows, of all days or of the named ones; only their folders are read."""
        wanted = (r for r in self._current() if r["day"] and (days is None or r["day"] in days))
        folders = [f"{r['folder']}/day={r['day']}" for r in wanted]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def replace(self, rows: DataFrame, days: set[str], batch_id: int = -1, bytes_of: Column | None = None) -> None:
        """Put ``rows`` in the place of all rows of ``days``; other days keep their files.

        A day is written as about one file for each ``FILE_BYTES``, by the estimate
        ``bytes_of`` a row, and as one file without it.
        """
        folder = f"{self.root}/data/{uuid.uuid4().hex}"
        rows = rows.select(*self.schema.fieldNames()).withColumn("day", day_name(F.col(self.day_column)))
        if bytes_of is None:
            rows = rows.repartition("day")
        else:
            sizes = rows.groupBy("day").agg(F.ceil(F.sum(bytes_of) / FILE_BYTES).alias("files"))
            part = F.pmod(F.xxhash64(*self.schema.fieldNames()), "files").alias("part")
            rows = rows.join(F.broadcast(sizes), "day").select(*rows.columns, part).repartition("day", "part").drop("part")
        rows.write.partitionBy("day").parquet(folder)
        fs, written = hadoop_path(self.spark, folder)
        names = [status.getPath().getName() for status in fs.listStatus(written)]
        new = [(n.removeprefix("day="), folder) for n in names if n.startswith("day=")]
        kept = [r for r in self._current()]
        streams = {r["stream"]: r["batch_id"] for r in kept if r["stream"]} | {stream_id(self.spark): batch_id}
        commit = [(r["day"], r["folder"], None, None) for r in kept if r["day"] and r["day"] not in days]
        commit += [(day, path, None, None) for day, path in new]
        commit += [(None, None, stream, batch) for stream, batch in streams.items()]
        number = max(self._commits(), default=0) + 1
        self.spark.createDataFrame(commit, COMMIT_SCHEMA).coalesce(1).write.mode("overwrite").json(f"{self.root}/commits/{number}")


def touched_days(rows: DataFrame, day_column: str) -> set[str]:
    """Names of the days that rows belong to."""
    return {r["day"] for r in rows.select(day_name(F.col(day_column)).alias("day")).distinct().collect()}


def merge_stream(
    stream: DataFrame,
    table: DayTable,
    summarize: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame], DataFrame],
    checkpoint: str,
    trigger: dict | None = None,
):
    """Start keeping ``table`` current from a stream.

    ``summarize`` turns a micro-batch into rows of the table, and ``merge`` makes one row of
    those that belong together. Only the days of the batch are read and written again.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        if table.applied(batch_id):
            return
        summary = summarize(batch).persist()
        try:
            days = touched_days(summary, table.day_column)
            if days:
                table.replace(merge(table.read(days).unionByName(summary)), days, batch_id)
        finally:
            summary.unpersist()

    return (
        stream.writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
