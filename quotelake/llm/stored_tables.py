"""Intermediate tables of a computation with many steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators.sizing import work_dir


class StoredTables:
    """Parquet tables in a fresh folder of the session's shared checkpoint folder.

    A table that is written and read again has no lineage, and Spark knows its true size.
    A checkpoint keeps the size that was estimated for it instead. Over a loop of joins these
    estimates multiply into numbers so long that planning takes minutes.
    """

    def __init__(self, spark: SparkSession, job: str):
        self._spark, self._folder = spark, work_dir(spark, job)
        #: Folders of the tables kept so far, in order.
        self.paths: list[str] = []

    def keep(self, df: DataFrame) -> DataFrame:
        path = f"{self._folder}/{len(self.paths)}"
        self.paths.append(path)
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def remove(self) -> None:
        """Delete the folder; no table of it can be read any more."""
        if self.paths:
            path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
