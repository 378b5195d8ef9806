"""File-stream helpers shared by the streaming jobs.

Every job reads its input with Spark's file stream source, whose checkpointed metadata
log records which files were processed, and writes each micro-batch to a folder named
after its streaming query and batch id. A retried batch overwrites its own folder, so a
restart after a lost executor or driver neither drops nor repeats rows. A query that starts
over with a new checkpoint has a new id: it adds folders and replaces none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

#: Folder levels above the rows of a micro-batch.
STREAM_COLUMN, BATCH_COLUMN = "stream", "batch_id"

#: Stands for the query id in the folder of a batch written outside any stream.
NO_STREAM = "none"

#: A backlog is taken in micro-batches of about this many bytes of input files.
BATCH_BYTES = 64 * 1024**3

#: A file stream skips files older than this, measured from the newest. A backfill or a
#: copy that keeps file times brings old files, so no age is too old.
ANY_AGE = "36500d"

#: How many tasks Spark may start to list folders; by default one for each folder, up to 10,000.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def hadoop_path(spark: SparkSession, path: str):
    """The file system of a path, and the path as its API takes it."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return fs, hpath


def is_directory(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder (a dataset of part files) rather than one file."""
    fs, hpath = hadoop_path(spark, path)
    return bool(fs.getFileStatus(hpath).isDirectory())


def stream_id(spark: SparkSession) -> str:
    """Id of the streaming query whose micro-batch runs now; it lasts as long as its checkpoint."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId") or NO_STREAM


def other_streams(spark: SparkSession, root: str) -> list[str]:
    """Folders under ``root`` that hold the batches of other streaming queries."""
    fs, hpath = hadoop_path(spark, root)
    if not fs.exists(hpath):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(hpath)]
    own = f"{STREAM_COLUMN}={stream_id(spark)}"
    return [f"{root.rstrip('/')}/{n}" for n in names if n.startswith(f"{STREAM_COLUMN}=") and n != own]


def next_batch(spark: SparkSession, root: str) -> int:
    """The first free batch id for rows that are written outside any stream."""
    fs, folder = hadoop_path(spark, f"{root.rstrip('/')}/{STREAM_COLUMN}={NO_STREAM}")
    names = [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []
    taken = [int(n.removeprefix(f"{BATCH_COLUMN}=")) for n in names if n.startswith(f"{BATCH_COLUMN}=")]
    return max(taken, default=-1) + 1


@contextmanager
def shared_listing(spark: SparkSession) -> Iterator[None]:
    """List folders in four tasks for each core, as starting a task takes longer than listing a folder.

    For tables with many small folders. Streams must start and end within it.
    """
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)


def limited(reader: DataStreamReader, max_files: int | None) -> DataStreamReader:
    """Cap a file stream's micro-batches by number of files, or else by size."""
    if max_files:
        return reader.option("maxFilesPerTrigger", int(max_files))
    return reader.option("maxBytesPerTrigger", BATCH_BYTES)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame over a Parquet dataset that grows by new files.

    ``path`` may be a folder or a single file; a single file is watched through its
    parent folder with a file-name filter. The schema defaults to the dataset's own.
    """
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = limited(spark.readStream.schema(schema).option("maxFileAge", ANY_AGE), max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    parent, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(parent or "/")


def overwrite_batch(
    df: DataFrame,
    root: str,
    batch_id: int,
    fmt: str = "parquet",
    partition_by: tuple[str, ...] = (),
    options: dict[str, str] | None = None,
) -> None:
    """Write one micro-batch under ``root`` so that a retry replaces, never duplicates, it.

    Rows land in ``{root}/stream={id}/batch_id={batch_id}/{partition_by...}``. The batch folder
    belongs to this batch alone, so a plain overwrite of it makes a retried batch
    replace its own output; inside it, ``partition_by`` folders are written directly,
    with none of the per-folder staging and renaming of a dynamic partition overwrite.
    Readers of ``root`` see all folder levels as partition columns.
    """
    (
        df.write.mode("overwrite")
        .partitionBy(*partition_by)
        .format(fmt)
        .options(**(options or {}))
        .save(f"{root.rstrip('/')}/{STREAM_COLUMN}={stream_id(df.sparkSession)}/{BATCH_COLUMN}={int(batch_id)}")
    )


def run_to_completion(start: Callable[[], object]) -> None:
    """Start a streaming query built with an ``availableNow`` trigger and wait for it."""
    query = start()
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc
