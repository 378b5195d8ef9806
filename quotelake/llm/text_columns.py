"""Shared column expressions and the Arrow bridge for functions of a text."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: The six ASCII white-space characters that separate words.
SPACES = r"[\x20\x09-\x0D]+"
SHINGLE_WORDS = 5
#: Python functions see this many texts at a time.
ROWS_AT_ONCE = 500
GROUP_PARTS = 256


def table(spark, tables_dir: str, name: str) -> DataFrame:
    """One of the Parquet tables in a folder of ``<name>.parquet`` datasets."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def text_of(column: str = "text") -> Column:
    """The text, with NULL read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def split_words(text: Column, separator: str = SPACES) -> Column:
    return F.array_remove(F.split(text, separator), "")


def shingle_hashes(words: str, size: int = SHINGLE_WORDS) -> Column:
    """A 64-bit hash of every run of ``size`` words; empty for fewer words.

    ``words`` names a column, so that the array is computed once and only looked up here.
    """
    runs = F.sequence(F.lit(0), F.size(words) - size)
    hashed = F.transform(runs, lambda i: F.xxhash64(*[F.get(F.col(words), i + k) for k in range(size)]))
    return F.when(F.size(words) >= size, hashed).otherwise(F.array().cast("array<bigint>"))


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of documents kept from training; false for a NULL id."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(4)) == 2, F.lit(False))


def first_of_each(rows: DataFrame, group: str, order: list[Column | str], most: int) -> DataFrame:
    """The first ``most`` rows of each group, numbered from 1 in ``place``.

    Each group is cut down in ``GROUP_PARTS`` parts first. One task then numbers a bounded
    number of rows, however many the group has.
    """
    part = F.pmod(F.xxhash64(*order), F.lit(GROUP_PARTS))
    in_part = Window.partitionBy(group, "part").orderBy(*order)
    few = rows.withColumn("part", part).withColumn("place", F.row_number().over(in_part)).filter(F.col("place") <= most)
    whole = Window.partitionBy(group).orderBy(*order)
    return few.drop("part").withColumn("place", F.row_number().over(whole)).filter(F.col("place") <= most)


def map_texts(
    docs: DataFrame,
    new_step: Callable[[], Callable[[list], dict[str, object]]],
    fields: list[T.StructField],
    column: str = "text",
    keep: bool = False,
) -> DataFrame:
    """Add columns that a Python function computes from one column, batch by batch.

    ``new_step`` is called once per task and returns a function from a list of values to
    the new columns' values. The other columns pass through; one with the name of a new
    column is replaced. ``column`` itself is dropped unless ``keep``.
    """
    names = [f.name for f in fields]
    docs = docs.drop(*[n for n in names if n != column])
    passed = [f for f in docs.schema.fields if keep or f.name != column]
    schema = T.StructType([*passed, *fields])
    types = {f.name: f.type for f in to_arrow_schema(schema)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = new_step()
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(start, ROWS_AT_ONCE)
                made = step(batch.column(column).to_pylist())
                arrays = [batch.column(f.name) for f in passed] + [pa.array(made[n], types[n]) for n in names]
                yield pa.RecordBatch.from_arrays(arrays, names=[f.name for f in passed] + names)

    return docs.mapInArrow(run, schema)


class WordIds(dict):
    """Numbers words in the order they are first seen."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number

    def of(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


#: A task forgets its words and starts again beyond this number, which bounds its memory.
WORDS_REMEMBERED = 250_000
