"""Link near-duplicate vectors through an index of their nearest reference points.

Reference points (pivots) are taken from a bounded sample of the vectors, and lie well apart,
so that a group of copies does not fill them. Every vector is described by
its nearest ``DESCRIBED`` pivots, in order, and filed in the lists of the first ``LISTED``.
Two vectors of one list are candidates if they share at least ``SHARED`` pivots of their
descriptions. Candidates with the same label are verified by their cosine in double
precision, so no link is wrong; one is missed only if two similar vectors have no list in
common. A pair that meets in several lists counts in the first of them.

Vectors that are equal in every component are compared once and counted as often as they
occur. A long list is compared in blocks, so no task holds a whole group of copies.

A vector that is NULL, zero or holds NULL, NaN or infinity links with nothing, and so does
one without a label. A shorter vector counts as padded with zeros. Repeated rows are
vectors of their own. A component is named by its smallest id that is not NULL. An empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.graph_components import connected_components
from quotelake.llm.stored_tables import StoredTables
from quotelake.llm.text_columns import table
from quotelake.operators.sizing import materialize

COSINE = 0.93
#: One pivot for so many vectors, within these bounds.
VECTORS_PER_PIVOT, FEWEST_PIVOTS, MOST_PIVOTS = 1000, 256, 4096
#: So many vectors are drawn for each pivot; those closer than ``APART`` to a pivot are left out.
DRAWN, APART = 4, 0.7
DESCRIBED, LISTED, SHARED = 8, 3, 3
BLOCK = 1024
FILED = pa.schema(
    [("key", pa.string()), ("label", pa.int64()), ("copies", pa.int64()), ("pivot", pa.int64()), ("near", pa.binary()), ("vector", pa.binary())]
)
FOUND = pa.schema([("key", pa.string()), ("links", pa.int64()), ("first", pa.string())])


def _rows_of(column: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as the rows of a matrix with ``width`` columns."""
    values, offsets = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
    sizes = np.minimum(np.diff(offsets), width)
    rows = np.zeros((len(sizes), width), dtype=values.dtype)
    inside = np.arange(width) < sizes[:, None]
    rows[inside] = values[(offsets[:-1, None] + np.arange(width))[inside]]
    return rows


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows.astype(np.float64)
    rows /= np.maximum(np.abs(rows).max(axis=1, keepdims=True), np.finfo(float).tiny)  # no overflow in the squares
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _spread(rows: np.ndarray, most: int) -> np.ndarray:
    """The first rows that are not close to one taken before."""
    free, taken = np.ones(len(rows), dtype=bool), []
    while len(taken) < most and free.any():
        taken.append(int(free.argmax()))
        free &= rows @ rows[taken[-1]] < APART
    return rows[taken]


def _file_vectors(pivots: np.ndarray, whole: bool):
    """For ``mapInArrow``: each vector once for each list it belongs to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = _rows_of(batch.column("embedding"), pivots.shape[1])
            near = np.argsort(-(_unit(rows) @ pivots.T), axis=1, kind="stable")[:, :DESCRIBED].astype("<i4")
            listed = min(LISTED, near.shape[1])
            again = np.repeat(np.arange(len(rows)), listed)
            columns = [batch.column(c).take(pa.array(again)) for c in ("key", "label", "copies")]
            columns.append(pa.array(near[:, :listed].ravel().astype(np.int64)))
            for values in (near, rows):
                columns.append(pa.array([values[i].tobytes() for i in again] if whole else [None] * len(again), pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, schema=FILED)

    return run


def _groups(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``count`` nodes, the smallest node that the edges ``a, b`` lead to."""
    group = np.arange(count)
    while len(a):
        low = np.minimum(group[a], group[b])
        np.minimum.at(group, group[a], low)
        np.minimum.at(group, group[b], low)
        while (group != group[group]).any():
            group = group[group]
        open_edges = group[a] != group[b]
        a, b = a[open_edges], b[open_edges]
    return group


def _link_cell(element: str):
    """For one cell of a list: the links of each vector, and a vector it is connected to."""

    def run(cell: pa.Table) -> pa.Table:
        near = np.frombuffer(b"".join(cell["near"].to_pylist()), "<i4").reshape(cell.num_rows, -1)
        vectors = _unit(np.frombuffer(b"".join(cell["vector"].to_pylist()), element).reshape(cell.num_rows, -1))
        block, copies = cell["block"].to_numpy(), cell["copies"].to_numpy()
        _, column = np.unique(near, return_inverse=True)
        described = np.zeros((len(near), column.max() + 1), dtype=np.float32)
        described[np.arange(len(near))[:, None], column.reshape(near.shape)] = 1
        left, right = np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max())
        if cell["low"][0].as_py() != cell["high"][0].as_py() and block.min() == block.max():
            left = left[:0]  # the other block is empty
        candidates = described[left] @ described[right].T >= min(SHARED, near.shape[1])
        a, b = np.nonzero(candidates & (vectors[left] @ vectors[right].T >= COSINE))
        a, b = left[a], right[b]
        if block.min() == block.max():
            a, b = a[a < b], b[a < b]
        listed = near[:, :LISTED]
        both = listed[a][:, :, None] == listed[b][:, None, :]
        earlier = (both & (listed[a] < cell["pivot"][0].as_py())[:, :, None]).any(axis=(1, 2))
        a, b = a[~earlier], b[~earlier]
        links = np.bincount(a, copies[b], len(near)) + np.bincount(b, copies[a], len(near))
        linked = np.flatnonzero(links)
        keys, first = cell["key"].combine_chunks(), _groups(len(near), a, b)
        return pa.table([keys.take(pa.array(linked)), links[linked].astype(np.int64), keys.take(pa.array(first[linked]))], schema=FOUND)

    return run


def _comparable(vector: str):
    """True for vectors that have a direction."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    return F.coalesce(F.col("label").isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def find_links(vectors: DataFrame) -> DataFrame:
    """``key, links, first`` of the cells, for distinct ``key, label, copies, embedding``."""
    count = vectors.count()
    number = min(max(FEWEST_PIVOTS, count // VECTORS_PER_PIVOT), MOST_PIVOTS)
    sample = [r["embedding"] for r in vectors.orderBy(F.xxhash64("key"), "key").limit(DRAWN * number).select("embedding").collect()]
    width = vectors.agg(F.max(F.size("embedding"))).first()[0] or 1
    sample = [v + [0] * (width - len(v)) for v in sample] or [[1.0] + [0.0] * (width - 1)]
    pivots = _spread(_unit(np.array(sample)), number)
    fields = "key string, label long, copies long, pivot long, near binary, vector binary"
    lengths = vectors.mapInArrow(_file_vectors(pivots, whole=False), fields).groupBy("label", "pivot").count()
    lengths = materialize(lengths.select("label", "pivot", F.ceil(F.col("count") / BLOCK).alias("blocks")))
    filed = vectors.mapInArrow(_file_vectors(pivots, whole=True), fields).join(lengths, ["label", "pivot"])
    filed = filed.withColumn("block", F.pmod(F.xxhash64("key"), "blocks"))
    cells = filed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    cells = cells.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("blocks", "other")
    element = "<f8" if "double" in vectors.schema["embedding"].dataType.simpleString() else "<f4"
    return cells.groupBy("label", "pivot", "low", "high").applyInArrow(_link_cell(element), "key string, links long, first string")


def near_vectors(vectors: DataFrame) -> DataFrame:
    """Per row of ``vec_id, embedding, label``: its links, its component and whether it stays."""
    hashes = [F.hex(F.xxhash64(F.lit(k), "embedding")) for k in (0, 1)]
    keyed = vectors.select("vec_id", "embedding", F.col("label").cast("long").alias("label"))
    keyed = keyed.withColumn("key", F.when(_comparable("embedding"), F.concat_ws("-", "label", *hashes)))
    tables = StoredTables(vectors.sparkSession, "near-vectors")
    repeated = keyed.filter("key IS NOT NULL").groupBy("key").agg(F.count("*").alias("copies")).filter("copies > 1")
    repeated = tables.keep(repeated)
    usable = keyed.filter("key IS NOT NULL")
    single = usable.join(repeated, "key", "left_anti").select("key", "label", F.lit(1).cast("long").alias("copies"), "embedding")
    merged = usable.join(repeated, "key").groupBy("key", "label", "copies").agg(F.first("embedding").alias("embedding"))
    found = tables.keep(find_links(single.unionByName(merged)))
    components = connected_components(found.select(F.col("key").alias("a"), F.col("first").alias("b")))
    links = found.groupBy("key").agg(F.sum("links").alias("links"))
    rows = keyed.select("vec_id", "key").join(links, "key", "left").join(repeated, "key", "left")
    rows = materialize(rows.join(components.withColumnRenamed("node", "key"), "key", "left").select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).cast("long").alias("n_links"),
        F.coalesce("component", "key").alias("component"),
    ))
    tables.remove()
    smallest = rows.filter("n_links > 0").groupBy("component").agg(F.min("vec_id").alias("smallest"))
    named = rows.join(smallest, "component", "left").select(
        "vec_id", "n_links", F.when(F.col("n_links") > 0, F.col("smallest")).otherwise(F.col("vec_id")).alias("component_id")
    )
    return named.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of all embeddings."""
    return near_vectors(table(spark, tables_dir, "embeddings"))
