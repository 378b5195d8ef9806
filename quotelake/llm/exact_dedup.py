"""Exact deduplication of texts through cuckoo-filter indexes of their digests.

Texts are equal when they are the same without white space. Tasks merge the copies they
read through an index of live digests, so even a text that makes up a third of all rows
leaves each task as one row. The merged rows are dealt out by digest and merged again.

A NULL text counts as empty, and empty texts are copies of each other. Of equal texts the
longest stays, then the one with the smallest ``doc_id`` (NULL last); of rows alike in all
of this, one stays. An empty table gives an empty result. Columns of any name pass through.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.cuckoo_index import CuckooIndex
from quotelake.llm.text_columns import SPACES, table, text_of
from quotelake.operators.sizing import materialize

GROUP_FIELDS = "digest binary, n_code_points long, doc_id long, row long, copies long, alike long"


def text_digest(text: Column) -> Column:
    """SHA-256 of the text without white space, in UTF-8, as lower-case hex."""
    return F.sha2(F.regexp_replace(text, SPACES, "").cast("binary"), 256)


def _merge_copies(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per live digest: its best row, and the number of rows seen.

    Rows with zero copies withdraw their digest; they take effect after all others.
    """
    index = CuckooIndex()
    best: list[tuple] = []
    copies: list[int] = []
    alike: list[int] = []
    withdrawn: list[bytes] = []
    for frame in frames:
        ids = frame["doc_id"].astype("Int64")
        rows = zip(
            frame["digest"], frame["n_code_points"], ids.isna(), ids.fillna(0), frame["row"], frame["copies"], frame["alike"]
        )
        for digest, length, no_id, doc_id, row, n, same in rows:
            if not n:
                withdrawn.append(digest)
                continue
            rank = (-length, no_id, doc_id, row)
            at = index.find(digest)
            if at is None:
                index.insert(digest)
                best.append(rank)
                copies.append(n)
                alike.append(same)
                continue
            copies[at] += n
            if rank[:3] == best[at][:3]:
                alike[at] += same
            elif rank < best[at]:
                alike[at] = same
            best[at] = min(best[at], rank)
    for digest in withdrawn:
        index.delete(digest)
    live = [i for i, key in enumerate(index.keys) if key is not None]
    for start in range(0, len(live), 10_000):
        part = live[start : start + 10_000]
        yield pd.DataFrame(
            {
                "digest": [index.keys[i] for i in part],
                "n_code_points": [-best[i][0] for i in part],
                "doc_id": pd.array([None if best[i][1] else best[i][2] for i in part], dtype="Int64"),
                "row": [best[i][3] for i in part],
                "copies": [copies[i] for i in part],
                "alike": [alike[i] for i in part],
            }
        )


def copy_groups(signed: DataFrame, withdrawn: DataFrame | None = None) -> DataFrame:
    """Merge signed rows (``digest, n_code_points, doc_id, row``) into one row per text.

    ``alike`` counts the rows that equal the best one in length and id too. The digests in
    ``withdrawn`` (column ``digest``) are deleted from the index: their groups go.
    """
    merged = signed.select(
        "digest", "n_code_points", "doc_id", "row", F.lit(1).cast("long").alias("copies"), F.lit(1).cast("long").alias("alike")
    ).mapInPandas(_merge_copies, GROUP_FIELDS)
    if withdrawn is not None:
        nothing = [F.lit(0).cast("long").alias(c) for c in ("n_code_points", "doc_id", "row", "copies", "alike")]
        merged = merged.unionByName(withdrawn.select("digest", *nothing))
    return merged.repartition("digest").mapInPandas(_merge_copies, GROUP_FIELDS)


def sign(docs: DataFrame) -> DataFrame:
    """Digest, length and row number of every document, stored once."""
    text = text_of("text")
    return materialize(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.unhex(text_digest(text)).alias("digest"),
            F.length(text).cast("long").alias("n_code_points"),
            F.monotonically_increasing_id().alias("row"),
        )
    )


def exact_copies(docs: DataFrame) -> DataFrame:
    """Per document: the document that stays for its text, and the size of its group."""
    signed = sign(docs)
    groups = copy_groups(signed).filter("copies > 1").select(
        "digest", F.col("doc_id").alias("best_id"), F.col("row").alias("best_row"), "copies"
    )
    return signed.join(groups, "digest", "left").select(
        "doc_id",
        F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.col("best_id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("row") == F.col("best_row"), F.lit(True)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns."""
    groups = materialize(
        copy_groups(sign(docs)).select("digest", "n_code_points", F.col("doc_id").alias("best_id"), "alike")
    )
    text = text_of("text")
    whole = docs.select(  # the document travels as one column, so its names clash with none
        F.struct("*").alias("document"),
        F.unhex(text_digest(text)).alias("digest"),
        F.length(text).cast("long").alias("n_code_points"),
    )
    best = whole.join(groups, ["digest", "n_code_points"]).filter(F.col("document.doc_id").eqNullSafe(F.col("best_id")))
    kept = best.filter("alike = 1").select("document")
    if not groups.filter("alike > 1").isEmpty():
        kept = kept.union(best.filter("alike > 1").dropDuplicates(["digest"]).select("document"))
    return kept.select("document.*")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact-copy groups of every document."""
    return exact_copies(table(spark, tables_dir, "documents"))
