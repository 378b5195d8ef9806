"""Prepare a corpus of documents for training a language model.

Each stage takes the documents that the one before it kept, and all but the last return
them with the columns of ``documents``. Between stages the documents are stored as Parquet
in the session's shared checkpoint folder, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm import bpe_codec, exact_dedup, jaccard_join, language_id, source_mixing
from quotelake.llm.bpe_vocabulary import vocabulary_path
from quotelake.llm.stored_tables import StoredTables
from quotelake.llm.text_columns import table


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are in none of the languages the corpus has labels for."""
    return language_id.in_known_language(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.without_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return jaccard_join.one_per_group(docs)


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take words from each source by its weight."""
    return source_mixing.mixed_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace each text with its token ids, and count them."""
    encoded = bpe_codec.encode(docs, vocabulary_path(bpe_codec.VOCABULARY))
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("known_languages", known_languages),
    ("exact_copies", exact_copies),
    ("near_copies", near_copies),
    ("source_mix", source_mix),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. The returned table stays in the shared folder."""
    docs, before = table(spark, tables_dir, "documents"), None
    for name, stage in STAGES:
        stored = StoredTables(spark, name)
        docs = stored.keep(stage(spark, docs, tables_dir))
        if before:
            before.remove()
        before = stored
    return docs
