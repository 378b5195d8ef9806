"""Batch readers for the quote tables, one Parquet dataset per table.

Every reader returns a lazy DataFrame over the whole table; Catalyst prunes columns and
pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

QUOTE_TABLES = ("watchlist", "quote_polls", "quote_messages", "lake_objects", "lake_loads", "raw_quotes")


def table_path(tables_dir: str, name: str) -> str:
    """Location of one table inside a folder of ``{name}.parquet`` datasets."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table by name from a folder of Parquet datasets."""
    return spark.read.parquet(table_path(tables_dir, name))


def watchlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "watchlist")


def quote_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "quote_polls")


def quote_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "quote_messages")


def lake_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lake_objects")


def lake_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lake_loads")


def raw_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_quotes")
