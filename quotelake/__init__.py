"""Stock-quote analytics on Spark: ingest, lake, raw/bronze/silver layers and gold models."""

__version__ = "0.1.0"
