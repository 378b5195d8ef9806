"""Jobs: whole queries over a folder of quote tables, each ``(spark, tables_dir) -> DataFrame``."""
