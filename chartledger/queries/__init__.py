"""Predefined queries that run each job and report against a directory of input tables.

Each query is a function ``(spark, data_dir) -> DataFrame``. Queries that write create a new warehouse under
``spark.checkpoint.dir`` and return the data read back from it; the input directory is never modified.

Each ``<topic>_sql`` module holds the DuckDB reference SQL for the queries in ``<topic>``. The tests compare their
results.
"""
