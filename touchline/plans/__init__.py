"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that persist data write to a new directory under ``spark.checkpoint.dir``. To set the output
path, call the underlying job directly. For a module ``x``, the companion ``x_sql`` holds equivalent
DuckDB queries that the tests use as a reference.
"""
