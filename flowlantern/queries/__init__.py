"""Predefined queries with the signature ``query(spark, data_dir) -> DataFrame``.

``data_dir`` holds the input tables as ``<name>.parquet``. Queries that persist output write it
to a new folder under ``spark.checkpoint.dir``. The ``*_SQL`` constants are brute-force DuckDB
reference implementations over the same tables; the tests compare their results with Spark's.
"""
