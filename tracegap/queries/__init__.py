"""Analyses and jobs, each a function that takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the input tables as ``<name>.parquet``. Queries that write tables use a new
directory under ``spark.checkpoint.dir`` and return the data read back from it. The ``.sql`` files
next to the queries are plain SQL reference implementations that the tests compare results against.
"""
