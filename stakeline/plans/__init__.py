"""Predefined queries: each takes a SparkSession and an input directory and returns a DataFrame.

The input directory is treated as read-only. Plans that write data use a new directory under
``spark.checkpoint.dir``. Each module has a ``*_sql`` counterpart with equivalent DuckDB SQL,
and the tests compare their results.
"""
