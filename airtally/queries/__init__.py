"""Predefined queries over a directory of landed tables, each a function of ``(spark, data_dir)``.

Queries that write use a working copy under ``spark.checkpoint.dir`` and never modify ``data_dir``.
Each module has a ``*_sql`` counterpart with the equivalent DuckDB SQL, used as a test reference.
"""
