"""Predefined queries with the signature ``query(spark, data_dir)`` that read a directory of input tables.

Queries that persist data write to a new directory under ``spark.checkpoint.dir``. The ``*_sql``
modules provide independent DuckDB SQL reference implementations that the tests compare against.
"""
