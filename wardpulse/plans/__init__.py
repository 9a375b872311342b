"""Predefined queries over a directory of Parquet tables.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write
files use scratch storage and return the written data. Each query module has a matching ``*_sql``
module that computes the same results in DuckDB SQL, independently of the Spark code.
"""
