"""Predefined jobs over a folder of Parquet tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that modify tables write to an isolated store in the shared scratch folder and return the data they
wrote; ``data_dir`` is read-only. Each module has a companion ``*_sql`` module with equivalent DuckDB SQL,
which the tests use as a reference implementation.
"""
