"""Predefined queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write output use a scratch directory. Each module has a companion ``_sql`` module
with equivalent DuckDB SQL, which the tests use as the reference implementation.
"""
