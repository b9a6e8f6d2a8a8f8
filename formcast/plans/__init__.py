"""Predefined queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is treated as read-only. Queries that run a job give it a new scratch directory under the session's
checkpoint directory. The ``*_sql`` modules provide DuckDB SQL reference implementations for the tests.
"""
