"""Predefined queries over a directory of input tables.

Every query is a function ``(spark, data_dir)`` that returns a DataFrame; optional keyword arguments set its as-of
time, range or limits. Queries that write create a new store at ``store_root``, or in the session's shared directory
if it is omitted. To work with an existing store, use ``skyledger.plans``.

Each module has a companion ``*_sql`` module with the equivalent DuckDB SQL. The tests compare their results.
"""
