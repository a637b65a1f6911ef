"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

A query runs one model, report or job over the full input tables and returns a DataFrame.
The data directory is never modified; each query writes to its own scratch warehouse. The
``sql`` directory holds independent DuckDB reference queries that define the expected results.
"""
