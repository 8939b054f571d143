"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

A query applies operators or jobs to the store's tables (see ``clickmill.sources.tables``) and
returns a DataFrame. Source tables are read-only: a query that maintains its own tables writes them
to a new warehouse in the shared scratch directory and returns the final stored result.

Queries expressible in SQL have an equivalent DuckDB ``<query>.sql`` file in the same directory.
"""
