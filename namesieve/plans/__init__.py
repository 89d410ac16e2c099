"""Predefined queries over a data directory containing the tables in ``sources.tables``.

Each query is a function of ``(spark, data_dir)``. Queries that write output use a new subdirectory
of the shared directory. The ``*_SQL`` constant next to a query is its plain DuckDB SQL equivalent;
the tests compare their results.
"""
