"""Workspace jobs and predefined queries over a directory of Parquet tables.

Each query takes ``(spark, sf_dir)``, where ``sf_dir`` contains the tables defined in
``spinney.sources.tables``. Queries that write files also take ``output``, which defaults to a new
scratch directory. The ``*_SQL`` constant next to a query is its DuckDB equivalent; the tests compare
their results.
"""
