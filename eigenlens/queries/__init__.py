"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

A data directory contains the tables of ``eigenlens.sources.tables`` as ``<name>.parquet``. Queries that
run a job write to a scratch directory, which is kept until the application exits, and return the output
read back from it. The ``*_sql`` modules provide equivalent DuckDB SQL to cross-check the results.
"""
