"""Predefined queries over a directory of the standard tables.

Each query is a function of `(spark, data_dir)` that returns a DataFrame. Queries that write results
also accept an `output` directory, where a rerun overwrites them; the default is a new directory
under `spark.checkpoint.dir`. The `*_sql` modules provide DuckDB reference implementations that the
tests compare against.
"""
