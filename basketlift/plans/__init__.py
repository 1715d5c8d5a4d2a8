"""Predefined analyses that run on a data directory with the default settings.

Every function takes `(spark, data_dir)` and returns a DataFrame. Functions that run a full job write its output to a
new directory under `spark.checkpoint.dir`; call the job in `basketlift.jobs` directly to choose the output path. Each
module has a matching `_sql` module with equivalent DuckDB queries, which the tests use as a reference.
"""
