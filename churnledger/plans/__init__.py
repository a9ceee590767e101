"""Batch jobs.

Each job is a function that takes a SparkSession, a data directory and keyword options. Monetary
columns are returned as doubles; persisted tables keep exact decimals. Jobs that write tables take
an `output_dir`. Reuse it to resume or repeat a run; by default each run writes to a new directory
under spark.checkpoint.dir.

The files in `sql/` contain equivalent DuckDB queries, and the tests compare the results.
"""
