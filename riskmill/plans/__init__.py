"""Batch jobs. Each takes a SparkSession and the landing directory, and returns a DataFrame.

A job that writes files also takes ``output_dir``. Rerunning it with the same directory overwrites
its previous output; without the argument it writes to a new directory under the shared one.

Each ``*_sql`` module holds DuckDB reference queries that tests compare with the matching jobs.
"""
