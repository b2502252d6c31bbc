"""Predefined queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

Queries that depend on thresholds accept optional `settings`. Queries that write files accept an
optional `output_dir`; by default they write to a new directory under `spark.checkpoint.dir` and
log its path. Where a query can be expressed in plain SQL, `sql/<query>.sql` is the reference
implementation that the tests compare it against.
"""
