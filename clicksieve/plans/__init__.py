"""Predefined queries over a directory of the standard tables (see `clicksieve.schemas`).

Each query takes `(spark, data_dir)` and returns a DataFrame; those that depend on limits, windows
or TTLs also take `settings`. Anything a query writes goes to a new directory under
`spark.checkpoint.dir`, and streaming jobs replay the stored tables as their source. To run the same
jobs against persistent paths, see `clicksieve.cli`.

Unless documented otherwise, queries drop events with missing fields, do not deduplicate redelivered
records, and compare IP addresses by exact string match.

Where a result can be specified exactly, a `<QUERY>_SQL` constant next to the query provides a
simple, unoptimized DuckDB reference implementation for the default settings. Tests compare the two.
"""
