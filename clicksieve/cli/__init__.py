"""CLI commands. Run one with `python -m clicksieve.cli.<name>` or pass its file to `spark-submit`.

detect    Run a detector on a topic or log folder (also available as `python -m clicksieve`)
publish   Publish complete or growing JSON-lines logs to a topic
load      Load JSON-array logs into an events table
archive   Archive a topic to the events table
watch     Run an auxiliary streaming job
maintain  Run a batch job on a detector's tables: backfill, recover, rebuild, compact, train
purge     Rewrite a store without the rows older than the retention period
query     Run a predefined query
"""
