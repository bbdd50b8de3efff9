"""Shared reader options for streaming file sources."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

from clicksieve.functions.clock import SECOND

UNLIMITED_FILE_AGE = timedelta(days=1000 * 365)


def file_stream_reader(
    spark: SparkSession, max_age: timedelta = UNLIMITED_FILE_AGE
) -> DataStreamReader:
    """Return a stream reader that, by default, reads every file regardless of modification time.

    Spark normally skips files modified more than a week before the newest one. A shorter `max_age`
    restores such a cutoff, which lets the stream evict older entries from its seen-files cache.
    """
    return spark.readStream.option("maxFileAge", f"{max_age // SECOND}s")
