"""Ingest incoming log files by publishing their lines as topic records."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicksieve.folders import Folder
from clicksieve.operators.wire import wrap_in_envelope, split_lines
from clicksieve.sources.topics import Topic
from clicksieve.streaming.job import await_all, default_query_name, start_query

PUBLISHED_SCHEMA = (
    "file_id bigint, line_no bigint, record_offset bigint, received_at timestamp, value binary, "
    "partition_id int"
)


def lines_to_records(lines: DataFrame, num_partitions: int = 3) -> DataFrame:
    """Wrap each `line` in an envelope record, regardless of its content.

    Lines are hash-partitioned individually, so even a single huge file is distributed evenly. In a
    folder topic, where no broker assigns offsets, the hash also serves as the record offset.
    """
    line_hash = F.xxhash64("file_id", "line_no")
    partition = F.pmod(line_hash, F.lit(num_partitions))
    return lines.select(
        "file_id",
        "line_no",
        line_hash.alias("record_offset"),
        "received_at",
        wrap_in_envelope(F.col("line")).cast("binary").alias("value"),
        partition.cast("int").alias("partition_id"),
    )


def publish_lines(
    files: DataFrame,
    topic: Topic,
    checkpoint: str,
    num_partitions: int = 3,
    every: timedelta | None = None,
) -> None:
    """Publish lines from a stream of log files that each fit in one row, such as archived logs.

    For a folder of arbitrarily large files, use `streaming.follow`.
    A restart resumes with unprocessed files. Delivery is exactly-once for a folder topic; a broker
    may receive a batch's lines again if the job fails mid-batch.
    """
    writer = topic.writer(lines_to_records(split_lines(files), num_partitions))
    checkpoint_dir = Folder(files.sparkSession, checkpoint)
    await_all(
        [
            start_query(
                writer,
                default_query_name("publish-lines", checkpoint),
                checkpoint_dir,
                every,
            )
        ]
    )
