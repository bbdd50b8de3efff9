"""Decode topic records and archive them in the events table."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicksieve.folders import Folder
from clicksieve.functions.clock import utc_date
from clicksieve.operators import wire
from clicksieve.operators.events import EVENT_FIELDS
from clicksieve.sources.tables import table_path
from clicksieve.streaming.job import await_all, default_query_name, start_query

DEFAULT_PARTITIONS = 1024


def event_rows(
    records: DataFrame,
    unit: wire.EpochUnit = "s",
    max_partitions: int = DEFAULT_PARTITIONS,
) -> DataFrame:
    """Decode topic records and return the valid events in the `ad_events` schema.

    Duplicates share a `record_id`, computed as `offset * max_partitions + partition`, so
    `max_partitions` must stay fixed for the lifetime of a table. An out-of-range partition or an
    overflow falls back to a negative hash, so that no record can fail the job.
    """
    if max_partitions < 1:
        raise ValueError("a topic has at least one partition")
    partition = F.col("partition_id")
    offset = F.col("record_offset")
    position_id = F.try_add(F.try_multiply(offset, F.lit(max_partitions)), partition)
    fallback_id = F.xxhash64(partition, offset, "received_at", "value").bitwiseOR(
        F.lit(-(2**63))
    )
    record_id = F.coalesce(
        F.when(partition.between(0, max_partitions - 1), position_id), fallback_id
    )
    events = wire.accepted(wire.decode_records(records, unit))
    return events.select(record_id.alias("record_id"), "received_at", *EVENT_FIELDS)


def archive_events(
    records: DataFrame,
    data_dir: str,
    checkpoint: str,
    unit: wire.EpochUnit = "s",
    trigger_interval: timedelta | None = None,
    max_partitions: int = DEFAULT_PARTITIONS,
) -> None:
    """Append events from a stream of topic records to `ad_events`, exactly once per batch.

    The table is partitioned by UTC arrival date, so late events never modify old partitions.
    """
    events = event_rows(records, unit, max_partitions)
    dated_events = events.withColumn("received_date", utc_date("received_at"))
    writer = (
        dated_events.writeStream.format("parquet")
        .partitionBy("received_date")
        .option("path", table_path(data_dir, "ad_events"))
    )
    checkpoint_dir = Folder(records.sparkSession, checkpoint)
    await_all(
        [
            start_query(
                writer,
                default_query_name("archive-events", checkpoint),
                checkpoint_dir,
                trigger_interval,
            )
        ]
    )
