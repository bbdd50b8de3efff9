"""Replay stored rows through a streaming job, one delivery (input batch) at a time."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksieve.functions.clock import DAY, intervals_since_epoch
from clicksieve.session import (
    SMALL_SPLIT_CONF,
    default_conf,
    scratch_folder,
    unsorted_writes,
    write_parquet,
)
from clicksieve.sources.watching import file_stream_reader

# Small row groups let several tasks read a delivery in parallel, even if it is a single file.
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.row.count.limit": "30000"}

# A task keeps one file open per delivery. It falls back to sorting only above this limit,
# and even then sorts at most one small input split.
_MAX_CONCURRENT_WRITERS = 64

# The DataSource V2 Parquet reader can get row counts from file footers without scanning rows.
_AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


class Replay:
    """Partitions rows into deliveries in one pass, then moves each into a watched folder in turn.

    Each iteration publishes the next delivery and yields a stream over that folder. Running a job
    on each stream therefore stops and restarts it between deliveries:

        for stream in Replay.daily(records, "received_at"):
            detector.run(stream)
    """

    def __init__(self, df: DataFrame, delivery: Column, name: str = "inbox") -> None:
        """Stage `df` for publishing to folder `name`, ascending by the integer `delivery`."""
        folder = scratch_folder(df.sparkSession, "replay")
        self._spark = df.sparkSession
        self._schema = df.schema
        self._waiting = folder / "waiting"
        self._inbox = folder / "delivered" / name
        (self._inbox / "start").create()
        with_delivery = df.withColumn("delivery", delivery)
        with (
            default_conf(self._spark, SMALL_SPLIT_CONF),
            unsorted_writes(self._spark, _MAX_CONCURRENT_WRITERS),
        ):
            write_parquet(
                with_delivery,
                self._waiting.path,
                ["delivery"],
                _SMALL_ROW_GROUP_OPTIONS,
            )

    @classmethod
    def daily(cls, df: DataFrame, time_col: str, name: str = "inbox") -> Replay:
        """Create a replay with one delivery per UTC date of `time_col`, oldest first."""
        return cls(df, intervals_since_epoch(time_col, DAY), name)

    @property
    def path(self) -> str:
        """A glob matching the deliveries published so far."""
        return (self._inbox / "*").path

    def most_rows(self) -> int:
        """Return the row count of the largest pending delivery."""
        with default_conf(self._spark, _AGGREGATE_PUSHDOWN_CONF):
            pending = self._spark.read.schema("delivery bigint").parquet(
                self._waiting.path
            )
            return (
                pending.groupBy("delivery")
                .count()
                .agg(F.zeroifnull(F.max("count")))
                .first()[0]
            )

    def batches(self) -> Iterator[tuple[str, DataFrame]]:
        """Publish each pending delivery and yield its name and rows."""
        delivery_ids = [
            int(name.partition("=")[2]) for name in self._waiting.glob("delivery=*")
        ]
        for name in map(str, sorted(delivery_ids)):
            (self._waiting / f"delivery={name}").move_to(self._inbox / name)
            yield name, self._spark.read.schema(self._schema).parquet(
                (self._inbox / name).path
            )

    def __iter__(self) -> Iterator[DataFrame]:
        return (self._stream() for _ in self.batches())

    def dated(self) -> Iterator[tuple[date, DataFrame]]:
        """Iterate over a `daily` replay, yielding each delivery's date with the stream."""
        return (
            (date(1970, 1, 1) + int(name) * DAY, self._stream())
            for name, _ in self.batches()
        )

    def _stream(self) -> DataFrame:
        return file_stream_reader(self._spark).schema(self._schema).parquet(self.path)
