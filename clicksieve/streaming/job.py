"""Base classes and helpers for starting streaming queries, awaiting them and writing batches."""

from __future__ import annotations

import zlib
from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping
from contextlib import nullcontext
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clicksieve.folders import Folder
from clicksieve.functions.clock import to_interval_string
from clicksieve.operators.events import filter_complete
from clicksieve.operators.skew import portioned_shuffles
from clicksieve.session import TUNING_CONF, cached, default_conf, is_local
from clicksieve.settings import DEFAULTS, DetectorSettings
from clicksieve.sinks.tables import AppendTable, KeyedTable
from clicksieve.streaming.carried import SnapshotStateStore

STREAM_CONF = {
    **TUNING_CONF,
    # Keep state on executor disks instead of the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Without this, every event of a hot IP is shuffled to the task that holds its session.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# A long-running job uploads only each batch's changelog and takes snapshots in the background.
# An availableNow job exits before those snapshots are taken, so every restart would replay all
# changelogs since the first run. Such a job therefore uploads a snapshot with each batch.
CONTINUOUS_CONF = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true"
}

# On a local disk Hadoop already keeps a checksum beside each file, and Spark's default file
# manager starts several child processes for every rename.
LOCAL_DISK_CONF = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}

PREVIEW_ROWS = 10


class StreamJob(ABC):
    """Base class for jobs that pass each micro-batch of a streaming `plan` to `write`.

    Spark retries a batch that fails before it is committed to the checkpoint, so `write` must be
    idempotent. Outputs are versioned by batch ID, which ties them to their checkpoint: to
    reprocess from scratch, use new paths for both.

    Attributes:
        reads: The standard tables whose schemas the job's input streams follow.
        stateful: Whether the plan keeps state in Spark. If so, batches are cached, since each
            action would update the state again. Stateless batches are raw input and cheaper
            to read twice.
    """

    name: str
    reads: tuple[str, ...] = ("ad_events",)
    stateful = True
    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        checkpoint: str,
        settings: DetectorSettings = DEFAULTS,
    ):
        self.spark = spark
        self.checkpoint = Folder(spark, checkpoint)
        self.settings = settings
        self.query_name = settings.query_name or default_query_name(
            self.name, checkpoint
        )
        self._carried: dict[str, SnapshotStateStore] = {}
        self._batch_rows = 0

    @abstractmethod
    def plan(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame to write."""

    @abstractmethod
    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Write a non-empty micro-batch.

        Do not self-join a stateful batch: one side may miss the cache.
        """

    def conf(self) -> dict[str, str]:
        """Return extra Spark config defaults for this job. Session settings take precedence."""
        return {}

    def expect(self, batch_rows: int) -> None:
        """Size shuffles for `batch_rows` input rows, even if the session sets fewer partitions.

        Call this before the first start: the checkpoint fixes the number of state partitions.
        """
        self._batch_rows = batch_rows

    def preview(self, batch: DataFrame) -> None:
        """Print the first rows of a batch without truncation."""
        batch.show(PREVIEW_ROWS, truncate=False)

    def start(
        self, *streams: DataFrame, every: timedelta | None = None
    ) -> list[StreamingQuery]:
        """Start the job with trigger interval `every`, or an availableNow trigger if it is None.

        Returns the job's queries, beginning with the one that reads the input.
        """
        return [self.start_writing(self.plan(*streams), self.query_name, every)]

    def run(
        self, *streams: DataFrame, every: timedelta | None = None
    ) -> list[StreamingQuery]:
        """Start the job, await termination and propagate any failure."""
        # A query copies the config at startup, but its file sources keep reading the session's.
        with default_conf(self.spark, TUNING_CONF | self.conf()):
            queries = self.start(*streams, every=every)
            await_all(queries)
        return queries

    def start_writing(
        self, df: DataFrame, name: str, every: timedelta | None
    ) -> StreamingQuery:
        """Start the query that passes each micro-batch of `df` to `write`."""
        writer = df.writeStream.outputMode(self.output_mode).foreachBatch(self.take)
        checkpoint = self.checkpoint / "query"
        return start_query(
            writer, name, checkpoint, every, self.conf(), self._batch_rows
        )

    def watermark(self) -> Column:
        """Read the watermark from the checkpoint. A query reports it only right after new input."""
        commits = self.checkpoint / "query" / "commits"
        paths = [
            (commits / name).path
            for name in sorted(commits.glob("[0-9]*"), key=int)[-1:]
        ]
        last_commit = self.spark.read.json(paths, "nextBatchWatermarkMs bigint")
        return F.timestamp_millis(
            F.lit(last_commit.agg(F.max("nextBatchWatermarkMs")).first()[0])
        )

    def carried(self, name: str, schema: str) -> SnapshotStateStore:
        """Get or create the named state store in this job's checkpoint."""
        if name not in self._carried:
            self._carried[name] = SnapshotStateStore(self.checkpoint / name, schema)
        return self._carried[name]

    def take(self, batch: DataFrame, batch_id: int) -> None:
        """Write a micro-batch, previewing it first if enabled. Empty batches are skipped."""
        with cached(batch) if self.stateful else nullcontext():
            # count() fully evaluates every partition once, which is what commits its state.
            has_rows = batch.count() > 0 if self.stateful else not batch.isEmpty()
            if has_rows:
                if self.settings.preview:
                    self.preview(batch)
                self.write(batch, batch_id)


class AppendingJob(StreamJob):
    """A job that appends each result row exactly once to a `table` with the given `schema`."""

    schema: str

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        settings: DetectorSettings = DEFAULTS,
    ) -> None:
        super().__init__(spark, checkpoint, settings)
        self.table = AppendTable(spark, output, self.schema)

    def watermarked(self, df: DataFrame) -> DataFrame:
        """Filter to complete events and apply a watermark with the allowed delay."""
        return filter_complete(df).withWatermark(
            "unix_time", to_interval_string(self.settings.allowed_delay)
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        self.table.append(batch, batch_id)


class UpsertingJob(StreamJob):
    """A job that upserts results into `table` on `keys`, keeping the latest row per key."""

    output_mode = "update"
    schema: str
    keys: tuple[str, ...]

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        settings: DetectorSettings = DEFAULTS,
    ) -> None:
        super().__init__(spark, checkpoint, settings)
        self.table = KeyedTable(spark, output, self.schema, self.keys)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch, batch_id)


def default_query_name(job_name: str, checkpoint: str) -> str:
    """Append a checkpoint path hash to `job_name`, so one session can run several instances."""
    return f"{job_name}-{zlib.crc32(checkpoint.encode()):08x}"


def start_query(
    writer: DataStreamWriter,
    name: str,
    checkpoint: Folder,
    every: timedelta | None,
    conf: Mapping[str, str] | None = None,
    batch_rows: int = 0,
) -> StreamingQuery:
    """Start a query with this library's config defaults. Session settings take precedence.

    The shuffle partition count is raised above the session's if batches of `batch_rows` need it.
    """
    spark = checkpoint.spark
    defaults = dict(STREAM_CONF)
    if every is not None:
        defaults |= CONTINUOUS_CONF
    if is_local(spark):
        defaults |= _local_conf(checkpoint)
    defaults |= conf or {}

    trigger = (
        {"availableNow": True}
        if every is None
        else {"processingTime": to_interval_string(every)}
    )
    with default_conf(spark, defaults), portioned_shuffles(spark, batch_rows):
        return (
            writer.queryName(name)
            .trigger(**trigger)
            .start(checkpointLocation=checkpoint.path)
        )


def _local_conf(checkpoint: Folder) -> dict[str, str]:
    """Return settings that speed up query startup and commits in local mode."""
    # Each partition has its own state stores. Spark's default of 200 would overload one machine.
    conf = {
        "spark.sql.shuffle.partitions": str(
            checkpoint.spark.sparkContext.defaultParallelism
        )
    }
    return conf | LOCAL_DISK_CONF if checkpoint.uri().startswith("file:") else conf


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its exception."""
    running = []
    try:
        running.extend(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()
