"""Sliding-window and bucket detector pipelines, from raw records to sinks."""

from __future__ import annotations

import threading
from abc import abstractmethod
from collections.abc import Callable, Iterator
from dataclasses import dataclass, fields
from datetime import UTC, datetime, timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicksieve import schemas
from clicksieve.functions.clock import DAY, SECOND, to_interval_string, add_interval
from clicksieve.operators import counts, wire
from clicksieve.operators.events import EVENT_FIELDS
from clicksieve.operators.sessions import aggregate_bucket_sessions
from clicksieve.settings import DEFAULTS, DetectorSettings
from clicksieve.sinks.key_value import WriterFactory, deliver_entries, deliver_members
from clicksieve.sinks.lookup import LookupTable, build_lookup_requests
from clicksieve.sinks.membership import MembershipTable, build_set_additions
from clicksieve.sinks.registry import Registry
from clicksieve.sinks.tables import AppendTable
from clicksieve.sources.watching import UNLIMITED_FILE_AGE, file_stream_reader
from clicksieve.streaming.carried import SnapshotStateStore
from clicksieve.streaming.job import StreamJob, await_all, start_query

# A running detector stops listing staged files after this period to limit per-batch overhead.
_STAGING_RETENTION = DAY

_MAX_IDLE_BATCH_SECONDS = 30

_TOTAL_SCHEMA = "ip string, bucket_start timestamp, last_received timestamp"


@dataclass(frozen=True)
class DetectorPaths:
    """Checkpoint and output table locations for a detector."""

    checkpoint: str
    registry: str
    lookup: str
    quarantine: str
    totals: str
    sets: str

    @classmethod
    def under(cls, folder: str) -> DetectorPaths:
        """Build each path as a subdirectory of `folder`, named after its field."""
        return cls(*(f"{folder}/{field.name}" for field in fields(cls)))


class Detector(StreamJob):
    """Base job that decodes raw rows, aggregates by IP, applies the rules and writes the results.

    `decode` is one of the decoders in `operators.wire`. If `store` is set, results are also written
    to an external key-value store.
    """

    reads = ("topic_records",)

    def __init__(
        self,
        spark: SparkSession,
        paths: DetectorPaths,
        settings: DetectorSettings = DEFAULTS,
        decode: wire.Decoder = wire.decode_records,
        store: WriterFactory | None = None,
    ) -> None:
        super().__init__(spark, paths.checkpoint, settings)
        self.paths = paths
        self.decode = decode
        self.store = store

    @staticmethod
    @abstractmethod
    def count(events: DataFrame, settings: DetectorSettings = DEFAULTS) -> DataFrame:
        """Compute this detector's counts over stored events as if they all arrived at once."""


class SlidingDetector(Detector):
    """Applies the detection rules to sliding event-time windows.

    A window closes once event time passes its end by the allowed delay; events that arrive later
    are excluded from it. Closed windows are written to the registry, and flagged ones also to the
    lookup. Input that cannot be decoded is quarantined unchanged.

    Spark scans a source once per plan branch. To read and decode the input only once, one query
    stages it as a Parquet table in the checkpoint directory. A second query reads events and
    rejects from their own partitions and writes all outputs from a single copy of the state.
    """

    name = "sliding-detector"

    @cached_property
    def registry(self) -> Registry:
        """The registry of all closed windows."""
        return Registry(self.spark, self.paths.registry, self.settings.window)

    @cached_property
    def lookup(self) -> LookupTable:
        """The lookup table of entries for flagged windows."""
        return LookupTable(self.spark, self.paths.lookup)

    @staticmethod
    def count(events: DataFrame, settings: DetectorSettings = DEFAULTS) -> DataFrame:
        return counts.count_windows(events, settings.window)

    def start(
        self, raw_df: DataFrame, every: timedelta | None = None
    ) -> list[StreamingQuery]:
        """Start both queries. If `every` is None, wait for the staging query to finish first."""
        staged_df = self.stage(raw_df)
        staging_path = (self.checkpoint / "staged").create().path
        writer = (
            staged_df.writeStream.format("parquet")
            .partitionBy("kind")
            .option("path", staging_path)
        )
        reader = file_stream_reader(
            self.spark, UNLIMITED_FILE_AGE if every is None else 2 * _STAGING_RETENTION
        )
        results = self.plan(reader.schema(staged_df.schema).parquet(staging_path))
        staging_args = (self.query_name, self.checkpoint / "intake", every)
        window_args = (results, f"{self.query_name}-windows", every)
        if every is None:
            staging_query = start_query(writer, *staging_args)
            await_all([staging_query])
            return [staging_query, self.start_writing(*window_args)]

        # Process files staged by an earlier run before retention can expire them.
        window_query = self.start_writing(*window_args)
        try:
            window_query.processAllAvailable()
            writer_with_retention = writer.option(
                "retention", f"{_STAGING_RETENTION // SECOND}s"
            )
            return [start_query(writer_with_retention, *staging_args), window_query]
        except BaseException:
            window_query.stop()
            raise

    def stage(self, raw_df: DataFrame) -> DataFrame:
        """Decode each row into either event fields or a `rejected` struct, tagged by `kind`.

        Query progress reports the observed metrics `rejected_rows` and `latest_event` as `input`.
        """
        decoded = self.decode(raw_df)
        if self.settings.max_clock_lead is not None:
            decoded = wire.reject_future(decoded, self.settings.max_clock_lead)
        is_valid = F.col("reason").isNull()
        return decoded.select(
            *(F.when(is_valid, F.col(name)).alias(name) for name in EVENT_FIELDS),
            F.when(~is_valid, F.struct(*wire.rejected(decoded).columns)).alias(
                "rejected"
            ),
            F.when(is_valid, "event").otherwise("reject").alias("kind"),
        ).observe(
            "input",
            F.count("rejected").alias("rejected_rows"),
            F.max(F.unix_micros("unix_time")).alias("latest_event"),
        )

    def plan(self, staged_df: DataFrame) -> DataFrame:
        """Return the union of closed windows and rejected rows, which populate only `rejected`."""
        delay = to_interval_string(self.settings.allowed_delay)
        events = staged_df.filter("kind = 'event'").withWatermark("unix_time", delay)
        windows = counts.accumulate_windows(events, self.settings.window)
        rejects = staged_df.filter("kind = 'reject'").select("rejected")
        return windows.unionByName(rejects, allowMissingColumns=True)

    def preview(self, batch: DataFrame) -> None:
        windows = _select_windows(batch)
        if not windows.isEmpty():
            super().preview(windows)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        window_count, reject_count = batch.selectExpr(
            "count(ip)", "count(rejected)"
        ).first()
        if window_count:
            windows = _select_windows(batch)
            self.registry.append(windows, batch_id)
            self.lookup.put_windows(windows, batch_id, self.settings)
            if self.store:
                deliver_entries(
                    build_lookup_requests(windows, self.settings), self.store
                )
        if reject_count:
            rejects = batch.filter("rejected IS NOT NULL").select("rejected.*")
            AppendTable(self.spark, self.paths.quarantine, rejects.schema).append(
                rejects, batch_id
            )


def _select_windows(batch: DataFrame) -> DataFrame:
    return batch.filter("rejected IS NULL").drop("rejected")


class BucketDetector(Detector):
    """Applies the detection rules to the total for each IP and bucket after an idle timeout.

    Timeouts are based on `received_at`, so a replay produces the same totals as the live run.
    Closed totals are appended to a table, and their summaries are added to the two membership
    sets. Input that cannot be decoded is dropped.

    Late events are never dropped: they are merged into their total if it is still open, and
    otherwise start a new one. Spark's session windows would drop them, so open totals are kept
    in a state table, at the cost of rewriting it on every batch.
    """

    name = "bucket-detector"
    stateful = False

    @cached_property
    def totals(self) -> AppendTable:
        """The table of all closed totals."""
        return AppendTable(
            self.spark, self.paths.totals, f"{_TOTAL_SCHEMA}, {schemas.COUNTS}"
        )

    @cached_property
    def sets(self) -> MembershipTable:
        """The membership sets of summaries: one for all closed totals, one for flagged totals."""
        return MembershipTable(self.spark, self.paths.sets)

    @property
    def state(self) -> SnapshotStateStore:
        """The state store holding, per batch, the open totals and those the batch closed."""
        time_schema = "first_time timestamp, closes_at timestamp"
        return self.carried(
            "totals", f"{_TOTAL_SCHEMA}, {time_schema}, {schemas.ACCUMULATOR}"
        )

    @staticmethod
    def count(events: DataFrame, settings: DetectorSettings = DEFAULTS) -> DataFrame:
        return counts.count_buckets(events, settings.bucket_minutes)

    def plan(self, raw_df: DataFrame) -> DataFrame:
        return wire.accepted(self.decode(raw_df)).select("received_at", *EVENT_FIELDS)

    def take(self, batch: DataFrame, batch_id: int) -> None:
        """Write every batch, since checking whether it is empty would rescan the input."""
        self.write(batch, batch_id)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        settings = self.settings
        open_totals = _open_totals(self.state.before(batch_id)).drop("closes_at")
        totals = aggregate_bucket_sessions(
            batch, settings.bucket_minutes, settings.idle_gap, open_totals
        )
        closes_at = add_interval(
            "last_received", settings.idle_gap + settings.receipt_delay
        )
        totals = self.state.save(totals.withColumn("closes_at", closes_at), batch_id)
        idle_totals = totals.filter(_is_closed(totals)).dropna(subset="ip")
        closed_totals = counts.with_category_count(idle_totals).select(
            *self.totals.schema.names
        )
        if closed_totals.isEmpty():
            return
        if settings.preview:
            self.preview(closed_totals)
        additions = build_set_additions(closed_totals, settings)
        self.totals.append(closed_totals, batch_id)
        self.sets.add(additions, batch_id)
        if self.store:
            deliver_members(additions, self.store)


def _is_closed(totals: DataFrame) -> Column:
    """Return whether a total is closed as of the latest arrival time in `totals`."""
    (now_micros,) = totals.agg(F.max(F.unix_micros("last_received"))).first()
    return F.col("closes_at") <= F.timestamp_micros(F.lit(now_micros))


def _open_totals(totals: DataFrame) -> DataFrame:
    return (
        totals.filter(~_is_closed(totals)).dropna(subset="ip")
        if totals.inputFiles()
        else totals
    )


class WallClock:
    """A wall clock that can be advanced manually to avoid waiting in real time."""

    def __init__(self) -> None:
        self._lead = timedelta(0)

    def now(self) -> datetime:
        return datetime.now(UTC) + self._lead

    def advance(self, span: timedelta) -> None:
        self._lead += span


class WallClockBucketDetector(BucketDetector):
    """A bucket detector that times out totals using `clock`, even while the topic is idle.

    Events are stamped with their batch's processing time. A heartbeat row with a null IP is
    emitted every second to trigger batches when there are no events.
    """

    def __init__(self, *args, clock: WallClock | None = None, **kwargs) -> None:
        super().__init__(*args, **kwargs)
        self.clock = clock or WallClock()
        self._written = threading.Event()

    def plan(self, raw_df: DataFrame) -> DataFrame:
        rate_stream = (
            self.spark.readStream.format("rate").option("numPartitions", 1).load()
        )
        heartbeats = rate_stream.select(F.lit(None).cast("string").alias("ip"))
        return super().plan(raw_df).unionByName(heartbeats, allowMissingColumns=True)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        now = F.lit(self.clock.now())
        has_events = not batch.filter("ip IS NOT NULL").isEmpty()
        previous_state = self.state.before(batch_id)
        if (
            has_events
            or not _open_totals(previous_state)
            .filter(F.col("closes_at") <= now)
            .isEmpty()
        ):
            super().write(batch.withColumn("received_at", now), batch_id)
        self._written.set()

    def drain(
        self,
        raw_df: DataFrame,
        every: timedelta = SECOND,
        when_silent: Callable[[], None] | None = None,
    ) -> None:
        """Run until the input is idle and every total has closed.

        `when_silent` is called after each batch that has no input and leaves totals open.
        """
        (query,) = self.start(raw_df, every=every)
        try:
            for batch_id in _await_idle_batches(query):
                if _open_totals(self.state.before(batch_id + 1)).isEmpty():
                    # Stop between batches to avoid interrupting a write.
                    self._written.clear()
                    self._written.wait(_MAX_IDLE_BATCH_SECONDS)
                    return
                if when_silent:
                    when_silent()
        finally:
            query.stop()


def _await_idle_batches(query: StreamingQuery) -> Iterator[int]:
    """Poll the query and yield the ID of each batch that contained only heartbeats."""
    last_batch_id = None
    while not query.awaitTermination(0.1):
        progress = query.lastProgress
        if (
            progress is None
            or progress.batchId == last_batch_id
            or "addBatch" not in progress.durationMs
        ):
            continue
        *inputs, _heartbeats = progress.sources
        # Skip the first batch, which may just be a retry of one an earlier run left unfinished.
        if last_batch_id is not None and all(
            source.startOffset == source.endOffset for source in inputs
        ):
            yield progress.batchId
        last_batch_id = progress.batchId
