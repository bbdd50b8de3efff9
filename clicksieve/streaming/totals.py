"""Running totals that remain correct under at-least-once delivery."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksieve.folders import Folder
from clicksieve.functions import rules
from clicksieve.functions.categories import category_count
from clicksieve.functions.clock import (
    bucket_eviction_window,
    bucket_start,
    to_interval_string,
)
from clicksieve.operators import counts
from clicksieve.operators.events import filter_complete, filter_on_time
from clicksieve.operators.sketches import frequent_items
from clicksieve.schemas import COUNTS
from clicksieve.session import SMALL_SPLIT_CONF, cached
from clicksieve.settings import DEFAULTS, DetectorSettings
from clicksieve.streaming.carried import SnapshotStateStore
from clicksieve.streaming.job import StreamJob, UpsertingJob

# Tracking the state row count adds a read before each write, which is costly when every input row
# has a state row. Set this to true in the session to get `numRowsTotal` in the job's progress.
TRACK_STATE_ROWS_KEY = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"


def deduplicate_stream(
    stream: DataFrame,
    keys: Sequence[str],
    time_col: str | None = None,
    retention: timedelta | None = None,
) -> DataFrame:
    """Deduplicate a stream on `keys`, across batches and restarts.

    If `time_col` is given, duplicates must also match on it. A key is then evicted once event time
    advances by `retention`, and older rows are dropped. Otherwise, state is kept indefinitely.
    """
    if time_col is None:
        return stream.dropDuplicates(list(keys))
    return stream.withWatermark(time_col, to_interval_string(retention)).dropDuplicates(
        [*keys, time_col]
    )


def accumulate_buckets(events: DataFrame, minutes: int) -> DataFrame:
    """Aggregate stream counts by `ip` and `bucket_start`, with a `window` for state eviction."""
    start = bucket_start("unix_time", minutes).alias("bucket_start")
    buckets = events.groupBy("ip", start, bucket_eviction_window("unix_time", minutes))
    return counts.with_category_count(buckets.agg(*counts.accumulator())).drop(
        "category_ids"
    )


class DeduplicatedBuckets(UpsertingJob):
    """Upserts counts and a bot flag for each open or closed bucket, deduplicated on `record_id`."""

    name = "deduplicated-buckets"
    schema = f"ip string, bucket_start timestamp, {COUNTS}, flagged boolean"
    keys = ("ip", "bucket_start")

    def conf(self) -> dict[str, str]:
        return {TRACK_STATE_ROWS_KEY: "false"}

    def plan(self, df: DataFrame) -> DataFrame:
        settings = self.settings
        events = filter_on_time(filter_complete(df), settings.clock_tolerance).drop(
            "received_at"
        )
        deduped = deduplicate_stream(
            events, ["record_id"], "unix_time", settings.revision_span
        )
        buckets = accumulate_buckets(deduped, settings.bucket_minutes)
        return buckets.withColumn("flagged", rules.is_flagged(settings.limits)).drop(
            "window"
        )


class LifetimeTotals(UpsertingJob):
    """Merges per-batch partial aggregates into one running total per IP address.

    A partial aggregate may be replayed at any time, so deduplication state is never evicted.
    """

    name = "lifetime-totals"
    reads = ("partial_counts",)
    schema = f"ip string, {COUNTS}, first_bucket timestamp, last_bucket timestamp"
    keys = ("ip",)

    def plan(self, partials: DataFrame) -> DataFrame:
        deduped = deduplicate_stream(partials, ["batch_id", "ip", "bucket_start"])
        return (
            counts.explode_categories(deduped)
            .groupBy("ip")
            .agg(
                *(F.sum(name).alias(name) for name in counts.ADDITIVE_COLUMNS),
                category_count(F.collect_set("category_id")).alias("categories"),
                F.min("bucket_start").alias("first_bucket"),
                F.max("bucket_start").alias("last_bucket"),
            )
        )


class HeavyAddresses(StreamJob):
    """Tracks a stream's heavy-hitter IPs in a frequent-items summary of `capacity` rows."""

    name = "heavy-addresses"
    stateful = False

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        settings: DetectorSettings = DEFAULTS,
        capacity: int = 2000,
    ) -> None:
        super().__init__(spark, checkpoint, settings)
        self.capacity = capacity
        self.summary = SnapshotStateStore(
            Folder(spark, output),
            "ip string, events_estimate bigint, total_events bigint",
        )

    def conf(self) -> dict[str, str]:
        return SMALL_SPLIT_CONF

    def plan(self, df: DataFrame) -> DataFrame:
        return filter_complete(df).select("ip")

    def write(self, batch: DataFrame, batch_id: int) -> None:
        previous_summary = self.summary.before(batch_id)
        merged = (
            batch.withColumn("events_estimate", F.lit(1))
            .unionByName(previous_summary, allowMissingColumns=True)
            .groupBy("ip")
            .agg(
                F.sum("events_estimate").alias("events_estimate"),
                F.max("total_events").alias("total_before"),
                F.count_if(F.col("total_events").isNull()).alias("new_events"),
            )
        )
        with cached(merged):
            (total,) = merged.agg(
                F.zeroifnull(F.max("total_before")) + F.sum("new_events")
            ).first()
            heavy_hitters = frequent_items(
                merged, "ip", "events_estimate", self.capacity
            )
            self.summary.save(
                heavy_hitters.withColumn("total_events", F.lit(total)), batch_id
            )

    def above(self, share: float) -> DataFrame:
        """Return every IP address with more than `share` of all events so far.

        Estimates undercount by at most 1/`capacity` of all events, so the result may include
        false positives within that margin below `share`.
        """
        max_error = 1 / self.capacity
        if share <= max_error:
            raise ValueError(
                f"a summary of {self.capacity} rows resolves only shares over {max_error}"
            )
        min_events = (share - max_error) * F.col("total_events")
        return self.summary.latest().filter(F.col("events_estimate") >= min_events)
