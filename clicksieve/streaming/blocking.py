"""Streaming jobs that throttle lookup writes and find clicks from blocklisted IPs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from clicksieve.functions.clock import DAY, HOUR, floor_div, to_micros
from clicksieve.operators import expiry
from clicksieve.operators.blocking import to_blocklist_intervals, with_covering_write
from clicksieve.operators.events import filter_complete, is_click
from clicksieve.session import cached
from clicksieve.settings import DEFAULTS, DetectorSettings
from clicksieve.sinks.lookup import LookupTable
from clicksieve.sinks.tables import AppendTable
from clicksieve.streaming.job import AppendingJob, StreamJob
from clicksieve.streaming.totals import deduplicate_stream

# Time range of one log partition, by row kind. A blocklist interval takes the smallest kind that
# fits its duration and is partitioned by start time, so it ends in that partition or the next.
_SPANS = {
    "click": to_micros(HOUR),
    "hour": to_micros(HOUR),
    "week": to_micros(7 * DAY),
    "era": to_micros(100 * 365 * DAY),
}
_LISTING_KINDS = ("hour", "week", "era")


class LookupCooldown(StreamJob):
    """Writes each key's first request to the lookup and rejects the rest until that entry expires.

    Requests must arrive in `written_at` order, within the allowed delay.
    """

    name = "lookup-cooldown"
    reads = ("lookup_writes",)

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        settings: DetectorSettings = DEFAULTS,
    ) -> None:
        super().__init__(spark, checkpoint, settings)
        self.lookup = LookupTable(spark, f"{output}/entries")
        self.demand = AppendTable(
            spark, f"{output}/demand", "lookup_key string, count bigint"
        )

    def plan(self, requests: DataFrame) -> DataFrame:
        effective_requests = expiry.filter_effective_requests(requests)
        return deduplicate_stream(
            effective_requests, ["write_id"], "written_at", self.settings.allowed_delay
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Append accepted requests and keep entries in state while they can still block a write."""
        state_store = self.carried(
            "standing", "lookup_key string, written_at timestamp, expires_at timestamp"
        )
        previous_state = state_store.before(batch_id)
        entries = self.lookup.table
        entries.append(expiry.resolve_first_writes(batch, previous_state), batch_id)
        self.demand.append(batch.groupBy("lookup_key").count(), batch_id)

        now_micros = batch.agg(F.max(F.unix_micros("written_at"))).first()[0]
        is_active = F.unix_micros("expires_at") > now_micros - to_micros(
            self.settings.allowed_delay
        )
        accepted = entries.read_commits(batch_id).select(previous_state.columns)
        state_store.save(previous_state.union(accepted).filter(is_active), batch_id)

    def report(self) -> DataFrame:
        """Return accepted and refused counts, total blocklisted time and latest entry per key."""
        ttl_seconds = F.unix_seconds("expires_at") - F.unix_seconds("written_at")
        accepted_count = F.count("write_id")
        return (
            self.lookup.read()
            .unionByName(self.demand.read(), allowMissingColumns=True)
            .groupBy("lookup_key")
            .agg(
                accepted_count.alias("accepted"),
                (F.sum("count") - accepted_count).alias("refused"),
                F.sum(ttl_seconds).alias("listed_seconds"),
                F.max_by("write_id", "written_at").alias("last_write_id"),
                F.max("expires_at").alias("expires_at"),
            )
        )


class BlockedClicks(AppendingJob):
    """Joins two streams to find clicks that arrive while their IP is blocklisted.

    Either stream may lag by any amount, so Spark's stream-stream join would need unbounded state
    and would pair every click from a hot IP with each of its blocklist intervals. Instead, both
    streams go to a log partitioned by kind and hour, and a batch reads only the hours it affects.
    Intervals over an hour are partitioned by week, and those over a week by "era" (100 years).
    """

    name = "blocked-clicks"
    reads = ("ad_events", "lookup_writes")
    stateful = False
    schema = "record_id bigint, ip string, category_id bigint, received_at timestamp, write_id bigint"

    def plan(self, events: DataFrame, requests: DataFrame) -> DataFrame:
        received_micros = F.unix_micros("received_at").alias("at")
        clicks = (
            filter_complete(events)
            .filter(is_click())
            .select("record_id", "ip", "category_id", received_micros)
        )
        intervals = to_blocklist_intervals(requests, self.settings.key_prefix)
        duration = F.col("until") - F.col("at")
        kind = F.coalesce(
            *(F.when(duration <= _SPANS[name], name) for name in _LISTING_KINDS)
        )
        slot_width = F.coalesce(
            *(F.when(F.col("kind") == name, width) for name, width in _SPANS.items())
        )
        return (
            clicks.withColumn("kind", F.lit("click"))
            .unionByName(intervals.withColumn("kind", kind), allowMissingColumns=True)
            .withColumn("slot", floor_div(F.col("at"), slot_width))
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        row_time = F.col("at")
        inclusive_end = F.coalesce(F.col("until") - 1, "at")
        with cached(batch):
            bounds = F.min(row_time).alias("first"), F.max(inclusive_end).alias("last")
            partitions = batch.groupBy("kind", "slot").agg(*bounds).collect()
            # New blocklist intervals may also match clicks from earlier batches.
            reprocess_hours = self._logged_hours(
                [p for p in partitions if p.kind != "click"]
            )
            if hours := reprocess_hours | {
                p.slot for p in partitions if p.kind == "click"
            }:
                min_time, max_time = min(p.first for p in partitions), max(
                    p.last for p in partitions
                )
                max_time = min(max_time, (max(hours) + 1) * _SPANS["click"] - 1)
                combined = batch.unionByName(
                    self._read_log(batch, reprocess_hours, hours)
                )
                clicks = combined.filter(
                    (F.col("kind") == "click") & row_time.between(min_time, max_time)
                )
                clicks = clicks.select("record_id", "ip", "category_id", row_time)
                blocked = with_covering_write(
                    clicks, combined.filter("kind != 'click'"), min_time, max_time
                )
                super().write(
                    blocked.withColumn("received_at", F.timestamp_micros(row_time)),
                    batch_id,
                )
            # A retried batch is logged twice, but the duplicates do not affect results.
            writer = batch.hint("rebalance", "kind", "slot").write.partitionBy(
                "kind", "slot"
            )
            writer.parquet((self.checkpoint / "seen").path, mode="append")

    def _logged_hours(self, time_ranges: list[Row]) -> set[int]:
        """Return the hours with logged clicks that overlap any range from `first` to `last`."""
        slot_width = _SPANS["click"]
        hour_ranges = [
            range(row.first // slot_width, row.last // slot_width + 1)
            for row in time_ranges
        ]
        if any(row.kind == "era" for row in time_ranges):
            slots = {"*"}
        else:
            slots = {hour for hours in hour_ranges for hour in hours}
        logged_hours = (
            int(path.rpartition("=")[2]) for path in self._logged("click", slots)
        )
        return {
            hour for hour in logged_hours if any(hour in hours for hours in hour_ranges)
        }

    def _logged(self, kind: str, slots: Iterable[int | str]) -> list[str]:
        log_dir = self.checkpoint / "seen" / f"kind={kind}"
        if not log_dir.exists():
            return []
        return [
            (log_dir / name).path
            for slot in slots
            for name in log_dir.glob(f"slot={slot}")
        ]

    def _read_log(
        self, template_df: DataFrame, click_hours: set[int], hours: set[int]
    ) -> DataFrame:
        """Read logged clicks in `click_hours` and blocklist intervals that may overlap `hours`."""
        paths = self._logged("click", click_hours)
        for kind in _LISTING_KINDS:
            slots = {hour * _SPANS["click"] // _SPANS[kind] for hour in hours}
            paths += self._logged(kind, slots | {slot - 1 for slot in slots})
        if not paths:
            return template_df.limit(0)
        reader = self.spark.read.schema(template_df.schema)
        return reader.option("basePath", (self.checkpoint / "seen").path).parquet(
            *paths
        )

    def covered_clicks(self) -> DataFrame:
        """Return deduplicated blocked clicks, each with its smallest matching `write_id`."""
        click_columns = ("record_id", "ip", "category_id", "received_at")
        return (
            self.table.read()
            .groupBy(*click_columns)
            .agg(F.min("write_id").alias("write_id"))
        )
