"""Streaming jobs that detect abuse before its window closes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksieve import schemas
from clicksieve.functions import clock, rules
from clicksieve.operators import counts, screening, skew
from clicksieve.operators.events import filter_complete, filter_on_time
from clicksieve.operators.versions import WINDOW_KEY
from clicksieve.session import SMALL_SPLIT_CONF, cached
from clicksieve.streaming.job import AppendingJob, UpsertingJob

_BUCKET_KEY = ["ip", "bucket_start"]
_ARRIVAL_ORDER = ["received_at", "record_id"]


class LiveSuspects(UpsertingJob):
    """Maintains a table of the currently flagged windows, both open and closed."""

    name = "live-suspects"
    schema = f"ip string, window_start timestamp, {schemas.COUNTS}"
    keys = WINDOW_KEY

    def conf(self) -> dict[str, str]:
        return SMALL_SPLIT_CONF

    def plan(self, df: DataFrame) -> DataFrame:
        settings = self.settings
        events = filter_on_time(filter_complete(df), settings.clock_tolerance)
        watermarked = events.withWatermark(
            "unix_time", clock.to_interval_string(settings.revision_span)
        )
        windows = counts.with_category_count(
            counts.accumulate_windows(watermarked, settings.window)
        )
        is_unflagged = ~rules.is_flagged(settings.limits)
        # Only click-based flags can be retracted, so unflagged windows without clicks need no delete.
        candidates = windows.filter(~is_unflagged | (F.col("clicks") > 0))
        return candidates.select(
            *WINDOW_KEY, *counts.COUNT_COLUMNS, is_unflagged.alias("deleted")
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert flagged windows and delete stored windows that are no longer flagged.

        Keys of stored windows that can still change are kept in state to avoid scanning the table.
        """
        state_store = self.carried("listed", "ip string, window_start timestamp")
        join_keys = list(WINDOW_KEY)
        previous_state = state_store.before(batch_id)
        joined = batch.join(
            previous_state.withColumn("listed", F.lit(True)), join_keys, "left"
        )
        super().write(joined.filter("listed OR NOT deleted"), batch_id)

        changes = self.table.log.read_commits(batch_id)
        flagged = previous_state.join(changes, join_keys, "anti").union(
            changes.filter("NOT deleted").select(join_keys)
        )
        latest_start = flagged.select(F.max("window_start")).scalar()
        retention = self.settings.revision_span + self.settings.window.length
        is_open = F.col("window_start") >= clock.add_interval(latest_start, -retention)
        state_store.save(flagged.filter(is_open), batch_id)


class FirstAlerts(AppendingJob):
    """Appends an alert for the first record that takes a bucket over a limit.

    Only the event-rate and category rules raise alerts, since later events cannot retract them.
    Records are ordered by `received_at`, then `record_id`, and batches must arrive in that order.
    """

    name = "first-alerts"
    stateful = False
    schema = "ip string, bucket_start timestamp, rule string, record_id bigint, received_at timestamp"

    def conf(self) -> dict[str, str]:
        # Push down the rank limit so each task keeps only a bucket's first rows before the shuffle.
        max_rank = str(self.settings.limits.event_rate + 1)
        return SMALL_SPLIT_CONF | {
            "spark.sql.optimizer.windowGroupLimitThreshold": max_rank
        }

    def plan(self, df: DataFrame) -> DataFrame:
        bucket_start = clock.bucket_start("unix_time", self.settings.bucket_minutes)
        events = filter_on_time(filter_complete(df), self.settings.clock_tolerance)
        return events.select(
            "ip", bucket_start.alias("bucket_start"), "category_id", *_ARRIVAL_ORDER
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        state_store = self.carried(
            "buckets",
            "ip string, bucket_start timestamp, events bigint, category_ids array<bigint>",
        )
        with cached(self._advance(state_store.before(batch_id), batch)) as buckets:
            # Run this first to materialize the cache, which several alert stages read concurrently.
            now_micros, rate_exceeded = buckets.agg(
                F.max(F.unix_micros("last_received")), F.bool_or(_crosses_rate_limit())
            ).first()
            alerts = self._category_alerts(buckets)
            if rate_exceeded:
                alerts = alerts.unionByName(self._rate_alerts(buckets, batch))
            super().write(alerts, batch_id)
            state_store.save(self._still_open(buckets, now_micros), batch_id)

    def _advance(self, previous_state: DataFrame, batch: DataFrame) -> DataFrame:
        """Merge state and batch into per-bucket `events_before`, `new_events` and `sightings`.

        `sightings` holds the first record of each category, truncated after the one that exceeds
        the limit. Categories from earlier batches have null arrival fields, so they sort first.
        `needed` is the number of new events required to exceed the event-rate limit.
        """
        previous_categories = counts.explode_categories(previous_state, ["events"])
        first_seen = F.sort_array(F.collect_list(F.struct("arrival", "category_id")))
        return (
            batch.unionByName(previous_categories, allowMissingColumns=True)
            .groupBy(*_BUCKET_KEY, "category_id")
            .agg(
                F.sum("events").alias("events_before"),
                F.count("record_id").alias("new_events"),
                F.min(F.struct(*_ARRIVAL_ORDER)).alias("arrival"),
                F.max("received_at").alias("received_at"),
            )
            .groupBy(*_BUCKET_KEY)
            .agg(
                F.zeroifnull(F.sum("events_before")).alias("events_before"),
                F.sum("new_events").alias("new_events"),
                F.max("received_at").alias("last_received"),
                F.slice(first_seen, 1, self.settings.limits.categories_rate + 1).alias(
                    "sightings"
                ),
            )
            .withColumn(
                "needed", self.settings.limits.event_rate + 1 - F.col("events_before")
            )
        )

    def _category_alerts(self, buckets: DataFrame) -> DataFrame:
        first_over_limit = F.get("sightings", self.settings.limits.categories_rate)
        return (
            buckets.withColumn("arrival", first_over_limit.arrival)
            .select(*_BUCKET_KEY, F.lit("categories").alias("rule"), "arrival.*")
            .filter(F.col("record_id").isNotNull())
        )

    def _rate_alerts(self, buckets: DataFrame, batch: DataFrame) -> DataFrame:
        """Rescan the batch for the records that take their bucket over the event-rate limit."""
        max_rank = self.settings.limits.event_rate + 1
        # Include hot keys even if they have already alerted, so the join can handle their skew.
        target_buckets = buckets.select(*_BUCKET_KEY, "new_events", "needed").filter(
            _crosses_rate_limit() | (F.col("new_events") > skew.HOT_KEY_ROWS)
        )
        candidates = screening.filter_possible_matches(
            batch, buckets.filter(_crosses_rate_limit()).select(_BUCKET_KEY)
        )
        records = skew.join_back(
            candidates, target_buckets, _BUCKET_KEY, "new_events"
        ).filter(_crosses_rate_limit())
        return (
            skew.top_n_per_key(records, _BUCKET_KEY, _ARRIVAL_ORDER, max_rank)
            .filter(F.col("place") == F.col("needed"))
            .select(*_BUCKET_KEY, F.lit("event_rate").alias("rule"), *_ARRIVAL_ORDER)
        )

    def _still_open(self, buckets: DataFrame, now_micros: int) -> DataFrame:
        """Return the state of buckets that can still receive on-time events after `now_micros`."""
        settings = self.settings
        bucket_duration = settings.bucket_minutes * clock.MINUTE
        retention = bucket_duration + settings.clock_tolerance + settings.receipt_delay
        return buckets.filter(
            F.unix_micros("bucket_start") >= now_micros - clock.to_micros(retention)
        ).select(
            *_BUCKET_KEY,
            (F.col("events_before") + F.col("new_events")).alias("events"),
            F.col("sightings.category_id").alias("category_ids"),
        )


def _crosses_rate_limit() -> Column:
    """Return whether one of a bucket's new events takes it over the event-rate limit."""
    return F.col("needed").between(1, F.col("new_events"))
