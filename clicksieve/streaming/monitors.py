"""Streaming jobs that monitor traffic: closed visits, hourly bot share and late events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicksieve.functions import clock, rules
from clicksieve.operators.events import filter_complete
from clicksieve.operators.sessions import sessionize_events
from clicksieve.schemas import ACCUMULATOR, SCHEMAS
from clicksieve.session import SMALL_SPLIT_CONF
from clicksieve.streaming.job import AppendingJob
from clicksieve.streaming.totals import accumulate_buckets


class ClosedVisits(AppendingJob):
    """Appends each visit (session) once the watermark passes its last event plus the idle gap."""

    name = "closed-visits"
    schema = f"ip string, first_time timestamp, last_time timestamp, {ACCUMULATOR}"

    def conf(self) -> dict[str, str]:
        # Sessionization sorts each task's input twice. Events take only a few bytes each on disk,
        # so a default-sized split holds enough of them to spill in both sorts.
        return SMALL_SPLIT_CONF

    def plan(self, events: DataFrame) -> DataFrame:
        return sessionize_events(self.watermarked(events), self.settings.idle_gap)


class HourlyBotShare(AppendingJob):
    """Appends each closed hourly window, with the share of its events in flagged buckets."""

    name = "hourly-bot-share"
    schema = (
        "hour_start timestamp, events bigint, clicks bigint, flagged_buckets bigint, "
        "bot_events bigint, bot_clicks bigint, bot_share double"
    )

    def conf(self) -> dict[str, str]:
        return SMALL_SPLIT_CONF

    def plan(self, events: DataFrame) -> DataFrame:
        is_flagged = rules.is_flagged(self.settings.limits)
        return (
            accumulate_buckets(self.watermarked(events), self.settings.bucket_minutes)
            .groupBy(F.window("window", clock.to_interval_string(clock.HOUR)))
            .agg(
                F.sum("events").alias("events"),
                F.sum("clicks").alias("clicks"),
                F.count_if(is_flagged).alias("flagged_buckets"),
                F.sum(F.when(is_flagged, F.col("events")).otherwise(0)).alias(
                    "bot_events"
                ),
                F.sum(F.when(is_flagged, F.col("clicks")).otherwise(0)).alias(
                    "bot_clicks"
                ),
            )
            .withColumn("hour_start", F.col("window.start"))
            .withColumn("bot_share", F.col("bot_events") / F.col("events"))
        )


class LateEvents(AppendingJob):
    """Captures late events that a sliding detector on the same stream drops from closed windows.

    Spark does not expose the rows it drops as late. This job identifies them by deriving the same
    watermark from the maximum event time of all previous batches, stored as `front`.
    """

    name = "late-events"
    stateful = False
    schema = f"{SCHEMAS['ad_events']}, delivery_date date, missed_windows int"

    def plan(self, events: DataFrame) -> DataFrame:
        return filter_complete(events)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        state_store = self.carried("front", "front bigint")
        previous_state = state_store.before(batch_id)
        max_event_time = F.timestamp_micros(
            F.lit(previous_state.agg(F.max("front")).first()[0])
        )
        watermark = clock.add_interval(max_event_time, -self.settings.allowed_delay)
        missed_windows = clock.missed_windows(
            "unix_time", watermark, self.settings.window
        )
        late_events = batch.filter(missed_windows > 0).withColumns(
            {
                "delivery_date": clock.utc_date("received_at"),
                "missed_windows": missed_windows,
            }
        )
        super().write(late_events, batch_id)

        event_times = previous_state.union(batch.select(F.unix_micros("unix_time")))
        state_store.save(event_times.agg(F.max("front").alias("front")), batch_id)
