"""Session aggregates that close after an inactivity gap, per IP or per IP and time bucket."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicksieve.functions.clock import (
    bucket_start,
    to_interval_string,
    add_interval,
    intervals_since_epoch,
)
from clicksieve.operators.counts import accumulator, merge_accumulators
from clicksieve.settings import DEFAULTS


def accumulate_sessions(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    previous_sessions: DataFrame | None = None,
) -> DataFrame:
    """Return one accumulator per key and session of events at most `gap` apart on `time_col`.

    `first_time` and `last_time` bound the session. Streaming input needs a watermark on `time_col`.
    Batch input may instead extend `previous_sessions`, an earlier result of this function.
    """
    bounds = [F.min(time_col).alias("first_time"), F.max(time_col).alias("last_time")]
    if events.isStreaming:
        sessions = events.groupBy(
            *keys, F.session_window(time_col, to_interval_string(gap))
        )
        return sessions.agg(*bounds, *accumulator()).drop("session_window")

    # Events in a slice of width `gap` always share a session, so only slices need sorting.
    # Their number per key is bounded by the time span (144 a day), regardless of traffic.
    sliced = events.groupBy(*keys, intervals_since_epoch(time_col, gap).alias("_slice"))
    slices = sliced.agg(*bounds, *accumulator()).drop("_slice")
    if previous_sessions is not None:
        slices = slices.unionByName(previous_sessions)
    window = Window.partitionBy(*keys).orderBy("first_time")
    previous_end = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.col("first_time") > add_interval(previous_end, gap)
    sessionized = slices.withColumn("_session", F.count_if(is_new_session).over(window))
    return merge_accumulators(
        sessionized,
        [*keys, "_session"],
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    ).drop("_session")


def sessionize_events(
    events: DataFrame, gap: timedelta = DEFAULTS.idle_gap
) -> DataFrame:
    """Aggregate each IP's events into sessions, split where events are more than `gap` apart."""
    return accumulate_sessions(events, ["ip"], "unix_time", gap)


def aggregate_bucket_sessions(
    events: DataFrame,
    minutes: int = DEFAULTS.bucket_minutes,
    gap: timedelta = DEFAULTS.idle_gap,
    previous_totals: DataFrame | None = None,
) -> DataFrame:
    """Aggregate events per IP and time bucket, sessionized by arrival time.

    Buckets use `unix_time` and the inactivity gap uses `received_at`, so a late event starts a
    new total instead of being dropped. `last_received` is the total's latest arrival time. Pass
    `previous_totals` to extend an earlier result.
    """
    if previous_totals is not None:
        previous_totals = previous_totals.withColumnRenamed(
            "last_received", "last_time"
        )
    bucketed = events.withColumn("bucket_start", bucket_start("unix_time", minutes))
    totals = accumulate_sessions(
        bucketed, ["ip", "bucket_start"], "received_at", gap, previous_totals
    )
    return totals.withColumnRenamed("last_time", "last_received")
