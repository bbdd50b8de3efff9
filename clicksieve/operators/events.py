"""The event model: required fields, validity filters and per-event counters."""

from __future__ import annotations

import operator
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksieve.functions.clock import to_micros
from clicksieve.functions.summaries import format_event_summary

EVENT_FIELDS = ("unix_time", "category_id", "ip", "type")


def is_complete() -> Column:
    """Return whether all four event fields are non-null."""
    return reduce(operator.and_, (F.col(field).isNotNull() for field in EVENT_FIELDS))


def is_click() -> Column:
    """Return whether `type` is exactly `click`. Every other type counts as a view."""
    return F.col("type") == "click"


def delay_micros() -> Column:
    """Return arrival time minus event time in microseconds; negative if the sender's clock is ahead."""
    return F.unix_micros("received_at") - F.unix_micros("unix_time")


def filter_complete(df: DataFrame) -> DataFrame:
    """Keep rows where all four event fields are non-null."""
    return df.filter(is_complete())


def filter_on_time(events: DataFrame, tolerance: timedelta) -> DataFrame:
    """Keep events that arrived at most `tolerance` before or after their event time."""
    return events.filter(F.abs(delay_micros()) <= to_micros(tolerance))


def to_events(
    activity_log: DataFrame,
    *,
    time: Column,
    category: Column,
    visitor: Column,
    action: Column,
) -> DataFrame:
    """Map an activity log to the event schema with one expression per field, dropping incomplete rows."""
    fields = (time, category.cast("long"), visitor.cast("string"), action)
    return filter_complete(activity_log.select(*fields).toDF(*EVENT_FIELDS))


def counter_columns() -> dict[str, Column]:
    """Return the per-event 0/1 counter expressions for `events`, `clicks` and `views`."""
    conditions = {"events": F.lit(True), "clicks": is_click(), "views": ~is_click()}
    return {name: condition.cast("long") for name, condition in conditions.items()}


def with_counters(events: DataFrame) -> DataFrame:
    """Add the `counter_columns` and a human-readable `summary` to each event."""
    return events.withColumns(counter_columns()).withColumn(
        "summary", format_event_summary()
    )
