"""Time arithmetic on epoch microseconds, so that no result depends on the session's time zone."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from clicksieve.settings import WindowShape

MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(span: timedelta) -> int:
    """Convert `span` to whole microseconds."""
    return span // timedelta(microseconds=1)


def to_interval_string(span: timedelta) -> str:
    """Format `span` as an interval string for windows, watermarks and triggers."""
    return f"{span // MILLISECOND} milliseconds"


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    divisor = F.lit(divisor)
    return F.call_function("div", value - F.pmod(value, divisor), divisor)


def intervals_since_epoch(time: Column | str, span: timedelta) -> Column:
    """Return the number of whole `span` intervals between the epoch and `time`."""
    return floor_div(F.unix_micros(time), to_micros(span))


def floor_time(time: Column | str, span: timedelta) -> Column:
    """Round `time` down to the start of its epoch-aligned `span` interval."""
    micros = F.unix_micros(time)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(to_micros(span))))


def add_interval(
    time: Column | str, span: timedelta, count: Column | int = 1
) -> Column:
    """Add `count` intervals of length `span` to `time`."""
    return F.timestamp_micros(
        F.unix_micros(time) + F.lit(count).cast("long") * to_micros(span)
    )


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of `time`. A cast would use the session's time zone."""
    return F.date_from_unix_date(intervals_since_epoch(time, DAY).cast("int"))


def utc_midnight(day: date) -> Column:
    """Return the timestamp at which `day` starts in UTC."""
    return F.timestamp_micros(F.lit(to_micros(day - date(1970, 1, 1))))


def format_utc_timestamp(time: Column | str) -> Column:
    """Format `time` in UTC, e.g. `2024-03-01 07:05:09.25`, with the shortest non-empty fraction."""
    micros = F.unix_micros(time)
    utc_ntz = (
        F.expr("TIMESTAMP_NTZ '1970-01-01'") + F.lit(timedelta(microseconds=1)) * micros
    )
    return F.concat(
        utc_ntz.cast("string"),
        F.when(micros % to_micros(SECOND) == 0, ".0").otherwise(""),
    )


def bucket_start(time: Column | str, minutes: Column | int) -> Column:
    """Return the start of the bucket containing `time`.

    Buckets restart every hour. If their size does not divide 60, each hour's last one is shorter.
    """
    micros = F.unix_micros(time)
    size = F.lit(minutes).cast("long") * to_micros(MINUTE)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(to_micros(HOUR))) % size)


def bucket_eviction_window(time: Column | str, minutes: int) -> Column:
    """Return a Spark window enclosing the bucket of `time`, for streaming state eviction."""
    return F.window(
        time, to_interval_string(HOUR if 60 % minutes else minutes * MINUTE)
    )


def sliding_window(time: Column | str, shape: WindowShape) -> Column:
    """Return a `window` struct that expands to one row per window containing `time`."""
    return F.window(
        time, to_interval_string(shape.length), to_interval_string(shape.slide)
    )


def first_window_index(time: Column | str, shape: WindowShape) -> Column:
    """Return the index of the earliest window containing `time`. Window n starts at n * slide."""
    return (
        floor_div(F.unix_micros(time) - to_micros(shape.length), to_micros(shape.slide))
        + 1
    )


def last_window_index(time: Column | str, shape: WindowShape) -> Column:
    """Return the index of the latest window containing `time`."""
    return intervals_since_epoch(time, shape.slide)


def missed_windows(time: Column | str, watermark: Column, shape: WindowShape) -> Column:
    """Count the windows containing `time` that end by `watermark`; 0 for a null watermark."""
    first = first_window_index(time, shape)
    first_open = F.greatest(first, first_window_index(watermark, shape))
    return (F.least(first_open, last_window_index(time, shape) + 1) - first).cast("int")
