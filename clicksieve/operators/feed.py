"""Data quality checks for the feed: missing offsets, invalid records and late events."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicksieve.functions import clock, rules
from clicksieve.operators.counts import (
    COUNT_COLUMNS,
    ADDITIVE_COLUMNS,
    aggregate_windows,
    count_windows_by_panes,
    count_aggregates,
)
from clicksieve.operators.events import (
    EVENT_FIELDS,
    delay_micros,
    is_click,
    is_complete,
)
from clicksieve.operators.screening import filter_possible_matches
from clicksieve.operators.skew import join_back, portion
from clicksieve.session import materialize
from clicksieve.settings import DEFAULTS, DetectorSettings, RuleLimits, WindowShape

# Each level merges the offset ranges that differ only in this many low-order bits.
_STRETCH_BITS = (16, 32, 48)

_NEVER = 2**63 - 1


def audit_offsets(records: DataFrame) -> DataFrame:
    """Report the offset range, duplicate rows and gaps of each topic partition.

    A partition can hold a third of the topic, so offsets are merged by tree aggregation and no
    task has to sort more than 65,536 of its rows.
    """
    zero = F.lit(0).cast("long")
    offset_ranges = (
        records.groupBy("partition_id", "record_offset")
        .count()
        .select(
            "partition_id",
            F.col("record_offset").alias("first_offset"),
            F.col("record_offset").alias("last_offset"),
            F.lit(1).alias("records"),
            (F.col("count") - 1).alias("repeated_rows"),
            *(zero.alias(name) for name in ("gaps", "missing_offsets", "longest_gap")),
        )
    )
    for bits in _STRETCH_BITS:
        with_block = offset_ranges.withColumn(
            "block", F.shiftright("first_offset", bits)
        )
        offset_ranges = _merge_offset_ranges(with_block, ["partition_id", "block"])
    return _merge_offset_ranges(offset_ranges, ["partition_id"])


def _merge_offset_ranges(offset_ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    previous_end = F.lag("last_offset").over(
        Window.partitionBy(*keys).orderBy("first_offset")
    )
    gap = F.col("gap")
    return (
        offset_ranges.withColumn(
            "gap", F.coalesce(F.col("first_offset") - previous_end - 1, F.lit(0))
        )
        .groupBy(*keys)
        .agg(
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            F.sum("records").alias("records"),
            F.sum("repeated_rows").alias("repeated_rows"),
            (F.sum("gaps") + F.count_if(gap > 0)).alias("gaps"),
            F.sum(F.col("missing_offsets") + gap).alias("missing_offsets"),
            F.max(F.greatest("longest_gap", gap)).alias("longest_gap"),
        )
    )


def compute_hourly_quality(
    raw_events: DataFrame, allowed_delay: timedelta = DEFAULTS.allowed_delay
) -> DataFrame:
    """Count data quality issues in unvalidated events per arrival hour, deduplicated by record."""
    checks = {
        "incomplete": ~is_complete(),
        "unknown_type": ~F.col("type").isin("click", "view"),
        "clock_ahead": delay_micros() < 0,
        "delayed": delay_micros() > clock.to_micros(allowed_delay),
    }
    # Duplicates of a record match in every field, so only its ID and these flags are shuffled.
    flags = raw_events.select(
        "record_id",
        clock.floor_time("received_at", clock.HOUR).alias("hour_start"),
        *(condition.alias(name) for name, condition in checks.items()),
    )
    # Map-side aggregation would hold a whole input split in memory and merge very few rows.
    records = (
        portion(flags, raw_events.count(), "record_id").groupBy(*flags.columns).count()
    )
    return records.groupBy("hour_start").agg(
        F.sum("count").alias("rows_received"),
        F.count("*").alias("records"),
        *(F.count_if(name).alias(name) for name in checks),
    )


def find_windows_misclassified_by_duplicates(
    events: DataFrame,
    shape: WindowShape = DEFAULTS.window,
    limits: RuleLimits = DEFAULTS.limits,
) -> DataFrame:
    """Find windows that are misclassified because redelivered records are counted more than once.

    The counts are deduplicated by `record_id`, and `copies` is the number of extra rows that the
    detectors count. `error` is `false_flag` if the duplicates cause the window to be flagged, and
    `missed_flag` if they prevent it.
    """
    # IDs alone are cheap to shuffle. Full records are compared only where the ID may be duplicated.
    is_duplicate = F.col("count") > 1
    ids = portion(events.select("record_id"), events.count(), "record_id")
    duplicate_ids = (
        ids.groupBy("record_id").count().filter(is_duplicate).select("record_id")
    )
    records = (
        filter_possible_matches(events, duplicate_ids)
        .groupBy("record_id", *EVENT_FIELDS)
        .count()
    )
    duplicate_counts = aggregate_windows(
        records.filter(is_duplicate),
        shape,
        F.sum(F.col("count") - 1).alias("copies"),
        F.sum(F.when(is_click(), F.col("count") - 1).otherwise(0)).alias(
            "copied_clicks"
        ),
    )
    deduplicated_counts = {
        "events": F.expr("events - copies"),
        "clicks": F.expr("clicks - copied_clicks"),
        "views": F.expr("views - (copies - copied_clicks)"),
    }
    windows = (
        count_windows_by_panes(events, shape)
        .join(duplicate_counts.drop("window_end"), ["ip", "window_start"])
        .withColumns({f"seen_{name}": F.col(name) for name in COUNT_COLUMNS})
        .withColumns(deduplicated_counts)
    )
    return _filter_misclassified(windows, limits, F.col("copies"))


def find_windows_misclassified_by_delay(
    events: DataFrame, settings: DetectorSettings = DEFAULTS
) -> DataFrame:
    """Find windows that are misclassified because some events arrive after the window closes.

    A window is assumed to close at its end plus the allowed delay, in broker time. The counts
    include its `late_events`. `error` is `false_flag` if the window is flagged only without the
    late events, and `missed_flag` if it is flagged only with them.
    """
    is_on_time = F.col("received_at") < clock.add_interval(
        "window.end", settings.allowed_delay
    )
    seen_conditions = {
        "seen_events": is_on_time,
        "seen_clicks": is_on_time & is_click(),
    }
    windows = (
        events.withColumn("window", clock.sliding_window("unix_time", settings.window))
        .groupBy("ip", F.col("window.start").alias("window_start"), "category_id")
        .agg(
            *count_aggregates(),
            *(
                F.count_if(condition).alias(name)
                for name, condition in seen_conditions.items()
            ),
        )
        .groupBy("ip", "window_start")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in (*ADDITIVE_COLUMNS, *seen_conditions)
            ),
            F.count("*").alias("categories"),
            F.count_if(F.col("seen_events") > 0).alias("seen_categories"),
        )
    )
    late_events = (F.col("events") - F.col("seen_events")).alias("late_events")
    return _filter_misclassified(windows, settings.limits, late_events)


def _filter_misclassified(
    windows: DataFrame, limits: RuleLimits, cause: Column
) -> DataFrame:
    """Keep windows classified differently by their true counts and the detector's `seen_*` counts."""
    seen_counts = {
        name: F.col(f"seen_{name}") for name in ("events", "clicks", "categories")
    }
    seen_counts["views"] = seen_counts["events"] - seen_counts["clicks"]
    is_flagged = (F.col("events") > 0) & rules.is_flagged(limits)
    error = F.when(F.col("deserved"), "missed_flag").otherwise("false_flag")
    return (
        windows.withColumns(
            {"truth": F.struct(*COUNT_COLUMNS, cause), "deserved": is_flagged}
        )
        .withColumns(seen_counts)
        .filter(is_flagged != F.col("deserved"))
        .select("ip", "window_start", "truth.*", error.alias("error"))
    )


def compute_hourly_delay_quantiles(
    raw_events: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Compute delivery delay quantiles per arrival hour, with a rank error of at most 1/`accuracy`."""
    percentiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    delay_ms = clock.floor_div(delay_micros(), clock.to_micros(clock.MILLISECOND))
    quantiles = F.percentile_approx(delay_ms, list(percentiles.values()), accuracy)
    return (
        raw_events.filter(F.col("unix_time").isNotNull())
        .groupBy(clock.floor_time("received_at", clock.HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("events"),
            *(quantiles[index].alias(name) for index, name in enumerate(percentiles)),
            F.max(delay_ms).alias("max_ms"),
        )
    )


def count_late_events_by_delay(
    events: DataFrame,
    delay_seconds: Sequence[int],
    shape: WindowShape = DEFAULTS.window,
) -> DataFrame:
    """Count the events that would miss some or all of their windows, for each watermark delay.

    A window closes on arrival of the first event whose event time is at least the delay past the
    window's end. Events that arrive strictly later miss it. Close times are computed on
    time-bucketed aggregates and joined back, so the events are never sorted.
    """
    delays = sorted(set(delay_seconds))
    close_times = materialize(
        _compute_window_close_times(events, delays, shape), "closings"
    )
    arrivals = events.select(
        clock.floor_time("unix_time", shape.pane).alias("pane"),
        F.unix_micros("received_at").alias("at"),
    )

    def count_late_events(delay: int) -> Column:
        missed_first, missed_last = (
            F.col("at") > F.col(f"{bound}_{delay}") for bound in ("first", "last")
        )
        return F.struct(
            F.lit(delay).alias("delay_seconds"),
            F.count("*").alias("events"),
            F.count_if(missed_first & ~missed_last).alias("missed_some"),
            F.count_if(missed_last).alias("missed_all"),
        )

    return (
        join_back(arrivals, close_times, ["pane"], "load")
        .agg(F.array(*map(count_late_events, delays)).alias("outcomes"))
        .select(F.inline("outcomes"))
    )


def _compute_window_close_times(
    events: DataFrame, delays: Sequence[int], shape: WindowShape
) -> DataFrame:
    """Compute when each `pane`'s first and last windows close, as `first_<delay>` and `last_<delay>`."""
    # Events within one tick close the same windows, regardless of the delay.
    tick_length = math.gcd(shape.pane // clock.SECOND, *delays) * clock.SECOND
    ticks = (
        events.groupBy(clock.floor_time("unix_time", tick_length).alias("tick"))
        .agg(
            F.min(F.unix_micros("received_at")).alias("arrival"),
            F.count("*").alias("load"),
        )
        .withColumn("delay", F.explode(F.lit(list(delays))))
    )

    # Each tick emits three markers: one for the highest window index that its watermark closes,
    # and two to look up the close times of its own first and last windows.
    watermark = clock.add_interval("tick", -clock.SECOND, F.col("delay"))
    pane = clock.floor_time("tick", shape.pane)
    null_pane = F.lit(None)
    zero_load = F.lit(0)
    markers = (
        (
            clock.first_window_index(watermark, shape) - 1,
            null_pane,
            F.col("arrival"),
            zero_load,
        ),
        (clock.first_window_index("tick", shape), pane, F.lit(_NEVER), F.col("load")),
        (clock.last_window_index("tick", shape), pane, F.lit(_NEVER), zero_load),
    )
    field_names = ("number", "pane", "arrival", "load")
    structs = (
        F.struct(*(field.alias(name) for field, name in zip(marker, field_names)))
        for marker in markers
    )
    descending_window = Window.partitionBy("delay").orderBy(F.desc("number"))
    close_times = (
        ticks.select("delay", F.inline(F.array(*structs)))
        .groupBy("delay", "number", "pane")
        .agg(F.min("arrival").alias("arrival"), F.sum("load").alias("load"))
        .withColumn("closed_at", F.min("arrival").over(descending_window))
        .filter(F.col("pane").isNotNull())
    )
    close_time_aggregates = [
        agg_func(F.when(F.col("delay") == delay, F.col("closed_at"))).alias(
            f"{bound}_{delay}"
        )
        for delay in delays
        for bound, agg_func in (("first", F.min), ("last", F.max))
    ]
    return close_times.groupBy("pane").agg(
        F.max("load").alias("load"), *close_time_aggregates
    )
