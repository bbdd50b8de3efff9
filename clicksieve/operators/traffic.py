"""Map flagged windows back to events to identify invalid traffic and repeat offenders."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicksieve.functions import rules
from clicksieve.functions.clock import (
    first_window_index,
    last_window_index,
    to_micros,
    add_interval,
    intervals_since_epoch,
    utc_date,
)
from clicksieve.operators import skew
from clicksieve.operators.counts import count_windows_by_panes, counts
from clicksieve.operators.events import is_click
from clicksieve.operators.ordered import SLICE_MICROS, explode_current_and_next_slice
from clicksieve.session import materialize
from clicksieve.settings import DEFAULTS, RuleLimits, WindowShape


def mark_invalid(
    events: DataFrame,
    shape: WindowShape = DEFAULTS.window,
    limits: RuleLimits = DEFAULTS.limits,
    only: Column | None = None,
) -> DataFrame:
    """Add an `invalid` column, true if any window containing the event is flagged for its IP.

    Flags are computed from all events. The `only` predicate filters just the returned rows.

    Flags are aggregated to one row per IP and pane, so each event matches at most one row in an
    equi-join. Hot panes are included even when unflagged, so that the join can handle their skew.
    """
    first_pane = intervals_since_epoch("window_start", shape.pane)
    panes = F.sequence(first_pane, first_pane + (shape.length // shape.pane - 1))
    pane_flags = (
        count_windows_by_panes(events, shape)
        .withColumn("invalid", rules.is_flagged(limits))
        .filter(F.col("invalid") | (F.col("events") > skew.HOT_KEY_ROWS))
        .withColumn("_pane", F.explode(panes))
        .groupBy("ip", "_pane")
        .agg(F.max("invalid").alias("invalid"), F.min("events").alias("_load"))
    )
    filtered_events = events if only is None else events.filter(only)
    events_with_pane = filtered_events.withColumn(
        "_pane", intervals_since_epoch("unix_time", shape.pane)
    )
    joined_df = skew.join_back(
        events_with_pane,
        materialize(pane_flags, "verdicts"),
        ["ip", "_pane"],
        "_load",
        "left",
        few_facts=True,
    )
    return joined_df.select(
        *events.columns, F.coalesce("invalid", F.lit(False)).alias("invalid")
    )


def with_subtotals(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Cube by `event_date` and `category_id`, labeling each grouping set in a `level` column."""
    levels = F.lit(["day_category", "day", "category", "total"])
    level = F.get(levels, F.grouping_id().cast("int")).alias("level")
    cube = df.cube("event_date", "category_id").agg(level, *aggregates)
    return cube.select("level", *cube.drop("level").columns)


def invalid_click_totals(marked_events: DataFrame) -> DataFrame:
    """Aggregate `mark_invalid` output by day and category, with the click rate of valid events."""
    is_invalid = F.col("invalid")
    conditions = {
        "clicks": is_click(),
        "views": ~is_click(),
        "invalid_clicks": is_invalid & is_click(),
        "invalid_views": is_invalid & ~is_click(),
    }
    daily_counts = marked_events.groupBy(
        utc_date("unix_time").alias("event_date"), "category_id"
    ).agg(
        *(F.count_if(condition).alias(name) for name, condition in conditions.items())
    )
    return with_subtotals(
        daily_counts, *(F.sum(name).alias(name) for name in conditions)
    ).withColumn(
        "clean_click_rate",
        F.expr("try_divide(clicks - invalid_clicks, views - invalid_views)"),
    )


def top_offenders(marked_events: DataFrame, count: int = 20) -> DataFrame:
    """Return the top `count` IPs per day by invalid clicks in `mark_invalid` output."""
    offenders = (
        marked_events.filter(F.col("invalid") & is_click())
        .groupBy(utc_date("unix_time").alias("event_date"), "ip")
        .agg(
            F.count("*").alias("invalid_clicks"),
            F.count_distinct("category_id").alias("categories_hit"),
        )
    )
    ranked_df = skew.top_n_per_key(
        offenders, ["event_date"], [F.desc("invalid_clicks"), "ip"], count
    )
    return ranked_df.select(
        "event_date", "place", "ip", "invalid_clicks", "categories_hit"
    )


def repeated_clicks(events: DataFrame, within: timedelta) -> DataFrame:
    """Count `clicks`, `repeated_clicks` and `repeating_ips` per day and category.

    A click is a repeat if its IP clicked the same category at most `within` earlier. When such
    clicks share a timestamp, all but one are repeats. Each slice sorts only distinct timestamps.
    """
    lookback_micros = to_micros(within)
    slice_width = max(lookback_micros, SLICE_MICROS)
    event_micros = F.unix_micros("unix_time")
    is_near_slice_end = (
        F.pmod(event_micros, F.lit(slice_width)) >= slice_width - lookback_micros
    )
    slice_window = Window.partitionBy("ip", "category_id", "slice").orderBy("at")
    is_repeat = F.col("at") - F.lag("latest").over(slice_window) <= lookback_micros
    repeats = F.col("repeats")
    return (
        events.filter(is_click())
        .select(
            "*",
            explode_current_and_next_slice(
                event_micros, slice_width, is_near_slice_end
            ),
        )
        .groupBy("ip", "category_id", "slice", "at")
        .agg(F.count("*").alias("clicks"), F.max(event_micros).alias("latest"))
        .withColumn("repeats", F.col("clicks") - F.when(is_repeat, 0).otherwise(1))
        .filter(F.col("at").isNotNull())
        .groupBy(utc_date(F.timestamp_micros("at")).alias("event_date"), "category_id")
        .agg(
            F.sum("clicks").alias("clicks"),
            F.sum(repeats).alias("repeated_clicks"),
            F.count_distinct(F.when(repeats > 0, F.col("ip"))).alias("repeating_ips"),
        )
    )


def build_episodes(
    events: DataFrame,
    shape: WindowShape = DEFAULTS.window,
    limits: RuleLimits = DEFAULTS.limits,
) -> DataFrame:
    """Merge each IP's overlapping or adjacent flagged windows into episodes.

    Each window also keeps counts for its last 1, 2, ... slides. It contributes to its episode only
    the part not covered by the previous window, so events are scanned just once.
    """
    first_index = first_window_index("unix_time", shape)
    window_index = F.col("number")
    # An event falls in the last slide of its first window, the second-to-last of the next, etc.
    windowed_events = events.select(
        "*",
        F.posexplode(
            F.sequence(first_index, last_window_index("unix_time", shape))
        ).alias("age", "number"),
    )
    tail_conditions = [
        F.col("age") < slides for slides in range(1, shape.length // shape.slide + 1)
    ]
    flagged_windows = (
        windowed_events.groupBy("ip", window_index)
        .agg(
            *counts(),
            F.array(*(F.count_if(in_tail) for in_tail in tail_conditions)).alias(
                "tail_events"
            ),
            F.array(
                *(F.count_if(in_tail & is_click()) for in_tail in tail_conditions)
            ).alias("tail_clicks"),
        )
        .filter(rules.is_flagged(limits))
    )

    # An IP has at most one window per slide, regardless of its event volume.
    ip_window = Window.partitionBy("ip").orderBy(window_index)
    step = window_index - F.lag(window_index).over(ip_window)
    is_episode_start = F.col("step").isNull()
    episode_windows = flagged_windows.withColumn(
        "step", F.when(step <= len(tail_conditions), step.cast("int"))
    ).withColumn("episode", F.count_if(is_episode_start).over(ip_window))

    def get_incremental_count(name: str) -> Column:
        return F.when(is_episode_start, F.col(name)).otherwise(
            F.get(f"tail_{name}", F.col("step") - 1)
        )

    window_start = F.timestamp_micros(window_index * to_micros(shape.slide))
    return (
        episode_windows.groupBy("ip", "episode")
        .agg(
            F.min(window_start).alias("episode_start"),
            add_interval(F.max(window_start), shape.length).alias("episode_end"),
            F.count("*").alias("windows"),
            F.sum(get_incremental_count("events")).alias("events"),
            F.sum(get_incremental_count("clicks")).alias("clicks"),
            F.sum(F.when(is_episode_start, F.col("clicks"))).alias(
                "clicks_before_alert"
            ),
        )
        .drop("episode")
    )


def flag_streaks(flagged_windows: DataFrame, min_days: int = 2) -> DataFrame:
    """Return IPs flagged on at least `min_days` days, with their longest consecutive-day streak."""
    daily_flags = flagged_windows.groupBy(
        "ip", utc_date("window_start").alias("day")
    ).count()
    streak_id = F.unix_date("day") - F.row_number().over(
        Window.partitionBy("ip").orderBy("day")
    )
    streaks = (
        daily_flags.withColumn("run", streak_id)
        .groupBy("ip", "run")
        .agg(
            F.count("*").alias("days"),
            F.min("day").alias("start"),
            F.sum("count").alias("flags"),
        )
    )
    return (
        streaks.groupBy("ip")
        .agg(
            F.sum("days").alias("flagged_days"),
            F.sum("flags").alias("flagged_windows"),
            F.max("days").alias("longest_streak"),
            F.min_by("start", F.struct(-F.col("days"), "start")).alias("streak_start"),
        )
        .filter(F.col("flagged_days") >= min_days)
    )
