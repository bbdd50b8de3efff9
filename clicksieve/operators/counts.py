"""Count events per IP address and window or bucket.

There are two result schemas. *Counts* have `events`, `clicks`, `views` and the number of distinct
`categories`; they are all that the rules need, and are computed without collecting any sets.
*Accumulators* have the set `category_ids` instead, which lets them be merged later and stored as
streaming state. Set size is bounded by the number of categories, regardless of traffic volume.

Both use map-side partial aggregation before the shuffle, so a high-volume IP address sends only
a few rows per task to its reducer.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksieve.functions import clock, rules
from clicksieve.functions.categories import category_count, category_set
from clicksieve.functions.clock import bucket_start, floor_time, sliding_window
from clicksieve.operators import skew
from clicksieve.operators.events import counter_columns, is_click
from clicksieve.settings import DEFAULTS, RuleLimits, WindowShape

ADDITIVE_COLUMNS = ("events", "clicks", "views")
COUNT_COLUMNS = (*ADDITIVE_COLUMNS, "categories")

# Block size in window lengths. An IP's windows that start in one block are counted in one task.
_BLOCK_LENGTHS = 12


def count_aggregates() -> list[Column]:
    """Return aggregate expressions for `events`, `clicks` and `views`."""
    event_count = F.count("*")
    click_count = F.count_if(is_click())
    return [
        event_count.alias("events"),
        click_count.alias("clicks"),
        (event_count - click_count).alias("views"),
    ]


def counts() -> list[Column]:
    """Return aggregate expressions for the event, click, view and distinct category counts."""
    return [*count_aggregates(), F.count_distinct("category_id").alias("categories")]


def accumulator() -> list[Column]:
    """Return aggregate expressions that reduce a group of events to an accumulator."""
    return [
        *count_aggregates(),
        F.sort_array(F.collect_set("category_id")).alias("category_ids"),
    ]


def to_accumulators(events: DataFrame) -> DataFrame:
    """Convert each event to a single-event accumulator that can be merged with stored ones."""
    return events.withColumns(
        {**counter_columns(), "category_ids": F.array("category_id")}
    ).drop("category_id", "type")


def with_category_count(accumulators: DataFrame) -> DataFrame:
    """Add `categories` so that rules can be evaluated on accumulators as well as counts."""
    return accumulators.withColumn("categories", category_count())


def aggregate_windows(
    events: DataFrame, shape: WindowShape, *aggregates: Column
) -> DataFrame:
    """Aggregate events by `ip` and non-empty window, adding `window_start` and `window_end`."""
    aggregated = events.groupBy("ip", sliding_window("unix_time", shape)).agg(
        *aggregates
    )
    return aggregated.select(
        "ip",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *aggregated.columns[2:],
    )


def count_windows(events: DataFrame, shape: WindowShape = DEFAULTS.window) -> DataFrame:
    """Compute counts per IP address and sliding window."""
    return aggregate_windows(events, shape, *counts())


def count_windows_by_panes(
    events: DataFrame, shape: WindowShape, *extra_aggregates: Column
) -> DataFrame:
    """Compute the same rows as `count_windows` with less shuffling but an extra `events.count()`.

    Events are pre-aggregated by IP address, category and pane. These partial counts are
    partitioned into blocks of windows before being exploded into individual windows.
    `extra_aggregates` are evaluated over each window's partial counts and can reference
    `window_start` and `unix_time`, which holds the pane's start time.
    """
    windows_per_block = _BLOCK_LENGTHS * math.ceil(shape.length / shape.slide)
    first_index = clock.first_window_index("unix_time", shape)
    last_index = clock.last_window_index("unix_time", shape)
    block_indices = F.sequence(
        clock.floor_div(first_index, windows_per_block),
        clock.floor_div(last_index, windows_per_block),
    )
    pane_counts = (
        events.groupBy(
            "ip", "category_id", floor_time("unix_time", shape.pane).alias("unix_time")
        )
        .agg(*count_aggregates())
        .withColumn("_block", F.explode(block_indices))
    )
    block_start = F.col("_block") * windows_per_block
    window_indices = F.sequence(
        F.greatest(first_index, block_start),
        F.least(last_index, block_start + windows_per_block - 1),
    )
    window_end = clock.add_interval("window_start", shape.length).alias("window_end")
    window_counts = (
        skew.portion(pane_counts, events.count(), "ip", "_block")
        .withColumn("_n", F.explode(window_indices))
        .withColumn(
            "window_start",
            F.timestamp_micros(F.col("_n") * clock.to_micros(shape.slide)),
        )
        .groupBy("ip", "_block", "window_start")
        .agg(
            *(F.sum(name).alias(name) for name in ADDITIVE_COLUMNS),
            F.count_distinct("category_id").alias("categories"),
            *extra_aggregates,
        )
    )
    return window_counts.select(
        "ip", "window_start", window_end, *window_counts.columns[3:]
    )


def accumulate_windows(
    events: DataFrame, shape: WindowShape = DEFAULTS.window
) -> DataFrame:
    """Build an accumulator per IP address and sliding window from batch or streaming events."""
    if events.isStreaming or shape.length <= 2 * shape.slide:
        return aggregate_windows(events, shape, *accumulator())

    # When many windows overlap, a second shuffle is cheaper than adding each event to every
    # window's set, so pre-aggregate by pane and then merge the panes of each window.
    pane_start = floor_time("unix_time", shape.pane).alias("unix_time")
    return aggregate_windows(
        events.groupBy("ip", pane_start).agg(*accumulator()),
        shape,
        *(F.sum(name).alias(name) for name in ADDITIVE_COLUMNS),
        category_set(F.flatten(F.collect_list("category_ids"))).alias("category_ids"),
    )


def flag_windows(
    events: DataFrame,
    shape: WindowShape = DEFAULTS.window,
    limits: RuleLimits = DEFAULTS.limits,
) -> DataFrame:
    """Return the counts for windows that violate at least one rule."""
    return count_windows(events, shape).filter(rules.is_flagged(limits))


def count_buckets(
    events: DataFrame, minutes: int = DEFAULTS.bucket_minutes
) -> DataFrame:
    """Compute counts per IP address and hour-aligned bucket."""
    start_col = bucket_start("unix_time", minutes).alias("bucket_start")
    return events.groupBy("ip", start_col).agg(*counts())


def count_buckets_by_size(events: DataFrame, bucket_sizes: Sequence[int]) -> DataFrame:
    """Compute `count_buckets` for several sizes in one scan, with the size in `bucket_minutes`."""
    events_by_size = events.withColumn(
        "bucket_minutes", F.explode(F.lit(sorted(set(bucket_sizes))))
    )
    start_col = bucket_start("unix_time", F.col("bucket_minutes")).alias("bucket_start")
    return events_by_size.groupBy("bucket_minutes", "ip", start_col).agg(*counts())


def explode_categories(
    accumulators: DataFrame, summed: Sequence[str] = ADDITIVE_COLUMNS
) -> DataFrame:
    """Explode `category_ids` into one row per `category_id`, using null for an empty set.

    The `summed` columns keep their values on the first row and are zero on the rest. Sets can
    then be unioned with standard aggregates, without collecting all of a group's arrays.
    """
    is_first_row = F.coalesce("_index", F.lit(0)) == 0
    return (
        accumulators.select(
            "*", F.posexplode_outer("category_ids").alias("_index", "category_id")
        )
        .withColumns(
            {name: F.when(is_first_row, F.col(name)).otherwise(0) for name in summed}
        )
        .drop("_index", "category_ids")
    )


def merge_accumulators(
    accumulators: DataFrame,
    keys: Sequence[str],
    *extra_aggregates: Column,
    summed: Sequence[str] = ADDITIVE_COLUMNS,
) -> DataFrame:
    """Merge accumulators by key, summing the `summed` columns and unioning the category sets.

    `extra_aggregates` must be insensitive to duplicate rows, like `min` and `max`.
    """
    return (
        explode_categories(accumulators, summed)
        .groupBy(*keys)
        .agg(
            *extra_aggregates,
            *(F.sum(name).alias(name) for name in summed),
            F.sort_array(F.collect_set("category_id")).alias("category_ids"),
        )
    )


def merge_batches(batch_accumulators: DataFrame) -> DataFrame:
    """Merge per-batch accumulators by `ip` and `bucket_start`, deduplicating replayed batches."""
    deduplicated = batch_accumulators.dropDuplicates(["batch_id", "ip", "bucket_start"])
    return merge_accumulators(
        deduplicated.withColumn("batches", F.lit(1)),
        ["ip", "bucket_start"],
        summed=("batches", *ADDITIVE_COLUMNS),
    )
