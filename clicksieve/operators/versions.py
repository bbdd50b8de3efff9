"""Read a registry that may store multiple versions of a window, using last-write-wins semantics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksieve.functions.categories import category_count, category_set
from clicksieve.functions.clock import floor_time, add_interval, utc_date
from clicksieve.operators.counts import ADDITIVE_COLUMNS, explode_categories
from clicksieve.operators.skew import get_latest_rows
from clicksieve.settings import DEFAULTS, InvalidSettings, WindowShape

WINDOW_KEY = ("ip", "window_start")


def latest_versions(registry: DataFrame, *aggregates: Column) -> DataFrame:
    """Return each window's latest row by `batch_id`, with `aggregates` over all its versions."""
    latest_df = get_latest_rows(registry, WINDOW_KEY, "batch_id", *aggregates)
    return latest_df.withColumn("category_ids", category_set())


def current_windows(registry: DataFrame) -> DataFrame:
    """Return the latest version of each window with a non-null `ip`."""
    return latest_versions(registry.filter(F.col("ip").isNotNull()))


def daily_totals(windows: DataFrame, shape: WindowShape = DEFAULTS.window) -> DataFrame:
    """Compute daily totals per IP from the tumbling (non-overlapping) subset of the windows."""
    if shape.length % shape.slide:
        raise InvalidSettings(
            "windows tile time only if their slide divides their length"
        )
    sum_columns = ("windows", *ADDITIVE_COLUMNS)
    tumbling_windows = windows.filter(
        floor_time("window_start", shape.length) == F.col("window_start")
    )
    return (
        explode_categories(
            tumbling_windows.withColumn("windows", F.lit(1)), sum_columns
        )
        .groupBy("ip", utc_date("window_start").alias("window_date"))
        .agg(
            *(F.sum(name).alias(name) for name in sum_columns),
            F.max("events").alias("peak_events"),
            F.count_distinct("category_id").alias("categories"),
        )
    )


def find_inconsistent_windows(
    windows: DataFrame, shape: WindowShape = DEFAULTS.window
) -> DataFrame:
    """Find windows with more events than both neighbours combined, or categories found in neither.

    Every event is also counted in the previous or next window, so a complete registry yields none.
    """
    if shape.length < 2 * shape.slide:
        raise InvalidSettings(
            "neighbours cover a window only if they overlap half of it"
        )
    slide_offsets = {"own": 0, "earlier": 1, "later": -1}
    windows_with_neighbours = (
        windows.withColumn("step", F.explode(F.lit(list(slide_offsets.values()))))
        .groupBy(
            "ip",
            add_interval("window_start", shape.slide, F.col("step")).alias(
                "window_start"
            ),
        )
        .agg(
            *(
                F.max(
                    F.when(F.col("step") == offset, F.struct("events", "category_ids"))
                ).alias(name)
                for name, offset in slide_offsets.items()
            )
        )
        .filter(F.col("own").isNotNull())
    )
    neighbours = F.array_compact(F.array("earlier", "later"))
    unmatched_categories = F.array_except(
        "own.category_ids", F.flatten(neighbours["category_ids"])
    )
    return windows_with_neighbours.select(
        *WINDOW_KEY,
        "own.events",
        F.size(neighbours).alias("neighbours"),
        (F.zeroifnull("earlier.events") + F.zeroifnull("later.events")).alias(
            "neighbour_events"
        ),
        category_count(unmatched_categories).alias("orphan_categories"),
    ).filter(
        (F.col("events") > F.col("neighbour_events")) | (F.col("orphan_categories") > 0)
    )
