"""Sweep-line aggregation over large numbers of overlapping windows.

Exploding an event into every window that contains it does not scale when windows start at every
minute or every timestamp. Instead, each event and category emits a +1 delta when it enters a window
and a -1 delta when it exits. A running sum of the deltas gives the counts for every window.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import timedelta
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicksieve.functions import clock, rules
from clicksieve.functions.literals import create_literal_df
from clicksieve.operators import skew
from clicksieve.operators.counts import count_aggregates
from clicksieve.settings import DEFAULTS, RuleLimits

# Size of the time blocks used to compare window shapes, as a multiple of the longest window.
_WINDOW_LENGTHS_PER_BLOCK = 4

# Size of the time segments (the `stretch` column) used to find peaks, as a multiple of the window
# length. One in this many events is also replicated to the next segment.
_WINDOW_LENGTHS_PER_SEGMENT = 8

_SEGMENT_KEY = ("ip", "stretch")

_RUN_COLUMNS = (
    "window_minutes",
    "slide_minutes",
    "windows",
    "events",
    "clicks",
    "categories",
)


def _delta_struct(timestamp: Column, **deltas: Column | int) -> Column:
    return F.struct(
        timestamp.alias("at"),
        *(F.lit(value).cast("long").alias(name) for name, value in deltas.items()),
    )


def trailing_peaks(
    events: DataFrame,
    length: timedelta = DEFAULTS.window.length,
    limits: RuleLimits = DEFAULTS.limits,
) -> DataFrame:
    """Return each IP's peak event and distinct category counts over trailing windows of `length`.

    `peak_time` is the end of the earliest window with the peak event count.

    Each IP's timeline is split into segments, and a segment receives the events of all windows that
    end in it. Other windows are only partially counted, which cannot inflate a peak. Most events
    have a unique timestamp, so they are shuffled once as is. Only hot keys are pre-aggregated.
    """
    window_micros = clock.to_micros(length)
    time = F.col("time")
    segment_bounds = (
        clock.floor_div(time + offset, _WINDOW_LENGTHS_PER_SEGMENT * window_micros)
        for offset in (0, window_micros)
    )
    event_times = events.select(
        "ip", "category_id", F.unix_micros("unix_time").alias("time")
    )
    segmented_df = event_times.withColumn(
        "stretch", F.explode_outer(F.sequence(*segment_bounds))
    )
    hot_df, regular_df, row_count = skew.split_hot_keys(segmented_df, *_SEGMENT_KEY)
    # Each task sorts its events twice: by category and by time.
    partitioned_df = skew.portion(regular_df, 2 * row_count, *_SEGMENT_KEY)
    partial_peaks = _segment_peaks(partitioned_df, window_micros).unionByName(
        _hot_segment_peaks(hot_df, window_micros)
    )

    peak_events = F.col("events")
    peak_categories = F.col("categories")
    over_limit = (peak_events > limits.event_rate) | (
        peak_categories > limits.categories_rate
    )
    return _aggregate_peaks(partial_peaks, "ip").select(
        "ip",
        peak_events.alias("peak_events"),
        F.timestamp_micros("at").alias("peak_time"),
        peak_categories.alias("peak_categories"),
        over_limit.alias("over_limit"),
    )


def _aggregate_peaks(window_counts: DataFrame, *keys: str) -> DataFrame:
    """Return each key's max `events`, its earliest timestamp (`at`), and max `categories`."""
    return window_counts.groupBy(*keys).agg(
        F.max("events").alias("events"),
        F.min_by("at", F.struct(-F.col("events"), "at")).alias("at"),
        F.max("categories").alias("categories"),
    )


def _segment_peaks(events: DataFrame, window_micros: int) -> DataFrame:
    """Compute per-segment peaks, counting each window as cumulative entries minus exits."""
    time = F.col("time")
    category_window = Window.partitionBy(*_SEGMENT_KEY, "category_id").orderBy("time")
    segment_window = Window.partitionBy(*_SEGMENT_KEY).orderBy("time")
    entry_frame, exit_frame = (
        segment_window.rangeBetween(Window.unboundedPreceding, end)
        for end in (0, -window_micros)
    )

    def get_boundary_time(gap: Column) -> Column:
        return F.when(gap.isNull() | (gap >= window_micros), time)

    # A category stays in the window while its events are less than one window length apart.
    boundaries_df = events.select(
        *_SEGMENT_KEY,
        time,
        get_boundary_time(time - F.lag(time).over(category_window)).alias("first"),
        get_boundary_time(F.lead(time).over(category_window) - time).alias("last"),
    )
    window_counts = boundaries_df.select(
        *_SEGMENT_KEY,
        time.alias("at"),
        (F.count("*").over(entry_frame) - F.count(time).over(exit_frame)).alias(
            "events"
        ),
        (F.count("first").over(entry_frame) - F.count("last").over(exit_frame)).alias(
            "categories"
        ),
    )
    return _aggregate_peaks(window_counts, *_SEGMENT_KEY)


def _hot_segment_peaks(events: DataFrame, window_micros: int) -> DataFrame:
    """Compute per-block peaks for segments with too many events for a single task.

    Time is split into blocks of one window length. Everything in the window at the start of a block
    exits within that block, so each block can derive its initial count and be swept independently.
    A task sorts only the distinct timestamps of one IP and block, regardless of event volume.
    """
    # Order exits before entries at the same timestamp so the running sum never overcounts.
    running_window = (
        Window.partitionBy(*_SEGMENT_KEY, "block")
        .orderBy("at", F.col("events") + F.col("categories"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    def aggregate_peak(name: str) -> Column:
        initial_count = -F.sum(F.least(name, F.lit(0)))
        return (initial_count + F.max(f"{name}_gained")).alias(name)

    metrics = ("events", "categories")
    first_peak_time = F.min_by("at", F.struct(-F.col("events_gained"), "at")).alias(
        "at"
    )
    return (
        _trailing_window_deltas(events, window_micros)
        .withColumns(
            {f"{name}_gained": F.sum(name).over(running_window) for name in metrics}
        )
        .groupBy(*_SEGMENT_KEY, "block")
        .agg(first_peak_time, *map(aggregate_peak, metrics))
        .drop("block")
    )


def _trailing_window_deltas(events: DataFrame, window_micros: int) -> DataFrame:
    """Return timestamped `events` and `categories` deltas for each IP's trailing window."""
    timestamp, sign = F.col("at"), F.col("sign")
    entry_exit_deltas = F.inline(
        F.array(
            _delta_struct(F.col("time"), sign=1),
            _delta_struct(F.col("time") + window_micros, sign=-1),
        )
    )
    block = clock.floor_div(timestamp, window_micros).alias("block")
    event_deltas = (
        events.groupBy(*_SEGMENT_KEY, "time")
        .count()
        .select("*", entry_exit_deltas)
        .select(
            *_SEGMENT_KEY, block, timestamp, (sign * F.col("count")).alias("events")
        )
        .withColumn("categories", F.lit(0))
    )

    # Within a block, a category exits when its last event from the previous block expires and
    # enters at its first event in this block. If it enters before it exits, it is always present.
    entry_time = F.col("enters")
    exit_time = F.col("leaves")
    continuous_deltas = F.array(
        _delta_struct(F.col("block") * window_micros, events=0, categories=1)
    )
    gap_deltas = F.array(
        _delta_struct(exit_time, events=0, categories=-1),
        _delta_struct(entry_time, events=0, categories=1),
    )
    deltas = F.inline(
        F.when(entry_time <= exit_time, continuous_deltas).otherwise(gap_deltas)
    )
    category_deltas = (
        events.select("*", entry_exit_deltas)
        .groupBy(*_SEGMENT_KEY, block, "category_id")
        .agg(
            F.min(F.when(sign > 0, timestamp)).alias("enters"),
            F.max(F.when(sign < 0, timestamp)).alias("leaves"),
        )
        .select(*_SEGMENT_KEY, "block", deltas)
        .filter(timestamp.isNotNull())
    )
    return event_deltas.unionByName(category_deltas)


def compare_window_shapes(
    events: DataFrame,
    shapes: Sequence[tuple[int, int]],
    limits: RuleLimits = DEFAULTS.limits,
) -> DataFrame:
    """Count the windows and flags produced by each (length, slide) pair, given in minutes."""
    shapes = sorted(set(shapes))
    shape_columns = ["window_minutes", "slide_minutes"]
    runs = _window_runs(events, shapes).withColumn(
        "views", F.col("events") - F.col("clicks")
    )
    ip_totals = runs.groupBy(*shape_columns, "ip").agg(
        F.sum("windows").alias("windows"),
        F.sum(F.when(rules.is_flagged(limits), F.col("windows"))).alias(
            "flagged_windows"
        ),
        F.max("events").alias("peak_events"),
    )
    all_shapes = create_literal_df(
        events.sparkSession, shapes, "window_minutes int, slide_minutes int"
    )
    return (
        ip_totals.unionByName(all_shapes, allowMissingColumns=True)
        .groupBy(*(F.col(name).cast("int").alias(name) for name in shape_columns))
        .agg(
            F.sum("windows").alias("windows"),
            F.sum("flagged_windows").alias("flagged_windows"),
            F.count("flagged_windows").alias("flagged_ips"),
            F.max("peak_events").alias("peak_events"),
        )
        .fillna(0)
    )


def _window_runs(events: DataFrame, shapes: Sequence[tuple[int, int]]) -> DataFrame:
    """Return runs of consecutive non-empty `windows` and their shared counts, per shape and `ip`.

    Events are pre-aggregated by IP, category and minute. Each block receives the counts for all
    windows that start in it and is swept independently. One sort serves any number of shapes.
    """
    max_length = max(length for length, _ in shapes)
    block_minutes = _WINDOW_LENGTHS_PER_BLOCK * max_length
    minute = clock.intervals_since_epoch("unix_time", clock.MINUTE).alias("minute")
    block_bounds = (
        clock.floor_div(F.col("minute") - lookback, block_minutes)
        for lookback in (max_length - 1, 0)
    )
    minute_counts = (
        events.groupBy("ip", "category_id", minute)
        .agg(*count_aggregates())
        .drop("views")
        .withColumn("block", F.explode(F.sequence(*block_bounds)))
    )
    schema = ", ".join(["ip string", *(f"{name} bigint" for name in _RUN_COLUMNS)])
    return (
        skew.portion(minute_counts, events.count(), "ip", "block")
        .sortWithinPartitions("ip", "block", "category_id", "minute")
        .mapInArrow(partial(_sweep_blocks, shapes=shapes, span=block_minutes), schema)
    )


def _sweep_blocks(
    batches: Iterator[pa.RecordBatch], shapes: Sequence[tuple[int, int]], span: int
) -> Iterator[pa.RecordBatch]:
    """Sweep sorted batches incrementally, buffering only the last, possibly incomplete block."""
    buffer = []
    for batch in filter(len, batches):
        last_block_start = np.flatnonzero(
            _run_start_mask(batch["ip"]) | _run_start_mask(batch["block"])
        )[-1]
        if last_block_start:
            yield from _sweep_complete_blocks(
                pa.concat_batches([*buffer, batch.slice(0, last_block_start)]),
                shapes,
                span,
            )
            buffer = []
        buffer.append(batch.slice(last_block_start))
    if buffer:
        yield from _sweep_complete_blocks(pa.concat_batches(buffer), shapes, span)


def _sweep_complete_blocks(
    batch: pa.RecordBatch, shapes: Sequence[tuple[int, int]], span: int
) -> Iterator[pa.RecordBatch]:
    """Yield window runs for complete blocks, offsetting their window indices onto a single axis."""
    is_block_start = _run_start_mask(batch["ip"]) | _run_start_mask(batch["block"])
    is_same_category = ~(is_block_start | _run_start_mask(batch["category_id"]))
    ips = batch["ip"].filter(is_block_start)
    block_offset = (np.cumsum(is_block_start) - 1) * (span + 1)
    block = batch["block"].to_numpy()
    minute = batch["minute"].to_numpy()
    for length, slide in shapes:
        first_window, end_window = (
            -(-boundary * span // slide) for boundary in (block, block + 1)
        )
        window_bounds = np.clip(
            np.stack([minute - length, minute]) // slide + 1, first_window, end_window
        )
        change_points, inverse_indices = np.unique(
            block_offset + window_bounds - first_window, return_inverse=True
        )
        entry_idx, exit_idx = inverse_indices.reshape(2, -1)
        # A category re-enters only once its previous row has exited, to avoid double counting.
        category_entry_idx = np.where(
            is_same_category, np.maximum(entry_idx, np.roll(exit_idx, 1)), entry_idx
        )
        totals = [
            _running_totals(entry_idx, exit_idx, batch["events"].to_numpy()),
            _running_totals(entry_idx, exit_idx, batch["clicks"].to_numpy()),
            _running_totals(category_entry_idx, exit_idx, 1),
        ]
        run_idx = np.flatnonzero(totals[0])
        columns = [
            ips.take(change_points[run_idx] // (span + 1)),
            *(np.full(run_idx.size, minutes, np.int64) for minutes in (length, slide)),
            *(values[run_idx] for values in (np.diff(change_points), *totals)),
        ]
        yield pa.record_batch(columns, names=["ip", *_RUN_COLUMNS])


def _running_totals(
    entry_idx: np.ndarray, exit_idx: np.ndarray, weights: np.ndarray | int
) -> np.ndarray:
    """Return, at each index, the sum of the weights that have entered and not yet exited."""
    deltas = np.zeros(exit_idx.max() + 1, np.int64)
    np.add.at(deltas, entry_idx, weights)
    np.subtract.at(deltas, exit_idx, weights)
    return np.cumsum(deltas)


def _run_start_mask(values: pa.Array) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    codes = values.dictionary_encode(null_encoding="encode").indices.to_numpy()
    return np.diff(codes, prepend=-1) != 0
