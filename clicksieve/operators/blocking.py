"""Match events against the intervals during which their IP was blocklisted.

A request blocks its IP from `written_at` (inclusive) until it expires (exclusive). A naive range
join would pair every event of a hot IP with every one of its requests. Instead, time is binned
into short slices, and the intervals in each slice are pre-aggregated before joining to events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicksieve.functions.addresses import ip_from_lookup_key
from clicksieve.functions.clock import MINUTE, SECOND, floor_div, to_micros
from clicksieve.operators import skew
from clicksieve.operators.counts import flag_windows
from clicksieve.operators.events import is_click
from clicksieve.operators.expiry import filter_effective_requests
from clicksieve.session import materialize
from clicksieve.settings import DEFAULTS, DetectorSettings

_SLICE_MICROS = to_micros(5 * MINUTE)

# Cell widths of the grids used to bin intervals. No interval is shorter than the first width,
# and each width divides a slice evenly.
_CELL_MICROS = (to_micros(SECOND), to_micros(10 * SECOND), _SLICE_MICROS)


def to_blocklist_intervals(
    requests: DataFrame, prefix: str | None = DEFAULTS.key_prefix
) -> DataFrame:
    """Convert requests to `ip`, `write_id` and an interval [`at`, `until`) in epoch microseconds."""
    return (
        filter_effective_requests(requests)
        .select(
            ip_from_lookup_key(F.col("lookup_key"), prefix).alias("ip"),
            "write_id",
            F.unix_micros("written_at").alias("at"),
            F.unix_micros("expires_at").alias("until"),
        )
        .filter(F.col("ip").isNotNull())
    )


def count_blocked_events(events: DataFrame, intervals: DataFrame) -> DataFrame:
    """Count the events each IP had arrive while it was blocklisted, omitting IPs with none.

    Intervals are aggregated to one row per IP and time slice, then equi-joined to the events in
    that slice. Events are never sorted.
    """
    at = F.col("at")
    sliced_events = events.select(
        "ip", F.unix_micros("received_at").alias("at"), is_click().alias("is_click")
    ).withColumn("slice", floor_div(at, _SLICE_MICROS))
    slice_counts = sliced_events.groupBy("ip", "slice").agg(F.count("*").alias("load"))
    coverage = materialize(_compute_slice_coverage(slice_counts, intervals), "covers")

    in_any_span = F.exists("spans", lambda span: (span.at <= at) & (at < span.until))
    return (
        skew.join_back(sliced_events, coverage, ["ip", "slice"], "load")
        .filter((at < F.col("carried_until")) | in_any_span)
        .groupBy("ip", "events")
        .agg(
            F.count("*").alias("blocked_events"),
            F.count_if("is_click").alias("blocked_clicks"),
            F.timestamp_micros(F.min(at)).alias("first_blocked"),
        )
    )


def _compute_slice_coverage(slice_counts: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return the `spans` starting in each slice with events, and the latest end of earlier spans.

    Intervals that start in the same second overlap, since each lasts at least a second. They are
    merged into one span, so a slice has at most one span per second regardless of request volume.
    Hot slices are kept even if no interval covers them, so that the join can handle their skew.
    """
    at = F.col("at")
    spans = intervals.groupBy(
        "ip",
        floor_div(at, _SLICE_MICROS).alias("slice"),
        floor_div(at, to_micros(SECOND)),
    ).agg(F.struct(F.min(at).alias("at"), F.max("until").alias("until")).alias("span"))

    ip_window = Window.partitionBy("ip")
    earlier_slices = ip_window.orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    has_coverage = (F.size("spans") > 0) | (
        F.col("carried_until") > F.col("slice") * _SLICE_MICROS
    )
    return (
        slice_counts.unionByName(
            spans.select("ip", "slice", "span"), allowMissingColumns=True
        )
        .groupBy("ip", "slice")
        .agg(
            F.sum("load").alias("load"),
            _merge_intervals(F.collect_list("span")).alias("spans"),
        )
        .withColumn(
            "carried_until", F.max(F.array_max("spans.until")).over(earlier_slices)
        )
        .withColumn("events", F.sum("load").over(ip_window))
        .filter(
            (F.col("load") > 0) & (has_coverage | (F.col("load") > skew.HOT_KEY_ROWS))
        )
    )


def _merge_intervals(spans: Column) -> Column:
    """Merge overlapping spans to shorten the per-event scan for frequently blocklisted IPs."""

    def merge_span(acc: Column, span: Column) -> Column:
        latest = F.get(acc, 0)
        extended = latest.withField("until", F.greatest(latest.until, span.until))
        merged = F.concat(F.array(extended), F.slice(acc, 2, F.size(acc)))
        return F.when(span.at <= latest.until, merged).otherwise(
            F.concat(F.array(span), acc)
        )

    empty_spans = F.array().cast("array<struct<at: bigint, until: bigint>>")
    return F.aggregate(F.sort_array(spans), empty_spans, merge_span)


def with_covering_write(
    df: DataFrame, intervals: DataFrame, min_time: int, max_time: int
) -> DataFrame:
    """Keep rows whose `ip` is blocklisted at time `at`, adding the smallest covering `write_id`.

    Intervals are split into segments that each touch the start or end of a cell, so one running
    minimum in each direction resolves every timestamp in that cell. All rows must lie between
    `min_time` and `max_time`; no segments are generated for cells outside that range.
    """
    at, width = F.col("at"), F.col("width")
    timestamp_counts = df.groupBy("ip", "at").agg(F.count("*").alias("load"))
    # A segment belongs to one grid, whereas a timestamp is looked up in every grid.
    grid_widths = F.when(width.isNull(), F.lit(list(_CELL_MICROS))).otherwise(
        F.array(width)
    )
    cell_window = Window.partitionBy("ip", "slice", "width", "cell")
    min_write_id = F.least(
        F.min("from_here").over(cell_window.orderBy(at)),
        F.min("up_to_here").over(cell_window.orderBy(at.desc())),
    )
    cells = _explode_to_cells(intervals, min_time, max_time)
    timeline = timestamp_counts.unionByName(
        _clip_to_cells(cells), allowMissingColumns=True
    )
    sliced = timeline.withColumn("slice", floor_div(at, _SLICE_MICROS))
    coverage = (
        skew.portion(
            sliced, len(_CELL_MICROS) * df.count() + cells.count(), "ip", "slice"
        )
        .withColumn("width", F.explode(grid_widths))
        .withColumn("cell", floor_div(at, width))
        .withColumn("write_id", min_write_id)
        .filter(F.col("load").isNotNull())
        .groupBy("ip", "slice", "at", "load")
        .agg(F.min("write_id").alias("write_id"))
        .drop("slice")
    )
    # Keep hot keys even if no interval covers them, so that the join can handle their skew.
    is_covered = F.col("write_id").isNotNull()
    lookup = materialize(
        coverage.filter(is_covered | (F.col("load") > skew.HOT_KEY_ROWS)), "covers"
    )
    return (
        skew.join_back(df, lookup, ["ip", "at"], "load").filter(is_covered).drop("load")
    )


def _explode_to_cells(intervals: DataFrame, min_time: int, max_time: int) -> DataFrame:
    """Explode each interval to one row per `cell`, using the largest `width` within its length."""
    at = F.col("at")
    until = F.col("until")
    width = F.col("width")
    coarsest_width = F.greatest(
        *(F.when(until - at >= size, size) for size in _CELL_MICROS)
    )
    bounds = (F.greatest(at, F.lit(min_time)), F.least(until - 1, F.lit(max_time)))
    return (
        intervals.filter((at <= max_time) & (until > min_time))
        .withColumn("width", coarsest_width)
        .withColumn(
            "cell",
            F.explode(F.sequence(*(floor_div(bound, width) for bound in bounds))),
        )
    )


def _clip_to_cells(cells: DataFrame) -> DataFrame:
    """Clip each interval to the boundaries of the cells it overlaps.

    A segment covers its cell from `at` to the end, or from the start up to `at`. Identical segments
    are deduplicated, keeping the smallest `write_id` as `from_here` or `up_to_here` respectively.
    """
    at = F.col("at")
    until = F.col("until")
    width = F.col("width")
    cell_start = F.col("cell") * width
    reaches_cell_end = until >= cell_start + width
    boundary = F.when(reaches_cell_end, F.greatest(at, cell_start)).otherwise(until - 1)
    return cells.groupBy("ip", "width", boundary.alias("at")).agg(
        F.min(F.when(reaches_cell_end, F.col("write_id"))).alias("from_here"),
        F.min(F.when(~reaches_cell_end, F.col("write_id"))).alias("up_to_here"),
    )


def evaluate_blocking_by_ttl(
    events: DataFrame,
    labels: DataFrame,
    ttl_seconds: Sequence[int],
    settings: DetectorSettings = DEFAULTS,
) -> DataFrame:
    """Count the bot and non-bot clicks that would be blocked under each candidate TTL.

    Each flagged window blocklists its IP for one TTL from the window's end, in event time.
    Only IPs with a non-null `is_bot` in `labels` are counted.
    """
    ttls = sorted(set(ttl_seconds))
    pane_seconds = settings.window.pane // SECOND
    event_seconds = F.unix_seconds("unix_time")
    offset = F.pmod(event_seconds, F.lit(pane_seconds))
    # Windows end on pane boundaries, so an interval covers whole panes plus the start of one more.
    panes = (
        events.filter(is_click())
        .groupBy("ip", (event_seconds - offset).alias("at"))
        .agg(
            F.count("*").alias("clicks"),
            *(
                F.count_if(offset < ttl % pane_seconds).alias(f"early_{ttl}")
                for ttl in ttls
            ),
        )
    )
    window_end = F.unix_seconds("window_end")
    flagged_windows = flag_windows(events, settings.window, settings.limits).select(
        "ip", window_end.alias("at"), window_end.alias("listed_at")
    )
    last_listed_at = F.max("listed_at").over(Window.partitionBy("ip").orderBy("at"))
    timeline = (
        panes.unionByName(flagged_windows, allowMissingColumns=True)
        .withColumn("age", F.col("at") - last_listed_at)
        .join(labels, "ip")
    )

    def build_ttl_metrics(ttl: int) -> Column:
        age = F.col("age")
        clicks = F.col("clicks")
        is_bot = F.col("is_bot")
        blocked = F.when(age + pane_seconds <= ttl, clicks).when(
            age < ttl, F.col(f"early_{ttl}")
        )
        metrics = {
            "bot_clicks": F.when(is_bot, clicks),
            "blocked_bot_clicks": F.when(is_bot, blocked),
            "other_clicks": F.when(~is_bot, clicks),
            "blocked_other_clicks": F.when(~is_bot, blocked),
        }
        sums = (F.zeroifnull(F.sum(expr)).alias(name) for name, expr in metrics.items())
        return F.struct(F.lit(ttl).alias("lifetime_seconds"), *sums)

    ttl_metrics = timeline.agg(F.array(*map(build_ttl_metrics, ttls)).alias("outcomes"))
    return ttl_metrics.select(F.inline("outcomes"))
