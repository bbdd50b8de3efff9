"""Behavioural bot signals that the three window rules cannot detect."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicksieve.functions import clock, rules
from clicksieve.functions.addresses import normalize_ip, ipv4_subnet
from clicksieve.operators import skew
from clicksieve.operators.counts import (
    ADDITIVE_COLUMNS,
    aggregate_windows,
    count_windows_by_panes,
    counts,
    count_aggregates,
)
from clicksieve.operators.events import is_click
from clicksieve.operators.ordered import explode_current_and_next_slice
from clicksieve.operators.screening import filter_possible_matches
from clicksieve.session import materialize
from clicksieve.settings import DEFAULTS, DetectorSettings, RuleLimits, WindowShape


def profiles(events: DataFrame) -> DataFrame:
    """Summarize each IP's full history in one row: counts, active period and category diversity."""
    event_time = F.col("unix_time")
    # Grouping sets produce each IP's per-category and per-day rows in a single scan.
    subtotals = (
        events.withColumn("day", clock.utc_date(event_time))
        .groupingSets(
            [["ip", "category_id"], ["ip", "day"]], "ip", "category_id", "day"
        )
        .agg(
            *count_aggregates(),
            F.min(event_time).alias("first_time"),
            F.max(event_time).alias("last_time"),
        )
    )
    per_category = {
        name: F.when(F.col("day").isNull(), F.col(name)) for name in ADDITIVE_COLUMNS
    }
    frequency = per_category["events"]
    entropy = F.log2(F.sum(frequency)) - F.sum(frequency * F.log2(frequency)) / F.sum(
        frequency
    )
    category_sort_key = F.when(frequency > 0, F.struct(-frequency, "category_id"))
    return subtotals.groupBy("ip").agg(
        *(F.sum(count).alias(name) for name, count in per_category.items()),
        F.count(frequency).alias("categories"),
        F.count("day").alias("active_days"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.min_by("category_id", category_sort_key).alias("top_category_id"),
        F.when(F.count(frequency) == 1, 0.0)
        .otherwise(entropy)
        .alias("category_entropy"),
    )


def aggregate_subnet_windows(
    events: DataFrame,
    shape: WindowShape = DEFAULTS.window,
    limits: RuleLimits = DEFAULTS.limits,
) -> DataFrame:
    """Aggregate events by IPv4 /24 subnet and window, keeping groups with at least two active IPs.

    `spread_flood` marks windows where the subnet exceeds the event-rate limit but no single IP does.
    """
    ip_counts = aggregate_windows(events, shape, F.count("*").alias("events"))
    is_distributed_flood = (F.col("events") > limits.event_rate) & (
        F.col("top_ip_events") <= limits.event_rate
    )
    # Non-IPv4 values have a null subnet, so counting `subnet` drops them after the aggregation.
    # An explicit filter would be pushed down and evaluate the regex on every event.
    return (
        ip_counts.withColumn("subnet", ipv4_subnet(F.col("ip")))
        .groupBy("subnet", "window_start")
        .agg(
            F.count("subnet").alias("ips"),
            F.sum("events").alias("events"),
            F.max("events").alias("top_ip_events"),
        )
        .filter(F.col("ips") >= 2)
        .withColumn("spread_flood", is_distributed_flood)
    )


def detect_ip_variant_evasion(
    events: DataFrame,
    shape: WindowShape = DEFAULTS.window,
    limits: RuleLimits = DEFAULTS.limits,
) -> DataFrame:
    """Find IPs with multiple string variants (`spellings`), which the detectors count separately.

    `flagged_windows` counts windows that violate a rule when the variants are combined.
    `hidden_windows` counts the subset in which no single variant violates a rule.
    """
    variants = materialize(
        events.groupBy("ip").count().withColumn("address", normalize_ip(F.col("ip"))),
        "spellings",
    )
    address_totals = variants.groupBy("address").agg(
        F.count("*").alias("spellings"), F.sum("count").alias("all_events")
    )
    has_multiple_variants = F.col("spellings") > 1
    # Keep hot keys even if they have only one variant, so that the join can handle their skew.
    variant_lookup = materialize(
        skew.join_back(variants, address_totals, ["address"], "spellings").filter(
            has_multiple_variants | (F.col("count") > skew.HOT_KEY_ROWS)
        ),
        "variants",
    )

    # Count each event once under its own variant and once under a null `ip` for the combined total.
    address_cols = ["address", "spellings", "all_events"]
    is_combined = F.col("ip").isNull()
    is_flagged = rules.is_flagged(limits)
    return (
        skew.join_back(events, variant_lookup, ["ip"], "count")
        .filter(has_multiple_variants)
        .withColumn("ip", F.explode(F.array("ip", F.lit(None))))
        .groupBy(*address_cols, "ip", clock.sliding_window("unix_time", shape))
        .agg(*counts())
        .groupBy(*address_cols, "window")
        .agg(
            F.bool_or(is_flagged & is_combined).alias("jointly"),
            F.bool_or(is_flagged & ~is_combined).alias("alone"),
        )
        .groupBy(*address_cols)
        .agg(
            F.count_if("jointly").alias("flagged_windows"),
            F.count_if(F.col("jointly") & ~F.col("alone")).alias("hidden_windows"),
        )
        .withColumnRenamed("all_events", "events")
    )


def compute_gap_regularity(
    events: DataFrame, max_gap: timedelta = DEFAULTS.idle_gap, min_gaps: int = 20
) -> DataFrame:
    """Compute statistics on the gaps between each IP's distinct active seconds.

    Gaps over `max_gap` are excluded. An IP is `steady` if at least 80% of its gaps are equal.
    Seconds are sorted within hourly slices, so a task sorts at most 3,601 rows per IP.
    """
    max_gap_seconds = max_gap // clock.SECOND
    slice_width = max(max_gap_seconds, clock.HOUR // clock.SECOND)
    second = F.col("second")
    near_slice_end = F.pmod(second, F.lit(slice_width)) >= slice_width - max_gap_seconds
    slice_window = Window.partitionBy("ip", "slice").orderBy("at")
    histogram = (
        events.select(
            "ip", clock.intervals_since_epoch("unix_time", clock.SECOND).alias("second")
        )
        .select(
            "*", explode_current_and_next_slice(second, slice_width, near_slice_end)
        )
        .groupBy("ip", "slice", "at")
        .agg(F.max(second).alias("second"))
        .withColumn("gap", second - F.lag(second).over(slice_window))
        .filter(F.col("gap") <= max_gap_seconds)
        .groupBy("ip", "gap")
        .count()
    )

    gap, freq = F.col("gap"), F.col("count")
    gap_count, gap_sum, sum_squares = (
        F.sum(moment).cast("decimal(18)")
        for moment in (freq, freq * gap, freq * gap * gap)
    )
    return (
        histogram.groupBy("ip")
        .agg(
            F.sum(freq).alias("gaps"),
            (F.sum(freq * gap) / F.sum(freq)).alias("mean_gap"),
            (F.sqrt(gap_count * sum_squares - gap_sum * gap_sum) / F.sum(freq)).alias(
                "gap_stddev"
            ),
            F.min_by(gap, F.struct(-freq, gap)).alias("modal_gap"),
            (F.max(freq) / F.sum(freq)).alias("modal_share"),
            (5 * F.max(freq) >= 4 * F.sum(freq)).alias("steady"),
        )
        .filter(F.col("gaps") >= min_gaps)
    )


def click_leads(
    events: DataFrame, longest_lead: timedelta = DEFAULTS.idle_gap
) -> DataFrame:
    """Match each click to the latest view with the same IP and category, and aggregate per IP.

    A click is unmatched if there is no view within `longest_lead` before it, and instant if it
    follows the view by less than a second. Clicks and views are merged into one timeline of
    distinct timestamps, so each click matches at most one view.
    """
    max_lead_micros = clock.to_micros(longest_lead)
    event_micros = F.unix_micros("unix_time")
    running_window = Window.partitionBy("ip", "category_id", "slice").orderBy("at")
    leads = (
        events.select(
            "*",
            explode_current_and_next_slice(event_micros, max_lead_micros, ~is_click()),
        )
        .groupBy("ip", "category_id", "slice", "at")
        .agg(
            F.count_if(is_click()).alias("clicks"),
            F.max(F.when(~is_click(), event_micros)).alias("viewed_at"),
        )
        .withColumn("lead", F.col("at") - F.max("viewed_at").over(running_window))
        .filter(F.col("clicks") > 0)
    )

    lead = F.col("lead")
    micros_per_second = clock.to_micros(clock.SECOND)
    matched = F.when(lead <= max_lead_micros, F.col("clicks")).otherwise(0)
    return leads.groupBy("ip").agg(
        F.sum("clicks").alias("clicks"),
        F.sum(F.col("clicks") - matched).alias("unmatched_clicks"),
        F.sum(F.when(lead < micros_per_second, matched).otherwise(0)).alias(
            "instant_clicks"
        ),
        F.try_divide(F.sum(matched * (lead / micros_per_second)), F.sum(matched)).alias(
            "mean_lead_seconds"
        ),
    )


def find_likely_false_positives(
    events: DataFrame, settings: DetectorSettings = DEFAULTS, min_flags: int = 10
) -> DataFrame:
    """Find IPs with at least `min_flags` flagged windows whose click behaviour looks human.

    An IP qualifies if it has no more clicks than views and at least 80% of its clicks are
    `considered_clicks`, made between one second and the idle gap after a view of the same category.
    """
    # Each event falls in the first slide of exactly one window, so these sums count it only once.
    in_first_slide = F.col("unix_time") < clock.add_interval(
        "window_start", settings.window.slide
    )
    first_slide_sums = (
        F.sum(F.when(in_first_slide, F.col(name))).alias(f"own_{name}")
        for name in ("clicks", "views")
    )
    candidates = materialize(
        count_windows_by_panes(events, settings.window, *first_slide_sums)
        .groupBy("ip")
        .agg(
            F.count_if(rules.is_flagged(settings.limits)).alias("flagged_windows"),
            F.sum("own_views").alias("views"),
            F.sum("own_clicks").alias("clicks"),
        )
        .filter(
            (F.col("flagged_windows") >= min_flags)
            & F.expr("clicks BETWEEN 1 AND views")
        ),
        "often-flagged",
    )
    # Matching clicks to views is expensive, so it runs after the count-based filters.
    leads = click_leads(
        filter_possible_matches(events, candidates.select("ip")), settings.idle_gap
    )
    considered = F.expr("clicks - unmatched_clicks - instant_clicks").alias(
        "considered_clicks"
    )
    candidate_stats = candidates.join(leads.select("ip", considered), "ip")
    return candidate_stats.filter("5 * considered_clicks >= 4 * clicks")


def detect_click_spikes(
    events: DataFrame,
    minutes: int = DEFAULTS.bucket_minutes,
    baseline: timedelta = clock.HOUR,
    min_clicks: int = 20,
) -> DataFrame:
    """Find buckets where a category's clicks exceed its total over the preceding `baseline`."""
    bucket_start = clock.bucket_start("unix_time", minutes).alias("bucket_start")
    buckets = (
        events.filter(is_click())
        .groupBy("category_id", bucket_start, "ip")
        .count()
        .groupBy("category_id", "bucket_start")
        .agg(
            F.sum("count").alias("clicks"),
            F.count("*").alias("ips"),
            F.min_by("ip", F.struct(-F.col("count"), "ip")).alias("top_ip"),
            F.max("count").alias("top_ip_clicks"),
        )
    )
    # There is now one row per category and bucket, so click volume cannot skew this window.
    baseline_window = (
        Window.partitionBy("category_id")
        .orderBy(F.unix_micros("bucket_start"))
        .rangeBetween(-clock.to_micros(baseline), -1)
    )
    previous = F.coalesce(F.sum("clicks").over(baseline_window), F.lit(0)).alias(
        "previous_clicks"
    )
    return buckets.select(
        "category_id",
        "bucket_start",
        "clicks",
        previous,
        "ips",
        "top_ip",
        "top_ip_clicks",
    ).filter(
        (F.col("clicks") >= min_clicks) & (F.col("clicks") > F.col("previous_clicks"))
    )
