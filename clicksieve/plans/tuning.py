"""Analyses for choosing a detector and tuning its windows and thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicksieve.operators import blocking, sweeps, tuning
from clicksieve.operators.counts import count_windows
from clicksieve.plans import sql
from clicksieve.settings import DEFAULTS, DetectorSettings
from clicksieve.sources.tables import read_events, read_table

# Candidate (window length, slide) pairs, in minutes.
SHAPE_CHOICES = ((5, 5), (10, 1), (10, 5), (10, 10), (30, 10), (60, 5))

# Candidate lookup entry TTLs, in seconds.
LIFETIME_CHOICES = (10, 60, 300, 600, 3600, 86400)


def rule_overlap(
    spark: SparkSession, data_dir: str, settings: DetectorSettings = DEFAULTS
) -> DataFrame:
    """Count how often the three rules fire alone, together, and on single-event windows.

    Returns one row for each of the eight combinations of rule outcomes. A rule that never fires
    alone is redundant, and flags based on a single click are mostly false positives.
    """
    window_counts = count_windows(read_events(spark, data_dir), settings.window)
    return tuning.rule_combinations(window_counts, settings.limits)


RULE_OVERLAP_SQL = f"""
WITH {sql.EVENTS}, {sql.WINDOWS},
combinations AS (
    SELECT n & 1 > 0 AS by_event_rate, n & 2 > 0 AS by_click_view, n & 4 > 0 AS by_categories
    FROM range(8) numbers(n))
SELECT combinations.*, count(ip) AS windows, count(DISTINCT ip) AS ips,
       count(*) FILTER (events = 1) AS single_event_windows
FROM combinations LEFT JOIN windows ON by_event_rate = {sql.BY_EVENT_RATE}
    AND by_click_view = {sql.BY_CLICK_VIEW} AND by_categories = {sql.BY_CATEGORIES}
GROUP BY ALL"""


def detector_agreement(
    spark: SparkSession, data_dir: str, settings: DetectorSettings = DEFAULTS
) -> DataFrame:
    """Compare the IPs flagged by the sliding and bucket detectors on the same traffic.

    Check this before switching detectors. Each flagged IP has a flag count per detector and a
    `verdict` of `both`, `sliding_only` or `bucket_only`.
    """
    return tuning.compare_detectors(read_events(spark, data_dir), settings)


DETECTOR_AGREEMENT_SQL = f"""
WITH {sql.EVENTS}, {sql.WINDOWS}, {sql.sessions_cte("ip, b", "r")}
SELECT ip, coalesce(sliding, 0) AS flagged_windows, coalesce(bucket, 0) AS flagged_totals,
       if(bucket IS NULL, 'sliding_only', if(sliding IS NULL, 'bucket_only', 'both')) AS verdict
FROM (SELECT ip, count(*) AS sliding FROM windows WHERE {sql.FLAGGED} GROUP BY ip)
FULL JOIN (SELECT ip, count(*) AS bucket FROM sessions WHERE {sql.FLAGGED} GROUP BY ip)
    USING (ip)"""


def rule_limit_backtest(
    spark: SparkSession, data_dir: str, settings: DetectorSettings = DEFAULTS
) -> DataFrame:
    """Compute the precision and recall of each rule profile against the analyst labels.

    An IP counts as flagged if any of its windows is flagged. Only IPs with traffic and a non-null
    label are evaluated. Profiles with a missing threshold are skipped.
    """
    return tuning.backtest(
        count_windows(read_events(spark, data_dir), settings.window),
        read_table(spark, data_dir, "ip_labels"),
        tuning.iter_complete_profiles(read_table(spark, data_dir, "rule_profiles")),
    )


RULE_LIMIT_BACKTEST_SQL = f"""
WITH {sql.EVENTS}, {sql.WINDOWS}, {sql.PROFILES},
judged AS (
    SELECT profile_id, is_bot, bool_or{sql.FLAGGED_BY_PROFILE} AS flagged
    FROM profiles LEFT JOIN (FROM windows JOIN ip_labels USING (ip)) ON true
    GROUP BY profile_id, ip, is_bot)
SELECT profile_id, count(*) FILTER (flagged AND is_bot) AS true_positives,
       count(*) FILTER (flagged AND NOT is_bot) AS false_positives,
       count(*) FILTER (NOT flagged AND is_bot) AS false_negatives,
       count(*) FILTER (NOT flagged AND NOT is_bot) AS true_negatives,
       true_positives / nullif(true_positives + false_positives, 0) AS "precision",
       true_positives / nullif(true_positives + false_negatives, 0) AS recall
FROM judged GROUP BY profile_id"""


def window_size_sweep(
    spark: SparkSession, data_dir: str, settings: DetectorSettings = DEFAULTS
) -> DataFrame:
    """Compare registry size and flag counts across several window lengths and slides.

    Longer windows catch slower bots and shorter slides reduce latency, but both store more
    `windows`. All configurations use the same thresholds, and the events are scanned once.
    """
    return sweeps.compare_window_shapes(
        read_events(spark, data_dir), SHAPE_CHOICES, settings.limits
    )


WINDOW_SIZE_SWEEP_SQL = f"""
WITH {sql.EVENTS},
shapes(window_minutes, slide_minutes) AS (VALUES {", ".join(map(str, SHAPE_CHOICES))}),
placed AS (
    SELECT *, {sql.floor("t", "step")} - step * unnest(range(window_minutes // slide_minutes)) AS w
    FROM e, (SELECT *, slide_minutes::BIGINT * {sql.MINUTE} AS step FROM shapes)),
counted AS (
    SELECT window_minutes, slide_minutes, ip, {sql.COUNTS}
    FROM placed GROUP BY window_minutes, slide_minutes, ip, w)
SELECT window_minutes, slide_minutes, count(ip) AS windows,
       count(*) FILTER {sql.FLAGGED} AS flagged_windows,
       count(DISTINCT ip) FILTER {sql.FLAGGED} AS flagged_ips,
       coalesce(max(events), 0) AS peak_events
FROM shapes LEFT JOIN counted USING (window_minutes, slide_minutes) GROUP BY ALL"""


def lookup_lifetime_sweep(
    spark: SparkSession, data_dir: str, settings: DetectorSettings = DEFAULTS
) -> DataFrame:
    """Count the bot and human clicks that each candidate lookup TTL would block.

    A longer TTL blocks more subsequent clicks from bots, but also more from users who were
    flagged by mistake. Only labeled IPs are counted.
    """
    events = read_events(spark, data_dir)
    labels = read_table(spark, data_dir, "ip_labels")
    return blocking.evaluate_blocking_by_ttl(events, labels, LIFETIME_CHOICES, settings)


LOOKUP_LIFETIME_SWEEP_SQL = f"""
WITH {sql.EVENTS}, {sql.WINDOWS},
listed AS (SELECT ip, w + {sql.WINDOW} AS since FROM windows WHERE {sql.FLAGGED}),
aged AS (
    SELECT is_bot, (t - since) / {sql.SECOND} AS age
    FROM (FROM e JOIN ip_labels USING (ip) WHERE click) c
    ASOF LEFT JOIN listed ON c.ip = listed.ip AND t >= since)
SELECT lifetime_seconds, count(*) FILTER (is_bot) AS bot_clicks,
       count(*) FILTER (is_bot AND age < lifetime_seconds) AS blocked_bot_clicks,
       count(*) FILTER (NOT is_bot) AS other_clicks,
       count(*) FILTER (NOT is_bot AND age < lifetime_seconds) AS blocked_other_clicks
FROM (SELECT unnest({list(LIFETIME_CHOICES)}) AS lifetime_seconds) LEFT JOIN aged ON true
GROUP BY lifetime_seconds"""


def limit_percentiles(
    spark: SparkSession, data_dir: str, settings: DetectorSettings = DEFAULTS
) -> DataFrame:
    """Compute exact daily percentiles of the three rule metrics.

    A threshold set at `p999` flags one window in a thousand, and day-to-day changes indicate drift.
    The click-to-view ratio is computed only for windows with at least one view.
    """
    window_counts = count_windows(read_events(spark, data_dir), settings.window)
    return tuning.daily_percentiles(window_counts)


LIMIT_PERCENTILES_SQL = f"""
WITH {sql.EVENTS}, {sql.WINDOWS},
measured AS (
    SELECT make_timestamp(w)::DATE AS window_date,
           unnest(['events', 'categories', 'click_view']) AS measure,
           unnest([events, categories, clicks // nullif(views, 0)]) AS value
    FROM windows),
lined_up AS (
    SELECT window_date, measure, count(*) AS n, list(value ORDER BY value) AS sorted
    FROM measured WHERE value IS NOT NULL GROUP BY window_date, measure)
SELECT window_date, measure, n AS windows, sorted[(500 * n + 999) // 1000] AS p50,
       sorted[(900 * n + 999) // 1000] AS p90, sorted[(990 * n + 999) // 1000] AS p99,
       sorted[(999 * n + 999) // 1000] AS p999, sorted[n] AS max_value
FROM lined_up"""


def review_sample(
    spark: SparkSession, data_dir: str, settings: DetectorSettings = DEFAULTS
) -> DataFrame:
    """Draw a reproducible stratified sample of 25 IPs per rule score for manual review.

    Score 0 is included because reviewing only flagged IPs would never reveal false negatives.
    `weight` is the number of IPs each sampled IP represents, for estimating population rates.
    """
    window_counts = count_windows(read_events(spark, data_dir), settings.window)
    return tuning.sample_by_score(window_counts, settings.limits)
