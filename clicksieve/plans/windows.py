"""Batch aggregation and rule evaluation of stored events by window, bucket and session."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksieve.functions import rules
from clicksieve.functions.categories import format_categories
from clicksieve.operators import counts, sessions, strict_json, sweeps
from clicksieve.operators.events import to_events
from clicksieve.plans import sql
from clicksieve.session import scratch_folder
from clicksieve.settings import DEFAULTS, DetectorSettings, RuleLimits, WindowShape
from clicksieve.sinks.registry import Registry
from clicksieve.sources.tables import read_events, read_table

BUCKET_SIZES = (10, 7)

# An activity log is much sparser than ad traffic.
ACTIVITY_WINDOW = WindowShape(timedelta(hours=24), timedelta(hours=12))
ACTIVITY_LIMITS = RuleLimits(event_rate=5)


def bot_flags(
    spark: SparkSession, data_dir: str, settings: DetectorSettings = DEFAULTS
) -> DataFrame:
    """Return the windows in which an IP violates a rule, with the rules that fired.

    This is the batch equivalent of the sliding detector, with no late events or open windows. Each
    row has the window's counts, a `by_<rule>` flag per rule, and a `score` equal to the number of
    rules that fired.
    """
    limits = settings.limits
    flagged = counts.flag_windows(read_events(spark, data_dir), settings.window, limits)
    return flagged.withColumns(
        {**rules.rule_flag_columns(limits), "score": rules.score(limits)}
    )


BOT_FLAGS_SQL = f"""
WITH {sql.EVENTS}, {sql.WINDOWS}
SELECT ip, make_timestamp(w) AS window_start, make_timestamp(w + {sql.WINDOW}) AS window_end,
       events, clicks, views, categories, {sql.BY_EVENT_RATE} AS by_event_rate,
       {sql.BY_CLICK_VIEW} AS by_click_view, {sql.BY_CATEGORIES} AS by_categories,
       by_event_rate::INT + by_click_view::INT + by_categories::INT AS score
FROM windows WHERE {sql.FLAGGED}"""


def sliding_counts(
    spark: SparkSession, data_dir: str, settings: DetectorSettings = DEFAULTS
) -> DataFrame:
    """Build the full registry in batch and return its contents.

    The registry has the counts and category set for every IP and window, flagged or not. Storing
    the sets lets windows be updated or re-evaluated with other thresholds without the raw events.
    """
    window_aggregates = counts.accumulate_windows(
        read_events(spark, data_dir), settings.window
    )
    registry = Registry(spark, scratch_folder(spark, "registry").path, settings.window)
    registry.load(window_aggregates, delivery="ad_events")
    registry_df = registry.read().drop("batch_id", "window_date")
    return registry_df.withColumn("category_ids", format_categories())


SLIDING_COUNTS_SQL = f"""
WITH {sql.EVENTS}, {sql.WINDOWS}
SELECT ip, make_timestamp(w) AS window_start, make_timestamp(w + {sql.WINDOW}) AS window_end,
       events, clicks, views, category_ids
FROM windows"""


def tumbling_bucket_flags(
    spark: SparkSession, data_dir: str, settings: DetectorSettings = DEFAULTS
) -> DataFrame:
    """Count and flag each IP's buckets, for one size that divides an hour and one that does not.

    This is the batch equivalent of the bucket detector. Buckets are aligned to the start of each
    hour, so the last 7-minute bucket of an hour spans only four minutes.
    """
    buckets = counts.count_buckets_by_size(read_events(spark, data_dir), BUCKET_SIZES)
    return buckets.withColumn("flagged", rules.is_flagged(settings.limits))


TUMBLING_BUCKET_FLAGS_SQL = f"""
WITH {sql.EVENTS},
buckets AS (
    SELECT bucket_minutes, ip, date_trunc('hour', instant)
           + to_minutes(minute(instant) // bucket_minutes * bucket_minutes) AS bucket_start,
           {sql.COUNTS}
    FROM (SELECT *, make_timestamp(t) AS instant, unnest({list(BUCKET_SIZES)}) AS bucket_minutes
          FROM e)
    GROUP BY bucket_minutes, ip, bucket_start)
SELECT * EXCLUDE (category_ids), {sql.FLAGGED} AS flagged FROM buckets"""


def merge_partial_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge per-batch partial aggregates into one total per IP and bucket.

    Counts are summed and category sets are unioned, so merge order does not matter. A batch
    rewritten after a failure is deduplicated. `batches` is the number of batches merged.
    """
    totals = counts.merge_batches(read_table(spark, data_dir, "partial_counts"))
    return totals.withColumn("category_ids", format_categories())


MERGE_PARTIAL_COUNTS_SQL = f"""
SELECT ip, make_timestamp(epoch_us(bucket_start)) AS bucket_start, count(*) AS batches,
       {sql.sum_or_zero("events")} AS events, {sql.sum_or_zero("clicks")} AS clicks,
       {sql.sum_or_zero("views")} AS views, {sql.format_id_set("flatten(list(category_ids))")} AS category_ids
FROM (SELECT DISTINCT * FROM partial_counts) GROUP BY 1, 2"""


def activity_log_bot_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's flagged windows in a generic activity log, with the reasons.

    The rules apply to any log with a timestamp, visitor, action and category once it is mapped to
    the event schema. This log is sparse, so it uses 24-hour windows and a low event threshold.
    """
    activity_log = read_table(spark, data_dir, "events")
    parsed = strict_json.parse_json_object(
        activity_log, "properties", "props", "k: variant"
    )
    category = strict_json.strict_cast("properties.k", "BIGINT")
    events = to_events(
        parsed.selectExpr("*", strict_json.pushdown_barrier(k=category)),
        time=F.col("ts"),
        category=F.col("k"),
        visitor=F.col("user_id"),
        action=F.col("event_type"),
    )
    flagged = counts.flag_windows(events, ACTIVITY_WINDOW, ACTIVITY_LIMITS)
    return flagged.withColumn("reasons", rules.flag_reasons(ACTIVITY_LIMITS))


ACTIVITY_LOG_BOT_FLAGS_SQL = f"""
WITH mapped AS (
    SELECT user_id::VARCHAR AS ip, event_type = 'click' AS click,
           {sql.json_integer(sql.json_or_null("props"), "k")} AS category_id,
           {sql.floor("epoch_us(ts)", sql.DAY // 2)} - unnest([0, {sql.DAY // 2}]) AS w
    FROM events),
days AS (SELECT ip, w, {sql.COUNTS} FROM mapped WHERE COLUMNS(*) IS NOT NULL GROUP BY ip, w)
SELECT ip, make_timestamp(w) AS window_start, make_timestamp(w + {sql.DAY}) AS window_end,
       events, clicks, views, categories,
       concat_ws(',', if(events > 5, 'event_rate', NULL),
                 if({sql.BY_CLICK_VIEW}, 'click_view', NULL),
                 if({sql.BY_CATEGORIES}, 'categories', NULL)) AS reasons
FROM days WHERE reasons <> ''"""


def idle_sessions(
    spark: SparkSession, data_dir: str, settings: DetectorSettings = DEFAULTS
) -> DataFrame:
    """Sessionize events with a ten-minute inactivity gap and evaluate the rules per session.

    Fixed windows split a session at arbitrary points, so a slow crawler may stay under the
    thresholds in each one. A session spans `first_time` to `last_time`, with no maximum duration.
    """
    session_aggregates = sessions.sessionize_events(
        read_events(spark, data_dir), settings.idle_gap
    )
    totals = counts.with_category_count(session_aggregates).drop("category_ids")
    return totals.withColumn("flagged", rules.is_flagged(settings.limits))


IDLE_SESSIONS_SQL = f"""
WITH {sql.EVENTS}, {sql.sessions_cte("ip", "t")}
SELECT ip, make_timestamp(opened) AS first_time, make_timestamp(closed) AS last_time,
       events, clicks, views, categories, {sql.FLAGGED} AS flagged
FROM sessions"""


def trailing_window_peaks(
    spark: SparkSession, data_dir: str, settings: DetectorSettings = DEFAULTS
) -> DataFrame:
    """Return each IP's peak event and category counts over any trailing ten-minute window.

    A burst that spans fixed window boundaries can stay under the thresholds in every window. These
    peaks are the maximum for any window alignment, and `over_limit` indicates whether they violate
    the event-rate or category rule.
    """
    events = read_events(spark, data_dir)
    return sweeps.trailing_peaks(events, settings.window.length, settings.limits)


TRAILING_WINDOW_PEAKS_SQL = f"""
WITH {sql.EVENTS},
spans AS (
    SELECT ip, t, count(*) OVER span AS events, count(DISTINCT category_id) OVER span AS categories
    FROM e
    WINDOW span AS (PARTITION BY ip ORDER BY t RANGE {sql.WINDOW - 1} PRECEDING))
SELECT ip, max(events) AS peak_events,
       make_timestamp(first(t ORDER BY events DESC, t)) AS peak_time,
       max(categories) AS peak_categories, peak_events > 1000 OR peak_categories > 5 AS over_limit
FROM spans GROUP BY ip"""
