"""Data quality reports for the event feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicksieve.operators import feed
from clicksieve.plans import sql
from clicksieve.settings import DEFAULTS, DetectorSettings
from clicksieve.sources.tables import read_events, read_table

DELAY_CHOICES = (0, 10, 60, 600, 3600)


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each partition for missing and duplicate offsets; reading resumes after `last_offset`.

    Missing records lower window counts, and duplicates inflate them. `gaps` counts the breaks in a
    partition's offset sequence, and `missing_offsets` is the total number of offsets skipped.
    """
    return feed.audit_offsets(read_table(spark, data_dir, "topic_records"))


TOPIC_OFFSET_AUDIT_SQL = f"""
WITH steps AS (
    SELECT partition_id, record_offset, record_offset - 1
           - lag(record_offset) OVER (PARTITION BY partition_id ORDER BY record_offset) AS gap
    FROM topic_records)
SELECT partition_id, min(record_offset) AS first_offset, max(record_offset) AS last_offset,
       count(DISTINCT record_offset) AS records, count(*) - records AS repeated_rows,
       count(*) FILTER (gap > 0) AS gaps, {sql.sum_or_zero("gap", "gap > 0")} AS missing_offsets,
       greatest(max(gap), 0) AS longest_gap
FROM steps GROUP BY partition_id"""


def feed_quality_by_hour(
    spark: SparkSession, data_dir: str, settings: DetectorSettings = DEFAULTS
) -> DataFrame:
    """Report redeliveries, missing fields, unknown types and clock skew by arrival hour.

    Each of these distorts detection results, so check this report first when flags spike.
    `rows_received` includes duplicates; all other counts are deduplicated. A record is `delayed`
    if its arrival delay exceeds the allowed delay.
    """
    return feed.compute_hourly_quality(
        read_table(spark, data_dir, "ad_events"), settings.allowed_delay
    )


FEED_QUALITY_BY_HOUR_SQL = f"""
SELECT make_timestamp({sql.floor("epoch_us(received_at)", sql.HOUR)}) AS hour_start,
       count(*) AS rows_received, count(DISTINCT record_id) AS records,
       count(DISTINCT record_id) FILTER (
           unix_time IS NULL OR category_id IS NULL OR ip IS NULL OR type IS NULL) AS incomplete,
       count(DISTINCT record_id) FILTER (type NOT IN ('click', 'view')) AS unknown_type,
       count(DISTINCT record_id) FILTER (unix_time > received_at) AS clock_ahead,
       count(DISTINCT record_id) FILTER (
           epoch_us(received_at) - epoch_us(unix_time) > {sql.DELAY}) AS delayed
FROM ad_events GROUP BY hour_start"""


def redelivery_misjudgements(
    spark: SparkSession, data_dir: str, settings: DetectorSettings = DEFAULTS
) -> DataFrame:
    """Find windows where redelivered records cause a false positive or false negative.

    Streaming deduplication requires state for every record; this shows whether it is worth the
    cost. Each window includes its true counts, number of duplicate `copies` and `error` type.
    """
    events = read_events(spark, data_dir)
    return feed.find_windows_misclassified_by_duplicates(
        events, settings.window, settings.limits
    )


REDELIVERY_MISJUDGEMENTS_SQL = f"""
WITH {sql.EVENTS}, {sql.WINDOWS},
delivered AS (SELECT ip, w, events AS received, {sql.FLAGGED} AS flagged FROM windows),
once AS (SELECT ip, w, {sql.COUNTS} FROM (SELECT DISTINCT * FROM placed) GROUP BY ip, w)
SELECT ip, make_timestamp(w) AS window_start, events, clicks, views, categories,
       received - events AS copies, if(flagged, 'false_flag', 'missed_flag') AS error
FROM once JOIN delivered USING (ip, w) WHERE flagged <> {sql.FLAGGED}"""


def late_event_misjudgements(
    spark: SparkSession, data_dir: str, settings: DetectorSettings = DEFAULTS
) -> DataFrame:
    """Find windows where late events cause a false positive or false negative.

    Most late events do not change a window's classification. Those that do show which registry
    dates are worth rebuilding. Each window includes its true counts and `error` type.
    """
    return feed.find_windows_misclassified_by_delay(
        read_events(spark, data_dir), settings
    )


LATE_EVENT_MISJUDGEMENTS_SQL = f"""
WITH {sql.EVENTS}, {sql.WINDOWS},
seen AS (
    SELECT ip, w, events AS in_time, {sql.FLAGGED} AS flagged
    FROM (SELECT ip, w, {sql.COUNTS} FROM placed
          WHERE r < w + {sql.WINDOW + sql.DELAY} GROUP BY ip, w))
SELECT ip, make_timestamp(w) AS window_start, events, clicks, views, categories,
       events - coalesce(in_time, 0) AS late_events,
       if(flagged, 'false_flag', 'missed_flag') AS error
FROM windows LEFT JOIN seen USING (ip, w) WHERE coalesce(flagged, false) <> {sql.FLAGGED}"""


def allowed_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events that would miss one or both of their windows under each allowed delay.

    Use this to tune the watermark delay: a longer one drops fewer events but blocks bots later.
    As in a streaming query, windows close based on the maximum event time seen so far.
    """
    late_counts = feed.count_late_events_by_delay(
        read_events(spark, data_dir), DELAY_CHOICES
    )
    return late_counts.withColumnsRenamed(
        {"missed_some": "missed_one", "missed_all": "missed_both"}
    )


ALLOWED_DELAY_SWEEP_SQL = f"""
WITH {sql.EVENTS},
behind AS (
    SELECT max(t) OVER (ORDER BY r RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - {sql.floor("t", sql.SLIDE)} AS lag, t
    FROM e),
tried AS (
    SELECT delay_seconds, t, lag - delay_seconds::BIGINT * {sql.SECOND} AS excess
    FROM (SELECT unnest({list(DELAY_CHOICES)}) AS delay_seconds) LEFT JOIN behind ON true)
SELECT delay_seconds, count(t) AS events,
       count(*) FILTER (excess >= {sql.SLIDE} AND excess < {sql.WINDOW}) AS missed_one,
       count(*) FILTER (excess >= {sql.WINDOW}) AS missed_both
FROM tried GROUP BY delay_seconds"""
