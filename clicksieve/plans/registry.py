"""Maintenance and analysis queries for the stored window registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksieve.functions.categories import format_categories
from clicksieve.operators import tuning, versions
from clicksieve.operators.counts import ADDITIVE_COLUMNS, with_category_count
from clicksieve.operators.versions import WINDOW_KEY
from clicksieve.plans import sql
from clicksieve.session import save_table, scratch_folder
from clicksieve.sinks.registry import Registry, compact
from clicksieve.sources.tables import read_events, read_table

_LATEST = """
    latest AS (
        SELECT *, epoch_us(window_start) AS w, list_distinct(category_ids) AS ids,
               len(ids) AS categories, count(*) OVER (PARTITION BY ip, window_start) AS versions
        FROM window_registry
        QUALIFY row_number() OVER (PARTITION BY ip, window_start ORDER BY batch_id DESC) = 1),
    stored AS (FROM latest WHERE ip IS NOT NULL)"""


def _read_current_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.current_windows(read_table(spark, data_dir, "window_registry"))


def registry_merge_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge events into a copy of the registry and return each window with its merge `action`.

    This applies late or backfilled events to existing windows by summing counts and unioning
    category sets. `action` is `inserted`, `updated` or `kept`; only inserted and updated windows
    are written.
    """
    registry = Registry(spark, scratch_folder(spark, "registry").path)
    registry.load(
        read_table(spark, data_dir, "window_registry"), delivery="window_registry"
    )
    merge_commit = registry.merge(read_events(spark, data_dir), delivery="ad_events")

    action = (
        F.when(F.max("commit") < merge_commit, "kept")
        .when(F.min("commit") < merge_commit, "updated")
        .otherwise("inserted")
    )
    history = registry.table.history().filter(F.col("ip").isNotNull())
    return versions.latest_versions(history, action.alias("action")).select(
        *WINDOW_KEY,
        *ADDITIVE_COLUMNS,
        format_categories().alias("category_ids"),
        "action",
    )


REGISTRY_MERGE_EVENTS_SQL = f"""
WITH {sql.EVENTS}, {sql.WINDOWS}, {_LATEST},
parts AS (
    SELECT ip, w, events, clicks, views, ids, false AS fresh FROM stored
    UNION ALL SELECT ip, w, 1, click::INT, 1 - click::INT, [category_id], true FROM placed)
SELECT ip, make_timestamp(w) AS window_start, {sql.sum_or_zero("events")} AS events,
       {sql.sum_or_zero("clicks")} AS clicks, {sql.sum_or_zero("views")} AS views,
       {sql.format_id_set("flatten(list(ids))")} AS category_ids,
       if(bool_and(fresh), 'inserted', if(bool_or(fresh), 'updated', 'kept')) AS action
FROM parts GROUP BY ip, w"""


def registry_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the registry to the latest version of each window and return the result.

    An append-only registry accumulates small files and superseded rows that slow down reads. The
    output has a few sorted files per date; `rows_dropped` counts the versions removed per window.
    """
    history = read_table(spark, data_dir, "window_registry")
    return compact(history, scratch_folder(spark, "registry").path).select(
        *WINDOW_KEY,
        "window_end",
        "batch_id",
        *ADDITIVE_COLUMNS,
        format_categories().alias("category_ids"),
        "rows_dropped",
    )


REGISTRY_COMPACTION_SQL = f"""
WITH {_LATEST}
SELECT ip, make_timestamp(w) AS window_start, make_timestamp(epoch_us(window_end)) AS window_end,
       batch_id, events, clicks, views, {sql.format_id_set("ids")} AS category_ids,
       versions - 1 AS rows_dropped
FROM latest"""


def registry_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the registry into daily totals per IP and save them.

    Sliding windows overlap, so only consecutive, non-overlapping windows are summed to avoid
    double counting. The totals are small enough to retain long after the windows expire.
    """
    totals = versions.daily_totals(_read_current_windows(spark, data_dir))
    return save_table(totals, scratch_folder(spark, "daily-totals").path)


REGISTRY_DAILY_ROLLUP_SQL = f"""
WITH {_LATEST}
SELECT ip, make_timestamp(w)::DATE AS window_date, count(*) AS windows,
       {sql.sum_or_zero("events")} AS events, {sql.sum_or_zero("clicks")} AS clicks,
       {sql.sum_or_zero("views")} AS views, max(events) AS peak_events,
       len(list_distinct(flatten(list(ids)))) AS categories
FROM stored WHERE w % {sql.WINDOW} = 0 GROUP BY ip, window_date"""


def registry_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-evaluate the stored windows against every threshold profile.

    This shows what different thresholds would have flagged, by rule, window and IP, at a fraction
    of the cost of scanning the events. Profiles with a missing threshold are skipped.
    """
    profiles = tuning.iter_complete_profiles(
        read_table(spark, data_dir, "rule_profiles")
    )
    return tuning.rescore(
        with_category_count(_read_current_windows(spark, data_dir)), profiles
    )


REGISTRY_RESCORE_SQL = f"""
WITH {_LATEST}, {sql.PROFILES}
SELECT profile_id, count(*) FILTER (events > event_rate) AS by_event_rate,
       count(*) FILTER (views = 0 OR clicks // nullif(views, 0) > click_view_rate) AS by_click_view,
       count(*) FILTER (categories > categories_rate) AS by_categories,
       count(*) FILTER {sql.FLAGGED_BY_PROFILE} AS flagged_windows,
       count(DISTINCT ip) FILTER {sql.FLAGGED_BY_PROFILE} AS flagged_ips
FROM profiles LEFT JOIN stored ON true GROUP BY profile_id"""


def registry_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored windows whose counts show that an adjacent window is missing or incomplete.

    Every event in a window also belongs to the previous or next window. If a window has more
    events than its `neighbours` combined, or has `orphan_categories` found in neither, its date
    needs to be rebuilt.
    """
    return versions.find_inconsistent_windows(_read_current_windows(spark, data_dir))


REGISTRY_GAP_AUDIT_SQL = f"""
WITH {_LATEST}
SELECT own.ip, make_timestamp(own.w) AS window_start, own.events,
       (a.w IS NOT NULL)::INT + (b.w IS NOT NULL)::INT AS neighbours,
       coalesce(a.events, 0) + coalesce(b.events, 0) AS neighbour_events,
       own.categories - len(list_intersect(own.ids, coalesce(a.ids, []) || coalesce(b.ids, [])))
           AS orphan_categories
FROM stored own
LEFT JOIN stored a ON a.ip = own.ip AND a.w = own.w - {sql.SLIDE}
LEFT JOIN stored b ON b.ip = own.ip AND b.w = own.w + {sql.SLIDE}
WHERE own.events > neighbour_events OR orphan_categories > 0"""
