"""Invalid traffic reports for billing and analytics."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksieve import jobs
from clicksieve.functions.addresses import normalize_ip
from clicksieve.operators import networks, traffic
from clicksieve.operators.counts import flag_windows
from clicksieve.operators.events import is_click
from clicksieve.plans import sql
from clicksieve.session import scratch_folder
from clicksieve.settings import DEFAULTS, DetectorSettings
from clicksieve.sources.tables import read_events, read_table

# Repeat clicks on the same category within this interval are not billed.
DOUBLE_CLICK_SPAN = timedelta(seconds=5)

_MARKED = f"""{sql.EVENTS}, {sql.WINDOWS},
    flags AS (FROM windows WHERE {sql.FLAGGED}),
    marked AS (
        SELECT *, make_timestamp(t)::DATE AS event_date, EXISTS (
            FROM flags WHERE flags.ip = e.ip AND w <= t AND t < w + {sql.WINDOW}) AS invalid
        FROM e)"""


def clean_traffic(
    spark: SparkSession, data_dir: str, settings: DetectorSettings = DEFAULTS
) -> DataFrame:
    """Split the event log into clean, bot and incomplete rows, and return the clean table.

    Billing and analytics then need only the clean table. An event is bot traffic if it falls in a
    flagged window for its IP; that IP's other events remain clean. Every input row is written to
    exactly one of the three tables.
    """
    raw_events = read_table(spark, data_dir, "ad_events")
    tables = jobs.split_traffic(
        raw_events, scratch_folder(spark, "traffic").path, settings
    )
    return tables["clean"].drop("received_at")


CLEAN_TRAFFIC_SQL = f"""
WITH {_MARKED}
SELECT record_id, make_timestamp(t) AS unix_time, category_id, ip, type
FROM marked WHERE NOT invalid"""


def invalid_click_report(
    spark: SparkSession, data_dir: str, settings: DetectorSettings = DEFAULTS
) -> DataFrame:
    """Report invalid clicks and the clean click rate by day and category, with subtotals.

    Advertiser refunds are based on this report. An event that falls in any flagged window is
    counted once as invalid. `clean_click_rate` is valid clicks per valid view, and `level`
    identifies the row's grouping set.
    """
    events = read_events(spark, data_dir)
    marked_events = traffic.mark_invalid(events, settings.window, settings.limits)
    return traffic.invalid_click_totals(marked_events)


INVALID_CLICK_REPORT_SQL = f"""
WITH {_MARKED}
SELECT CASE grouping(event_date, category_id) WHEN 0 THEN 'day_category' WHEN 1 THEN 'day'
            WHEN 2 THEN 'category' ELSE 'total' END AS level,
       event_date, category_id, count(*) FILTER (click) AS clicks,
       count(*) FILTER (NOT click) AS views, count(*) FILTER (invalid AND click) AS invalid_clicks,
       count(*) FILTER (invalid AND NOT click) AS invalid_views,
       (clicks - invalid_clicks) / nullif(views - invalid_views, 0) AS clean_click_rate
FROM marked GROUP BY CUBE (event_date, category_id) HAVING count(*) > 0"""


def double_click_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count repeated clicks by day and category.

    Double clicks, retries and redeliveries must not be billed twice, even when no rule fires.
    A click is repeated if the same IP clicked the same category at most five seconds earlier.
    """
    return traffic.repeated_clicks(read_events(spark, data_dir), DOUBLE_CLICK_SPAN)


DOUBLE_CLICK_REPORT_SQL = f"""
WITH {sql.EVENTS},
spaced AS (
    SELECT *, t - lag(t) OVER (PARTITION BY ip, category_id ORDER BY t)
              <= {DOUBLE_CLICK_SPAN.seconds * sql.SECOND} AS repeated
    FROM e WHERE click)
SELECT make_timestamp(t)::DATE AS event_date, category_id, count(*) AS clicks,
       count(*) FILTER (repeated) AS repeated_clicks,
       count(DISTINCT ip) FILTER (repeated) AS repeating_ips
FROM spaced GROUP BY event_date, category_id"""


def bot_episodes(
    spark: SparkSession, data_dir: str, settings: DetectorSettings = DEFAULTS
) -> DataFrame:
    """Return each IP's bot episodes with the number of clicks before detection.

    One attack flags many windows, so overlapping or adjacent ones are merged into an episode. Each
    event is counted once. `clicks_before_alert` counts clicks before the first window closed.
    """
    return traffic.build_episodes(
        read_events(spark, data_dir), settings.window, settings.limits
    )


BOT_EPISODES_SQL = f"""
WITH {_MARKED},
apart AS (
    SELECT ip, w, w - lag(w) OVER (PARTITION BY ip ORDER BY w) > {sql.WINDOW} AS gap FROM flags),
chains AS (
    SELECT ip, min(w) AS opened, max(w) + {sql.WINDOW} AS closed, count(*) AS windows
    FROM (SELECT *, count(*) FILTER (gap) OVER (PARTITION BY ip ORDER BY w) AS run FROM apart)
    GROUP BY ip, run)
SELECT ip, make_timestamp(opened) AS episode_start, make_timestamp(closed) AS episode_end, windows,
       count(*) AS events, count(*) FILTER (click) AS clicks,
       count(*) FILTER (click AND t < opened + {sql.WINDOW}) AS clicks_before_alert
FROM chains JOIN e USING (ip) WHERE opened <= t AND t < closed
GROUP BY ip, opened, closed, windows"""


def top_offenders_daily(
    spark: SparkSession, data_dir: str, settings: DetectorSettings = DEFAULTS
) -> DataFrame:
    """Return the top 20 IPs by invalid clicks for each day.

    The list is short enough for manual review. `categories_hit` distinguishes an attack on one
    advertiser from a broad one. Ties in rank (`place`) are broken by IP in ascending order.
    """
    events = read_events(spark, data_dir)
    clicks = traffic.mark_invalid(
        events, settings.window, settings.limits, only=is_click()
    )
    return traffic.top_offenders(clicks)


TOP_OFFENDERS_DAILY_SQL = f"""
WITH {_MARKED}
SELECT event_date,
       (row_number() OVER (PARTITION BY event_date ORDER BY count(*) DESC, ip))::INT AS place,
       ip, count(*) AS invalid_clicks, count(DISTINCT category_id) AS categories_hit
FROM marked WHERE invalid AND click GROUP BY event_date, ip QUALIFY place <= 20"""


def repeat_offenders(
    spark: SparkSession, data_dir: str, settings: DetectorSettings = DEFAULTS
) -> DataFrame:
    """Return IPs flagged on multiple days as candidates for long-term blocking.

    Lookup entries expire within seconds, so they do not deter bots that return daily. Each row has
    the IP's flagged day and window counts and its longest streak of consecutive flagged days.
    """
    events = read_events(spark, data_dir)
    return traffic.flag_streaks(flag_windows(events, settings.window, settings.limits))


REPEAT_OFFENDERS_SQL = f"""
WITH {_MARKED},
days AS (SELECT ip, make_timestamp(w)::DATE AS day, count(*) AS flags FROM flags GROUP BY ip, day),
streaks AS (
    SELECT ip, min(day) AS since, count(*) AS days, sum(flags) AS flags
    FROM (SELECT *, day - (row_number() OVER (PARTITION BY ip ORDER BY day))::INT AS run FROM days)
    GROUP BY ip, run)
SELECT ip, {sql.sum_or_zero("days")} AS flagged_days, {sql.sum_or_zero("flags")} AS flagged_windows,
       max(days) AS longest_streak, first(since ORDER BY days DESC, since) AS streak_start
FROM streaks GROUP BY ip HAVING flagged_days >= 2"""


def blocklist_ranges(
    spark: SparkSession, data_dir: str, settings: DetectorSettings = DEFAULTS
) -> DataFrame:
    """Aggregate flagged IPv4 addresses into the fewest CIDR ranges that cover exactly those IPs.

    Firewalls support a limited number of rules, and bots often use contiguous IPs. Each range has
    `ips` and `flagged_windows` counts for prioritizing if there are still too many.
    """
    return _flagged_ranges(read_events(spark, data_dir), settings)


def evasion_blocklist(
    spark: SparkSession, data_dir: str, settings: DetectorSettings = DEFAULTS
) -> DataFrame:
    """Build a CIDR blocklist for the clients in `evasion_events`, which evade per-IP counting.

    Some rotate through different representations of one IP, so IPs are normalized first. Click
    farms use many neighbouring IPs once each, and collapse into a few wide ranges that exclude the
    legitimate users between them. The output schema matches `blocklist_ranges`.
    """
    events = read_events(spark, data_dir, "evasion_events")
    return _flagged_ranges(events.withColumn("ip", normalize_ip(F.col("ip"))), settings)


def _flagged_ranges(events: DataFrame, settings: DetectorSettings) -> DataFrame:
    flagged_ips = (
        flag_windows(events, settings.window, settings.limits).groupBy("ip").count()
    )
    return networks.aggregate_cidr_ranges(
        flagged_ips, F.sum("count").alias("flagged_windows")
    )


_FLAGGED_RANGES = f"""{sql.WINDOWS},
flags AS (FROM windows WHERE {sql.FLAGGED}),
plain AS (
    SELECT string_split(ip, '.') AS octets, count(*) AS flags FROM flags
    WHERE len(octets) = 4 AND list_has_all(range(256)::VARCHAR[], octets) GROUP BY octets),
enclosed AS (
    SELECT ((o[1] * 256 + o[2]) * 256 + o[3]) * 256 + o[4] AS n, flags, 1::BIGINT << bits AS size,
           n - n % size AS base
    FROM (SELECT octets::BIGINT[] AS o, flags, unnest(range(33)) AS bits FROM plain)),
filled AS (FROM enclosed QUALIFY count(*) OVER (PARTITION BY base, size) = size)
SELECT concat_ws('.', base >> 24, base >> 16 & 255, base >> 8 & 255, base & 255)
           || '/' || (32 - log2(size)::INT) AS cidr,
       count(*) AS ips, {sql.sum_or_zero("flags")} AS flagged_windows
FROM (FROM filled QUALIFY size = max(size) OVER (PARTITION BY n)) GROUP BY base, size"""

BLOCKLIST_RANGES_SQL = f"WITH {sql.EVENTS}, {_FLAGGED_RANGES}"

EVASION_BLOCKLIST_SQL = f"""
WITH e AS (SELECT * REPLACE ({sql.CANONICAL_IP} AS ip) FROM ({sql.select_complete_events("evasion_events")})),
{_FLAGGED_RANGES}"""
