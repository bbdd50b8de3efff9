"""Streaming jobs that support the detectors, each run on a replay of the stored tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksieve.functions.categories import format_categories
from clicksieve.functions.clock import DAY
from clicksieve.plans import sql
from clicksieve.session import scratch_folder
from clicksieve.settings import DEFAULTS, DetectorSettings
from clicksieve.sources.replay import Replay
from clicksieve.sources.tables import read_table, stream_table
from clicksieve.streaming import alerts, blocking, monitors, totals
from clicksieve.streaming.blocklist import BlocklistFeed
from clicksieve.streaming.job import StreamJob

HEAVY_SHARE = 0.002


def _create_scratch_paths(spark: SparkSession) -> dict[str, str]:
    folder = scratch_folder(spark, "stream")
    return {name: (folder / name).path for name in ("output", "checkpoint")}


def _replay_events_daily(spark: SparkSession, data_dir: str) -> Replay:
    return Replay.daily(read_table(spark, data_dir, "ad_events"), "received_at")


def _replay_in_two_deliveries(df: DataFrame, split_col: str) -> Replay:
    return Replay(df, (F.xxhash64(split_col) > 0).cast("int"))


def _run_with_sized_partitions(job: StreamJob, replay: Replay) -> None:
    """Run `job` on each delivery, with the partition count sized for the largest one."""
    job.expect(replay.most_rows())
    for stream in replay:
        job.run(stream)


def stream_late_events(
    spark: SparkSession, data_dir: str, settings: DetectorSettings = DEFAULTS
) -> DataFrame:
    """Return events that arrive after one of their windows has closed in a daily replay.

    The sliding detector silently drops late events. This job writes them to a side table with a
    `missed_windows` count, so the data loss can be measured and backfilled.
    """
    job = monitors.LateEvents(spark, **_create_scratch_paths(spark), settings=settings)
    for stream in _replay_events_daily(spark, data_dir):
        job.run(stream)
    late_events = job.table.read()
    return late_events.select(
        "record_id", "ip", "unix_time", "delivery_date", "missed_windows"
    )


STREAM_LATE_EVENTS_SQL = f"""
WITH {sql.EVENTS},
behind AS (
    SELECT *, max(t) OVER (ORDER BY {sql.floor("r", sql.DAY)}
                           RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
              - {sql.DELAY} - {sql.floor("t", sql.SLIDE)} AS excess
    FROM e)
SELECT record_id, ip, make_timestamp(t) AS unix_time, make_timestamp(r)::DATE AS delivery_date,
       if(excess >= {sql.WINDOW}, 2, 1) AS missed_windows
FROM behind WHERE excess >= {sql.SLIDE}"""


def stream_live_suspects(
    spark: SparkSession, data_dir: str, settings: DetectorSettings = DEFAULTS
) -> DataFrame:
    """Return the live table of flagged windows after updating it with each day's events.

    A window is added as soon as it violates a rule, up to ten minutes before it closes. It is
    removed if later views bring its click-to-view ratio back within the threshold.
    """
    job = alerts.LiveSuspects(spark, **_create_scratch_paths(spark), settings=settings)
    _run_with_sized_partitions(job, _replay_events_daily(spark, data_dir))
    return job.table.read()


STREAM_LIVE_SUSPECTS_SQL = f"""
WITH {sql.TIMELY_EVENTS}, {sql.WINDOWS}
SELECT ip, make_timestamp(w) AS window_start, events, clicks, views, categories
FROM windows WHERE {sql.FLAGGED}"""


def stream_first_alert(
    spark: SparkSession, data_dir: str, settings: DetectorSettings = DEFAULTS
) -> DataFrame:
    """Return the record at which each bucket first exceeded the event-rate or category threshold.

    Both counts are monotonic, so the alert is emitted immediately and only once per IP, bucket
    and `rule`. Events whose clock skew exceeds the tolerance are ignored.
    """
    job = alerts.FirstAlerts(spark, **_create_scratch_paths(spark), settings=settings)
    _run_with_sized_partitions(job, _replay_events_daily(spark, data_dir))
    return job.table.read()


STREAM_FIRST_ALERT_SQL = f"""
WITH {sql.TIMELY_EVENTS},
bucketed AS (SELECT *, {sql.floor("t", sql.WINDOW)} AS b FROM e),
sightings AS (
    FROM bucketed
    QUALIFY row_number() OVER (PARTITION BY ip, b, category_id ORDER BY r, record_id) = 1),
alerts AS (
    SELECT *, 'event_rate' AS rule FROM bucketed
    QUALIFY row_number() OVER (PARTITION BY ip, b ORDER BY r, record_id) = 1001
    UNION ALL
    SELECT *, 'categories' FROM sightings
    QUALIFY row_number() OVER (PARTITION BY ip, b ORDER BY r, record_id) = 6)
SELECT ip, make_timestamp(b) AS bucket_start, rule, record_id, make_timestamp(r) AS received_at
FROM alerts"""


def stream_idle_sessions(
    spark: SparkSession, data_dir: str, settings: DetectorSettings = DEFAULTS
) -> DataFrame:
    """Return the sessions that the stream closed after a ten-minute event-time gap.

    Each session is emitted once with its counts and categories and then evicted, so state holds
    only open sessions. Open sessions are excluded from the result.
    """
    job = monitors.ClosedVisits(
        spark, **_create_scratch_paths(spark), settings=settings
    )
    job.run(stream_table(spark, data_dir, "ad_events"))
    return job.table.read().withColumn("category_ids", format_categories())


STREAM_IDLE_SESSIONS_SQL = f"""
WITH {sql.EVENTS}, {sql.sessions_cte("ip", "t")}
SELECT ip, make_timestamp(opened) AS first_time, make_timestamp(closed) AS last_time,
       events, clicks, views, category_ids
FROM sessions WHERE closed + {sql.WINDOW + sql.DELAY} <= (SELECT max(t) FROM e)"""


def stream_drop_redeliveries(
    spark: SparkSession, data_dir: str, settings: DetectorSettings = DEFAULTS
) -> DataFrame:
    """Deduplicate redelivered records and return each bucket's counts and flag.

    Delivery is at-least-once, so duplicates could push a legitimate IP over a threshold. Record IDs
    stay in state across restarts for as long as an event can still arrive within the clock skew
    tolerance. Open buckets are included.
    """
    job = totals.DeduplicatedBuckets(
        spark, **_create_scratch_paths(spark), settings=settings
    )
    _run_with_sized_partitions(job, _replay_events_daily(spark, data_dir))
    return job.table.read()


STREAM_DROP_REDELIVERIES_SQL = f"""
WITH {sql.TIMELY_EVENTS},
buckets AS (
    SELECT ip, {sql.floor("t", sql.WINDOW)} AS b, {sql.COUNTS}
    FROM (SELECT DISTINCT * FROM e) GROUP BY ip, b)
SELECT ip, make_timestamp(b) AS bucket_start, events, clicks, views, categories,
       {sql.FLAGGED} AS flagged
FROM buckets"""


def stream_lookup_cooldown(
    spark: SparkSession, data_dir: str, settings: DetectorSettings = DEFAULTS
) -> DataFrame:
    """Throttle the stream of lookup writes and report accepted and refused requests per key.

    An active bot triggers repeated write requests. A request is forwarded only if its key has no
    unexpired entry, which avoids sending writes that the lookup store would reject anyway.
    """
    job = blocking.LookupCooldown(
        spark, **_create_scratch_paths(spark), settings=settings
    )
    for stream in Replay.daily(
        read_table(spark, data_dir, "lookup_writes"), "written_at"
    ):
        job.run(stream)
    return job.report()


STREAM_LOOKUP_COOLDOWN_SQL = f"""
WITH RECURSIVE {sql.ENTRIES}
SELECT lookup_key, count(*) AS accepted, {sql.sum_or_zero("refused")} AS refused,
       {sql.sum_or_zero("ttl_seconds")} AS listed_seconds, arg_max(write_id, written) AS last_write_id,
       make_timestamp(max(expires)) AS expires_at
FROM entries GROUP BY lookup_key"""


def stream_blocked_clicks(
    spark: SparkSession, data_dir: str, settings: DetectorSettings = DEFAULTS
) -> DataFrame:
    """Return clicks that arrive while their IP is blocked by the stream of lookup writes.

    These clicks should not be billed. Each appears once, with the smallest matching `write_id` as
    evidence, regardless of which stream is ahead.
    """
    job = blocking.BlockedClicks(
        spark, **_create_scratch_paths(spark), settings=settings
    )
    job.run(
        *(
            stream_table(spark, data_dir, name)
            for name in ("ad_events", "lookup_writes")
        )
    )
    return job.covered_clicks()


STREAM_BLOCKED_CLICKS_SQL = f"""
WITH {sql.EVENTS}, {sql.REQUESTS}
SELECT record_id, ip, category_id, make_timestamp(r) AS received_at, min(write_id) AS write_id
FROM e JOIN requests ON lookup_key = 'bots_' || ip AND written <= r AND r < expires
WHERE click GROUP BY record_id, ip, category_id, r"""


def stream_blocklist_changes(
    spark: SparkSession,
    data_dir: str,
    settings: DetectorSettings = DEFAULTS,
    period: timedelta = DAY,
) -> DataFrame:
    """Return the IPs that each daily delivery adds to or removes from the blocklist.

    Ad servers apply these changes incrementally instead of reloading the full list. An IP stays
    blocked for `period` after its last flagged window, unless analysts labeled it as not a bot.
    """
    feed = BlocklistFeed(
        spark, **_create_scratch_paths(spark), settings=settings, period=period
    )
    replay = _replay_events_daily(spark, data_dir)
    feed.flags.expect(replay.most_rows())
    for delivery_date, stream in replay.dated():
        feed.run(stream, read_table(spark, data_dir, "ip_labels"), delivery_date)
    return feed.changes.read()


STREAM_BLOCKLIST_CHANGES_SQL = f"""
WITH {sql.EVENTS}, {sql.WINDOWS},
clocks AS (
    SELECT *, lag(clock) OVER (ORDER BY day) AS earlier
    FROM (SELECT {sql.floor("r", sql.DAY)} AS day,
                 max(max(t)) OVER (ORDER BY day) - {sql.DELAY} AS clock FROM e GROUP BY day)),
flags AS (
    FROM (SELECT ip, w + {sql.WINDOW} AS ends, {sql.COUNTS}
          FROM placed JOIN clocks ON day = {sql.floor("r", sql.DAY)}
          WHERE (ends > earlier) IS NOT false GROUP BY ip, ends)
    WHERE {sql.FLAGGED} AND ip NOT IN (SELECT ip FROM ip_labels WHERE NOT is_bot)),
states AS (
    SELECT day, ip, bool_or(ends <= clock AND ends > clock - {sql.DAY}) AS listed
    FROM clocks, flags GROUP BY day, ip)
SELECT make_timestamp(day)::DATE AS delivery_date, ip, if(listed, 'add', 'remove') AS change
FROM states QUALIFY listed <> lag(listed, 1, false) OVER (PARTITION BY ip ORDER BY day)"""


def stream_ip_totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime totals per IP, merged from a stream of partial aggregates.

    Each delivery upserts only the IPs that changed. A redelivered partial aggregate is ignored,
    no matter how late it arrives.
    """
    job = totals.LifetimeTotals(spark, **_create_scratch_paths(spark))
    for stream in _replay_in_two_deliveries(
        read_table(spark, data_dir, "partial_counts"), "batch_id"
    ):
        job.run(stream)
    return job.table.read()


STREAM_IP_TOTALS_UPSERT_SQL = f"""
SELECT ip, {sql.sum_or_zero("events")} AS events, {sql.sum_or_zero("clicks")} AS clicks,
       {sql.sum_or_zero("views")} AS views, len(list_distinct(flatten(list(category_ids)))) AS categories,
       make_timestamp(min(epoch_us(bucket_start))) AS first_bucket,
       make_timestamp(max(epoch_us(bucket_start))) AS last_bucket
FROM (SELECT DISTINCT * FROM partial_counts) GROUP BY ip"""


def stream_hourly_bot_share(
    spark: SparkSession, data_dir: str, settings: DetectorSettings = DEFAULTS
) -> DataFrame:
    """Return the share of events sent by bots for each completed hour of the stream.

    This feeds a dashboard. An event counts as bot traffic if its IP's bucket is flagged. Each hour
    is appended once, when the watermark reaches the end of that hour.
    """
    job = monitors.HourlyBotShare(
        spark, **_create_scratch_paths(spark), settings=settings
    )
    job.run(stream_table(spark, data_dir, "ad_events"))
    return job.table.read()


STREAM_HOURLY_BOT_SHARE_SQL = f"""
WITH {sql.EVENTS}, {sql.BUCKETS},
judged AS (SELECT *, {sql.floor("b", sql.HOUR)} AS h, {sql.FLAGGED} AS flagged FROM buckets)
SELECT make_timestamp(h) AS hour_start, {sql.sum_or_zero("events")} AS events,
       {sql.sum_or_zero("clicks")} AS clicks, count(*) FILTER (flagged) AS flagged_buckets,
       {sql.sum_or_zero("events", "flagged")} AS bot_events,
       {sql.sum_or_zero("clicks", "flagged")} AS bot_clicks, bot_events / sum(events) AS bot_share
FROM judged WHERE h + {sql.HOUR + sql.DELAY} <= (SELECT max(t) FROM e) GROUP BY h"""


def stream_heavy_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (IPs that send more than 0.2% of events) with a fixed-size sketch.

    Exact counts would require state for every IP ever seen. The sketch has a fixed number of rows,
    never misses a heavy hitter, and undercounts by at most 0.05% of all events.
    """
    job = totals.HeavyAddresses(spark, **_create_scratch_paths(spark))
    _run_with_sized_partitions(
        job,
        _replay_in_two_deliveries(
            read_table(spark, data_dir, "ad_events"), "record_id"
        ),
    )
    return job.above(HEAVY_SHARE)
