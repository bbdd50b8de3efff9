"""Queries that replay lookup and set writes to reconstruct past state and blocked traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksieve.functions.clock import HOUR, floor_time
from clicksieve.functions.summaries import parse_count_summary
from clicksieve.operators import blocking, expiry
from clicksieve.plans import sql
from clicksieve.session import scratch_folder
from clicksieve.settings import DEFAULTS, DetectorSettings
from clicksieve.sinks.lookup import LatestLookupTable
from clicksieve.sources.replay import Replay
from clicksieve.sources.tables import read_events, read_table


def lookup_first_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted lookup write with the number of writes rejected while it was active.

    The store is first-write-wins until a key expires, and rejected writes do not extend the TTL.
    Replaying the requests with these semantics reconstructs entries that have since expired.
    """
    return expiry.resolve_first_writes(read_table(spark, data_dir, "lookup_writes"))


LOOKUP_FIRST_WRITE_SQL = f"""
WITH RECURSIVE {sql.ENTRIES}
SELECT write_id, lookup_key, summary, make_timestamp(written) AS written_at,
       make_timestamp(expires) AS expires_at, refused
FROM entries"""


def lookup_active_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries active at the start of each hour that has lookup writes.

    These snapshots explain why an IP was blocked at `as_of`: the entry's summary contains the
    counts that triggered the block.
    """
    requests = read_table(spark, data_dir, "lookup_writes")
    snapshot_times = requests.select(
        floor_time("written_at", HOUR).alias("as_of")
    ).distinct()
    active_entries = expiry.join_active_entries(
        expiry.resolve_first_writes(requests), snapshot_times, HOUR
    )
    return active_entries.select(
        "as_of", "lookup_key", "write_id", "summary", "expires_at"
    )


LOOKUP_ACTIVE_AT_SQL = f"""
WITH RECURSIVE {sql.ENTRIES},
moments AS (
    SELECT DISTINCT {sql.floor("epoch_us(written_at)", sql.HOUR)} AS moment FROM lookup_writes)
SELECT make_timestamp(moment) AS as_of, lookup_key, write_id, summary,
       make_timestamp(expires) AS expires_at
FROM moments JOIN entries ON written <= moment AND moment < expires"""


def lookup_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert write requests in daily batches into a table with the latest entry per IP.

    This is a persistent, last-write-wins version of the lookup that merges prefixed and unprefixed
    keys. `writes` counts the IP's requests, and `active` indicates whether its entry was unexpired
    at the time of the latest request across all IPs.
    """
    table = LatestLookupTable(spark, scratch_folder(spark, "lookup").path)
    daily_replay = Replay.daily(
        read_table(spark, data_dir, "lookup_writes"), "written_at"
    )
    for batch_id, requests in daily_replay.batches():
        table.apply(requests, batch_id)
    return table.read()


LOOKUP_LATEST_UPSERT_SQL = f"""
WITH {sql.REQUESTS}
SELECT ip, write_id, summary, make_timestamp(written) AS written_at,
       make_timestamp(expires) AS expires_at, count(*) OVER (PARTITION BY ip) AS writes,
       expires > max(written) OVER () AS active
FROM (SELECT *, regexp_replace(lookup_key, '^bots_', '') AS ip FROM requests)
QUALIFY row_number() OVER (PARTITION BY ip ORDER BY written DESC, write_id DESC) = 1"""


def membership_set_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members of the two expiring sets for each set lifetime.

    Every addition resets the TTL of the whole set, so a member can remain far longer than the
    nominal TTL. A lifetime runs from `alive_from` until a gap in writes lets the set expire.
    """
    return expiry.compute_set_lifetimes(
        read_table(spark, data_dir, "set_writes").distinct()
    )


MEMBERSHIP_SET_LIFETIMES_SQL = f"""
WITH additions AS (
    SELECT DISTINCT write_id, set_name, member, epoch_us(written_at) AS t FROM set_writes),
paused AS (
    SELECT *, t - lag(t) OVER (PARTITION BY set_name ORDER BY t) >= {10 * sql.SECOND} AS expired
    FROM additions),
numbered AS (
    SELECT *, count(*) FILTER (expired) OVER (PARTITION BY set_name ORDER BY t) AS life FROM paused)
SELECT set_name, make_timestamp(min(min(t)) OVER whole) AS alive_from,
       make_timestamp(max(max(t)) OVER whole + {10 * sql.SECOND}) AS expires_at,
       member, make_timestamp(min(t)) AS first_added, count(*) AS additions
FROM numbered GROUP BY set_name, life, member
WINDOW whole AS (PARTITION BY set_name, life)"""


def summary_text_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct set member into an IP and its counts.

    The sets store only summary strings, so parsing makes their history queryable. If a string does
    not fully match the format, `parsed` is false and the extracted fields are null.
    """
    members = (
        read_table(spark, data_dir, "set_writes")
        .select("set_name", "member")
        .distinct()
    )
    return members.withColumns(parse_count_summary(F.col("member")))


SUMMARY_TEXT_PARSE_SQL = r"""
WITH matched AS (
    SELECT DISTINCT set_name, member, regexp_extract(
        member,
        '(?s)^ip: (.*), event rate: (\d{1,18}), clicks: (\d{1,18}), '
            || 'views: (\d{1,18}), categories: (\d{1,18})$',
        ['ip', 'events', 'clicks', 'views', 'categories']) AS found
    FROM set_writes)
SELECT set_name, member, found.events <> '' AS parsed, if(parsed, found.ip, NULL) AS ip,
       try_cast(found.events AS BIGINT) AS events, try_cast(found.clicks AS BIGINT) AS clicks,
       try_cast(found.views AS BIGINT) AS views, try_cast(found.categories AS BIGINT) AS categories
FROM matched"""


def blocked_traffic(
    spark: SparkSession, data_dir: str, settings: DetectorSettings = DEFAULTS
) -> DataFrame:
    """Count the events received from each IP while it was blocklisted in the lookup.

    This measures the lookup's effectiveness. Every write request is applied here, so overlapping
    requests extend a block. IPs with no blocked events are excluded.
    """
    block_intervals = blocking.to_blocklist_intervals(
        read_table(spark, data_dir, "lookup_writes"), settings.key_prefix
    )
    return blocking.count_blocked_events(read_events(spark, data_dir), block_intervals)


BLOCKED_TRAFFIC_SQL = f"""
WITH {sql.EVENTS}, {sql.REQUESTS},
checked AS (
    SELECT *, EXISTS (
        FROM requests WHERE lookup_key = 'bots_' || ip AND written <= r AND r < expires) AS blocked
    FROM e)
SELECT ip, count(*) AS events, count(*) FILTER (blocked) AS blocked_events,
       count(*) FILTER (blocked AND click) AS blocked_clicks,
       make_timestamp(min(r) FILTER (blocked)) AS first_blocked
FROM checked GROUP BY ip HAVING blocked_events > 0"""
