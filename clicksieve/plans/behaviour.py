"""Behavioural analysis of individual IP addresses and coordinated groups of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicksieve.operators import behaviour, graphs, similarity
from clicksieve.plans import sql
from clicksieve.settings import DEFAULTS, DetectorSettings
from clicksieve.sources.tables import read_events


def ip_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each IP over its full event history.

    Use this as the starting point for investigating a suspicious IP. It reports event counts, the
    active period, the top category and `category_entropy`, the entropy of the IP's category
    distribution in bits.
    """
    return behaviour.profiles(read_events(spark, data_dir))


IP_PROFILES_SQL = f"""
WITH {sql.EVENTS},
weighted AS (
    SELECT *, count(*) OVER (PARTITION BY ip, category_id) / count(*) OVER (PARTITION BY ip) AS p
    FROM e)
SELECT * EXCLUDE (category_ids) FROM (
    SELECT ip, {sql.COUNTS}, count(DISTINCT make_timestamp(t)::DATE) AS active_days,
           make_timestamp(min(t)) AS first_time, make_timestamp(max(t)) AS last_time,
           first(category_id ORDER BY p DESC, category_id) AS top_category_id,
           avg(log2(1 / p)) AS category_entropy
    FROM weighted GROUP BY ip)"""


def subnet_floods(
    spark: SparkSession, data_dir: str, settings: DetectorSettings = DEFAULTS
) -> DataFrame:
    """Aggregate windows for subnets with multiple active IPs and flag distributed floods.

    A flood can evade the per-IP event limit by using many IPs in one subnet. `spread_flood` marks
    IPv4 /24 networks that exceed the limit even though none of their individual IPs does.
    """
    return behaviour.aggregate_subnet_windows(
        read_events(spark, data_dir), settings.window, settings.limits
    )


SUBNET_FLOODS_SQL = f"""
WITH {sql.EVENTS}, {sql.WINDOWS},
plain AS (
    SELECT *, string_split(ip, '.') AS octets FROM windows
    WHERE len(octets) = 4 AND list_has_all(range(256)::VARCHAR[], octets))
SELECT array_to_string(octets[:3], '.') || '.0/24' AS subnet, make_timestamp(w) AS window_start,
       count(*) AS ips, {sql.sum_or_zero("events")} AS events, max(events) AS top_ip_events,
       sum(events) > 1000 AND max(events) <= 1000 AS spread_flood
FROM plain GROUP BY subnet, w HAVING ips >= 2"""


def address_spelling_evasion(
    spark: SparkSession, data_dir: str, settings: DetectorSettings = DEFAULTS
) -> DataFrame:
    """Find IPs that appear in multiple formats and count the flags missed as a result.

    The detectors compare IPs as strings, so padding, quotes, case or a port split one sender's
    counts. `hidden_windows` counts windows that violate a rule only after the IP is normalised.
    """
    events = read_events(spark, data_dir)
    return behaviour.detect_ip_variant_evasion(events, settings.window, settings.limits)


ADDRESS_SPELLING_EVASION_SQL = f"""
WITH {sql.EVENTS}, {sql.WINDOWS},
spelt AS (SELECT ip, count(*) AS events, {sql.CANONICAL_IP} AS address FROM e GROUP BY ip),
joint AS (SELECT address, w, {sql.COUNTS} FROM placed JOIN spelt USING (ip) GROUP BY address, w),
flags AS (SELECT address, w FROM joint WHERE {sql.FLAGGED}),
hidden AS (
    FROM flags
    EXCEPT SELECT address, w FROM (FROM windows WHERE {sql.FLAGGED}) JOIN spelt USING (ip))
SELECT address, count(*) AS spellings, {sql.sum_or_zero("events")} AS events,
       (SELECT count(*) FROM flags WHERE flags.address = spelt.address) AS flagged_windows,
       (SELECT count(*) FROM hidden WHERE hidden.address = spelt.address) AS hidden_windows
FROM spelt GROUP BY address HAVING count(*) > 1"""


def timing_regularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the regularity of the gaps between each IP's events.

    A script on a timer can stay far below the rate limit, but humans do not repeat the same gap in
    seconds 80% of the time. IPs that do are marked `steady`. At least 20 gaps are required.
    """
    return behaviour.compute_gap_regularity(read_events(spark, data_dir))


TIMING_REGULARITY_SQL = f"""
WITH {sql.EVENTS},
seconds AS (SELECT DISTINCT ip, {sql.floor("t", sql.SECOND)} // {sql.SECOND} AS s FROM e),
steps AS (
    SELECT ip, s - lag(s) OVER (PARTITION BY ip ORDER BY s) AS gap FROM seconds QUALIFY gap <= 600)
SELECT ip, count(*) AS gaps, avg(gap) AS mean_gap, stddev_pop(gap) AS gap_stddev,
       first(gap ORDER BY alike DESC, gap) AS modal_gap, max(alike) / count(*) AS modal_share,
       5 * max(alike) >= 4 * count(*) AS steady
FROM (SELECT *, count(*) OVER (PARTITION BY ip, gap) AS alike FROM steps)
GROUP BY ip HAVING gaps >= 20"""


def clicks_without_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each IP's clicks that have no preceding view or follow one too quickly.

    Real users view an ad before clicking it. A click is unmatched if the previous ten minutes have
    no view with the same IP and category, and instant if such a view came under a second earlier.
    """
    return behaviour.click_leads(read_events(spark, data_dir))


CLICKS_WITHOUT_VIEW_SQL = f"""
WITH {sql.EVENTS},
leads AS (
    SELECT c.ip, (c.t - v.t) / {sql.SECOND} AS seconds
    FROM (FROM e WHERE click) c ASOF LEFT JOIN (FROM e WHERE NOT click) v
        ON c.ip = v.ip AND c.category_id = v.category_id AND c.t >= v.t)
SELECT ip, count(*) AS clicks, count(*) - count(*) FILTER (seconds <= 600) AS unmatched_clicks,
       count(*) FILTER (seconds < 1) AS instant_clicks,
       avg(seconds) FILTER (seconds <= 600) AS mean_lead_seconds
FROM leads GROUP BY ip"""


def allowlist_candidates(
    spark: SparkSession, data_dir: str, settings: DetectorSettings = DEFAULTS
) -> DataFrame:
    """Find IPs that are repeatedly flagged despite human-like click behaviour.

    An office or carrier gateway constantly violates the category rule, and blocking it blocks
    every user behind it. Review these IPs before applying a long-term block.
    """
    return behaviour.find_likely_false_positives(read_events(spark, data_dir), settings)


ALLOWLIST_CANDIDATES_SQL = f"""
WITH {sql.EVENTS}, {sql.WINDOWS},
flags AS (SELECT ip, count(*) AS flagged_windows FROM windows WHERE {sql.FLAGGED} GROUP BY ip),
viewers AS (SELECT ip, count(*) AS views FROM e WHERE NOT click GROUP BY ip)
SELECT ip, flagged_windows, views, clicks,
       clicks - unmatched_clicks - instant_clicks AS considered_clicks
FROM flags JOIN viewers USING (ip) JOIN ({CLICKS_WITHOUT_VIEW_SQL}) USING (ip)
WHERE flagged_windows >= 10 AND clicks <= views AND 5 * considered_clicks >= 4 * clicks"""


def category_click_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find buckets in which a category's clicks spike, along with the top IP by clicks.

    An attack on one advertiser may come from many IPs that each look harmless. A spike is a bucket
    with at least 20 clicks and more clicks than the entire preceding hour.
    """
    return behaviour.detect_click_spikes(read_events(spark, data_dir))


CATEGORY_CLICK_SPIKES_SQL = f"""
WITH {sql.EVENTS},
clickers AS (
    SELECT category_id, {sql.floor("t", sql.WINDOW)} AS b, ip, count(*) AS n
    FROM e WHERE click GROUP BY ALL),
busy AS (
    SELECT category_id, b, {sql.sum_or_zero("n")} AS clicks, count(*) AS ips,
           first(ip ORDER BY n DESC, ip) AS top_ip, max(n) AS top_ip_clicks
    FROM clickers GROUP BY category_id, b HAVING clicks >= 20)
FROM (
    SELECT category_id, make_timestamp(b) AS bucket_start, clicks,
           (SELECT count(*) FROM e WHERE click AND e.category_id = busy.category_id
                AND b - {sql.HOUR} <= t AND t < b) AS previous_clicks,
           ips, top_ip, top_ip_clicks
    FROM busy)
WHERE clicks > previous_clicks"""


def lockstep_ip_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IP pairs that repeatedly click the same category in the same second.

    This suggests a common controller. A pair must share at least ten (category, second) slots and
    have a Jaccard similarity of at least 1/3. The result is exact regardless of slot or IP skew.
    """
    pairs = similarity.build_lockstep_graph(read_events(spark, data_dir)).pairs()
    return pairs.withColumnsRenamed(
        {"overlap": "shared_slots", "size_a": "slots_a", "size_b": "slots_b"}
    )


LOCKSTEP_IP_PAIRS_SQL = f"""
WITH {sql.EVENTS},
slots AS (
    SELECT *, count(*) OVER (PARTITION BY ip) AS n
    FROM (SELECT DISTINCT ip, category_id, {sql.floor("t", sql.SECOND)} AS s FROM e WHERE click))
SELECT a.ip AS ip_a, b.ip AS ip_b, count(*) AS shared_slots, a.n AS slots_a, b.n AS slots_b,
       count(*) / (a.n + b.n - count(*)) AS similarity
FROM slots a JOIN slots b ON a.category_id = b.category_id AND a.s = b.s AND a.ip < b.ip
GROUP BY a.ip, b.ip, a.n, b.n HAVING count(*) >= 10 AND 4 * count(*) >= a.n + b.n"""


def botnet_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group IPs into botnets using the connected components of the lockstep graph.

    This allows a botnet to be blocked as a whole. Each is identified by its minimum IP; `members`
    is the component size, and `partners` is the number of the IP's direct neighbours.
    """
    groups = similarity.build_lockstep_graph(read_events(spark, data_dir)).groups()
    return groups.withColumnRenamed("group", "botnet")


BOTNET_GROUPS_SQL = f"""
WITH RECURSIVE pairs AS MATERIALIZED ({LOCKSTEP_IP_PAIRS_SQL}),
edges AS (SELECT unnest([ip_a, ip_b]) AS ip, unnest([ip_b, ip_a]) AS other FROM pairs),
reach AS (
    FROM edges
    UNION SELECT reach.ip, edges.other FROM reach JOIN edges ON edges.ip = reach.other)
FROM (SELECT ip, min(other) AS botnet, count(*) AS members FROM reach GROUP BY ip)
JOIN (SELECT ip, count(*) AS partners FROM edges GROUP BY ip) USING (ip)"""


def dense_click_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dense core of the bipartite IP-target click graph, a sign of a click farm.

    A target is a (category, bucket) pair. The core is computed by iteratively pruning IPs with
    fewer than five targets and targets with fewer than three IPs.
    """
    return graphs.find_click_core(read_events(spark, data_dir))


DENSE_CLICK_CORE_SQL = f"""
WITH RECURSIVE {sql.EVENTS},
links AS (SELECT DISTINCT ip, category_id, {sql.floor("t", sql.WINDOW)} AS b FROM e WHERE click),
peeled AS (
    SELECT *, false AS settled FROM links
    UNION ALL
    SELECT ip, category_id, b, bool_and(strong) OVER ()
    FROM (SELECT *, count(*) OVER (PARTITION BY ip) >= 5
                    AND count(*) OVER (PARTITION BY category_id, b) >= 3 AS strong
          FROM peeled WHERE NOT settled)
    QUALIFY strong)
FROM (SELECT ip, count(*) AS core_targets FROM peeled WHERE settled GROUP BY ip)
JOIN (SELECT ip, count(*) AS all_targets FROM links GROUP BY ip) USING (ip)"""
