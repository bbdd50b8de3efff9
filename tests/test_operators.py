"""Test operators with non-default settings against brute-force results or invariants."""

from __future__ import annotations

import random
from collections import Counter
from datetime import timedelta
from fractions import Fraction
from ipaddress import IPv4Address, collapse_addresses
from itertools import combinations, pairwise
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicksieve.functions import rules
from clicksieve.functions.addresses import long_to_ipv4
from clicksieve.operators import (
    counts,
    expiry,
    feed,
    first_wins,
    graphs,
    networks,
    ordered,
    similarity,
    skew,
    sweeps,
    traffic,
)
from clicksieve.operators.sessions import sessionize_events
from clicksieve.session import default_conf
from clicksieve.settings import RuleLimits, WindowShape
from tests.made_up import (
    make_event,
    make_dataframe,
    make_lookup_write,
    collect_sorted_rows,
)

LIMITS = RuleLimits(event_rate=4, click_view_rate=1, categories_rate=3)
WINDOW_SPECS = [(10, 10), (10, 4), (15, 5), (7, 2)]


@pytest.fixture(scope="module")
def events(spark):
    rng = random.Random(7)
    rows = [
        make_event(
            60 * rng.randrange(150), rng.choice("AAABC"), rng.randrange(6), event_type
        )
        for event_type in rng.choices(["click", "view", "view"], k=120)
    ]
    return make_dataframe(spark, rows, "ad_events")


@pytest.mark.parametrize("minutes", WINDOW_SPECS)
def test_invalid_events_and_episodes_match_flagged_windows(events, minutes):
    shape = WindowShape.of_minutes(*minutes)
    windows = counts.flag_windows(events, shape, LIMITS)
    intervals = []
    for ip, start, end in collect_sorted_rows(
        windows, "ip", "window_start", "window_end"
    ):
        if intervals and intervals[-1][0] == ip and start <= intervals[-1][2]:
            start = intervals.pop()[1]
        intervals.append((ip, start, end))
    rows = collect_sorted_rows(events, "ip", "unix_time", "type", "record_id")
    rows_by_interval = [
        [r for r in rows if r[0] == ip and start <= r[1] < end]
        for ip, start, end in intervals
    ]

    invalid = traffic.mark_invalid(events, shape, LIMITS).filter("invalid")
    assert collect_sorted_rows(invalid, "record_id") == sorted(
        (row[3],) for group in rows_by_interval for row in group
    )
    episodes = traffic.build_episodes(events, shape, LIMITS)
    assert collect_sorted_rows(
        episodes, "ip", "episode_start", "episode_end", "events", "clicks"
    ) == [
        (*interval, len(group), sum(row[2] == "click" for row in group))
        for interval, group in zip(intervals, rows_by_interval)
    ]


def test_compare_window_shapes_matches_per_shape_counts(events):
    flagged = rules.is_flagged(LIMITS)
    agg_exprs = [
        *(F.count("*"), F.count_if(flagged)),
        *(F.count_distinct(F.when(flagged, F.col("ip"))), F.max("events")),
    ]
    assert collect_sorted_rows(
        sweeps.compare_window_shapes(events, WINDOW_SPECS, LIMITS)
    ) == [
        (
            *spec,
            *counts.count_windows(events, WindowShape.of_minutes(*spec))
            .agg(*agg_exprs)
            .first(),
        )
        for spec in sorted(WINDOW_SPECS)
    ]


def test_merged_partial_accumulators_match_full_aggregation(events):
    partials = events.groupBy("ip", F.col("record_id") % 7).agg(*counts.accumulator())
    expected = events.groupBy("ip").agg(*counts.accumulator())
    assert collect_sorted_rows(
        counts.merge_accumulators(partials, ["ip"])
    ) == collect_sorted_rows(expected)


def test_merged_single_event_accumulators_match_full_aggregation(events):
    merged = counts.merge_accumulators(counts.to_accumulators(events), ["ip"])
    assert collect_sorted_rows(merged) == collect_sorted_rows(
        events.groupBy("ip").agg(*counts.accumulator())
    )


@pytest.mark.parametrize("minutes", WINDOW_SPECS)
def test_pane_based_windows_match_direct_aggregation(events, minutes):
    shape = WindowShape.of_minutes(*minutes)
    expected = counts.aggregate_windows(events, shape, *counts.accumulator())
    assert collect_sorted_rows(
        counts.accumulate_windows(events, shape)
    ) == collect_sorted_rows(expected)


@pytest.mark.parametrize("minutes", WINDOW_SPECS)
def test_late_event_counts_by_delay_match_simulated_watermark(spark, minutes):
    rng = random.Random(2)
    times = [rng.randrange(3000) for _ in range(200)]
    arrivals = [(time, 10 * (time // 10 + rng.randrange(120))) for time in times]
    length, slide = (60 * size for size in minutes)

    expected = []
    for delay in (0, 7, 400):
        outcome_counts = Counter()
        for time, received in arrivals:
            max_event_time = max((t for t, r in arrivals if r < received), default=-1)
            window_ends = [
                end
                for end in range(length % slide, 9000, slide)
                if end - length <= time < end
            ]
            missed = [end + delay <= max_event_time for end in window_ends]
            outcome_counts[any(missed), all(missed)] += 1
        expected.append(
            (
                delay,
                len(arrivals),
                outcome_counts[True, False],
                outcome_counts[True, True],
            )
        )

    events = make_dataframe(
        spark, [make_event(t, received=r) for t, r in arrivals], "ad_events"
    )
    late_counts = feed.count_late_events_by_delay(
        events, [400, 0, 7], WindowShape.of_minutes(*minutes)
    )
    assert collect_sorted_rows(late_counts) == expected


def test_sessionize_events_matches_builtin_session_window(events):
    expected = events.groupBy("ip", F.session_window("unix_time", "3 minutes")).agg(
        F.min("unix_time").alias("first"),
        F.max("unix_time").alias("last"),
        *counts.accumulator(),
    )
    assert collect_sorted_rows(
        sessionize_events(events, timedelta(minutes=3))
    ) == collect_sorted_rows(expected.drop("session_window"))


def test_trailing_peaks_detect_burst_across_window_boundary(spark):
    burst = make_dataframe(
        spark, [make_event(200 + 100 * n, category=n) for n in range(7)], "ad_events"
    )
    assert collect_sorted_rows(sweeps.trailing_peaks(burst)) == [("A", 6, 700, 6, True)]


@pytest.mark.parametrize("seconds", [1, 60, 450, 3600])
def test_trailing_peaks_match_brute_force(events, seconds):
    rows = collect_sorted_rows(events, "ip", "unix_time", "category_id")
    expected = []
    for ip in sorted({row[0] for row in rows}):
        ip_events = [row[1:] for row in rows if row[0] == ip]
        windows = {
            end: [
                category for time, category in ip_events if end - seconds < time <= end
            ]
            for end, _ in ip_events
        }
        peak_end = max(windows, key=lambda end: len(windows[end]))
        expected.append(
            (
                ip,
                len(windows[peak_end]),
                peak_end,
                max(map(len, map(set, windows.values()))),
            )
        )
    peaks = sweeps.trailing_peaks(events, timedelta(seconds=seconds))
    assert collect_sorted_rows(peaks.drop("over_limit")) == expected


@pytest.mark.parametrize("seconds", [0, 60, 1500])
def test_repeated_clicks_are_detected_across_slice_boundaries(events, seconds):
    clicks = collect_sorted_rows(
        events.filter("type = 'click'"), "ip", "category_id", "unix_time"
    )
    repeats = sum(
        a[:2] == b[:2] and b[2] - a[2] <= seconds for a, b in pairwise(clicks)
    )
    report = traffic.repeated_clicks(events, timedelta(seconds=seconds))
    assert report.agg(F.sum("clicks"), F.sum("repeated_clicks")).first() == (
        len(clicks),
        repeats,
    )


def test_cidr_ranges_are_exact_and_minimal(spark):
    rng = random.Random(8)
    starts = [IPv4Address("240.0.0.0") + rng.randrange(9000) for _ in range(9)]
    addresses = {
        start + offset for start in starts for offset in range(rng.randrange(600))
    }
    addresses |= set(
        map(IPv4Address, ["0.0.0.0", "255.255.255.254", "255.255.255.255"])
    )
    raw_ips = [
        *map(str, addresses),
        "0.0.0.01",
        "0.0.0.1 ",
        "2001:db8::1",
        "unknown",
        "",
    ]
    ranges = networks.aggregate_cidr_ranges(
        make_dataframe(spark, [[ip] for ip in raw_ips], "ip string")
    )
    expected = [
        (str(block), block.num_addresses) for block in collapse_addresses(addresses)
    ]
    assert collect_sorted_rows(ranges) == sorted(expected)


@pytest.mark.usefixtures("everything_is_hot")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(events, how):
    key_counts = events.groupBy("ip", "category_id").count().filter("category_id != 2")
    join_keys = ["ip", "category_id"]
    expected = events.join(key_counts, join_keys, how)
    assert collect_sorted_rows(
        skew.join_back(events, key_counts, join_keys, "count", how)
    ) == collect_sorted_rows(expected)


@pytest.mark.parametrize("slice_seconds", [1, 15, 1200])
def test_first_write_wins_until_ttl_expires(spark, monkeypatch, slice_seconds):
    monkeypatch.setattr(first_wins, "SLICE_MICROS", slice_seconds * 1_000_000)
    requests = [make_lookup_write(time, write_id=time) for time in (0, 4, 10, 19, 20)]
    requests += [
        requests[1],
        make_lookup_write(-1, ttl=0),
        make_lookup_write(20, ttl=99, write_id=21),
    ]
    entries = expiry.resolve_first_writes(
        make_dataframe(spark, requests, "lookup_writes")
    )
    assert collect_sorted_rows(entries, "write_id", "expires_at", "refused") == [
        (0, 10, 1),
        (10, 20, 1),
        (20, 30, 1),
    ]


def test_active_entry_rejects_writes_across_arrow_batches(spark):
    requests = make_dataframe(
        spark, [make_lookup_write(time) for time in range(25)], "lookup_writes"
    )
    with default_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        entries = collect_sorted_rows(
            expiry.resolve_first_writes(requests), "written_at", "refused"
        )
    assert entries == [(0, 9), (10, 9), (20, 4)]


@pytest.mark.parametrize("slice_seconds", [7, 100])
def test_first_writes_across_slices_match_sequential_processing(
    spark, monkeypatch, slice_seconds
):
    monkeypatch.setattr(first_wins, "SLICE_MICROS", slice_seconds * 1_000_000)
    rng = random.Random(6)
    ttls = [1, 10, 10, 10, 10, 25, 250]
    requests = [
        make_lookup_write(
            rng.randrange(4000) / 2, rng.choice(ttls), rng.choice("AAAAAAAAABBC")
        )
        for _ in range(1500)
    ]
    rejected_counts, active_entries = {}, {}
    for write_id, key, _, time, ttl in sorted(
        requests, key=lambda row: (row[3], row[0])
    ):
        if key not in active_entries or time >= active_entries[key][1]:
            active_entries[key], rejected_counts[write_id] = (
                write_id,
                time + timedelta(seconds=ttl),
            ), -1
        rejected_counts[active_entries[key][0]] += 1
    with default_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}):
        actual = expiry.resolve_first_writes(
            make_dataframe(spark, requests, "lookup_writes")
        )
        assert collect_sorted_rows(actual, "write_id", "refused") == sorted(
            rejected_counts.items()
        )


def test_adaptive_execution_does_not_split_slice_across_tasks(spark):
    requests = spark.range(30_000).selectExpr(
        *("id AS write_id", "'A' AS lookup_key", "'' AS summary", "10 AS ttl_seconds"),
        "timestamp_millis(100 * id) AS written_at",
    )
    large_input_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "10k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with default_conf(spark, large_input_conf):
        assert collect_sorted_rows(
            expiry.resolve_first_writes(requests).groupBy("refused").count()
        ) == [(99, 300)]


def test_full_subnets_merge_into_supernets(spark):
    start = int(IPv4Address("10.0.0.0"))
    addresses = spark.range(start - 1, start + 3 * 2**16 + 2).select(
        long_to_ipv4(F.col("id"))
    )
    assert collect_sorted_rows(
        networks.aggregate_cidr_ranges(addresses.toDF("ip"))
    ) == [
        ("10.0.0.0/15", 2**17),
        ("10.2.0.0/16", 2**16),
        ("10.3.0.0/31", 2),
        ("9.255.255.255/32", 1),
    ]


def test_previous_row_is_found_across_range_partitions(spark):
    df = spark.range(1000).select(
        F.least(F.col("id") % 10, F.lit(3)).alias("key"), "id"
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        lagged_df = ordered.with_previous(df, ["key"], ["id"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    actual = collect_sorted_rows(
        lagged_df.select("key", "id", F.col("previous.id").alias("before")).dropna()
    )
    assert actual == [
        (*b, a[1]) for a, b in pairwise(collect_sorted_rows(df)) if a[0] == b[0]
    ]


def test_connected_components_labels_long_chains_with_min_node(spark):
    nodes = random.Random(3).sample(range(300), 300)
    chains = [nodes[:250], nodes[250:298], nodes[298:]]
    edges = make_dataframe(
        spark, [edge for chain in chains for edge in pairwise(chain)], "a int, b int"
    )
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert collect_sorted_rows(graphs.connected_components(edges)) == sorted(expected)


def test_bipartite_core_prunes_until_convergence(spark):
    core_edges = [(a, b) for a in (0, 1) for b in (0, 1)]
    tail_edges = [(a, b) for a in range(2, 7) for b in (a - 1, a)]
    edges = make_dataframe(spark, core_edges + tail_edges, "a int, b int")
    assert (
        collect_sorted_rows(
            graphs.bipartite_core(edges, (["a"], 2), (["b"], 2)), "a", "b"
        )
        == core_edges
    )


def test_bipartite_core_prunes_long_chain_in_few_passes(spark):
    core_edges = [(a, b) for a in (0, 1) for b in (0, 1)]
    tail_edges = [(a, b) for a in range(2, 3000) for b in (a - 1, a)]
    edges = make_dataframe(spark, core_edges + tail_edges, "a int, b int")
    with patch.object(
        graphs, "materialize", wraps=graphs.materialize
    ) as materialize_spy:
        assert (
            collect_sorted_rows(graphs.bipartite_core(edges, (["a"], 2), (["b"], 2)))
            == core_edges
        )
    assert materialize_spy.call_count <= 3


@pytest.mark.usefixtures("everything_is_hot")
def test_chunked_bipartite_core_matches_brute_force_on_random_graph(spark):
    rng = random.Random(4)
    edges = {(rng.randrange(60), rng.randrange(80)) for _ in range(260)}
    core, previous_core = edges, None
    while core != previous_core:
        left_degrees, right_degrees = (
            Counter(edge[side] for edge in core) for side in (0, 1)
        )
        core, previous_core = {
            (a, b) for a, b in core if left_degrees[a] >= 4 and right_degrees[b] >= 2
        }, core
    actual = graphs.bipartite_core(
        make_dataframe(spark, edges, "a int, b int"), (["a"], 4), (["b"], 2)
    )
    assert core and collect_sorted_rows(actual) == sorted(core)


@pytest.mark.parametrize("threshold", [Fraction(1, 5), Fraction(3, 5)])
def test_lockstep_filters_keep_all_qualifying_pairs(spark, threshold):
    rng = random.Random(11)
    slot_weights = [1 / (1 + slot) for slot in range(40)]
    slots = {
        f"{n:03}": set(rng.choices(range(40), slot_weights, k=rng.randrange(30)))
        for n in range(150)
    }
    clicks = make_dataframe(
        spark, [make_event(slot, ip) for ip in slots for slot in slots[ip]], "ad_events"
    )
    expected = [
        (a, b, overlap)
        for a, b in combinations(slots, 2)
        if (overlap := len(slots[a] & slots[b]))
        >= max(3, threshold * len(slots[a] | slots[b]))
    ]
    pairs = similarity.build_lockstep_graph(
        clicks, min_shared=3, threshold=threshold
    ).pairs()
    assert (
        expected and collect_sorted_rows(pairs, "ip_a", "ip_b", "overlap") == expected
    )


def test_large_botnet_is_grouped_without_enumerating_pairs(spark):
    num_members = 20_000
    member_id = F.col("id") % 20_000
    slot = F.floor(F.col("id") / num_members)
    clicks = spark.range(num_members * 13).select(
        F.format_string("%05d", member_id).alias("ip"),
        F.when(slot < 12, slot).otherwise(100 + member_id).alias("category_id"),
        F.timestamp_seconds(F.lit(0)).alias("unix_time"),
        F.lit("click").alias("type"),
    )
    graph = similarity.build_lockstep_graph(clicks)
    assert graph.links.count() == 1
    group_counts = graph.groups().groupBy("group", "members", "partners").count()
    assert collect_sorted_rows(group_counts) == [
        ("00000", num_members, num_members - 1, num_members)
    ]


def test_dense_lockstep_graph_has_exact_degrees_and_materializes_few_edges(spark):
    num_members = 2000
    click_probabilities = np.linspace(0.3, 0.9, num_members)[:, None]
    clicked = np.random.default_rng(9).random((num_members, 40)) < click_probabilities
    overlap = clicked.astype(float) @ clicked.T
    sizes = clicked.sum(axis=1)
    adjacency = (overlap >= 10) & (4 * overlap >= sizes + sizes[:, None])
    np.fill_diagonal(adjacency, False)
    rows = [make_event(slot, f"{n:04}") for n, slot in np.argwhere(clicked).tolist()]

    graph = similarity.build_lockstep_graph(make_dataframe(spark, rows, "ad_events"))
    materialized = []

    def materialize_spy(df, purpose):
        materialized.append(graphs.materialize(df, purpose))
        return materialized[-1]

    with patch.object(similarity, "materialize", materialize_spy):
        degrees = collect_sorted_rows(graph.groups(), "ip", "partners")
    assert degrees == [
        (f"{n:04}", count) for n, count in enumerate(adjacency.sum(axis=1)) if count
    ]
    assert (
        adjacency.sum() / 2
        > 500 * num_members
        > 50 * max(table.count() for table in materialized)
    )
