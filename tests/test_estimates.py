"""Validate approximate and randomized queries against exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from clicksieve.operators import sketches, tuning
from clicksieve.operators.counts import count_windows
from clicksieve.plans import estimates, sql, streams
from clicksieve.plans.tuning import review_sample
from clicksieve.session import save_table
from clicksieve.sources.tables import read_events
from tests.comparison import run_sql
from tests.made_up import START, collect_sorted_rows


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_exact_query(statement: str, data_dir: str) -> list[tuple]:
    table = run_sql(f"WITH {sql.EVENTS}, {sql.WINDOWS} {statement}", data_dir)
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_close_counts(
    estimated_rows: list[tuple], exact_rows: list[tuple], worst: float
) -> None:
    """Assert that rows match, allowing estimation error in the last column (the count).

    Every count must be within relative error ``worst`` or absolute error 3, and
    at least 99% must be within relative error 5% or absolute error 1.
    """
    estimated_counts, exact_counts = (
        {row[:-1]: row[-1] for row in rows} for rows in (estimated_rows, exact_rows)
    )
    assert (
        len(estimated_rows) == len(exact_rows)
        and estimated_counts.keys() == exact_counts.keys()
    )
    errors = [
        (abs(estimated_counts[key] - count), count)
        for key, count in exact_counts.items()
    ]
    assert all(error <= max(3, worst * count) for error, count in errors)
    assert (
        sum(error > max(1, 0.05 * count) for error, count in errors)
        <= len(errors) / 100
    )


def test_approx_window_categories_are_within_tolerance(spark, data_dir):
    windows_df = estimates.approx_window_categories(spark, data_dir)
    assert windows_df.filter("by_categories != (categories_estimate > 5)").isEmpty()
    estimated_df = windows_df.select(
        "ip", F.unix_micros("window_start"), "events", "categories_estimate"
    )
    exact_rows = run_exact_query(
        "SELECT ip, w, events, categories FROM windows", data_dir
    )
    assert_close_counts(collect_sorted_rows(estimated_df), exact_rows, worst=0.25)


def test_approx_unique_ips_are_within_tolerance_at_every_cube_level(spark, data_dir):
    exact_rows = run_exact_query(
        """SELECT ['day_category', 'day', 'category', 'total'][1 + grouping(day, category_id)],
                  day, category_id, count(*), count(DISTINCT ip)
           FROM (SELECT *, make_timestamp(t)::DATE AS day FROM e)
           GROUP BY CUBE (day, category_id)""",
        data_dir,
    )
    assert_close_counts(
        collect_sorted_rows(estimates.approx_unique_ips(spark, data_dir)),
        exact_rows,
        worst=0.15,
    )


def test_delay_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    delays_by_hour = dict(
        run_exact_query(
            """SELECT epoch_us(received_at) // 3600000000 * 3600,
                      list_sort(list(floor((epoch_us(received_at) - epoch_us(unix_time)) / 1000)))
               FROM ad_events WHERE unix_time IS NOT NULL GROUP BY 1""",
            data_dir,
        )
    )
    hourly_rows = collect_sorted_rows(estimates.approx_delay_quantiles(spark, data_dir))
    assert len(hourly_rows) == len(delays_by_hour)
    for hour_start, event_count, *quantiles, max_delay in hourly_rows:
        delays = delays_by_hour[START.timestamp() + hour_start]
        assert (event_count, max_delay, quantiles) == (
            len(delays),
            delays[-1],
            sorted(quantiles),
        )
        for probability, value in zip((0.5, 0.95, 0.99), quantiles):
            min_rank = bisect_left(delays, value) + 1
            max_rank = bisect_right(delays, value)
            tolerance = event_count / 1000 + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= probability * event_count
                <= max_rank + tolerance
            )


def test_heavy_hitters_are_reported_with_counts_within_tolerance(spark, data_dir):
    exact_counts = dict(
        run_exact_query("SELECT ip, count(*) FROM e GROUP BY ip", data_dir)
    )
    total = sum(exact_counts.values())
    heavy_hitters = collect_sorted_rows(streams.stream_heavy_ips(spark, data_dir))
    assert {ip for ip in exact_counts if exact_counts[ip] > 0.002 * total} <= {
        row[0] for row in heavy_hitters
    }
    for ip, estimate, total_events in heavy_hitters:
        assert total_events == total and exact_counts[ip] >= 0.001 * total
        assert abs(estimate - exact_counts[ip]) <= 0.001 * total


def test_blocklist_screen_has_no_false_negatives_and_few_false_positives(
    spark, data_dir
):
    exact_rows = run_exact_query(
        "SELECT ip, count(*), 'bots_' || ip IN (SELECT lookup_key FROM lookup_writes) "
        "FROM e GROUP BY ip",
        data_dir,
    )
    screened_rows = collect_sorted_rows(
        estimates.approx_blocklist_screen(spark, data_dir)
    )
    assert [row[:2] for row in screened_rows] == [row[:2] for row in sorted(exact_rows)]
    confusion_matrix = Counter(
        (exact_row[2], row[2])
        for exact_row, row in zip(sorted(exact_rows), screened_rows)
    )
    assert confusion_matrix[True, True] > 0 and confusion_matrix[True, False] == 0
    assert confusion_matrix[False, True] <= 0.02 * confusion_matrix[False, False]


def test_bloom_filter_with_many_keys_is_compact_with_few_false_positives(
    spark, tmp_path
):
    keys_df = spark.range(200_000).select("id", F.col("id").cast("string").alias("key"))
    members_df = keys_df.filter("id < 100000").select("key")
    bloom_df = save_table(
        sketches.build_bloom_filter(members_df), str(tmp_path / "bloom")
    )
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) <= 4 * 100_000
    )
    matched_df = sketches.probe_bloom_filter(keys_df, bloom_df, "key", "passed").filter(
        "passed"
    )
    assert matched_df.filter("id < 100000").count() == 100_000
    assert matched_df.filter("id >= 100000").count() < 1000


def test_similar_crawlers_have_high_recall_and_no_false_positives(spark, data_dir):
    category_rows = run_exact_query(
        "SELECT ip, list(DISTINCT category_id) FROM e GROUP BY ip", data_dir
    )
    categories_by_ip = {
        ip: set(ids) for ip, ids in sorted(category_rows) if len(ids) >= 20
    }
    exact_pairs = set()
    for a, b in combinations(categories_by_ip, 2):
        intersection_size = len(categories_by_ip[a] & categories_by_ip[b])
        union_size = len(categories_by_ip[a] | categories_by_ip[b])
        if 10 * intersection_size >= 7 * union_size:
            exact_pairs.add((a, b, intersection_size, intersection_size / union_size))

    found_pairs = collect_sorted_rows(
        estimates.approx_similar_crawlers(spark, data_dir)
    )
    assert len(found_pairs) == len(set(found_pairs)) >= 0.95 * len(exact_pairs) > 0
    assert (
        {pair for pair in exact_pairs if pair[-1] == 1}
        <= set(found_pairs)
        <= exact_pairs
    )


def test_stratified_sample_covers_every_score_regardless_of_row_order(spark, data_dir):
    score_expr = f"{sql.BY_EVENT_RATE}::INT + {sql.BY_CLICK_VIEW}::INT + {sql.BY_CATEGORIES}::INT"
    scores = dict(
        run_exact_query(
            f"SELECT ip, max({score_expr}) FROM windows GROUP BY ip", data_dir
        )
    )
    stratum_sizes = Counter(scores.values())
    sample = collect_sorted_rows(review_sample(spark, data_dir))
    assert Counter(row[1] for row in set(sample)) == {
        s: min(25, n) for s, n in stratum_sizes.items()
    }
    for ip, *stratum_fields in sample:
        size = stratum_sizes[scores[ip]]
        assert stratum_fields == [scores[ip], size, size / min(25, size)]

    shuffled_df = count_windows(
        read_events(spark, data_dir).repartition(5, "record_id")
    )
    assert collect_sorted_rows(tuning.sample_by_score(shuffled_df)) == sample
    assert collect_sorted_rows(tuning.sample_by_score(shuffled_df, seed=1)) != sample
