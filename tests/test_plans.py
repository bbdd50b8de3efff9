"""Test every catalog query that has an exact result against its reference SQL."""

from __future__ import annotations

import inspect
import re
from pathlib import Path

import pytest

from clicksieve.plans.catalog import QUERIES
from clicksieve.session import materialize
from tests.comparison import assert_same_rows, explain_plan, run_sql, written_plans
from tests.made_up import make_event, collect_sorted_rows, write_tables

UNSCALABLE_OPERATOR_PATTERN = "CartesianProduct|NestedLoopJoin|BatchEvalPython"

STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}

# Reference SQL also defines a query's expected schema. These cover the queries without any.
EXPECTED_SCHEMAS = {
    "approx_blocklist_screen": "ip string, events bigint, maybe_listed boolean",
    "approx_delay_quantiles": (
        "hour_start timestamp, events bigint, p50_ms bigint, p95_ms bigint, p99_ms bigint, "
        "max_ms bigint"
    ),
    "approx_similar_crawlers": (
        "ip_a string, ip_b string, shared_categories bigint, similarity double"
    ),
    "approx_unique_ips": (
        "level string, event_date date, category_id bigint, events bigint, ips_estimate bigint"
    ),
    "approx_window_categories": (
        "ip string, window_start timestamp, events bigint, categories_estimate bigint, "
        "by_categories boolean"
    ),
    "behaviour_clusters": (
        "ip string, log_clicks double, log_views double, log_categories double, cluster int, "
        "distance double"
    ),
    "bot_classifier": "ip string, trained_on boolean, bot_score double, predicted_bot boolean",
    "publish_log_lines": (
        "file_id bigint, line_no bigint, partition_id int, value string, payload string"
    ),
    "review_sample": "ip string, score int, stratum_ips bigint, weight double",
    "stream_heavy_ips": "ip string, events_estimate bigint, total_events bigint",
    "stream_model_scoring": (
        "ip string, window_start timestamp, events bigint, clicks bigint, categories bigint, "
        "bot_score double"
    ),
}


def check_query(spark, name: str, data_dir: str) -> int:
    result = QUERIES[name](spark, data_dir)
    expected = run_sql(STATEMENTS[name], data_dir)
    assert_same_rows(result, expected)
    assert not re.search(UNSCALABLE_OPERATOR_PATTERN, explain_plan(result))
    return expected.num_rows


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql_on_sample_tables(spark, small_sample_dir, name):
    with written_plans() as plans:
        check_query(spark, name, small_sample_dir)
    assert not re.search(UNSCALABLE_OPERATOR_PATTERN, "".join(plans))


def test_plan_check_covers_intermediate_writes(spark):
    with written_plans() as plans:
        table = materialize(
            spark.range(2).crossJoin(spark.range(2).toDF("other")), "pairs"
        )
    assert re.search(UNSCALABLE_OPERATOR_PATTERN, "".join(plans)) and not re.search(
        UNSCALABLE_OPERATOR_PATTERN, explain_plan(table)
    )


def test_events_are_encoded_once_for_export_and_result(spark, awkward_dir):
    with written_plans() as plans:
        result = QUERIES["wire_encode"](spark, awkward_dir)
    assert sum("StructsToJson" in plan for plan in [*plans, explain_plan(result)]) == 1


def test_blocklist_covers_obfuscated_flood_and_click_farm_but_not_legitimate_user(
    spark, tmp_path
):
    ip_variants = [
        "192.0.2.9",
        ' "192.0.2.9"',
        "192.0.2.9:80",
        "１９２.0.2.9, 10.0.0.1",
    ]
    flood_events = [
        make_event(0, ip, kind="view") for ip in ip_variants for _ in range(251)
    ]
    click_farm_events = [make_event(0, f"198.51.100.{host}") for host in range(8)]
    legitimate_event = make_event(0, "198.51.100.5:443", kind="view")
    data_dir = write_tables(
        tmp_path,
        {"evasion_events": [*flood_events, *click_farm_events, legitimate_event]},
    )
    assert collect_sorted_rows(QUERIES["evasion_blocklist"](spark, data_dir)) == [
        ("192.0.2.9/32", 1, 2),
        ("198.51.100.0/30", 4, 8),
        ("198.51.100.4/32", 1, 2),
        ("198.51.100.6/31", 2, 4),
    ]


@pytest.mark.usefixtures("everything_is_hot")
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql_on_edge_case_tables(spark, awkward_dir, name):
    assert check_query(spark, name, awkward_dir) > 0


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, name):
    if name in STATEMENTS:
        check_query(spark, name, empty_dir)
    else:
        result = QUERIES[name](spark, empty_dir)
        assert (
            ", ".join(" ".join(column) for column in result.dtypes)
            == EXPECTED_SCHEMAS[name]
        )
        assert result.collect() == []


def test_every_query_is_documented():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert all(
        query.__doc__ and f"`{name}`" in readme for name, query in QUERIES.items()
    )
