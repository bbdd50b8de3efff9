from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from clicksieve.functions import addresses, clock, rules, summaries
from clicksieve.operators.events import with_counters
from clicksieve.schemas import COUNTS
from clicksieve.settings import (
    DetectorSettings,
    InvalidSettings,
    RuleLimits,
    WindowShape,
)
from tests.made_up import START, at, make_event, make_dataframe, collect_sorted_rows


def test_rules_trigger_strictly_above_thresholds(spark):
    cases = [
        (1, 1, 0, 1, "click_view", 1),
        (6, 3, 3, 5, "", 0),
        (6, 3, 3, 6, "categories", 1),
        (9, 7, 2, 1, "", 0),
        (10, 8, 2, 1, "click_view", 1),
        (1000, 500, 500, 1, "", 0),
        (1001, 501, 500, 1, "event_rate", 1),
        (1001, 1001, 0, 6, "event_rate,click_view,categories", 3),
    ]
    limits = RuleLimits()
    scored_df = make_dataframe(spark, [case[:4] for case in cases], COUNTS).withColumns(
        {
            "why": rules.flag_reasons(limits),
            "score": rules.score(limits),
            "flag": rules.is_flagged(limits),
        }
    )
    assert collect_sorted_rows(scored_df) == [(*case, case[-1] > 0) for case in cases]


def test_buckets_restart_every_hour(spark):
    before_epoch = -START.timestamp() - 1
    times_df = make_dataframe(
        spark, [[at(t)] for t in (before_epoch, 1665.5, 3599, 3600)], "time timestamp"
    )
    bucket_starts_df = times_df.select(
        *(clock.bucket_start("time", n).alias(f"by_{n}") for n in (10, 7))
    )
    assert collect_sorted_rows(bucket_starts_df) == [
        (before_epoch - 599, before_epoch - 239),
        (1200, 1260),
        (3000, 3360),
        (3600, 3600),
    ]


def test_window_is_missed_once_watermark_reaches_window_end(spark):
    watermarks = [None, *map(at, (299.999999, 300, 599, 600, 9999))]
    input_df = make_dataframe(
        spark,
        [(at(10), watermark) for watermark in watermarks],
        "time timestamp, mark timestamp",
    )
    missed_df = input_df.withColumn(
        "missed", clock.missed_windows("time", F.col("mark"), WindowShape())
    )
    assert [row[-1] for row in collect_sorted_rows(missed_df)] == [0, 0, 1, 1, 2, 2]


def test_event_summary_uses_utc_with_minimal_fractional_digits(spark):
    events_df = make_dataframe(
        spark, [make_event(0, "A", 7), make_event(309.25, "B", 8, "Click")], "ad_events"
    )
    assert [
        line for (line,) in collect_sorted_rows(with_counters(events_df), "summary")
    ] == [
        "ip: A, unix_time: 2024-02-29 23:00:00.0, event rate: 1, "
        "clicks: 1, views: 0, categories: 7",
        "ip: B, unix_time: 2024-02-29 23:05:09.25, event rate: 1, "
        "clicks: 0, views: 1, categories: 8",
    ]


def test_count_summary_round_trips(spark):
    input_rows = [
        (ip, 10**17, 2, 0, 4)
        for ip in ("", "%s", "a\nb", "x, event rate: 9, clicks: 9")
    ]
    summaries_df = make_dataframe(spark, input_rows, f"ip string, {COUNTS}").select(
        summaries.format_count_summary().alias("s")
    )
    parsed_df = summaries_df.withColumns(
        summaries.parse_count_summary(F.col("s"))
    ).drop("s")
    assert collect_sorted_rows(parsed_df) == [(True, *row) for row in input_rows]


def test_only_canonical_ipv4_addresses_have_subnet(spark):
    invalid_ips = [
        "192.0.2.256",
        "192.0.2.01",
        "192.0.2",
        "192.0.2.1\n",
        "192.0.2.1:80",
        "192.0.2.１",
    ]
    ips_df = make_dataframe(
        spark, [[ip] for ip in ["192.0.2.255", "0.0.0.0", *invalid_ips]], "ip string"
    )
    subnets_df = ips_df.select(
        addresses.ipv4_subnet(F.col("ip")).alias("subnet")
    ).dropna()
    assert collect_sorted_rows(subnets_df) == [("0.0.0.0/24",), ("192.0.2.0/24",)]


def test_normalizes_ip_variants_to_canonical_form(spark):
    variants_by_address = {
        "192.0.2.1": [
            " 192.0.2.1\n",
            '"192.0.2.1"',
            "１９２.０.２.１",
            "192.0.2.1:8443, 192.0.2.9",
        ],
        "2001:db8::1": ["2001:DB8::1", "[2001:db8::1]:80"],
        "2001:db8::1:80": ["2001:db8::1:80"],
    }
    cases = sorted(
        (ip, address)
        for address, variants in variants_by_address.items()
        for ip in variants
    )
    ips_df = make_dataframe(spark, [case[:1] for case in cases], "ip string")
    assert (
        collect_sorted_rows(
            ips_df.withColumn("address", addresses.normalize_ip(F.col("ip")))
        )
        == cases
    )


@pytest.mark.parametrize(
    "build",
    [
        lambda: RuleLimits(event_rate=None),
        lambda: RuleLimits(click_view_rate=3.5),
        lambda: WindowShape.of_minutes(5, 10),
        lambda: WindowShape(slide=timedelta(0)),
        lambda: DetectorSettings(bucket_minutes=61),
        lambda: DetectorSettings(allowed_delay=10),
        lambda: DetectorSettings(lookup_ttl=timedelta(milliseconds=1500)),
        lambda: DetectorSettings(lookup_name="logs"),
    ],
)
def test_rejects_invalid_settings(build):
    with pytest.raises(InvalidSettings):
        build()
