"""Test streaming jobs across micro-batches. Each input batch goes to a new job instance."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import pytest

from clicksieve.folders import Folder
from clicksieve.session import default_conf
from clicksieve.settings import DEFAULTS, RuleLimits
from clicksieve.streaming.alerts import FirstAlerts, LiveSuspects
from clicksieve.streaming.blocking import BlockedClicks, LookupCooldown
from clicksieve.streaming.blocklist import BlocklistFeed
from clicksieve.streaming.carried import SnapshotStateStore
from clicksieve.streaming.job import StreamJob
from clicksieve.streaming.monitors import ClosedVisits, HourlyBotShare, LateEvents
from clicksieve.streaming.totals import (
    TRACK_STATE_ROWS_KEY,
    DeduplicatedBuckets,
    HeavyAddresses,
    LifetimeTotals,
)
from tests.made_up import (
    FileStreamSource,
    at,
    make_event,
    make_dataframe,
    make_lookup_write,
    collect_sorted_rows,
)


@pytest.fixture
def events(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, "ad_events")


@pytest.fixture
def paths(tmp_path):
    return {name: str(tmp_path / name) for name in ("output", "checkpoint")}


def run_with_replayed_batches(job: StreamJob, *streams) -> StreamJob:
    """Run a job, writing each micro-batch twice to simulate a replay after a failure."""
    original_write = job.write

    def write_twice(batch_df, batch_id):
        original_write(batch_df, batch_id)
        original_write(batch_df, batch_id)

    job.write = write_twice
    job.run(*streams)
    return job


def get_state_row_counts(job: StreamJob, stream) -> list[int]:
    with default_conf(job.spark, {TRACK_STATE_ROWS_KEY: "true"}):
        (query,) = job.run(stream)
    return [operator.numRowsTotal for operator in query.lastProgress.stateOperators]


def test_suspect_is_flagged_immediately_retracted_by_views_and_evicted_from_state(
    spark, events, paths
):
    def run_and_collect_suspects(*rows):
        job = run_with_replayed_batches(
            LiveSuspects(spark, **paths), events.deliver(*rows)
        )
        tumbling_windows = job.table.read().filter(
            "unix_seconds(window_start) % 600 = 0"
        )
        return collect_sorted_rows(tumbling_windows, "ip", "events")

    assert run_and_collect_suspects(make_event(0, "A"), make_event(0, "B")) == [
        ("A", 1),
        ("B", 1),
    ]
    assert run_and_collect_suspects(
        make_event(1, "A", kind="view"), make_event(1, "B")
    ) == [("B", 2)]
    assert run_and_collect_suspects(
        *(make_event(2, "A", received=3602) for _ in range(3))
    ) == [("A", 5), ("B", 2)]
    assert get_state_row_counts(
        LiveSuspects(spark, **paths), events.deliver(make_event(9000, "Z"))
    ) == [2]


def test_view_at_max_allowed_lateness_retracts_flag(spark, events, paths):
    future_event = make_event(7799, "ahead", received=4199)
    late_view = make_event(599, kind="view", received=4199)
    for rows in [
        [make_event(599)],
        [future_event],
        [late_view],
        [make_event(20_000, "Z")],
    ]:
        job = run_with_replayed_batches(
            LiveSuspects(spark, **paths), events.deliver(*rows)
        )
    assert set(collect_sorted_rows(job.table.read(), "ip")) == {("ahead",), ("Z",)}
    state_store = SnapshotStateStore(job.checkpoint / "listed", "ip string")
    assert set(collect_sorted_rows(state_store.latest())) == {("Z",)}


def test_alert_is_emitted_once_in_triggering_batch(spark, events, paths):
    settings = replace(DEFAULTS, limits=RuleLimits(event_rate=3, categories_rate=1))

    def run_and_collect_alerts(*rows):
        job = FirstAlerts(spark, **paths, settings=settings)
        run_with_replayed_batches(job, events.deliver(*rows))
        return collect_sorted_rows(job.table.read(), "rule", "received_at")

    assert run_and_collect_alerts(make_event(1), make_event(2)) == []
    assert run_and_collect_alerts(make_event(0, category=2, received=3)) == [
        ("categories", 3)
    ]
    expected = [("categories", 3), ("event_rate", 4198)]
    assert (
        run_and_collect_alerts(
            make_event(599, received=4199), make_event(599, category=3, received=4198)
        )
        == expected
    )
    assert (
        run_and_collect_alerts(
            make_event(599, category=4, received=4199), make_event(9000, "Z")
        )
        == expected
    )
    state_df = spark.read.parquet(f"{paths['checkpoint']}/buckets").filter("commit = 3")
    assert collect_sorted_rows(state_df, "ip") == [("Z",)]


def test_deduplication_state_survives_restart_and_expires(spark, events, paths):
    original, retry = make_event(0), make_event(0)
    run_with_replayed_batches(
        DeduplicatedBuckets(spark, **paths), events.deliver(original, original)
    )
    job = run_with_replayed_batches(
        DeduplicatedBuckets(spark, **paths), events.deliver(original, retry)
    )
    assert collect_sorted_rows(job.table.read(), "events") == [(2,)]
    assert get_state_row_counts(
        DeduplicatedBuckets(spark, **paths), events.deliver(make_event(9000))
    ) == [1, 1]


def test_lifetime_totals_ignore_replayed_accumulator(spark, tmp_path, paths):
    partials = FileStreamSource(spark, tmp_path, "partial_counts")
    first_partial = (1, "A", at(0), 2, 1, 1, [1, 2])
    older_partial = (2, "A", at(-86400), 3, 2, 1, [2, 9, None])
    run_with_replayed_batches(
        LifetimeTotals(spark, **paths), partials.deliver(first_partial)
    )
    job = run_with_replayed_batches(
        LifetimeTotals(spark, **paths), partials.deliver(older_partial, first_partial)
    )
    assert collect_sorted_rows(job.table.read()) == [("A", 5, 3, 2, 3, -86400, 0)]


def test_active_entry_rejects_writes_in_next_batch(spark, tmp_path, paths):
    requests = FileStreamSource(spark, tmp_path, "lookup_writes")
    rejected_write = make_lookup_write(4)
    run_with_replayed_batches(
        LookupCooldown(spark, **paths),
        requests.deliver(make_lookup_write(0), rejected_write),
    )
    stream = requests.deliver(
        rejected_write,
        make_lookup_write(9),
        make_lookup_write(10, ttl=60, write_id=-1),
        make_lookup_write(20),
    )
    job = run_with_replayed_batches(LookupCooldown(spark, **paths), stream)
    assert collect_sorted_rows(job.lookup.read(), "written_at") == [(0,), (10,)]
    assert collect_sorted_rows(job.report()) == [("bots_A", 2, 3, 70, -1, 70)]


def test_throttling_state_retains_only_active_entries_across_batches(
    spark, tmp_path, paths
):
    requests = FileStreamSource(spark, tmp_path, "lookup_writes")
    for rows in [
        [make_lookup_write(0, ttl=900)],
        [make_lookup_write(100, key="B")],
        [make_lookup_write(899)],
    ]:
        job = run_with_replayed_batches(
            LookupCooldown(spark, **paths), requests.deliver(*rows)
        )
    assert collect_sorted_rows(job.lookup.read(), "written_at") == [(0,), (100,)]
    state_store = SnapshotStateStore(job.checkpoint / "standing", "lookup_key string")
    assert collect_sorted_rows(state_store.latest()) == [("bots_A",)]


@pytest.mark.parametrize("kind", [LateEvents, FirstAlerts, HeavyAddresses])
def test_batch_without_complete_events_is_skipped(spark, events, paths, kind):
    kind(spark, **paths).run(events.deliver(make_event(0, ip=None)))
    assert not Path(paths["output"]).exists()


def test_throttling_updates_state_once_per_batch(spark, tmp_path, paths):
    requests = FileStreamSource(spark, tmp_path, "lookup_writes").deliver(
        make_lookup_write(0), make_lookup_write(4)
    )
    (query,) = LookupCooldown(spark, **paths).run(requests)
    assert query.recentProgress[0].stateOperators[0].numRowsUpdated == 2


@pytest.mark.parametrize("order", ["clicks first", "requests first"])
def test_blocked_clicks_are_independent_of_stream_arrival_order(
    spark, tmp_path, events, paths, order
):
    requests = FileStreamSource(spark, tmp_path, "lookup_writes")
    clicks = [make_event(time) for time in (-1, 0, 5, 15, 60)]
    steps = [
        (events, [*clicks, make_event(5, "B"), make_event(5, kind="view")]),
        (requests, [make_lookup_write(0, ttl=60, write_id=9)]),
        (events, clicks[2:3]),
        (
            requests,
            [
                make_lookup_write(5, ttl=10, write_id=3),
                make_lookup_write(60, key="A", write_id=1),
            ],
        ),
    ]
    for source, rows in steps if order == "clicks first" else reversed(steps):
        source.deliver(*rows)
        job = BlockedClicks(spark, **paths)
        job.run(events.stream, requests.stream)
    assert collect_sorted_rows(job.covered_clicks(), "received_at", "write_id") == [
        (0, 9),
        (5, 3),
        (15, 9),
    ]


def test_max_event_time_persists_across_batches_that_do_not_advance_it(
    spark, events, paths
):
    for rows in [
        [make_event(610), make_event(0)],
        [make_event(1), make_event(300)],
        [make_event(2), make_event(-1)],
    ]:
        job = run_with_replayed_batches(
            LateEvents(spark, **paths), events.deliver(*rows)
        )
    late_events = collect_sorted_rows(job.table.read(), "unix_time", "missed_windows")
    assert late_events == [(-1, 2), (1, 2), (2, 2), (300, 1)]


def test_session_extends_across_batches_and_is_appended_once(spark, events, paths):
    for rows in [
        [make_event(0)],
        [make_event(600, category=2)],
        [make_event(1210, "Z")],
        [make_event(1211, "Z")],
    ]:
        job = run_with_replayed_batches(
            ClosedVisits(spark, **paths), events.deliver(*rows)
        )
    assert collect_sorted_rows(job.table.read()) == [("A", 0, 600, 2, 2, 0, [1, 2])]


def test_hourly_row_is_appended_once_with_unaligned_buckets(spark, events, paths):
    settings = replace(DEFAULTS, bucket_minutes=7)
    for rows in [
        [make_event(419), make_event(420, kind="view")],
        [make_event(3599)],
        [make_event(3610, "Z")],
    ]:
        job = HourlyBotShare(spark, **paths, settings=settings)
        run_with_replayed_batches(job, events.deliver(*rows))
    assert collect_sorted_rows(job.table.read()) == [(0, 3, 2, 2, 2, 2, 2 / 3)]


def test_heavy_hitter_is_not_evicted_by_infrequent_ips(spark, events, paths):
    for batch in range(3):
        infrequent_ip_events = [make_event(0, f"{batch}-{n % 30}") for n in range(70)]
        job = HeavyAddresses(spark, **paths, capacity=10)
        run_with_replayed_batches(
            job,
            events.deliver(
                *infrequent_ip_events, *(make_event(0, "heavy") for _ in range(30))
            ),
        )
        assert job.summary.latest().count() == 10
    ((ip, estimate, total),) = collect_sorted_rows(job.above(0.25))
    assert (ip, total) == ("heavy", 300) and 90 - total / 10 <= estimate <= 90


def test_deduplication_plan_has_no_python_operators(spark, events, paths, capsys):
    (query,) = DeduplicatedBuckets(spark, **paths).run(events.deliver(make_event(0)))
    query.explain()
    plan = capsys.readouterr().out
    assert (
        "StreamingDeduplicate" in plan and "Arrow" not in plan and "Python" not in plan
    )


def test_blocked_clicks_reads_only_affected_hourly_partitions(
    spark, tmp_path, events, paths
):
    requests = FileStreamSource(spark, tmp_path, "lookup_writes")
    day_seconds = 86_400
    job = BlockedClicks(spark, **paths)
    long_ttl_writes = [
        make_lookup_write(0, 2 * day_seconds, "bots_B", write_id=1),
        make_lookup_write(0, 2**31 - 1, "bots_C", 2),
    ]
    job.run(
        events.deliver(make_event(0), make_event(day_seconds - 1)),
        requests.deliver(make_lookup_write(50), *long_ttl_writes),
    )

    # Corrupt the first hour's files so that any attempt to read them fails.
    first_hour = int(at(0).timestamp()) // 3600
    corrupted_files = list(
        Path(paths["checkpoint"]).glob(f"seen/*/slot={first_hour}/*.parquet")
    )
    for file in corrupted_files:
        file.write_text("not Parquet")
    clicks = events.deliver(*(make_event(day_seconds, ip) for ip in "ABCD"))
    run_with_replayed_batches(
        job, clicks, requests.deliver(make_lookup_write(day_seconds - 5, write_id=3))
    )
    expected = [
        ("A", day_seconds - 1, 3),
        ("A", day_seconds, 3),
        ("B", day_seconds, 1),
        ("C", day_seconds, 2),
    ]
    assert len(corrupted_files) == 2
    assert (
        collect_sorted_rows(job.covered_clicks(), "ip", "received_at", "write_id")
        == expected
    )


def test_state_store_retains_last_two_snapshots_and_those_of_other_instances(
    spark, tmp_path
):
    folder = Folder(spark, str(tmp_path))
    SnapshotStateStore(folder, "id bigint").save(spark.range(1), 0)
    state_store = SnapshotStateStore(folder, "id bigint")
    for batch_id in (1, 4, 5, 9, 9):
        state_store.save(spark.range(batch_id), batch_id)
    assert sorted(folder.glob("commit=*")) == ["commit=0", "commit=5", "commit=9"]
    assert state_store.before(9).count() == 5


def test_blocklist_feed_emits_adds_and_removes_and_excludes_cleared_ips(
    spark, events, paths
):
    labels = make_dataframe(
        spark, [("cleared", False, True), ("A", None, False)], "ip_labels"
    )
    batches = [
        [make_event(0), make_event(0, "cleared"), make_event(310, "Z", kind="view")],
        [make_event(4209.9995, "Z", kind="view")],
        [make_event(4210, "Z", kind="view"), make_event(4210)],
        [make_event(4510, "Z", kind="view")],
    ]
    for day, rows in enumerate(batches, 1):
        feed = BlocklistFeed(spark, **paths, period=timedelta(hours=1))
        stream = events.deliver(*rows)
        if day == 3:
            # Simulate a job failure between aggregation and publishing.
            feed.flags.run(stream)
        feed.run(stream, labels, date(2024, 3, day))
    feed.run(stream, labels, date(2024, 3, day))
    changes = [
        (day.day, ip, change)
        for day, ip, change in collect_sorted_rows(feed.changes.read())
    ]
    assert changes == [(1, "A", "add"), (3, "A", "remove"), (4, "A", "add")]
