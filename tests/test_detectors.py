from __future__ import annotations

import os
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from clicksieve.dispatch import InvalidRequestError, Request, run_requests
from clicksieve.functions.clock import MINUTE
from clicksieve.operators.wire import decode_lines
from clicksieve.settings import DEFAULTS
from clicksieve.sources import logs
from clicksieve.sources.topics import FolderTopic, KafkaTopic, to_topic_records
from clicksieve.streaming.detectors import (
    BucketDetector,
    DetectorPaths,
    SlidingDetector,
    WallClockBucketDetector,
)
from clicksieve.streaming.progress import ProgressLog
from clicksieve.streaming.publish import publish_lines
from tests.made_up import (
    START,
    FileStreamSource,
    at,
    make_event,
    make_event_json,
    make_dataframe,
    make_topic_record,
    collect_sorted_rows,
)


@pytest.fixture
def paths(tmp_path):
    return DetectorPaths.under(str(tmp_path / "detector"))


def test_windows_persist_across_restarts_and_are_emitted_once(spark, topic, paths):
    def run_detector(stream):
        detector = SlidingDetector(spark, paths)
        detector.run(stream)
        return collect_sorted_rows(
            detector.registry.read().filter("ip = 'A'"), "window_start", "category_ids"
        )

    # This record is deliberately undecodable.
    malformed_record = (0, 0, at(0), b"{oops\xff")
    assert run_detector(
        topic.deliver(
            make_topic_record(0, "A", 1), make_topic_record(310, "Z"), malformed_record
        )
    ) == [(-300, [1])]
    closed_windows = [(-300, [1]), (0, [1, 2])]
    assert (
        run_detector(
            topic.deliver(make_topic_record(5, "A", 2), make_topic_record(610, "Z"))
        )
        == closed_windows
    )
    assert run_detector(topic.deliver(make_topic_record(6, "A", 3))) == closed_windows
    assert run_detector(topic.stream) == closed_windows
    assert collect_sorted_rows(spark.read.parquet(paths.quarantine), "value") == [
        (malformed_record[-1],)
    ]


def test_partial_batch_failure_raises_and_recovers_on_restart(
    spark, topic, paths, monkeypatch
):
    def raise_lookup_error(*_):
        raise OSError("the lookup is down")

    stream = topic.deliver(make_topic_record(0), make_topic_record(610, "Z"))
    failing_detector = SlidingDetector(spark, paths)
    monkeypatch.setattr(failing_detector.lookup, "put_windows", raise_lookup_error)
    with pytest.raises(StreamingQueryException, match="the lookup is down"):
        failing_detector.run(stream)
    assert not spark.streams.active

    detector = SlidingDetector(spark, paths)
    detector.run(topic.deliver(make_topic_record(1210, "Y")))
    expected_windows = [("A", 300), ("A", 600), ("Z", 900), ("Z", 1200)]
    assert (
        collect_sorted_rows(detector.registry.read(), "ip", "window_end")
        == expected_windows
    )
    entries = collect_sorted_rows(
        detector.lookup.read(), "lookup_key", "written_at", "expires_at"
    )
    assert entries == [(f"bots_{ip}", end, end + 10) for ip, end in expected_windows]


def test_registry_rebuild_between_batches_loses_no_windows(spark, topic, paths):
    detector = SlidingDetector(spark, paths)
    detector.run(topic.deliver(make_topic_record(0), make_topic_record(610, "Z")))
    for events in (
        [make_event(0), make_event(1)],
        [make_event(0), make_event(1), make_event(2)],
    ):
        detector.registry.rebuild(
            make_dataframe(spark, events, "ad_events"), START.date(), START.date()
        )
    detector.run(topic.deliver(make_topic_record(1210, "Y")))
    assert (
        collect_sorted_rows(detector.registry.current(), "ip", "events")
        == [("A", 3)] * 2 + [("Z", 1)] * 2
    )


def test_max_clock_lead_prevents_future_events_from_closing_windows(
    spark, topic, paths
):
    detector = SlidingDetector(
        spark, paths, replace(DEFAULTS, max_clock_lead=timedelta(minutes=2))
    )
    detector.run(
        topic.deliver(
            make_topic_record(120, received=0),
            make_topic_record(9000, "ahead", received=0),
        )
    )
    detector.run(topic.deliver(make_topic_record(1), make_topic_record(610, "Z")))
    assert (
        collect_sorted_rows(detector.registry.read(), "ip", "events") == [("A", 2)] * 2
    )
    assert collect_sorted_rows(spark.read.parquet(paths.quarantine), "reason") == [
        ("clock_ahead",)
    ]


def test_long_running_query_resumes_from_single_run_state_snapshot(spark, topic, paths):
    detector = SlidingDetector(spark, paths)
    detector.run(topic.deliver(make_topic_record(0)))
    suffixes = {file.suffix for file in Path(paths.checkpoint).rglob("*")}
    assert ".zip" in suffixes and ".changelog" not in suffixes

    queries = detector.start(
        topic.deliver(make_topic_record(1), make_topic_record(610, "Z")),
        every=timedelta(seconds=1),
    )
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert (
        collect_sorted_rows(detector.registry.read(), "ip", "events") == [("A", 2)] * 2
    )


def test_preview_prints_ten_untruncated_rows(spark, topic, paths, capsys):
    long_ip = "2001:db8:0:0:0:0:0:" * 3
    records = [make_topic_record(0, f"{long_ip}{n}") for n in range(12)]
    detector = SlidingDetector(spark, paths, replace(DEFAULTS, preview=True))
    detector.run(topic.deliver(*records, make_topic_record(310, "Z")))
    assert capsys.readouterr().out.count(long_ip) == 10


def test_late_event_starts_new_bucket_total(spark, topic, paths):
    batches = [
        [make_topic_record(0, "A", 1, "view")],
        [
            make_topic_record(1, "A", 2, received=600),
            make_topic_record(1200, "Z", 1, "view"),
        ],
        [
            make_topic_record(2, "A", 1, received=1201),
            make_topic_record(1900, "Z", 1, "view"),
            make_topic_record(2500, "open"),
        ],
    ]
    for records in batches:
        detector = BucketDetector(spark, paths)
        detector.run(topic.deliver(*records))

    totals = collect_sorted_rows(detector.totals.read().filter("ip = 'A'"))
    assert totals == [("A", 0, 600, 2, 1, 1, 2), ("A", 0, 1201, 1, 1, 0, 1)]
    assert collect_sorted_rows(detector.sets.members()) == [
        ("bots", "ip: A, event rate: 1, clicks: 1, views: 0, categories: 1"),
        ("logs", "ip: A, event rate: 1, clicks: 1, views: 0, categories: 1"),
        ("logs", "ip: A, event rate: 2, clicks: 1, views: 1, categories: 2"),
        ("logs", "ip: Z, event rate: 1, clicks: 0, views: 1, categories: 1"),
    ]
    assert collect_sorted_rows(detector.sets.sets()) == [
        ("bots", 1801, 1811),
        ("logs", 2500, 2510),
    ]


def test_totals_close_on_processing_time_while_topic_is_idle(spark, topic, paths):
    settings = replace(DEFAULTS, idle_gap=timedelta(seconds=2))
    detector = WallClockBucketDetector(spark, paths, settings)
    detector.drain(
        topic.deliver(
            make_topic_record(0),
            make_topic_record(1, received=9999),
            make_topic_record(600),
        )
    )
    assert collect_sorted_rows(detector.totals.read(), "bucket_start", "events") == [
        (0, 2),
        (600, 1),
    ]
    detector.drain(topic.deliver(make_topic_record(2)))
    assert collect_sorted_rows(detector.totals.read(), "bucket_start", "events") == [
        (0, 1),
        (0, 2),
        (600, 1),
    ]


def test_drain_terminates_when_trigger_interval_exceeds_idle_gap(spark, topic, paths):
    settings = replace(DEFAULTS, idle_gap=timedelta(seconds=1))
    detector = WallClockBucketDetector(spark, paths, settings)
    detector.drain(topic.deliver(make_topic_record(0)), every=timedelta(seconds=2))
    assert collect_sorted_rows(detector.totals.read(), "ip", "events") == [("A", 1)]


def test_subscriber_skips_backlog_and_lines_are_published_once(spark, tmp_path, paths):
    file_source = FileStreamSource(spark, tmp_path, "line_logs")
    topic_dir = str(tmp_path / "topic")
    subscription = FolderTopic(topic_dir, bookmark=str(tmp_path / "bookmark"))
    detector = BucketDetector(spark, paths)
    for file_id, ip in enumerate(["backlog", "live", "open"]):
        stream = file_source.deliver(
            (file_id, at(1000 * file_id), f"{make_event_json(0, ip)}\n" * 20)
        )
        publish_lines(stream, FolderTopic(topic_dir), str(tmp_path / "publisher"))
        detector.run(subscription.subscribe(spark))
    assert spark.read.parquet(topic_dir).count() == 60
    assert collect_sorted_rows(detector.totals.read(), "ip", "events") == [("live", 20)]


def test_kafka_subscription_starts_at_latest_offsets():
    topic = KafkaTopic("broker:9092", "ads", "team", options={"minPartitions": "64"})
    assert topic.reader_options() == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "ads",
        "groupIdPrefix": "team",
        "startingOffsets": "latest",
        "minPartitions": "64",
    }


def test_converts_kafka_rows_to_topic_records(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    records_df = to_topic_records(
        make_dataframe(spark, [(None, b"{}", "ads", 2, 7, at(5))], schema)
    )
    assert records_df.dtypes == make_dataframe(spark, [], "topic_records").dtypes
    assert collect_sorted_rows(records_df) == [(2, 7, 5, b"{}")]


@pytest.mark.parametrize(
    ("args", "limits", "status"),
    [
        (None, {}, "bad_count"),
        (["sstream", "dstream"], {}, "bad_count"),
        ([None], {}, "bad_name"),
        (["\xa0sstream"], {"event_rate": None}, "bad_name"),
        ([" SStream\t"], {"event_rate": None}, "bad_settings"),
    ],
)
def test_rejects_invalid_request(args, limits, status):
    with pytest.raises(InvalidRequestError) as exc_info:
        Request.parse(args, limits)
    assert exc_info.value.status == status


def test_log_files_populate_lookup_via_topic(spark, log_folder, tmp_path, paths):
    topic = FolderTopic(str(tmp_path / "topic"))
    publish_lines(
        logs.watch_files(spark, str(log_folder)), topic, str(tmp_path / "publisher")
    )
    detector = SlidingDetector(spark, paths)
    detector.run(topic.subscribe(spark))
    assert (
        collect_sorted_rows(detector.lookup.read(), "lookup_key") == [("bots_A",)] * 2
    )
    assert (
        collect_sorted_rows(spark.read.parquet(paths.quarantine), "reason")
        == [("not_object",)] * 2
    )


def test_topic_is_read_once_with_configured_query_name(spark, topic, paths):
    # The last record is deliberately undecodable.
    stream = topic.deliver(
        make_topic_record(0),
        make_topic_record(1),
        make_topic_record(610, "Z"),
        (0, 0, at(0), b"{oops"),
    )
    detector = SlidingDetector(
        spark, paths, replace(DEFAULTS, query_name="night watch")
    )
    ingest_query, window_query = detector.run(stream)
    assert (ingest_query.name, window_query.name) == (
        "night watch",
        "night watch-windows",
    )
    assert sum(progress.numInputRows for progress in ingest_query.recentProgress) == 4
    assert all(
        "staged" in source.description for source in window_query.lastProgress.sources
    )
    assert spark.read.parquet(paths.quarantine).count() == 1


def test_progress_log_has_one_row_per_input_batch(spark, topic, paths, tmp_path):
    null_record = (0, 0, at(0), None)
    batches = [
        [null_record],
        [make_topic_record(0), make_topic_record(310, "Z"), null_record],
        [make_topic_record(-1), make_topic_record(1, "B")],
        [],
    ]
    for day, records in enumerate(batches, 1):
        detector = SlidingDetector(spark, paths, replace(DEFAULTS, query_name="watch"))
        log = ProgressLog(detector, str(tmp_path / "log"))
        log.run(
            topic.deliver(*records) if records else topic.stream, date(2024, 3, day)
        )
    assert [
        (day.day, *rest) for day, *rest in collect_sorted_rows(log.table.read())
    ] == [
        (1, "watch", 1, 1, None, 0, 0),
        (2, "watch", 3, 1, 300, 1, 3),
        (3, "watch", 2, 0, 300, 0, 4),
    ]


def test_counts_records_from_lagging_partition(spark, topic, paths):
    detector = BucketDetector(spark, paths)
    detector.run(
        topic.deliver(
            make_topic_record(0, "open", received=700), make_topic_record(1000, "Z")
        )
    )
    detector.run(topic.deliver(make_topic_record(1001, "Z")))
    (query,) = detector.run(
        topic.deliver(make_topic_record(100, "alone"), make_topic_record(100, "open"))
    )
    assert query.lastProgress.numInputRows == 2
    assert collect_sorted_rows(detector.totals.read(), "ip", "events") == [("alone", 1)]
    detector.run(topic.deliver(make_topic_record(1300, "Z")))
    assert collect_sorted_rows(detector.totals.read(), "ip", "events") == [
        ("alone", 1),
        ("open", 2),
    ]


def test_changing_idle_gap_does_not_duplicate_or_drop_totals(spark, topic, paths):
    for gap_minutes, event_time, ip in [
        (10, 0, "A"),
        (10, 600, "B"),
        (60, 700, "C"),
        (1, 800, "D"),
    ]:
        detector = BucketDetector(
            spark, paths, replace(DEFAULTS, idle_gap=gap_minutes * MINUTE)
        )
        detector.run(topic.deliver(make_topic_record(event_time, ip)))
    assert collect_sorted_rows(detector.totals.read(), "ip") == [("A",), ("B",), ("C",)]


def test_idle_timeout_has_microsecond_precision(spark, topic, paths):
    arrival_times = {"closed": 0.0005, "open": 0.000501, "Z": 600.0005}
    detector = BucketDetector(spark, paths)
    detector.run(
        topic.deliver(
            *(
                make_topic_record(0, ip, received=time)
                for ip, time in arrival_times.items()
            )
        )
    )
    assert collect_sorted_rows(detector.totals.read(), "ip") == [("closed",)]


def test_log_file_is_processed_regardless_of_modification_time(
    spark, log_folder, paths
):
    detector = BucketDetector(spark, paths, decode=decode_lines)
    detector.run(logs.watch_lines(spark, str(log_folder)))
    old_file = log_folder / "old.json"
    old_file.write_text(make_event_json(0, "old"))
    os.utime(old_file, (at(-30 * 86_400).timestamp(),) * 2)
    detector.run(logs.watch_lines(spark, str(log_folder)))
    assert collect_sorted_rows(detector.totals.read(), "ip") == [("A",), ("old",)]


def test_processing_time_timeout_waits_for_full_idle_gap(spark, topic, paths):
    detector = WallClockBucketDetector(spark, paths)
    closed_counts = []

    def record_count_and_advance_clock():
        closed_counts.append(detector.totals.read().count())
        detector.clock.advance(timedelta(minutes=4))

    detector.drain(
        topic.deliver(make_topic_record(0)), when_silent=record_count_and_advance_clock
    )
    assert closed_counts[:3] == [0, 0, 0]
    assert collect_sorted_rows(detector.totals.read(), "ip", "events") == [("A", 1)]


def test_processes_large_request_queue(spark):
    requests_df = spark.range(150_000).selectExpr(
        "id AS request_id",
        "array(if(id % 3 = 0, 'batch', 'SStream ')) AS args",
        "1L AS profile_id",
    )
    profiles_df = make_dataframe(spark, [(1, 1000, 3, 5)], "rule_profiles")
    responses_df = run_requests(
        requests_df, profiles_df, make_dataframe(spark, [make_event(0)], "ad_events")
    )
    response_counts_df = responses_df.groupBy(
        "status", "windows", "flagged_windows"
    ).count()
    assert collect_sorted_rows(response_counts_df) == [
        ("bad_name", None, None, 50_000),
        ("ok", 2, 2, 100_000),
    ]
