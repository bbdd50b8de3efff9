"""Tests for tailing line-delimited logs and loading JSON array logs. Malformed logs are synthetic."""

from __future__ import annotations

import json
import os

import pytest

from clicksieve.cli import load
from clicksieve.sources import logs
from clicksieve.sources.topics import FolderTopic
from clicksieve.streaming import follow
from clicksieve.streaming.follow import LogFollower
from clicksieve.streaming.loading import ArrayFolderLoader, PublishedLineLoader
from tests.made_up import at, make_event_json, make_dataframe, collect_sorted_rows


@pytest.fixture
def log(tmp_path):
    (tmp_path / "live logs").mkdir()
    return tmp_path / "live logs" / "100% ü.json"


def append(path, data: bytes) -> None:
    with path.open("ab") as stream:
        stream.write(data)


def make_follower(spark, log_path, **options) -> LogFollower:
    topic = FolderTopic(
        str(log_path.parents[1] / "topic"), schema=PublishedLineLoader.record_schema
    )
    return LogFollower(
        spark,
        str(log_path.parent),
        topic,
        str(log_path.parents[1] / "follower"),
        **options,
    )


def read_published_records(follower: LogFollower) -> list[tuple]:
    topic_df = follower.spark.read.parquet(follower.topic.path)
    records = collect_sorted_rows(topic_df, "line_no", "run_no", "value")
    return [(*metadata, json.loads(value)["payload"]) for *metadata, value in records]


@pytest.mark.parametrize("range_bytes", [1, 4, 1000])
def test_line_is_published_once_by_run_that_reads_its_terminator(
    spark, log, monkeypatch, range_bytes
):
    monkeypatch.setattr(follow, "_SEARCH_BYTES", 3)
    chunks = [
        b"one\r\n\r\rtwo\n" + "é".encode()[:1],
        "é".encode()[1:] + b"\r",
        b"\nlonger line\r",
    ]
    for chunk in chunks:
        append(log, chunk)
        assert make_follower(spark, log, range_bytes=range_bytes).run() == 1
    follower = make_follower(spark, log, range_bytes=range_bytes)
    assert [follower.run(finished) for finished in (False, True, True)] == [0, 1, 0]
    first_run_records = [(1, 1, "one"), (2, 1, ""), (3, 1, ""), (4, 1, "two")]
    assert read_published_records(follower) == [
        *first_run_records,
        (5, 3, "é"),
        (6, 4, "longer line"),
    ]


def test_failed_run_is_retried_on_same_byte_range(spark, log, tmp_path, monkeypatch):
    def raise_checkpoint_error(*_):
        raise OSError("the checkpoint is unreachable")

    append(log, f"{make_event_json(0)}\nnot an event\n".encode())
    failing_follower = make_follower(spark, log)
    monkeypatch.setattr(failing_follower.positions, "upsert", raise_checkpoint_error)
    with pytest.raises(OSError, match="unreachable"):
        failing_follower.run()
    append(log, f"{make_event_json(1)}\n".encode())
    follower = make_follower(spark, log)
    assert [follower.run() for _ in range(3)] == [1, 1, 0]

    loader = PublishedLineLoader(
        spark, str(tmp_path / "tables"), str(tmp_path / "loader")
    )
    for _ in range(2):
        loader.run(follower.topic.subscribe(spark))
    assert collect_sorted_rows(
        loader.events.read(), "line_no", "run_no", "unix_time"
    ) == [(1, 1, 0), (3, 2, 1)]
    assert collect_sorted_rows(loader.quarantine.read(), "line_no", "reason") == [
        (2, "not_object")
    ]


def test_deduplicates_resent_array_files_regardless_of_modification_time(
    spark, tmp_path
):
    input_dir = tmp_path / "drop"
    output_dir = f"{tmp_path}/out"
    valid_json = f"[{make_event_json(5)},\n7]"
    batches = [
        [
            (9, at(1), valid_json),
            (2, at(2), valid_json),
            (3, at(2), valid_json[:-1]),
            (4, at(3), "[]"),
        ],
        [
            (1, at(0), valid_json),
            (5, at(4), valid_json[:-1]),
            (6, at(4), f"{valid_json} "),
            (7, at(4), ""),
        ],
        [],
    ]
    for age_months, files in enumerate(batches):
        logs.restore_files(make_dataframe(spark, files, "array_logs"), str(input_dir))
        for file in input_dir.iterdir():
            os.utime(file, (at(-age_months * 30 * 86_400).timestamp(),) * 2)
        load.main([str(input_dir), f"--output={output_dir}", "--once"])

    loader = ArrayFolderLoader(spark, output_dir, f"{output_dir}/checkpoint")
    assert collect_sorted_rows(loader.ledger.read().drop("received_at", "digest")) == [
        (1, "resent", 9, 0, 0, None),
        (2, "resent", 9, 0, 0, None),
        (3, "broken", None, 0, 0, None),
        (4, "loaded", None, 0, 0, None),
        (5, "resent", 3, 0, 0, None),
        (6, "loaded", None, 1, 1, 5),
        (9, "loaded", None, 1, 1, 5),
    ]
    assert collect_sorted_rows(loader.events.read(), "file_id") == [(6,), (9,)]
    assert collect_sorted_rows(loader.quarantine.read(), "file_id", "element_no") == [
        (3, None),
        (6, 2),
        (9, 2),
    ]
