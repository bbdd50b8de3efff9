"""End-to-end CLI tests, from argument parsing to output tables."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from clicksieve.cli import archive, detect, load, maintain, publish, purge, query, watch
from clicksieve.cli.options import build_kafka_topic
from clicksieve.plans.windows import BOT_FLAGS_SQL
from clicksieve.sinks.lookup import LookupTable
from clicksieve.sinks.registry import Registry
from clicksieve.sources.tables import read_table
from tests.comparison import assert_same_rows, run_sql
from tests.made_up import (
    MIDNIGHT_OFFSET_SECONDS,
    at,
    make_event,
    make_event_json,
    make_dataframe,
    make_topic_record,
    make_lookup_write,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def data_dir(tmp_path):
    """Write tables where IP A clicks three times while blocklisted and IP Z views once, much later."""
    folder = tmp_path / "data"
    folder.mkdir()
    tables = {
        "ad_events": [
            make_event(0),
            make_event(1),
            make_event(2, category=2),
            make_event(9000, "Z", kind="view"),
        ],
        "lookup_writes": [make_lookup_write(0)],
        "partial_counts": [(1, "A", at(0), 2, 1, 1, [1])],
        "ip_labels": [("A", True, False), ("Z", False, False)],
    }
    return write_tables(folder, tables)


@pytest.mark.parametrize(
    ("command", "args"),
    [
        (detect, []),
        (detect, ["batch"]),
        (detect, ["sstream", "--slide=0"]),
        (detect, ["sstream", "--wall-clock"]),
        (detect, ["sstream", "--kafka-option=minPartitions"]),
        (watch, ["scored-windows", "data"]),
        (maintain, ["rebuild", "data", "yesterday", "today"]),
        (maintain, ["recover", "--lookup-ttl=0"]),
    ],
)
def test_rejects_invalid_arguments_before_writing_output(tmp_path, command, args):
    with pytest.raises(SystemExit, match="2"):
        command.main([*args, f"--output={tmp_path}"])
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    "command", [detect, publish, load, archive, watch, maintain, purge, query]
)
def test_help_prints_command_description(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        command.main(["--help"])
    assert command.__doc__.splitlines()[0] in capsys.readouterr().out


def test_detect_applies_settings_from_file(spark, topic, tmp_path, output):
    topic.deliver(
        make_topic_record(0, "A", 1, "view"),
        make_topic_record(59, "A", 2, "view"),
        make_topic_record(60, "Z"),
    )
    settings_file = tmp_path / "settings"
    settings_file.write_text(
        "--window=60\n--slide=60\n--allowed-delay=0\n--categories-rate=1"
    )
    source_args = [f"--topic-folder={topic.folder}", "--from-start", "--once"]
    detect.main(
        [
            " SStream",
            f"@{settings_file}",
            *source_args,
            f"--output={output}",
            "--lookup-name=deny",
        ]
    )
    lookup_df = LookupTable(spark, f"{output}/lookup").read()
    assert collect_sorted_rows(lookup_df, "lookup_key", "written_at") == [
        ("deny_A", 60)
    ]


def test_passes_extra_options_to_kafka_connector():
    args = ["sstream", "--output=out", "--kafka-option=kafka.client.id=a=b"]
    topic = build_kafka_topic(detect.build_parser().parse_args(args))
    assert topic.reader_options()["kafka.client.id"] == "a=b"


@pytest.mark.parametrize(
    ("detector", "table", "rows"),
    [("sstream", "registry", 2), ("dstream", "totals", 1)],
)
def test_detectors_support_log_folder_source(
    spark, log_folder, output, detector, table, rows
):
    detect.main(
        [detector, f"--log-folder={log_folder}", f"--output={output}", "--once"]
    )
    assert (
        collect_sorted_rows(spark.read.parquet(f"{output}/{table}"), "ip", "events")
        == [("A", 1)] * rows
    )


def test_publish_is_idempotent(spark, log_folder, tmp_path, output):
    args = [
        str(log_folder),
        f"--topic-folder={output}",
        f"--checkpoint={tmp_path}/progress",
    ]
    for _ in range(2):
        publish.main([*args, "--partitions=1", "--once"])
    records_df = spark.read.parquet(output)
    assert collect_sorted_rows(records_df, "partition_id", "line_no") == [
        (0, 1),
        (0, 1),
        (0, 2),
        (0, 2),
    ]


def test_published_lines_can_be_archived(spark, log_folder, tmp_path, output):
    topic_args = [f"--topic-folder={tmp_path}/topic", "--once"]
    publish.main(
        [
            str(log_folder),
            *topic_args,
            f"--checkpoint={tmp_path}/published",
            "--quiet-for=60",
        ]
    )
    archive.main([output, *topic_args, f"--checkpoint={tmp_path}/archived"])
    events_df = read_table(spark, output, "ad_events")
    assert collect_sorted_rows(events_df.dropDuplicates(["record_id"]), "ip") == [
        ("A",),
        ("Z",),
    ]


def test_archive_handles_out_of_range_partitions_and_offsets(
    spark, topic, tmp_path, output
):
    positions = [(3, 5), (4, 5), (4, 5), (0, 6), (5000, 5), (0, 2**62)]
    topic.deliver(*((*position, *make_topic_record(0)[2:]) for position in positions))
    source_args = [
        f"--topic-folder={topic.folder}",
        f"--checkpoint={tmp_path}/progress",
        "--once",
    ]
    archive.main([output, *source_args, "--partitions=4"])
    ids = [
        row[0]
        for row in collect_sorted_rows(
            read_table(spark, output, "ad_events"), "record_id"
        )
    ]
    assert (len(ids), len(set(ids)), ids[-2:]) == (6, 5, [23, 24])


def test_purges_store_by_name(spark, data_dir, output):
    purge.main(["ad_events", data_dir, output, "--period=60"])
    assert not Path(output).exists()
    write_tables(Path(data_dir), {"ad_events": [make_event(0), make_event(61, "Z")]})
    purge.main(["ad_events", data_dir, output, "--period=60"])
    assert collect_sorted_rows(spark.read.parquet(output), "ip") == [("Z",)]


def test_streaming_jobs_and_queries_can_read_archived_topic(
    spark, topic, tmp_path, output
):
    data_dir = str(tmp_path / "data")
    first_record = make_topic_record(0)
    source_args = [
        f"--topic-folder={topic.folder}",
        f"--checkpoint={tmp_path}/progress",
        "--once",
    ]
    for records in (
        [first_record],
        [
            first_record,
            make_topic_record(0),
            make_topic_record(1, received=MIDNIGHT_OFFSET_SECONDS),
        ],
    ):
        topic.deliver(*records)
        archive.main([data_dir, *source_args])
        watch.main(["deduplicated-buckets", data_dir, f"--output={output}", "--once"])
    assert collect_sorted_rows(spark.read.parquet(f"{output}/table"), "events") == [
        (1,),
        (3,),
    ]

    events_df = read_table(spark, data_dir, "ad_events")
    assert (
        events_df.dtypes == make_dataframe(spark, [], "ad_events").dtypes
        and events_df.count() == 4
    )


@pytest.mark.parametrize("job", sorted(watch.JOBS.keys() - {"scored-windows"}))
def test_each_streaming_job_can_be_run_by_name(spark, data_dir, output, job):
    watch.main([job, data_dir, f"--output={output}", "--once", "--categories-rate=1"])
    output_df = spark.read.option("recursiveFileLookup", True).parquet(
        f"{output}/table"
    )
    # All events arrive in the first micro-batch, so none can be late.
    assert output_df.isEmpty() == (job == "late-events")


def test_registry_backfill_recovery_rebuild_compaction_and_training(
    spark, tmp_path, data_dir
):
    def run_maintain(*args):
        maintain.main([*map(str, args), f"--output={tmp_path}/out"])

    def get_ip_a_event_counts(path=f"{tmp_path}/out/registry"):
        return collect_sorted_rows(
            Registry(spark, str(path)).current().filter("ip = 'A'"), "events"
        )

    archive_dir = tmp_path / "archive"
    archive_dir.mkdir()
    millis_event = {
        **json.loads(make_event_json(1)),
        "unix_time": int(at(1).timestamp() * 1000),
    }
    (archive_dir / "log.json").write_text(
        f"[{make_event_json(0)},\n{json.dumps(millis_event)}]"
    )

    run_maintain("backfill", archive_dir, "--format=arrays", "--delivery=february")
    assert get_ip_a_event_counts() == [(1,), (1,)]
    for _ in range(2):
        run_maintain("recover")
        assert get_ip_a_event_counts() == [(2,), (2,)]
    run_maintain("rebuild", data_dir, "2024-02-29", "2024-03-01")
    run_maintain("compact", tmp_path / "compacted")
    assert (
        get_ip_a_event_counts()
        == get_ip_a_event_counts(tmp_path / "compacted")
        == [(3,), (3,)]
    )

    run_maintain("train", data_dir, tmp_path / "model")
    scoring_args = [
        f"--model={tmp_path}/model",
        f"--output={tmp_path}/scores",
        "--once",
    ]
    watch.main(["scored-windows", data_dir, *scoring_args])
    scores_df = spark.read.parquet(f"{tmp_path}/scores/table")
    assert collect_sorted_rows(scores_df.filter("bot_score > 0.5"), "ip") == [
        ("A",),
        ("A",),
    ]


def test_query_writes_result(spark, small_sample_dir, output):
    query.main(["bot_flags", small_sample_dir, output])
    assert_same_rows(
        spark.read.parquet(output), run_sql(BOT_FLAGS_SQL, small_sample_dir)
    )


def test_query_accepts_custom_thresholds_and_windows(spark, data_dir, output):
    query.main(
        ["bot_flags", data_dir, output, "--event-rate=2", "--window=60", "--slide=60"]
    )
    flags_df = spark.read.parquet(output)
    assert collect_sorted_rows(flags_df, "ip", "window_end", "by_event_rate") == [
        ("A", 60, True)
    ]


def test_query_rejects_unsupported_settings(data_dir, output):
    with pytest.raises(SystemExit, match="2"):
        query.main(["wire_decode", data_dir, output, "--event-rate=2"])


def test_query_prints_description_when_given_only_a_name(capsys):
    query.main(["clean_traffic"])
    assert "Billing" in capsys.readouterr().out
