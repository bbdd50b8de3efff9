from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta
from itertools import permutations
from pathlib import Path
from unittest.mock import Mock, call

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from clicksieve import jobs, retention
from clicksieve.operators import wire
from clicksieve.operators.counts import accumulate_windows
from clicksieve.settings import DEFAULTS
from clicksieve.sinks.key_value import RedisWriter, Write
from clicksieve.sinks.lookup import LatestLookupTable, LookupTable
from clicksieve.sinks.registry import Registry, compact
from clicksieve.sinks.tables import FIRST_JOB_COMMIT, AppendTable, KeyedTable
from clicksieve.sources.tables import read_table
from clicksieve.streaming.detectors import DetectorPaths
from tests.made_up import (
    MIDNIGHT_OFFSET_SECONDS,
    at,
    make_event,
    make_event_json,
    make_dataframe,
    make_lookup_write,
    collect_sorted_rows,
)


def get_file_mtimes(folder: Path, pattern: str = "*.parquet") -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in folder.rglob(pattern)}


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "table"), "id bigint")
    assert collect_sorted_rows(table.read()) == []
    failing_df = spark.range(4).select(
        F.when(F.col("id") < 3, 9).otherwise(F.raise_error("lost"))
    )
    with pytest.raises(PySparkException, match="lost"):
        table.append(failing_df.toDF("id"), 0)
    assert collect_sorted_rows(table.read()) == []

    table.append(spark.range(2), 0)
    table.append(spark.range(5), 0)
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]


def test_commit_ids_are_stable_for_tags_with_special_characters(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    tags = ["logs/2024-03-01 10:00", "*", "{a,b}[0]%20"]
    for tag in tags * 2:
        table.append(spark.range(1), table.commit_for(tag), [tag])
    commit_ids = [FIRST_JOB_COMMIT, FIRST_JOB_COMMIT + 1, FIRST_JOB_COMMIT + 2]
    assert [table.commit_for(tag) for tag in tags] == table.commits() == commit_ids
    assert table.tags() == dict(zip(tags, commit_ids))


@pytest.mark.parametrize("snapshot_every", [2, 100])
def test_keyed_table_applies_inserts_updates_and_deletes(
    spark, tmp_path, snapshot_every
):
    table = KeyedTable(
        spark, str(tmp_path), "key string, n int", ["key"], snapshot_every
    )
    expected = {}
    for commit, changes in enumerate(
        [{"a": 1, "b": 1}, {"a": 2, "c": 1}, {"b": None}, {"b": 5}]
    ):
        rows = [(key, n, n is None) for key, n in changes.items()]
        for _ in range(2):
            table.upsert(
                make_dataframe(spark, rows, "key string, n int, deleted boolean"),
                commit,
            )
        expected = {
            key: n for key, n in {**expected, **changes}.items() if n is not None
        }
        assert dict(collect_sorted_rows(table.read())) == expected


def test_keyed_table_snapshots_only_when_deltas_are_large_enough(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "id bigint, n int", ["id"], snapshot_every=2
    )
    for commit, size in enumerate([20_000, 1, 1, 20_000, 1]):
        table.upsert(
            spark.range(size, numPartitions=1).withColumn("n", F.lit(commit)), commit
        )
    commit_sizes = collect_sorted_rows(table.log.history().groupBy("commit").count())
    assert commit_sizes == list(enumerate([20_000, 1, 1, 20_000, 20_000]))
    assert collect_sorted_rows(table.read().groupBy("n").count()) == [
        (3, 19_999),
        (4, 1),
    ]
    assert all("commit=4" in file for file in table.read().inputFiles())


def test_registry_merge_increments_windows_once_per_batch(spark, tmp_path):
    registry = Registry(spark, str(tmp_path))
    registry.merge(
        make_dataframe(spark, [make_event(0, category=10)], "ad_events"), "first"
    )
    for _ in range(2):
        registry.merge(
            make_dataframe(
                spark, [make_event(300, category=9, kind="view")], "ad_events"
            ),
            "second",
        )
    assert collect_sorted_rows(
        registry.current(), "window_start", "events", "clicks", "category_ids"
    ) == [
        (-300, 1, 1, [10]),
        (0, 2, 1, [9, 10]),
        (300, 1, 0, [9]),
    ]


def test_registry_rebuild_replaces_only_requested_dates(spark, tmp_path):
    registry = Registry(spark, str(tmp_path))
    stale_events = [
        make_event(0, "gone"),
        make_event(0, "same"),
        make_event(MIDNIGHT_OFFSET_SECONDS + 10, "late"),
    ]
    registry.load(
        accumulate_windows(make_dataframe(spark, stale_events, "ad_events")), "stale"
    )
    other_date_mtimes = get_file_mtimes(tmp_path, "window_date=2024-03-01/*.parquet")

    corrected_events = make_dataframe(
        spark,
        [*stale_events[1:], make_event(MIDNIGHT_OFFSET_SECONDS + 299, "late")],
        "ad_events",
    )
    registry.rebuild(corrected_events, date(2024, 2, 29), date(2024, 2, 29))
    assert collect_sorted_rows(registry.current(), "ip", "window_start", "events") == [
        ("late", MIDNIGHT_OFFSET_SECONDS - 300, 2),
        ("late", MIDNIGHT_OFFSET_SECONDS, 1),
        ("same", -300, 1),
        ("same", 0, 1),
    ]
    assert other_date_mtimes and other_date_mtimes == get_file_mtimes(
        tmp_path, "window_date=2024-03-01/*.parquet"
    )

    mtimes = get_file_mtimes(tmp_path)
    registry.rebuild(corrected_events, date(2024, 2, 29), date(2024, 2, 29))
    assert get_file_mtimes(tmp_path) == mtimes

    registry.merge(make_dataframe(spark, stale_events[:1], "ad_events"), "back again")
    assert collect_sorted_rows(registry.current(F.col("ip") == "gone"), "events") == [
        (1,),
        (1,),
    ]


def test_compaction_reconciles_row_counts_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    versions = read_table(spark, awkward_dir, "window_registry")
    compacted = compact(versions, str(tmp_path / "once"))
    assert (
        compacted.agg(F.sum(F.col("rows_dropped") + 1)).first()[0] == versions.count()
    )
    assert (
        len(get_file_mtimes(tmp_path / "once"))
        == compacted.select("window_date").distinct().count()
    )

    recompacted = compact(
        Registry(spark, str(tmp_path / "once")).read(), str(tmp_path / "twice")
    )
    assert collect_sorted_rows(recompacted, *compacted.columns) == collect_sorted_rows(
        compacted.withColumn("rows_dropped", F.lit(0))
    )


def test_compacted_registry_skips_already_merged_batches(spark, tmp_path):
    registry = Registry(spark, str(tmp_path / "old"))
    events = make_dataframe(spark, [make_event(0)], "ad_events")
    for batch_name in ("first", "second"):
        registry.merge(events, batch_name)
    compacted = registry.compact_to(str(tmp_path / "new"))
    for batch_name in ("first", "second", "third"):
        compacted.merge(events, batch_name)
    assert collect_sorted_rows(compacted.current(), "events") == [(3,), (3,)]
    with pytest.raises(FileExistsError):
        registry.compact_to(str(tmp_path / "new"))


def test_long_ttl_entry_rejects_later_windows_across_batches(spark, tmp_path):
    settings = replace(DEFAULTS, lookup_ttl=timedelta(minutes=15), prefix_keys=False)
    lookup = LookupTable(spark, str(tmp_path))
    for commit, time in [(0, 0), (1, 600), (1, 600)]:
        windows = accumulate_windows(
            make_dataframe(spark, [make_event(time)], "ad_events")
        )
        lookup.put_windows(windows, commit, settings)
    entries = collect_sorted_rows(
        lookup.read(), "lookup_key", "written_at", "expires_at"
    )
    assert entries == [("A", 300, 1200), ("A", 1200, 2100)]


def test_latest_write_wins_regardless_of_batch_order(spark, tmp_path):
    batches = {
        "monday": [
            make_lookup_write(0, key="bots_A"),
            make_lookup_write(5, key="B"),
            make_lookup_write(6, key="bots_B"),
        ],
        "tuesday": [
            make_lookup_write(100, key="A"),
            make_lookup_write(200, ttl=0, key="B"),
        ],
    }
    for order in permutations(batches):
        table = LatestLookupTable(spark, str(tmp_path / order[0]))
        for batch_name in (*order, order[0]):
            table.apply(
                make_dataframe(spark, batches[batch_name], "lookup_writes"), batch_name
            )
        entries = collect_sorted_rows(
            table.read(), "ip", "written_at", "writes", "active"
        )
        assert entries == [("A", 100, 2, True), ("B", 6, 2, False)]


def test_backfill_is_idempotent(spark, tmp_path):
    files = make_dataframe(
        spark, [(1, at(0), f"[{make_event_json(0)}, 7]"), (2, at(0), "[")], "array_logs"
    )
    paths = DetectorPaths.under(str(tmp_path))
    registry = jobs.backfill(wire.decode_array_files(files), paths, "archive")
    mtimes = get_file_mtimes(tmp_path)
    jobs.backfill(wire.decode_array_files(files), paths, "archive")
    assert get_file_mtimes(tmp_path) == mtimes

    assert collect_sorted_rows(registry.read(), "window_start", "events") == [
        (-300, 1),
        (0, 1),
    ]
    assert collect_sorted_rows(
        LookupTable(spark, paths.lookup).read(), "written_at"
    ) == [(300,), (600,)]
    reasons = collect_sorted_rows(
        spark.read.parquet(paths.quarantine), "file_id", "reason"
    )
    assert reasons == [(1, "not_object"), (2, "not_array")]


def test_union_of_clean_bot_and_quarantined_rows_equals_input(
    spark, awkward_dir, tmp_path
):
    events = read_table(spark, awkward_dir, "ad_events")
    clean, bot, quarantine = jobs.split_traffic(
        events, str(tmp_path / "traffic")
    ).values()
    assert collect_sorted_rows(
        clean.union(bot).union(quarantine)
    ) == collect_sorted_rows(events)
    assert quarantine.count() == events.count() - events.dropna().count() > 0


def test_redis_writer_uses_set_nx_and_one_expire_per_set():
    client = Mock()
    writer = RedisWriter(client)
    writer.put_if_absent([Write("bots_A", "line", 10, 0)])
    writer.add_to_sets([Write("logs", "one", 20, 0), Write("logs", "two", 20, 0)])
    assert client.pipeline.return_value.mock_calls == [
        call.set("bots_A", "line", nx=True, ex=10),
        call.execute(),
        call.sadd("logs", "one"),
        call.sadd("logs", "two"),
        call.expire("logs", 20),
        call.execute(),
    ]


def test_sparse_commits_trigger_snapshots_and_keep_directory_count_bounded(
    spark, tmp_path
):
    table = KeyedTable(
        spark, str(tmp_path), "id bigint, n int", ["id"], snapshot_every=3
    )
    for commit in range(1, 60, 3):
        table.upsert(
            make_dataframe(spark, [(commit % 2, commit)], "id bigint, n int"), commit
        )
        assert len(table.log.commits()) <= 6
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) <= 3
    assert collect_sorted_rows(table.read()) == [(0, 58), (1, 55)]


def test_backfills_one_month_apart_are_order_independent(spark, tmp_path):
    settings = replace(DEFAULTS, lookup_ttl=timedelta(seconds=600))
    month_seconds = 30 * 86_400
    for order in permutations([-month_seconds, 0]):
        paths = DetectorPaths.under(str(tmp_path / str(order[0])))
        for time in order:
            files = make_dataframe(
                spark, [(1, at(time), f"[{make_event_json(time)}]")], "array_logs"
            )
            jobs.backfill(wire.decode_array_files(files), paths, str(time), settings)
        entries = collect_sorted_rows(
            LookupTable(spark, paths.lookup).read(), "written_at", "expires_at"
        )
        assert entries == [(300 - month_seconds, 900 - month_seconds), (300, 900)]


def test_late_write_is_rejected_only_if_it_overlaps_existing_entry(spark, tmp_path):
    lookup = LookupTable(spark, str(tmp_path))
    lookup.put(make_dataframe(spark, [make_lookup_write(100)], "lookup_writes"), 0)
    requests = [
        make_lookup_write(0, ttl=200),
        make_lookup_write(89, ttl=12),
        make_lookup_write(90),
        make_lookup_write(109),
        make_lookup_write(110),
    ]
    lookup.put(make_dataframe(spark, requests, "lookup_writes"), 1)
    assert collect_sorted_rows(lookup.read(), "written_at") == [(90,), (100,), (110,)]


def test_purge_retains_recent_rows_and_bot_evidence_and_is_idempotent(spark, tmp_path):
    cutoff = -36 * 3600
    retained_rows = [
        make_lookup_write(0, key="new"),
        make_lookup_write(cutoff, key="edge"),
        make_lookup_write(cutoff - 1, key="bot"),
    ]
    retained_rows += [make_lookup_write(-9 * 86_400, key="bots_bot")] * 2
    expired_rows = [
        make_lookup_write(cutoff - 0.000001, key=key)
        for key in ("bots_bots_bot", "person", "undecided")
    ]
    df = make_dataframe(
        spark,
        [*retained_rows, *expired_rows, make_lookup_write(-5 * 86_400, key="Bot")],
        "lookup_writes",
    )
    label_rows = [
        ("bot", True, True),
        ("person", False, False),
        ("undecided", None, False),
    ]
    labels = make_dataframe(spark, label_rows, "ip_labels")
    store = retention.STORES["lookup_writes"]

    first_purge = retention.purge(df, store, labels, str(tmp_path / "first"))
    stored_df = spark.read.parquet(str(tmp_path / "first"))
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(
        make_dataframe(spark, retained_rows, "lookup_writes")
    )
    assert [
        (day.day, *rest) for day, *rest in collect_sorted_rows(first_purge.report)
    ] == [
        (20, 2, 2, 2, -9 * 86_400),
        (24, 1, 0, 0, None),
        (28, 5, 1, 2, cutoff - 1),
        (29, 1, 0, 1, 0),
    ]
    second_purge = retention.purge(stored_df, store, labels, str(tmp_path / "second"))
    assert not second_purge.rewritten and not (tmp_path / "second").exists()
