"""Tests that per-task memory and I/O volume stay bounded as the input grows."""

from __future__ import annotations

import random
import re
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from clicksieve import jobs
from clicksieve.folders import Folder
from clicksieve.functions import rules
from clicksieve.models.unsupervised import compute_transition_surprisal
from clicksieve.operators import (
    behaviour,
    blocking,
    counts,
    feed,
    graphs,
    ordered,
    screening,
    skew,
    sweeps,
)
from clicksieve.plans import ingest, streams
from clicksieve.session import default_conf
from clicksieve.settings import DetectorSettings, RuleLimits, WindowShape
from clicksieve.sinks.registry import Registry
from clicksieve.sinks.tables import KeyedTable
from clicksieve.sources import logs
from clicksieve.sources.replay import Replay
from clicksieve.streaming.alerts import FirstAlerts
from clicksieve.streaming.job import StreamJob
from clicksieve.streaming.loading import ArrayFolderLoader
from clicksieve.streaming.monitors import ClosedVisits
from tests.comparison import (
    assert_same_rows,
    executed_plan,
    explain_plan,
    run_sql,
    written_plans,
)
from tests.made_up import (
    MIDNIGHT_OFFSET_SECONDS,
    START,
    FileStreamSource,
    make_event,
    make_event_json,
    make_dataframe,
    make_lookup_write,
    collect_sorted_rows,
    write_tables,
)

LIMITS = RuleLimits(event_rate=4, click_view_rate=1, categories_rate=3)
WINDOW_SPECS = [(1, 1), (7, 2), (10, 5), (11, 7)]
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@pytest.fixture(scope="module")
def events(spark):
    rng = random.Random(11)
    rows = [
        make_event(
            rng.randrange(15_000), rng.choice("AAAABC"), rng.randrange(6), event_type
        )
        for event_type in rng.choices(["click", "view", "view"], k=400)
    ]
    return make_dataframe(spark, rows, "ad_events")


@pytest.fixture
def one_row_per_task(monkeypatch):
    monkeypatch.setattr(skew, "TASK_ROWS", 1, raising=False)


@pytest.fixture
def open_files(spark, monkeypatch) -> list[int]:
    """Record each partitioned write's concurrent writer limit, at which tasks fall back to sorting."""
    writer_limits = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path, **options):
        if options.get("partitionBy"):
            writer_limits.append(
                int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
            )
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return writer_limits


@pytest.fixture
def batch_sizing(monkeypatch, one_row_per_task) -> set[tuple[str, int]]:
    """Record the split size and shuffle partition count in effect for each micro-batch."""
    observed_confs = set()
    original_take = StreamJob.take

    def take_spy(job, batch, batch_id):
        conf = batch.sparkSession.conf
        observed_confs.add(
            (conf.get(MAX_PARTITION_BYTES_KEY), int(conf.get(SHUFFLE_PARTITIONS_KEY)))
        )
        original_take(job, batch, batch_id)

    monkeypatch.setattr(StreamJob, "take", take_spy)
    return observed_confs


@pytest.fixture
def busier_second_day(tmp_path) -> str:
    """Return a data directory with 2 events on day one and 11, including a duplicate, on day two."""
    day_two_events = [
        make_event(MIDNIGHT_OFFSET_SECONDS + n, category=n) for n in range(10)
    ]
    return write_tables(
        tmp_path,
        {
            "ad_events": [
                make_event(0),
                make_event(1, "B"),
                *day_two_events,
                day_two_events[0],
            ]
        },
    )


@pytest.fixture
def first_alerts(spark, tmp_path) -> FirstAlerts:
    paths = f"{tmp_path}/alerts", f"{tmp_path}/checkpoint"
    return FirstAlerts(spark, *paths, DetectorSettings(limits=LIMITS))


def get_max_stage_tasks(spark, query) -> int:
    """Return the maximum task count across all stages run by a streaming query."""
    tracker = spark.sparkContext.statusTracker()
    job_infos = (
        tracker.getJobInfo(job_id) for job_id in tracker.getJobIdsForGroup(query.runId)
    )
    stages = (
        tracker.getStageInfo(stage_id) for job in job_infos for stage_id in job.stageIds
    )
    return max(stage.numTasks for stage in stages if stage)


def get_fixed_partition_counts(plan: str) -> set[int]:
    """Return the partition counts of the plan's fixed-size shuffles, which AQE does not coalesce."""
    return set(map(int, re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan)))


@pytest.mark.usefixtures("one_row_per_task")
def test_compare_window_shapes_scales_partitions_with_event_count(events):
    for df, num_partitions in [(events, 400), (events.union(events), 800)]:
        assert get_fixed_partition_counts(
            explain_plan(sweeps.compare_window_shapes(df, WINDOW_SPECS))
        ) == {num_partitions}


def test_compare_window_shapes_is_correct_across_blocks_and_arrow_batches(
    spark, events
):
    agg_exprs = F.count("*"), F.count_if(rules.is_flagged(LIMITS)), F.max("events")
    with default_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = collect_sorted_rows(
            sweeps.compare_window_shapes(events, WINDOW_SPECS, LIMITS).drop(
                "flagged_ips"
            )
        )
    assert actual == [
        (
            *spec,
            *counts.count_windows(events, WindowShape.of_minutes(*spec))
            .agg(*agg_exprs)
            .first(),
        )
        for spec in WINDOW_SPECS
    ]


def test_covering_write_sizes_partitions_for_all_grids_and_interval_segments(
    spark, events, monkeypatch
):
    row_counts = []
    monkeypatch.setattr(
        skew, "tasks_for", lambda _, count: row_counts.append(count) or 3, raising=False
    )
    clicks_df = events.select("ip", F.unix_micros("received_at").alias("at"))
    intervals_df = blocking.to_blocklist_intervals(
        make_dataframe(spark, [make_lookup_write(0, 3600)], "lookup_writes")
    )
    with written_plans() as plans:
        covered_df = blocking.with_covering_write(clicks_df, intervals_df, 0, 2**62)
    assert row_counts == [3 * 400 + 12] and get_fixed_partition_counts(
        "".join(plans)
    ) == {3}
    arrivals = collect_sorted_rows(events, "ip", "received_at")
    assert covered_df.count() == sum(
        ip == "A" and received_at < 3600 for ip, received_at in arrivals
    )


@pytest.mark.parametrize("minutes", WINDOW_SPECS)
def test_count_windows_by_panes_matches_count_windows(events, minutes):
    shape = WindowShape.of_minutes(*minutes)
    expected = collect_sorted_rows(counts.count_windows(events, shape))
    assert collect_sorted_rows(counts.count_windows_by_panes(events, shape)) == expected


def test_split_traffic_does_not_sort_events(spark, events, tmp_path, open_files):
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with default_conf(spark, no_broadcast_conf), written_plans() as plans:
        tables = jobs.split_traffic(events, str(tmp_path / "traffic"))
    assert "Sort" not in "".join(plans) and min(open_files) > len(tables)
    assert sum(table.count() for table in tables.values()) == 400


@pytest.mark.parametrize(("words", "most"), [(1, 5000), (2**18, 510)])
def test_prefilter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(screening, "FILTER_WORDS", words)
    keys_df = spark.range(0, 5000, 10)
    candidates = collect_sorted_rows(
        screening.filter_possible_matches(spark.range(5000), keys_df)
    )
    assert (
        set(collect_sorted_rows(keys_df)) <= set(candidates)
        and len(set(candidates)) == len(candidates) <= most
    )


def test_matches_clicks_to_views_only_for_allowlist_candidates(spark):
    gateway_events = [
        *(make_event(0, "gateway", n, "view") for n in range(6)),
        make_event(5, "gateway"),
    ]
    other_events = [
        make_event(0, "bot"),
        make_event(0, "person", kind="view"),
        make_event(5, "person"),
    ]
    df = make_dataframe(spark, gateway_events + other_events, "ad_events")
    with patch.object(
        behaviour, "click_leads", wraps=behaviour.click_leads
    ) as click_leads_spy:
        assert collect_sorted_rows(
            behaviour.find_likely_false_positives(df, min_flags=2)
        ) == [("gateway", 2, 6, 1, 1)]
    assert (
        collect_sorted_rows(click_leads_spy.call_args.args[0], "ip")
        == [("gateway",)] * 7
    )


def test_transition_surprisal_shuffles_records_once_and_ignores_duplicates(events):
    with written_plans() as plans:
        result_with_duplicates = collect_sorted_rows(
            compute_transition_surprisal(events.union(events))
        )
    record_shuffle_pattern = (
        r"(?:Exchange \w+\(|Aggregate\(keys?=\[|Window \[)[^\n\]]*record_id"
    )
    assert len(re.findall(record_shuffle_pattern, "".join(plans))) == 1
    assert result_with_duplicates == [
        pytest.approx(row)
        for row in collect_sorted_rows(compute_transition_surprisal(events))
    ]


def test_with_previous_links_duplicates_across_ranges_and_arrow_batches(spark):
    df = spark.range(400, numPartitions=8).selectExpr(
        "string(null) AS key", "id div 399 AS at"
    )
    with default_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        lagged_df = ordered.with_previous(df, ["key"], ["at"])
    actual = collect_sorted_rows(
        lagged_df.selectExpr("at", "previous.at AS before", "previous IS NULL AS first")
    )
    assert actual == [(0, None, True), *[(0, 0, False)] * 398, (1, 0, False)]


def test_export_is_compressed_and_round_trips(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        ingest, "scratch_folder", lambda *_: Folder(spark, f"{tmp_path}/export")
    )
    data_dir = write_tables(
        tmp_path, {"ad_events": [make_event(n, f"ü{n}") for n in range(1000)]}
    )
    lines = collect_sorted_rows(ingest.wire_encode(spark, data_dir), "value")
    assert (
        collect_sorted_rows(logs.read_lines(spark, f"{tmp_path}/export"), "value")
        == lines
    )
    stored_bytes = sum(file.stat().st_size for file in (tmp_path / "export").iterdir())
    assert len(lines) == 1000 and stored_bytes < sum(len(line) for (line,) in lines) / 4


def test_small_input_files_are_coalesced_into_fewer_tasks(spark, tmp_path):
    (tmp_path / "drop").mkdir()
    for i in range(300):
        (tmp_path / "drop" / f"{i}.json").write_text(f"[{make_event_json(i)}]")
    loader = ArrayFolderLoader(spark, f"{tmp_path}/tables", f"{tmp_path}/checkpoint")
    (query,) = loader.run(logs.watch_files(spark, f"{tmp_path}/drop"))
    assert get_max_stage_tasks(spark, query) < 300
    assert loader.events.read().count() == 300


def test_only_redelivered_records_are_windowed_individually(spark):
    click = make_event(0)
    view = make_event(0, "B", kind="view")
    rows = [
        *[click] * 4,
        make_event(1, kind="view"),
        view,
        view,
        *(make_event(1, "B") for _ in range(4)),
    ]
    shape = WindowShape.of_minutes(10, 10)
    with patch.object(
        feed, "aggregate_windows", wraps=feed.aggregate_windows
    ) as aggregate_spy:
        assert collect_sorted_rows(
            feed.find_windows_misclassified_by_duplicates(
                make_dataframe(spark, rows, "ad_events"), shape
            )
        ) == [
            ("A", 0, 2, 1, 1, 1, 3, "false_flag"),
            ("B", 0, 5, 4, 1, 1, 1, "missed_flag"),
        ]
    assert collect_sorted_rows(aggregate_spy.call_args.args[0], "record_id") == [
        click[:1],
        view[:1],
    ]


@pytest.mark.parametrize(
    "query",
    [
        streams.stream_blocklist_changes,
        streams.stream_first_alert,
        streams.stream_heavy_ips,
        streams.stream_late_events,
        streams.stream_live_suspects,
        streams.stream_drop_redeliveries,
    ],
)
def test_replay_partitions_batches_without_sorting(spark, tmp_path, open_files, query):
    data_dir = write_tables(
        tmp_path, {"ad_events": [make_event(0), make_event(MIDNIGHT_OFFSET_SECONDS)]}
    )
    query(spark, data_dir)
    assert min(open_files) > 2


def test_bipartite_core_does_not_shuffle_edges_between_high_degree_nodes(spark):
    core_edges = [(a, b) for a in range(20) for b in range(20)]
    # Node 99 starts with a high degree but falls below the minimum once its leaves are pruned.
    hub_edges = [(99, 0), *((99, b) for b in range(100, 110))]
    edges_df = make_dataframe(spark, core_edges + hub_edges, "a int, b int")
    with patch.object(graphs, "join_back", wraps=graphs.join_back) as join_spy:
        assert (
            collect_sorted_rows(graphs.bipartite_core(edges_df, (["a"], 2), (["b"], 2)))
            == core_edges
        )
    shuffled_edges = {
        edge
        for call in join_spy.call_args_list
        for edge in collect_sorted_rows(call.args[0], "a", "b")
    }
    assert shuffled_edges == set(hub_edges)


def test_closed_visits_uses_small_splits_and_restores_session_conf(spark, tmp_path):
    conf_key = "spark.sql.files.maxPartitionBytes"
    split_sizes = set()
    job = ClosedVisits(spark, f"{tmp_path}/visits", f"{tmp_path}/checkpoint")
    job.write = lambda *_: split_sizes.add(spark.conf.get(conf_key))
    job.run(
        FileStreamSource(spark, tmp_path, "ad_events").deliver(
            make_event(0), make_event(MIDNIGHT_OFFSET_SECONDS)
        )
    )
    assert split_sizes == {"8m"} and spark.conf.get(conf_key, None) is None


@pytest.mark.usefixtures("one_row_per_task")
def test_hourly_quality_scales_partitions_with_record_count(events):
    for df, num_partitions in [(events, 400), (events.union(events), 800)]:
        assert get_fixed_partition_counts(
            explain_plan(feed.compute_hourly_quality(df))
        ) == {num_partitions}


@pytest.mark.usefixtures("one_row_per_task")
@pytest.mark.parametrize(
    ("own", "count", "tasks"), [("8", 3, 8), ("8", 9, 9), (None, 201, 201)]
)
def test_shuffle_partitions_only_increase_and_are_restored_on_exit(
    spark, own, count, tasks
):
    session = spark.newSession()
    session.conf.unset(SHUFFLE_PARTITIONS_KEY)
    with default_conf(session, {SHUFFLE_PARTITIONS_KEY: own} if own else {}):
        with skew.portioned_shuffles(session, count):
            assert int(session.conf.get(SHUFFLE_PARTITIONS_KEY)) == tasks
        assert session.conf.get(SHUFFLE_PARTITIONS_KEY, None) == own


def test_live_suspects_sizes_partitions_for_largest_batch(
    spark, busier_second_day, batch_sizing
):
    suspects_df = streams.stream_live_suspects(spark, busier_second_day)
    assert batch_sizing == {("8m", 11)}
    assert_same_rows(
        suspects_df, run_sql(streams.STREAM_LIVE_SUSPECTS_SQL, busier_second_day)
    )


def test_blocklist_sizes_partitions_for_largest_batch(
    spark, busier_second_day, batch_sizing
):
    streams.stream_blocklist_changes(spark, busier_second_day)
    assert batch_sizing == {("8m", 11)}


@pytest.mark.usefixtures("one_row_per_task")
def test_dedup_and_bucket_state_stores_are_partitioned_for_largest_batch(
    spark, tmp_path, busier_second_day, monkeypatch
):
    monkeypatch.setattr(
        streams, "scratch_folder", lambda *_: Folder(spark, f"{tmp_path}/job")
    )
    buckets_df = streams.stream_drop_redeliveries(spark, busier_second_day)
    state_stores = (tmp_path / "job/checkpoint/query/state").iterdir()
    assert [len(list(store.glob("[0-9]*"))) for store in state_stores] == [11, 11]
    assert_same_rows(
        buckets_df, run_sql(streams.STREAM_DROP_REDELIVERIES_SQL, busier_second_day)
    )


@pytest.mark.usefixtures("one_row_per_task")
def test_keyed_table_read_scales_partitions_with_change_count(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"])
    table.upsert(spark.range(200), 0)
    for commit_id, num_partitions in [(1, 400), (2, 600)]:
        table.upsert(spark.range(200), commit_id)
        plan = explain_plan(table.read().filter("id = 7"))
        assert (
            get_fixed_partition_counts(plan) == {num_partitions}
            and "EqualTo(id,7)" in plan
        )


def test_first_alerts_sizes_partitions_for_largest_batch(
    spark, busier_second_day, batch_sizing
):
    alerts_df = streams.stream_first_alert(spark, busier_second_day)
    assert batch_sizing == {("8m", 11)}
    assert collect_sorted_rows(alerts_df, "ip", "rule", "received_at") == [
        ("A", "categories", MIDNIGHT_OFFSET_SECONDS + 5)
    ]


def test_heavy_ips_sizes_partitions_for_largest_batch(spark, tmp_path, batch_sizing):
    data_dir = write_tables(
        tmp_path, {"ad_events": [make_event(0, str(n)) for n in range(24)]}
    )
    heavy_ips_df = streams.stream_heavy_ips(spark, data_dir)
    ((split_size, num_partitions),) = batch_sizing
    assert split_size == "8m" and num_partitions >= 12
    assert collect_sorted_rows(heavy_ips_df) == sorted(
        (str(n), 1, 24) for n in range(24)
    )


def test_replay_of_many_days_sorts_only_small_splits(spark, tmp_path):
    # Random padding is incompressible, so 650 rows produce a file larger than 8 MB.
    rng = random.Random(5)
    padded_rows = [(n % 65, rng.randbytes(15_000)) for n in range(650)]
    df = make_dataframe(spark, padded_rows, "day int, padding binary")
    df.coalesce(1).write.option("parquet.block.row.count.limit", 65).parquet(
        f"{tmp_path}/rows"
    )
    with default_conf(spark, {"spark.sql.files.minPartitionNum": "1"}):
        replay = Replay(spark.read.parquet(f"{tmp_path}/rows"), F.col("day"))
    _, first_batch_df = next(replay.batches())
    assert len(first_batch_df.inputFiles()) == 2 and first_batch_df.count() == 10


@pytest.mark.usefixtures("one_row_per_task")
def test_trailing_peaks_shuffles_events_once_and_scales_partitions_with_event_count(
    spark,
):
    for num_events in (20, 40):
        df = make_dataframe(
            spark,
            [make_event(n, category=n % 3) for n in range(num_events)],
            "ad_events",
        )
        plan = executed_plan(sweeps.trailing_peaks(df))
        shuffle_keys = re.findall(
            r"hashpartitioning\((.*), \d+\)", re.sub(r"#\d+L?", "", plan)
        )
        assert shuffle_keys == ["ip", "ip, stretch"] and get_fixed_partition_counts(
            plan
        ) == {2 * num_events}


def test_trailing_peaks_does_not_shuffle_hot_key_into_single_task(spark, monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 10)
    hot_key_events = [make_event(0, "flood")] * 11
    df = make_dataframe(
        spark,
        [*hot_key_events, make_event(MIDNIGHT_OFFSET_SECONDS, "flood"), make_event(0)],
        "ad_events",
    )
    with patch.object(skew, "portion", wraps=skew.portion) as repartition_spy:
        peaks = collect_sorted_rows(sweeps.trailing_peaks(df, limits=LIMITS))
    assert peaks == [("A", 1, 0, 1, False), ("flood", 11, 0, 1, True)]
    assert collect_sorted_rows(repartition_spy.call_args.args[0], "ip") == [
        ("A",),
        ("flood",),
    ]


@pytest.mark.parametrize(("hot_rows", "hot_keys"), [(0, 100), (0, 3), (30, 100)])
def test_trailing_peaks_is_independent_of_hot_key_thresholds(
    events, monkeypatch, hot_rows, hot_keys
):
    expected = collect_sorted_rows(sweeps.trailing_peaks(events))
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", hot_rows)
    monkeypatch.setattr(skew, "MAX_SPREAD", hot_keys)
    assert collect_sorted_rows(sweeps.trailing_peaks(events)) == expected


@pytest.mark.parametrize("hot_rows", [0, 100])
def test_trailing_peaks_counts_duplicates_and_treats_null_as_distinct_value(
    spark, monkeypatch, hot_rows
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", hot_rows)
    duplicate = make_event(0, None)
    null_time_event = (0, None, None, 1, "untimed", "click")
    boundary_events = [
        make_event(MIDNIGHT_OFFSET_SECONDS + offset, "", n)
        for n, offset in enumerate([-1, 598.999999, 599])
    ]
    rows = [
        duplicate,
        duplicate,
        make_event(5, None, None),
        null_time_event,
        null_time_event,
        *boundary_events,
    ]
    assert collect_sorted_rows(
        sweeps.trailing_peaks(make_dataframe(spark, rows, "ad_events"))
    ) == [
        (None, 3, 5, 2, False),
        ("", 2, MIDNIGHT_OFFSET_SECONDS + 598.999999, 2, False),
        ("untimed", 2, None, 0, False),
    ]
    assert (
        collect_sorted_rows(
            sweeps.trailing_peaks(make_dataframe(spark, [], "ad_events"))
        )
        == []
    )


def test_replay_counts_batch_rows_from_parquet_footers(spark):
    df = spark.range(100, numPartitions=3)
    replay = Replay(df, (F.col("id") >= 70).cast("int"))
    plans = []
    original_first = type(df).first

    def first_spy(counts_df):
        plans.append(explain_plan(counts_df))
        return original_first(counts_df)

    with patch.object(type(df), "first", first_spy):
        assert replay.most_rows() == 70
    assert "PushedAggregation: [COUNT(*)]" in "".join(plans)
    assert [replay.most_rows() for _ in replay.batches()] == [30, 0]
    assert spark.conf.get("spark.sql.sources.useV1SourceList", None) is None


@pytest.mark.parametrize(("count", "most"), [(0, 0), (5, 4)])
def test_replay_row_count_handles_empty_input_and_null_batch_keys(spark, count, most):
    assert Replay(spark.range(count), F.when(F.col("id") == 0, -1)).most_rows() == most


def test_batch_is_rescanned_only_when_it_triggers_rate_alert(spark, first_alerts):
    rows_read = spark.sparkContext.accumulator(0)
    count_reads_udf = F.udf(
        lambda: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()
    for batch_id, expected_scans in enumerate([1, 2, 1]):
        rows_read.value = 0
        df = make_dataframe(
            spark, [make_event(3 * batch_id + n) for n in range(3)], "ad_events"
        )
        first_alerts.write(first_alerts.plan(df).filter(count_reads_udf()), batch_id)
        assert rows_read.value == 3 * expected_scans
    assert collect_sorted_rows(first_alerts.table.read(), "rule", "received_at") == [
        ("event_rate", 4)
    ]


def test_only_buckets_exceeding_rate_limit_are_joined_to_records(spark, first_alerts):
    df = make_dataframe(
        spark, [make_event(n, ip) for n, ip in enumerate("AAAAABBBBC")], "ad_events"
    )
    with patch.object(skew, "join_back", wraps=skew.join_back) as join_spy:
        first_alerts.write(first_alerts.plan(df), 0)
    assert collect_sorted_rows(join_spy.call_args.args[0], "ip") == [("A",)] * 5


def test_first_alerts_counts_duplicates_and_ignores_incomplete_rows(
    spark, tmp_path, first_alerts
):
    duplicate = make_event(1, "")
    source = FileStreamSource(spark, tmp_path, "ad_events")
    incomplete_rows = [
        make_event(0, None),
        make_event(0, "", None),
        make_event(0, "", kind=None),
    ] * 5
    for rows in [
        [*incomplete_rows, *[duplicate] * 4],
        [],
        incomplete_rows,
        [duplicate, make_event(2, "")],
    ]:
        first_alerts.run(source.deliver(*rows))
    assert collect_sorted_rows(first_alerts.table.read()) == [
        ("", 0, "event_rate", duplicate[0], 1)
    ]


@pytest.mark.parametrize(
    ("own", "split"), [(None, "4m"), ("1g", "4m"), ("900k", "900k")]
)
def test_registry_load_and_rebuild_use_small_splits(
    spark, events, tmp_path, monkeypatch, own, split
):
    split_sizes = []
    registry = Registry(spark, str(tmp_path))

    def record_split_size(method):
        def wrapper(*args, **kwargs):
            split_sizes.append(spark.conf.get(MAX_PARTITION_BYTES_KEY))
            return method(*args, **kwargs)

        return wrapper

    monkeypatch.setattr(
        DataFrameWriter, "parquet", record_split_size(DataFrameWriter.parquet)
    )
    monkeypatch.setattr(
        type(events), "persist", record_split_size(type(events).persist)
    )
    with default_conf(spark, {MAX_PARTITION_BYTES_KEY: own} if own else {}):
        registry.load(
            counts.accumulate_windows(events.filter("ip = 'A'")), "one address"
        )
        registry.rebuild(events, START.date(), START.date())
        assert (
            split_sizes == [split] * 3
            and spark.conf.get(MAX_PARTITION_BYTES_KEY, None) == own
        )


def test_failed_load_restores_split_size(spark, tmp_path):
    with pytest.raises(PySparkException):
        Registry(spark, str(tmp_path)).load(spark.range(1), "no windows")
    assert spark.conf.get(MAX_PARTITION_BYTES_KEY, None) is None


def test_rebuild_counts_duplicates_and_nulls_and_retracts_windows_on_empty_input(
    spark, tmp_path
):
    registry = Registry(spark, str(tmp_path), WindowShape.of_minutes(10, 10))
    day = START.date()
    duplicate = make_event(0, "")
    df = make_dataframe(
        spark,
        [duplicate, duplicate, make_event(1, "", None), make_event(0, None)],
        "ad_events",
    )
    registry.rebuild(df, day, day)
    windows = collect_sorted_rows(registry.current(), "ip", "events", "category_ids")
    assert windows == [(None, 1, [1]), ("", 3, [1])]
    registry.rebuild(df.limit(0), day, day)
    assert registry.current(F.col("ip") == "").isEmpty()
