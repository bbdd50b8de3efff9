"""Test properties that only matter at scale: query plan structure and hot key distribution."""

from __future__ import annotations

import re
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from clicksieve.operators import skew, wire
from clicksieve.plans.windows import bot_flags
from clicksieve.session import default_conf, materialize, scratch_folder
from clicksieve.sinks.registry import Registry
from clicksieve.sources.tables import read_table
from tests.comparison import explain_plan
from tests.made_up import MIDNIGHT_OFFSET_SECONDS, make_event, make_dataframe


def test_bot_flags_prunes_columns_and_pushes_down_ip_filter(spark, small_sample_dir):
    plan = explain_plan(bot_flags(spark, small_sample_dir).filter("ip = '192.0.2.1'"))
    columns = "unix_time:timestamp,category_id:bigint,ip:string,type:string"
    assert f"ReadSchema: struct<{columns}>" in plan
    assert re.search(r"PushedFilters: .*EqualTo\(ip,192.0.2.1\)", plan)
    assert "partial_count" in plan and not re.search("collect_|Python|Sort", plan)


def test_filters_on_decoded_records_do_not_repeat_decoding(spark, small_sample_dir):
    decoded = wire.decode_records(read_table(spark, small_sample_dir, "topic_records"))
    plan = explain_plan(
        wire.accepted(decoded).filter("type = 'click' AND category_id > 5")
    )
    assert (plan.count("regexp_replace("), plan.count("from_json(")) == (1, 3)


def test_registry_date_filter_prunes_partitions(spark, tmp_path):
    registry = Registry(spark, str(tmp_path))
    registry.merge(
        make_dataframe(spark, [make_event(MIDNIGHT_OFFSET_SECONDS)], "ad_events"),
        "both dates",
    )
    plan = explain_plan(registry.current(F.expr("window_date = DATE '2024-03-01'")))
    assert re.search(r"PartitionFilters: .*2024-03-01", plan)


def test_salting_distributes_duplicate_rows_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 1000)
    duplicates = spark.range(64_000, numPartitions=64).select(
        (F.col("id") < 0).alias("key")
    )
    large_input_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with default_conf(spark, large_input_conf):
        joined = skew.join_back(
            duplicates, duplicates.groupBy("key").count(), ["key"], "count"
        )
        partition_sizes = [
            row[1] for row in joined.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 64_000 and max(partition_sizes) <= 64_000 / 4


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(1, numPartitions=1), "numbers").inputFiles()
    checkpoint_dir = spark.conf.get(
        "spark.checkpoint.dir", spark.sparkContext.getCheckpointDir()
    )
    assert urlparse(file).path.startswith(
        f"{urlparse(checkpoint_dir).path}/clicksieve/"
    )


def test_scratch_folder_requires_configured_checkpoint_dir_on_cluster():
    cluster_session = Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.sparkContext.getCheckpointDir.return_value = None

    cluster_session.conf = {"spark.checkpoint.dir": "hdfs:///shared"}
    assert scratch_folder(cluster_session, "edges").path.startswith("hdfs:///shared/")
    cluster_session.conf = {}
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(cluster_session, "edges")
