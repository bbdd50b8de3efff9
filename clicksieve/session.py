"""Spark session setup and shared scratch storage for intermediate tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from clicksieve.folders import Folder

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"

# Performance tuning only; these settings do not affect results.
TUNING_CONF = {
    # Unlike the default encoding, this one has min/max statistics, so time filters skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Category sets are small. By default Spark falls back to sort-based aggregation at 128 keys.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "65536",
    # An event compresses to a few bytes, so even a file of a few megabytes is worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    # By default, file listing runs one task per file (up to 10,000), each reporting to the driver.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}

# For stages whose tasks sort or hash their entire input. A stored event takes a few bytes, so each
# split holds about a million events, compared with more than ten million by default.
SMALL_SPLIT_CONF = {_MAX_PARTITION_BYTES_KEY: "8m"}

# Writer options for tables with one row per event.
COMPACT_WRITE_OPTIONS = {"compression": "zstd", "parquet.block.size": str(32 * 2**20)}


def build_session(app_name: str, conf: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session tuned for these jobs.

    Master, memory and parallelism come from `spark-submit`. The Spark UI is disabled unless `conf`
    enables it.
    """
    merged_conf = {**TUNING_CONF, "spark.ui.enabled": "false", **(conf or {})}
    return SparkSession.builder.appName(app_name).config(map=merged_conf).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """A new folder under `spark.checkpoint.dir`, which every executor can reach."""
    root = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or _session_checkpoint_folder(
        spark
    )
    return Folder(spark, root) / "clicksieve" / f"{purpose}-{uuid.uuid4().hex}"


def _session_checkpoint_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not is_local(spark):
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="clicksieve-"))
    return sc.getCheckpointDir()


def write_parquet(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> None:
    """Write `rows` as Parquet to `path`, which must not already exist."""
    with default_conf(rows.sparkSession, TUNING_CONF):
        rows.write.options(**(options or {})).parquet(
            path, partitionBy=list(partition_by)
        )


def unsorted_writes(
    spark: SparkSession, max_partition_dirs: int
) -> AbstractContextManager[None]:
    """Temporarily let each task write to up to `max_partition_dirs` directories concurrently.

    By default a task first sorts its rows by partition. Each open file buffers one row group in
    memory.
    """
    return default_conf(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(max_partition_dirs + 1)}
    )


@contextmanager
def shortened_splits(spark: SparkSession, size: str) -> Iterator[None]:
    """Temporarily cap input splits at `size`, keeping the session's value if it is smaller."""
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    previous_size = spark.conf.get(_MAX_PARTITION_BYTES_KEY, None)
    spark.conf.set(
        _MAX_PARTITION_BYTES_KEY,
        min(spark.conf.get(_MAX_PARTITION_BYTES_KEY), size, key=parse_bytes),
    )
    try:
        yield
    finally:
        if previous_size is None:
            spark.conf.unset(_MAX_PARTITION_BYTES_KEY)
        else:
            spark.conf.set(_MAX_PARTITION_BYTES_KEY, previous_size)


def save_table(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write `rows` to a new Parquet table and read it back."""
    write_parquet(rows, path, partition_by, options)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(
    rows: DataFrame, purpose: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Materialize `rows` to a scratch table, which truncates lineage and survives executor loss."""
    return save_table(
        rows, scratch_folder(rows.sparkSession, purpose).path, options=options
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def default_conf(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply `defaults` for the config keys that the session has not already set."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
