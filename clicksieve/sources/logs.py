"""Read and write ad logs, with one JSON event per line or one JSON array of events per file.

Each row includes its source path as `file` and the file's modification time as `received_at`.
A file must be complete when it appears in a watched folder; it is read only once. For files that
are still being written, see `streaming.follow`.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksieve.folders import Folder, resolve_executor_filesystem
from clicksieve.sources.watching import UNLIMITED_FILE_AGE, file_stream_reader

# Gzip is not splittable, so each file is read by a single task and must stay small.
_EXPORT_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": "1000000",
}


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files as one `value` row per line. Large files are split across tasks."""
    return _with_file_metadata(spark.read.text(folder))


def watch_lines(
    spark: SparkSession,
    folder: str,
    max_bytes: int | None = None,
    max_age: timedelta = UNLIMITED_FILE_AGE,
) -> DataFrame:
    """Stream lines from new files, like `read_lines`, with about `max_bytes` per micro-batch."""
    options = {} if max_bytes is None else {"maxBytesPerTrigger": max_bytes}
    return _with_file_metadata(
        file_stream_reader(spark, max_age).options(**options).text(folder)
    )


def write_lines(lines: DataFrame, folder: str) -> None:
    """Write one line per `value` to gzip files in a new folder.

    `read_lines` and `watch_lines` read these directly. `streaming.follow` needs them decompressed.
    """
    lines.select("value").write.options(**_EXPORT_OPTIONS).text(folder)


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per file, with its full `content` and a `file_id`."""
    return _to_file_rows(spark.read.text(folder, wholetext=True))


def watch_files(
    spark: SparkSession, folder: str, max_age: timedelta = UNLIMITED_FILE_AGE
) -> DataFrame:
    """Stream one row per new file, like `read_files`."""
    return _to_file_rows(
        file_stream_reader(spark, max_age).text(folder, wholetext=True)
    )


def restore_files(archive: DataFrame, folder: str) -> None:
    """Write each non-empty archived log to its own file.

    The file name encodes `file_id` and `received_at` so that `read_files` can recover them.
    """
    uri = Folder(archive.sparkSession, folder).create().uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_executor_filesystem(uri)
        temp_path = f"{root}/_{uuid.uuid4().hex}"
        for batch in batches:
            for name, content in zip(batch["name"], batch["content"]):
                with fs.open_output_stream(temp_path) as file:
                    file.write(content.as_buffer())
                fs.move(temp_path, f"{root}/{name}")
        return iter(())

    files = archive.filter("content != ''").select(
        restored_file_name().alias("name"), "content"
    )
    files.mapInArrow(write_partition, "files long").write.format("noop").mode(
        "append"
    ).save()


def restored_file_name() -> Column:
    """Build the file name that an archived log is restored to."""
    return F.expr("concat('log_', file_id, '_at_', unix_micros(received_at), '.json')")


def with_file_id(files: DataFrame) -> DataFrame:
    """Add a `file_id` hashed from the path. Restored logs recover their ID and `received_at`."""

    def parse_name(group: int) -> Column:
        return F.regexp_extract(
            "file", r"/log_(-?\d+)_at_(-?\d+)\.json$", group
        ).try_cast("long")

    with_id = files.select(
        F.coalesce(parse_name(1), F.xxhash64("file")).alias("file_id"), "*"
    )
    received_at = F.coalesce(F.timestamp_micros(parse_name(2)), "received_at")
    return with_id.withColumn("received_at", received_at)


def restore_line_logs(archive: DataFrame, folder: str) -> None:
    """Write the `content` of archived line logs to text files in a new folder.

    Each log ends with a newline, so a task can concatenate many into one file without altering
    any line. This avoids creating millions of small files.
    """
    archive.select("content").dropna().write.text(folder)


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        "value",
    )


def _to_file_rows(wholetext_df: DataFrame) -> DataFrame:
    return with_file_id(
        _with_file_metadata(wholetext_df).withColumnRenamed("value", "content")
    )
