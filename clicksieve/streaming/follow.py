"""Incrementally publish log files line by line, including large files still being written.

Spark's file source reads each file once, in full. Here each run reads only the newly appended
bytes, split into ranges that tasks read independently. A line belongs to the range in which it
starts, so range boundaries never split a line or a character.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicksieve.folders import Folder, resolve_executor_filesystem
from clicksieve.operators.skew import spread
from clicksieve.operators.wire import split_lines
from clicksieve.session import cached
from clicksieve.sinks.tables import KeyedTable
from clicksieve.sources.logs import with_file_id
from clicksieve.sources.topics import Topic
from clicksieve.streaming.carried import SnapshotStateStore
from clicksieve.streaming.publish import lines_to_records

_POSITION = "file string, position bigint, lines bigint, length bigint"

# A lone CR counts as a line ending only once the next byte shows it is not part of a CRLF.
_ENDING = re.compile(rb"\r?\n|\r(?=[^\n])")
_SEARCH_BYTES = 1 << 16


class LogFollower:
    """Tails the files in a folder and publishes each complete line. Files must be append-only.

    Each run checkpoints its read plan first, so a retry reads the same bytes. Delivery is
    exactly-once for a folder topic; a broker receives at most one run's lines again.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        topic: Topic,
        checkpoint: str,
        partitions: int = 3,
        range_bytes: int = 16 << 20,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.topic = topic
        self.partitions = partitions
        self.range_bytes = range_bytes
        # Per file: the published byte offset and line count, and its `length` when last read.
        self.positions = KeyedTable(
            spark, f"{checkpoint}/positions", _POSITION, ["file"]
        )
        self._plans = SnapshotStateStore(
            Folder(spark, checkpoint) / "plans",
            f"{_POSITION}, received_at timestamp, done boolean",
        )

    def run(self, finished: bool | Column = False) -> int:
        """Publish new lines under the next `run_no` and return the number of files read.

        `finished` marks the files that are complete, e.g. based on their modification time
        `received_at`. For those files, a final line without a line ending is also published.
        """
        run_no = max(self.positions.log.commits(), default=0) + 1
        pending = self._pending(F.lit(finished))
        if not self._plans.has(run_no) and pending.isEmpty():
            return 0
        plan = self._plans.save(pending, run_no)
        starts_expr = (
            f"explode(sequence(position, length - 1, {self.range_bytes}L)) AS start"
        )
        ranges = spread(plan.selectExpr("*", starts_expr), "file", "start")
        schema = f"{ranges.schema.toDDL()}, text binary, new_lines bigint"
        with cached(
            ranges.mapInArrow(partial(_read_ranges, size=self.range_bytes), schema)
        ) as chunks:
            self.topic.publish(
                self._records(chunks).withColumn("run_no", F.lit(run_no)), run_no
            )
            new_positions = chunks.groupBy("file", "length").agg(
                (F.max("position") + F.sum(F.length("text"))).alias("position"),
                (F.max("lines") + F.sum("new_lines")).alias("lines"),
            )
            self.positions.upsert(new_positions, run_no)
        return plan.count()

    def _pending(self, finished: Column) -> DataFrame:
        """Return the files that have grown, or are finished and still have unpublished bytes."""
        files = self.spark.read.format("binaryFile").load(self.folder)
        saved_positions = self.positions.read().withColumnRenamed("length", "seen")
        return (
            files.selectExpr(
                "path AS file", "modificationTime AS received_at", "length"
            )
            .withColumn("done", finished)
            .join(saved_positions, "file", "left")
            .fillna(0, ["position", "lines", "seen"])
            .filter("length > seen OR done AND length > position")
        )

    def _records(self, chunks: DataFrame) -> DataFrame:
        file_window = Window.partitionBy("file").orderBy("start")
        lines_before = (
            F.col("lines") + F.sum("new_lines").over(file_window) - F.col("new_lines")
        )
        line_offsets = chunks.select(
            "file", "start", lines_before.alias("lines_before")
        )
        contents = with_file_id(
            chunks.join(line_offsets, ["file", "start"])
        ).selectExpr(
            "file_id", "received_at", "lines_before", "string(text) AS content"
        )
        lines = split_lines(contents).withColumn(
            "line_no", F.expr("lines_before + line_no")
        )
        return lines_to_records(lines, self.partitions)


def _read_ranges(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Read each byte range, adding its complete lines as `text` and their count as `new_lines`."""
    for batch in batches:
        chunks, start_row, buffered_bytes = [], 0, 0
        for row_no, row in enumerate(batch.drop_columns("received_at").to_pylist(), 1):
            filesystem, path = resolve_executor_filesystem(row["file"])
            with filesystem.open_input_file(path) as source:
                chunks.append(_read_complete_lines(source, row, size))
            buffered_bytes += len(chunks[-1])
            if buffered_bytes >= size or row_no == len(batch):
                line_counts = pa.array(
                    [len(chunk.splitlines()) for chunk in chunks], pa.int64()
                )
                output = batch[start_row:row_no].append_column(
                    "text", pa.array(chunks, pa.binary())
                )
                yield output.append_column("new_lines", line_counts)
                chunks, start_row, buffered_bytes = [], row_no, 0


def _read_complete_lines(source: pa.NativeFile, row: dict, size: int) -> bytes:
    start, length = row["start"], row["length"]
    read_start = (
        start
        if start == row["position"]
        else _find_next_line_start(source, start, length)
    )
    if read_start >= min(start + size, length):
        return b""
    read_end = _find_next_line_start(source, start + size, length)
    chunk = source.read_at(read_end - read_start, read_start)
    if read_end < length or row["done"]:
        return chunk
    return chunk[: max(chunk.rfind(b"\n"), chunk.rfind(b"\r", 0, -1)) + 1]


def _find_next_line_start(source: pa.NativeFile, position: int, length: int) -> int:
    """Return the offset of the first line starting at or after `position`, or `length` if none."""
    for start in range(position - 1, length, _SEARCH_BYTES):
        if match := _ENDING.search(
            source.read_at(min(_SEARCH_BYTES + 1, length - start), start)
        ):
            return start + match.end()
    return length
