"""Streaming jobs that load valid events into a table and quarantine invalid records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksieve import schemas
from clicksieve.operators import wire
from clicksieve.operators.skew import join_back
from clicksieve.session import cached
from clicksieve.settings import DEFAULTS, DetectorSettings
from clicksieve.sinks.tables import AppendTable
from clicksieve.streaming.job import StreamJob


class Loader(StreamJob):
    """A job that writes `events` and `quarantine` tables, with the lineage columns in `origin`."""

    stateful = False
    origin: str
    raw_type: str

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        settings: DetectorSettings = DEFAULTS,
    ) -> None:
        super().__init__(spark, checkpoint, settings)
        self.output = output
        self.events = AppendTable(
            spark, f"{output}/events", f"{self.origin}, {schemas.EVENT}"
        )
        self.quarantine = AppendTable(
            spark,
            f"{output}/quarantine",
            f"{self.origin}, value {self.raw_type}, reason string",
        )

    def store(self, decoded: DataFrame, batch_id: int) -> None:
        """Append valid rows to `events` and the rest to `quarantine`. Cache `decoded` first."""
        self.events.append(wire.accepted(decoded), batch_id)
        self.quarantine.append(wire.rejected(decoded), batch_id)


class PublishedLineLoader(Loader):
    """Loads the records that a `LogFollower` has published to a folder topic."""

    name = "published-lines"
    origin = "file_id bigint, line_no bigint, run_no int"
    raw_type = "binary"
    record_schema = f"{origin}, value {raw_type}"

    def plan(self, records: DataFrame) -> DataFrame:
        return wire.decode_records(records)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            self.store(batch, batch_id)


class ArrayFolderLoader(Loader):
    """Loads incoming JSON-array files, skipping byte-identical duplicates.

    Input comes from `sources.logs.watch_files`. The `ledger` has one row per file, with a `status`
    of `loaded`, `broken` or `resent`; for a resent file, `copy_of` identifies the original. Files
    are deduplicated by SHA-256, and within a batch the earliest by `received_at` and `file_id`
    is the original.
    """

    name = "array-folder"
    origin = "file_id bigint, element_no int"
    raw_type = "string"

    @property
    def ledger(self) -> AppendTable:
        """The audit table that records each file's load status."""
        schema = (
            "file_id bigint, status string, copy_of bigint, events bigint, rejected bigint, "
            "last_time timestamp, received_at timestamp, digest string"
        )
        return AppendTable(self.spark, f"{self.output}/ledger", schema)

    def plan(self, files: DataFrame) -> DataFrame:
        digest = F.sha2("content", 256).alias("digest")
        return files.filter("content != ''").select(
            "file_id", "received_at", digest, "content"
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch), cached(self._with_originals(batch, batch_id)) as files:
            new_files = batch.join(
                files.filter("copy_of IS NOT NULL"), "file_id", "anti"
            )
            with cached(
                wire.decode_array_files(new_files.select("file_id", "content"))
            ) as decoded:
                self.store(decoded, batch_id)
                self.ledger.append(_build_ledger_rows(files, decoded), batch_id)

    def _with_originals(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return file metadata, with `copy_of` set to the original's ID for each duplicate."""
        files = batch.drop("content").withColumn("commit", F.lit(batch_id))
        known_files = self.ledger.history().filter(
            f"commit < {batch_id} AND copy_of IS NULL"
        )
        original_id = F.min(F.struct("commit", "received_at", "file_id"))[
            "file_id"
        ].alias("first")
        all_files = files.unionByName(known_files.select(*files.columns))
        originals = all_files.groupBy("digest").agg(
            original_id, F.count("*").alias("files")
        )
        matched = join_back(files, originals, ["digest"], "files")
        return matched.withColumn("copy_of", F.nullif("first", "file_id"))


def _build_ledger_rows(files: DataFrame, decoded: DataFrame) -> DataFrame:
    is_valid = F.col("reason").isNull()
    file_stats = decoded.groupBy("file_id").agg(
        F.bool_or(F.col("element_no").isNull()).alias("broken"),
        F.count_if(is_valid).alias("events"),
        (F.count("element_no") - F.count_if(is_valid)).alias("rejected"),
        F.max(F.when(is_valid, F.col("unix_time"))).alias("last_time"),
    )
    status = F.when(F.col("copy_of").isNotNull(), "resent").when(
        F.col("broken"), "broken"
    )
    return (
        files.join(file_stats, "file_id", "left")
        .withColumn("status", status.otherwise("loaded"))
        .fillna(0, ["events", "rejected"])
    )
