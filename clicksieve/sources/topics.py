"""Event topic implementations backed by Kafka or a Parquet directory.

Both produce a stream of `partition_id`, `record_offset`, `received_at` and `value`. A new
subscriber starts at the latest records unless configured otherwise. On restart, the consuming job
resumes from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from clicksieve.schemas import SCHEMAS
from clicksieve.settings import DEFAULTS
from clicksieve.sinks.tables import AppendTable
from clicksieve.sources.watching import file_stream_reader


class Topic(Protocol):
    """Backend-independent interface for reading from and writing to a topic."""

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Return a streaming DataFrame of the topic's records."""

    def writer(self, records: DataFrame) -> DataStreamWriter:
        """Return a writer that publishes a stream of `partition_id` and `value` to the topic."""

    def publish(self, records: DataFrame, batch_id: int) -> None:
        """Publish a batch of records. Directory-backed topics are idempotent per `batch_id`."""


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. The session needs the `spark-sql-kafka-0-10` package.

    Attributes:
        group_id: Consumer group ID prefix. Offsets are never committed to the broker.
        options: Additional source options, such as `maxOffsetsPerTrigger`, `minPartitions` (to read
            a hot partition with several tasks) or security settings.
    """

    servers: str = "localhost:9092"
    name: str = DEFAULTS.topic_name
    group_id: str = "events_default_group"
    from_start: bool = False
    options: Mapping[str, str] = field(default_factory=dict)

    def reader_options(self) -> dict[str, str]:
        """Return the options for Spark's Kafka source."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "groupIdPrefix": self.group_id,
            "startingOffsets": "earliest" if self.from_start else "latest",
            **self.options,
        }

    def subscribe(self, spark: SparkSession) -> DataFrame:
        return to_topic_records(
            spark.readStream.format("kafka").options(**self.reader_options()).load()
        )

    def writer(self, records: DataFrame) -> DataStreamWriter:
        return (
            _to_kafka_messages(records)
            .writeStream.format("kafka")
            .options(**self._writer_options())
        )

    def publish(self, records: DataFrame, batch_id: int) -> None:
        _to_kafka_messages(records).write.format("kafka").options(
            **self._writer_options()
        ).save()

    def _writer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }


def _to_kafka_messages(records: DataFrame) -> DataFrame:
    return records.select(F.col("partition_id").cast("int").alias("partition"), "value")


def to_topic_records(kafka_df: DataFrame) -> DataFrame:
    """Map rows from Spark's Kafka source to the topic record schema."""
    return kafka_df.select(
        F.col("partition").cast("long").alias("partition_id"),
        F.col("offset").alias("record_offset"),
        F.col("timestamp").alias("received_at"),
        "value",
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files that a single publisher appends under `path`.

    Attributes:
        bookmark: Path of a table recording the files present at first subscription, which are
            skipped. If unset, the topic is read from the beginning.
        schema: Read schema. Override it for files with columns beyond the topic record schema.
    """

    path: str
    bookmark: str | None = None
    schema: str = SCHEMAS["topic_records"]

    def subscribe(self, spark: SparkSession) -> DataFrame:
        read_options = {
            "format": "parquet",
            "schema": self.schema,
            "recursiveFileLookup": True,
        }
        records = file_stream_reader(spark).load(self.path, **read_options)
        if self.bookmark is None:
            return records

        file_path = F.col("_metadata.file_path").alias("_file")
        backlog = AppendTable(spark, self.bookmark, "_file string")
        if not backlog.has(0):
            backlog.append(
                spark.read.load(self.path, **read_options).select(file_path).distinct(),
                0,
            )
        return (
            records.select("*", file_path)
            .join(backlog.read(), "_file", "anti")
            .drop("_file")
        )

    def writer(self, records: DataFrame) -> DataStreamWriter:
        return records.writeStream.format("parquet").option("path", self.path)

    def publish(self, records: DataFrame, batch_id: int) -> None:
        AppendTable(records.sparkSession, self.path, records.schema).append(
            records, batch_id
        )
