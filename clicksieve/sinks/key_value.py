"""Write lookup entries and set members to an external key-value store.

The caller supplies a `WriterFactory`, a picklable function that opens a `StoreWriter`. Each task
opens its own writer and sends its rows in chunks. A task or batch may be retried after a failure;
both write operations are safe to repeat.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from itertools import chain
from typing import NamedTuple, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksieve.folders import resolve_executor_filesystem

CHUNK_ROWS = 1000


class Write(NamedTuple):
    """A lookup entry or a member of the set named `key`, with its scheduled write time."""

    key: str
    value: str
    ttl_seconds: int
    epoch_micros: int


class StoreWriter(Protocol):
    """A per-task connection to a key-value store. Implement this to support a custom store."""

    def put_if_absent(self, writes: Sequence[Write]) -> None:
        """Set each key's value and TTL unless the key already exists."""

    def add_to_sets(self, writes: Sequence[Write]) -> None:
        """Add each value to the set named by its key, and reset the whole set's TTL."""

    def close(self) -> None:
        """Flush pending writes and release the connection."""


WriterFactory = Callable[[], StoreWriter]


def deliver_entries(requests: DataFrame, connect: WriterFactory) -> None:
    """Send lookup requests, oldest first within each key, so that the first write wins."""
    sorted_requests = requests.repartition("lookup_key").sortWithinPartitions(
        "written_at"
    )
    _deliver(sorted_requests, "lookup_key", "summary", connect, "put_if_absent")


def deliver_members(additions: DataFrame, connect: WriterFactory) -> None:
    """Send set additions from all tasks in parallel."""
    _deliver(additions, "set_name", "member", connect, "add_to_sets")


def _deliver(
    df: DataFrame, key_col: str, value_col: str, connect: WriterFactory, operation: str
) -> None:
    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            b.slice(i, CHUNK_ROWS)
            for b in batches
            for i in range(0, len(b), CHUNK_ROWS)
        )
        if first_chunk := next(chunks, None):
            with closing(connect()) as writer:
                for chunk in chain([first_chunk], chunks):
                    getattr(writer, operation)(
                        list(map(Write, *chunk.to_pydict().values()))
                    )
        return iter(())

    writes = df.select(key_col, value_col, "ttl_seconds", F.unix_micros("written_at"))
    writes.mapInArrow(write_partition, "sent long").write.format("noop").mode(
        "append"
    ).save()


class RedisWriter:
    """A `StoreWriter` backed by a `redis` client, using one pipeline per chunk."""

    def __init__(self, client) -> None:
        self._client = client

    @classmethod
    def from_url(cls, url: str) -> RedisWriter:
        try:
            import redis
        except ImportError as error:
            raise RuntimeError(
                "delivery to Redis needs the redis package on executors"
            ) from error
        return cls(redis.Redis.from_url(url))

    def put_if_absent(self, writes: Sequence[Write]) -> None:
        pipeline = self._client.pipeline(transaction=False)
        for write in writes:
            pipeline.set(write.key, write.value, nx=True, ex=write.ttl_seconds)
        pipeline.execute()

    def add_to_sets(self, writes: Sequence[Write]) -> None:
        pipeline = self._client.pipeline(transaction=False)
        for write in writes:
            pipeline.sadd(write.key, write.value)
        for name, ttl_seconds in {
            write.key: write.ttl_seconds for write in writes
        }.items():
            pipeline.expire(name, ttl_seconds)
        pipeline.execute()

    def close(self) -> None:
        self._client.close()


class JournalWriter:
    """A `StoreWriter` that logs writes to a shared folder to show what a store would receive."""

    SCHEMA = "operation string, key string, value string, ttl_seconds int, epoch_micros bigint"

    def __init__(self, folder_uri: str) -> None:
        self._files, path = resolve_executor_filesystem(folder_uri)
        file_name = f"{uuid.uuid4().hex}.json"
        self._unfinished = f"{path}/_{file_name}"
        self._finished = f"{path}/{file_name}"
        self._stream = self._files.open_output_stream(self._unfinished)

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> DataFrame:
        """Read all journaled writes, including duplicates, with a `written_at` timestamp."""
        writes = spark.read.schema(cls.SCHEMA).json(folder)
        timestamped_writes = writes.withColumn(
            "written_at", F.timestamp_micros("epoch_micros")
        )
        return timestamped_writes.drop("epoch_micros")

    def put_if_absent(self, writes: Sequence[Write]) -> None:
        self._note("put_if_absent", writes)

    def add_to_sets(self, writes: Sequence[Write]) -> None:
        self._note("add_to_set", writes)

    def close(self) -> None:
        self._stream.close()
        self._files.move(self._unfinished, self._finished)

    def _note(self, operation: str, writes: Sequence[Write]) -> None:
        lines = (
            json.dumps({"operation": operation, **write._asdict()}) for write in writes
        )
        self._stream.write("".join(f"{line}\n" for line in lines).encode())
