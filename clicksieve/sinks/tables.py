"""Parquet tables with exactly-once writes.

A stream retries its last batch after a failure, and a scheduler may rerun a job. Every write
therefore has a commit number and its own folder `commit=<number>`. Data is written to a hidden
staging folder and then renamed, so commits are atomic, and a retry is skipped if its commit
exists. Nothing is overwritten, and a writer deletes only its own superseded commits.

A stream numbers its commits by batch. Batch jobs tag theirs with a name and get numbers from a
separate range, so one batch job at a time may append to a table that a stream is writing to.
"""

from __future__ import annotations

import uuid
from collections import deque
from collections.abc import Sequence
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from clicksieve.folders import Folder
from clicksieve.operators.skew import get_latest_rows, portion
from clicksieve.session import (
    COMPACT_WRITE_OPTIONS,
    save_table,
    unsorted_writes,
    write_parquet,
)

# High enough that streaming batch IDs never reach it.
FIRST_JOB_COMMIT = 10**12

_TAG_PREFIX = "_tag-"
_SNAPSHOT_PREFIX = "snapshot/"


class AppendTable:
    """An append-only Parquet table."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = list(partition_by)
        self._own_commits: deque[int] = deque()

    def append(self, df: DataFrame, commit: int, tags: Sequence[str] = ()) -> None:
        """Write `df` as `commit` unless it already exists, with `tags` for later lookup."""
        if self.has(commit):
            return
        staging = self.folder / f"_staging-{uuid.uuid4().hex}"
        typed_df = df.select(*self.schema.names).to(self.schema.toNullable())
        write_parquet(typed_df, staging.path, self.partition_by)
        for tag in tags:
            (staging / _tag_entry(tag)).create()
        staging.move_to(self._folder_of(commit))
        if set(tags) <= {_SNAPSHOT_PREFIX}:
            self._own_commits.append(commit)

    def retire_before(self, commit: int) -> None:
        """Delete earlier commits written by this instance, except those with a delivery tag."""
        while self._own_commits and self._own_commits[0] < commit:
            self._folder_of(self._own_commits.popleft()).remove()

    def has(self, commit: int) -> bool:
        """Return whether the commit exists."""
        return self._folder_of(commit).exists()

    def size(self, commit: int) -> int:
        """Return the size of a commit in bytes."""
        return self._folder_of(commit).size()

    def commits(self, tag: str | None = None) -> list[int]:
        """List commit numbers in ascending order, optionally filtered by `tag`."""
        pattern = f"commit=*/{_tag_entry(tag)}" if tag else "commit=*"
        return sorted(map(_parse_commit_number, self.folder.glob(pattern)))

    def tags(self) -> dict[str, int]:
        """Map each tag to its latest commit."""
        entries = sorted(
            self.folder.glob(f"commit=*/{_TAG_PREFIX}*"), key=_parse_commit_number
        )
        return {
            unquote(path.partition(_TAG_PREFIX)[2]): _parse_commit_number(path)
            for path in entries
        }

    def commit_for(self, delivery: str) -> int:
        """Return the commit tagged `delivery`, or the next available batch job commit number.

        A batch job is idempotent if it writes under this number and tags the commit with the
        name of its input.
        """
        return max(self.commits(delivery), default=self.next_job_commit())

    def next_job_commit(self) -> int:
        """Return the next available commit number for a batch job."""
        return max([FIRST_JOB_COMMIT - 1, *self.commits()]) + 1

    def read(self) -> DataFrame:
        """Read the rows of all commits."""
        return self.history().drop("commit")

    def read_commits(self, *commits: int) -> DataFrame:
        """Read the rows of the given commits."""
        return self._scan([self._folder_of(commit) for commit in commits]).drop(
            "commit"
        )

    def history(self, since: int = 0) -> DataFrame:
        """Read all rows from commit `since` onward, including the `commit` column."""
        if since > 0:
            return self._scan(
                [self._folder_of(n) for n in self.commits() if n >= since]
            )
        return self._scan([self.folder] if self.folder.exists() else [])

    def _folder_of(self, commit: int) -> Folder:
        return self.folder / f"commit={commit}"

    def _scan(self, folders: Sequence[Folder]) -> DataFrame:
        schema = StructType([*self.schema, StructField("commit", LongType())])
        reader = self.spark.read.schema(schema)
        if folders:
            reader = reader.option("basePath", self.folder.path)
        return reader.parquet(*(folder.path for folder in folders)).select(
            *schema.names
        )


class KeyedTable:
    """A merge-on-read table with one row per key that supports inserts, updates and deletes.

    A write stores only its changes, and reads keep the latest change per key. Periodically a write
    stores a full snapshot instead, and reads start from it. This happens once there have been
    `snapshot_every` writes since the last snapshot and they total at least half its size, which
    limits write amplification as the table grows. The writer then deletes its own commits older
    than the previous snapshot, so a reader that started from that snapshot can still finish.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        snapshot_every: int = 100,
    ) -> None:
        self.log = AppendTable(spark, path, f"{schema}, deleted boolean")
        self.keys = list(keys)
        self.snapshot_every = snapshot_every
        # Sizes of the latest snapshot and later commits, cached so a writer lists them only once.
        self._sizes: dict[int, int] = {}

    def upsert(self, changes: DataFrame, commit: int, tags: Sequence[str] = ()) -> None:
        """Apply one change per key. A row with `deleted` set to true deletes its key."""
        if self.log.has(commit):
            return
        if "deleted" not in changes.columns:
            changes = changes.withColumn("deleted", F.lit(False))
        self._sizes = self._sizes or {
            n: self.log.size(n) for n in self._recent_commits()
        }
        sizes = list(self._sizes.values())
        if len(sizes) >= self.snapshot_every and 2 * sum(sizes[1:]) >= sizes[0]:
            base_commit = min(self._sizes)
            versioned = changes.select(
                *self.log.schema.names, F.lit(commit).alias("commit")
            )
            snapshot = self._settle(
                self.log.history(since=base_commit).unionByName(versioned)
            )
            self.log.append(snapshot, commit, [*tags, _SNAPSHOT_PREFIX])
            self.log.retire_before(base_commit)
            self._sizes = {}
        else:
            self.log.append(changes, commit, tags)
        self._sizes[commit] = self.log.size(commit)

    def read(self) -> DataFrame:
        """Return the current rows. Filters on key columns are pushed down to the file scan."""
        recent_commits = self._recent_commits()
        if len(recent_commits) > 1:
            current = self._settle(self.log.history(since=recent_commits[0]))
        else:
            current = self.log.read_commits(*recent_commits).filter(~F.col("deleted"))
        return current.select(*self.log.schema.names).drop("deleted")

    def _recent_commits(self) -> list[int]:
        """List commit numbers from the latest snapshot onward."""
        snapshot_commit = max(self.log.commits(_SNAPSHOT_PREFIX), default=0)
        return [commit for commit in self.log.commits() if commit >= snapshot_commit]

    def _settle(self, changes: DataFrame) -> DataFrame:
        # Keys are unique within a file, so map-side aggregation costs memory and saves little.
        partitioned = portion(changes, changes.count(), *self.keys)
        return get_latest_rows(partitioned, self.keys, "commit").filter(
            ~F.col("deleted")
        )


def save_split_tables(
    df: DataFrame, path: str, **tables: Column
) -> dict[str, DataFrame]:
    """Write each row to the first of `tables` whose condition it meets, evaluating `df` only once.

    The tables are stored as `table=<name>` partitions of a new folder, and are returned by name.
    """
    table_name = F.coalesce(
        *(F.when(condition, name) for name, condition in tables.items())
    )
    with unsorted_writes(df.sparkSession, len(tables)):
        written = save_table(
            df.withColumn("table", table_name), path, ["table"], COMPACT_WRITE_OPTIONS
        )
    return {
        name: written.filter(F.col("table") == name).drop("table") for name in tables
    }


def _tag_entry(tag: str) -> str:
    return _TAG_PREFIX + quote(tag, safe="")


def _parse_commit_number(path: str) -> int:
    return int(path.partition("/")[0].removeprefix("commit="))
