"""The registry of aggregates for every IP address and window, flagged or not."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksieve.functions import clock
from clicksieve.functions.categories import category_set
from clicksieve.operators.counts import ADDITIVE_COLUMNS, accumulate_windows
from clicksieve.operators.versions import WINDOW_KEY, latest_versions
from clicksieve.schemas import SCHEMAS
from clicksieve.session import cached, shortened_splits
from clicksieve.settings import DEFAULTS, WindowShape
from clicksieve.sinks.tables import FIRST_JOB_COMMIT, AppendTable

_VALUE_COLUMNS = (*ADDITIVE_COLUMNS, "category_ids")

# A task that aggregates many category sets sorts its whole input, with each event appearing in
# two windows. Half the `SMALL_SPLIT_CONF` split size keeps that to about a million rows.
_SPLIT_SIZE = "4m"


class Registry:
    """An append-only Parquet table of windows, partitioned by the UTC date of `window_start`.

    A window is updated by appending a version with a higher `batch_id`, and deleted by appending
    a tombstone with null counts. `current` resolves these versions.
    """

    def __init__(
        self, spark: SparkSession, path: str, shape: WindowShape = DEFAULTS.window
    ):
        schema = f"{SCHEMAS['window_registry']}, window_date date"
        self.table = AppendTable(spark, path, schema, partition_by=["window_date"])
        self.shape = shape

    def read(self) -> DataFrame:
        """Return all versions. If each window was written once, these are the current rows."""
        return self.table.read()

    def current(self, predicate: Column | None = None) -> DataFrame:
        """Return the latest version of each live window, optionally filtered by key or date."""
        return self._latest(predicate).filter(F.col("events").isNotNull())

    def append(
        self, windows: DataFrame, commit: int, deliveries: Sequence[str] = ()
    ) -> None:
        """Append window aggregates idempotently. `batch_id` defaults to `commit` if absent."""
        if "batch_id" not in windows.columns:
            windows = windows.withColumn("batch_id", F.lit(commit))
        self.table.append(with_window_date(windows), commit, deliveries)

    def load(self, windows: DataFrame, delivery: str) -> int:
        """Append a batch job's windows, once per delivery name, and return the commit number.

        `windows` is computed from small input splits, so more input means more tasks, not larger
        ones.
        """
        commit = self.table.commit_for(delivery)
        with shortened_splits(windows.sparkSession, _SPLIT_SIZE):
            self.append(windows, commit, [delivery])
        return commit

    def merge(self, events: DataFrame, delivery: str, *extra_deliveries: str) -> int:
        """Merge a delivery's events into their windows idempotently and return the commit number.

        Reads only the affected date partitions and writes only the affected windows. If the events
        span several deliveries, `extra_deliveries` are also marked as processed.
        """
        commit = self.table.commit_for(delivery)
        if not self.table.has(commit):
            updates = with_window_date(accumulate_windows(events, self.shape))
            self._add(updates, commit, [delivery, *extra_deliveries])
        return commit

    def rebuild(self, events: DataFrame, first_date: date, last_date: date) -> None:
        """Recompute from `events` the windows that start in the given inclusive date range.

        Only changed rows are written. Other dates are neither read nor written, and a second
        rebuild from the same events is a no-op. Events are read in small splits, as in `load`.
        """
        if last_date < first_date:
            raise ValueError(
                f"the dates from {first_date} to {last_date} are in the wrong order"
            )
        since = clock.utc_midnight(first_date)
        until = clock.add_interval(
            clock.utc_midnight(last_date), clock.DAY + self.shape.length
        )
        range_events = events.filter(
            (F.col("unix_time") >= since) & (F.col("unix_time") < until)
        )
        in_range = F.col("window_date").between(first_date, last_date)
        recomputed = with_window_date(
            accumulate_windows(range_events, self.shape)
        ).filter(in_range)

        stored_values = F.struct(*(f"stored.{name}" for name in _VALUE_COLUMNS))
        corrections = (
            recomputed.join(self._stored(in_range), [*WINDOW_KEY, "window_end"], "full")
            .filter(F.struct(*_VALUE_COLUMNS) != stored_values)
            .withColumn("batch_id", _next_version())
            .drop("stored")
        )
        with shortened_splits(events.sparkSession, _SPLIT_SIZE), cached(corrections):
            if not corrections.isEmpty():
                self.append(corrections, self.table.next_job_commit())

    def compact_to(self, path: str) -> Registry:
        """Write the current windows to a new registry that can replace this one.

        Delivery tags are carried over so that processed deliveries are not added again.
        """
        target = Registry(self.table.spark, path, self.shape)
        if target.table.commits():
            raise FileExistsError(f"{path} holds a registry already")
        compact(
            self.read(), path, self.table.next_job_commit(), list(self.table.tags())
        )
        return target

    def _add(self, updates: DataFrame, commit: int, deliveries: Sequence[str]) -> None:
        if not self.table.commits():
            self.append(updates.withColumn("batch_id", F.lit(0)), commit, deliveries)
            return
        with cached(updates):
            dates = [
                row[0] for row in updates.select("window_date").distinct().collect()
            ]
            stored = self._stored(F.col("window_date").isin(dates))
            sums = {
                name: F.col(name) + F.zeroifnull(f"stored.{name}")
                for name in ADDITIVE_COLUMNS
            }
            all_categories = F.concat(
                "category_ids", F.coalesce("stored.category_ids", F.array())
            )
            merged = updates.join(
                stored.drop("window_end"), list(WINDOW_KEY), "left"
            ).withColumns(
                {
                    **sums,
                    "category_ids": category_set(all_categories),
                    "batch_id": _next_version(),
                }
            )
            self.append(merged, commit, deliveries)

    def _latest(self, predicate: Column | None) -> DataFrame:
        return latest_versions(
            self.read() if predicate is None else self.read().filter(predicate)
        )

    def _stored(self, predicate: Column) -> DataFrame:
        version = F.struct("batch_id", *_VALUE_COLUMNS).alias("stored")
        return self._latest(predicate).select(*WINDOW_KEY, "window_end", version)


def with_window_date(windows: DataFrame) -> DataFrame:
    """Add the registry's partition column, the UTC date of `window_start`."""
    return windows.withColumn("window_date", clock.utc_date("window_start"))


def compact(
    versions: DataFrame,
    path: str,
    commit: int = FIRST_JOB_COMMIT,
    deliveries: Sequence[str] = (),
) -> DataFrame:
    """Write the latest versions to a new registry as one commit of a few evenly sized files.

    Returns the written rows. `rows_dropped` counts the older versions and duplicates each replaced.
    """
    latest = latest_versions(versions, (F.count("*") - 1).alias("rows_dropped"))
    current = with_window_date(latest.filter(F.col("events").isNotNull()))
    # Rebalancing coalesces a small date partition into one file and splits large ones across tasks.
    rebalanced = current.hint("rebalance", "window_date").sortWithinPartitions(
        "window_date", *WINDOW_KEY
    )
    table = AppendTable(
        versions.sparkSession, path, current.schema, partition_by=["window_date"]
    )
    table.append(rebalanced, commit, deliveries)
    return table.read()


def _next_version() -> Column:
    return F.coalesce(F.col("stored.batch_id") + 1, F.lit(0))
