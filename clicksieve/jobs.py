"""Batch jobs that write multiple tables from a single input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksieve.operators import wire
from clicksieve.operators.events import EVENT_FIELDS, filter_complete, is_complete
from clicksieve.operators.traffic import mark_invalid
from clicksieve.session import scratch_folder
from clicksieve.settings import DEFAULTS, DetectorSettings
from clicksieve.sinks.lookup import LookupTable
from clicksieve.sinks.registry import Registry
from clicksieve.sinks.tables import AppendTable, save_split_tables
from clicksieve.streaming.detectors import DetectorPaths


def backfill(
    decoded_df: DataFrame,
    paths: DetectorPaths,
    delivery_id: str,
    settings: DetectorSettings = DEFAULTS,
) -> Registry:
    """Run the sliding-window detector in batch over decoded archive rows, closing all windows.

    Writes to the quarantine, registry and lookup tables are idempotent per `delivery_id`, so a
    rerun only completes missing writes. Events for an existing window are merged into it, and its
    lookup entry, if any, is preserved. Exclude windows that are still open in a running detector,
    because it overwrites them on close.
    """
    spark = decoded_df.sparkSession
    registry = Registry(spark, paths.registry, settings.window)
    if not registry.table.commits(delivery_id):
        tables = load_events(decoded_df, scratch_folder(spark, "backfill").path)
        quarantine(tables["quarantine"], paths.quarantine, delivery_id)
        registry.merge(tables["events"], delivery_id)
    _add_flagged_to_lookup(
        registry, registry.table.commit_for(delivery_id), paths, settings
    )
    return registry


def recover_millisecond_times(
    spark: SparkSession, paths: DetectorPaths, settings: DetectorSettings = DEFAULTS
) -> DataFrame:
    """Reprocess records quarantined only for their timestamp unit into the registry and lookup.

    The registry tracks which quarantine commits it has processed, so reruns never add a record
    twice. Returns the windows changed by the latest recovery. A running detector overwrites its
    open windows on close, so wait for the affected windows to close before running this.
    """
    quarantine_table = AppendTable(
        spark, paths.quarantine, "value binary, reason string"
    )
    registry = Registry(spark, paths.registry, settings.window)
    commit_tags = {
        commit: f"quarantine/{commit}" for commit in quarantine_table.commits()
    }
    processed_tags = registry.table.tags()
    if new_commits := [
        commit for commit, tag in commit_tags.items() if tag not in processed_tags
    ]:
        bad_time_df = (
            quarantine_table.read_commits(*new_commits)
            .filter("reason = 'bad_time'")
            .select("value")
        )
        events_df = wire.accepted(wire.decode_records(bad_time_df, unit="auto"))
        latest_commit = registry.merge(
            events_df, *(commit_tags[commit] for commit in new_commits)
        )
    else:
        latest_commit = max(
            (processed_tags[tag] for tag in commit_tags.values()), default=None
        )
        if latest_commit is None:
            return registry.table.read_commits()
    _add_flagged_to_lookup(registry, latest_commit, paths, settings)
    return registry.table.read_commits(latest_commit)


def quarantine(decoded_df: DataFrame, path: str, delivery_id: str) -> DataFrame:
    """Append rejected rows to the quarantine table, once per delivery, and return the table."""
    rejected_df = wire.rejected(decoded_df)
    table = AppendTable(decoded_df.sparkSession, path, rejected_df.schema)
    table.append(rejected_df, table.commit_for(delivery_id), [delivery_id])
    return table.read()


def load_events(decoded_df: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Write decoded rows to `events` and `quarantine` tables in a new `folder`, in one pass."""
    is_valid = F.col("reason").isNull()
    # Keep the raw payload only for rejected rows.
    output_df = decoded_df.withColumn("value", F.when(~is_valid, F.col("value")))
    tables = save_split_tables(output_df, folder, events=is_valid, quarantine=~is_valid)
    return {
        "events": tables["events"].select(*EVENT_FIELDS),
        "quarantine": wire.rejected(tables["quarantine"]),
    }


def split_traffic(
    events_df: DataFrame, folder: str, settings: DetectorSettings = DEFAULTS
) -> dict[str, DataFrame]:
    """Route each event to the `clean`, `bot` or `quarantine` table in a new `folder`."""
    marked_df = mark_invalid(
        filter_complete(events_df), settings.window, settings.limits
    )
    combined_df = marked_df.unionByName(
        events_df.filter(~is_complete()), allowMissingColumns=True
    )
    is_invalid = F.col("invalid")
    tables = save_split_tables(
        combined_df,
        folder,
        clean=~is_invalid,
        bot=is_invalid,
        quarantine=is_invalid.isNull(),
    )
    return {name: df.drop("invalid") for name, df in tables.items()}


def _add_flagged_to_lookup(
    registry: Registry, commit: int, paths: DetectorPaths, settings: DetectorSettings
) -> None:
    """Insert a commit's flagged windows into the lookup table, skipping existing entries."""
    lookup = LookupTable(registry.table.spark, paths.lookup)
    missing_df = lookup.unlisted(registry.table.read_commits(commit), settings)
    lookup.put_windows(missing_df, commit, settings)
