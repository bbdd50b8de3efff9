"""The bucket detector's two expiring sets: all summaries and flagged summaries."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksieve.functions import rules
from clicksieve.functions.clock import SECOND, add_interval
from clicksieve.functions.summaries import format_count_summary
from clicksieve.settings import DEFAULTS, DetectorSettings
from clicksieve.sinks.tables import KeyedTable


def build_set_additions(
    totals: DataFrame, settings: DetectorSettings = DEFAULTS
) -> DataFrame:
    """Build set additions from closed totals, timestamped at each total's idle timeout."""

    def build_target(name: str, ttl: timedelta) -> Column:
        return F.struct(
            F.lit(name).alias("set_name"), F.lit(ttl // SECOND).alias("ttl_seconds")
        )

    registry_set = build_target(settings.registry_name, settings.registry_ttl)
    flagged_set = build_target(settings.lookup_name, settings.lookup_ttl)
    targets = F.when(
        rules.is_flagged(settings.limits), F.array(registry_set, flagged_set)
    )
    return totals.select(
        F.inline(targets.otherwise(F.array(registry_set))),
        format_count_summary().alias("member"),
        add_interval("last_received", settings.idle_gap).alias("written_at"),
    )


class MembershipTable:
    """All members ever added, with one row per set and member for its latest addition."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = "set_name string, member string, written_at timestamp, ttl_seconds int"
        self.table = KeyedTable(spark, path, schema, ["set_name", "member"])

    def add(self, additions: DataFrame, commit: int) -> None:
        """Upsert rows from `build_set_additions` as `commit`, unless that commit exists."""
        members = additions.groupBy("set_name", "member").agg(
            F.max("written_at").alias("written_at"),
            F.max("ttl_seconds").alias("ttl_seconds"),
        )
        self.table.upsert(members, commit)

    def members(self) -> DataFrame:
        """Return every (`set_name`, `member`) pair ever added."""
        return self.table.read().select("set_name", "member")

    def sets(self) -> DataFrame:
        """Return each set's `last_write` and `expires_at`, assuming no further additions."""
        expires_at = add_interval("written_at", SECOND, F.col("ttl_seconds"))
        return (
            self.table.read()
            .groupBy("set_name")
            .agg(
                F.max("written_at").alias("last_write"),
                F.max_by(expires_at, "written_at").alias("expires_at"),
            )
        )
