"""Enforce a retention period on the stores that contain visitor IP addresses.

A purge writes the retained rows to a new store. As with registry compaction, the new store
replaces the old one, and the owner is responsible for deleting the old files.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksieve.functions.addresses import ip_from_lookup_key
from clicksieve.functions.clock import add_interval, utc_date
from clicksieve.operators.skew import join_back
from clicksieve.session import materialize, save_table
from clicksieve.settings import DEFAULTS

DEFAULT_PERIOD = timedelta(hours=36)


@dataclass(frozen=True)
class StoreSpec:
    """Names of a store's retention timestamp column and its IP or lookup key column."""

    time: str
    address: str = "ip"

    def ip(self, key_prefix: str | None) -> Column:
        column = F.col(self.address)
        return (
            F.coalesce(ip_from_lookup_key(column, key_prefix), column)
            if self.address != "ip"
            else column
        )


STORES = {
    "ad_events": StoreSpec("received_at"),
    "window_registry": StoreSpec("window_start"),
    "lookup_writes": StoreSpec("written_at", "lookup_key"),
}


@dataclass(frozen=True)
class PurgeResult:
    """The `rows` retained by a purge, and whether they were `rewritten` to the target path.

    For each `row_date`, the `report` contains `rows_before`, `rows_held` (expired but kept as
    evidence), `rows_after`, and the `oldest_time` among the retained rows.
    """

    rows: DataFrame
    rewritten: bool
    report: DataFrame


def purge(
    df: DataFrame,
    store: StoreSpec,
    labels: DataFrame,
    target_path: str,
    period: timedelta = DEFAULT_PERIOD,
    key_prefix: str | None = DEFAULTS.key_prefix,
) -> PurgeResult:
    """Rewrite a store to the new directory `target_path`, dropping expired rows.

    A row is expired if it is more than `period` older than the store's latest row. It is retained
    as evidence if `labels` marks its IP as a bot. The rewrite is skipped if no rows are dropped.
    """
    if period < timedelta(0):
        raise ValueError("the retention period must not be negative")
    time_col = F.col(store.time)
    (latest_micros,) = df.agg(F.max(F.unix_micros(time_col))).first()
    # A literal cutoff can be pushed down, so the expired and unexpired scans can both skip files.
    is_expired = time_col < add_interval(
        F.timestamp_micros(F.lit(latest_micros)), -period
    )

    expired_df = df.filter(is_expired).withColumn("_ip", store.ip(key_prefix))
    bot_ips = labels.filter("is_bot").selectExpr("ip AS _ip", "true AS _held")
    expired_ips = (
        expired_df.groupBy("_ip")
        .agg(F.count("*").alias("_rows"))
        .join(bot_ips, "_ip", "left")
    )
    expired_ips = materialize(expired_ips, "old-addresses")
    needs_rewrite = not expired_ips.filter("_held IS NULL").isEmpty()
    retained_df = df
    if needs_rewrite:
        evidence_df = join_back(
            expired_df, expired_ips.filter("_held"), ["_ip"], "_rows", "left_semi"
        )
        retained_df = save_table(
            df.filter(~is_expired).union(evidence_df.select(*df.columns)), target_path
        )

    is_after_purge = F.col("after")
    report = (
        df.select(time_col, F.lit(False).alias("after"))
        .union(retained_df.select(time_col, F.lit(True)))
        .groupBy(utc_date(time_col).alias("row_date"))
        .agg(
            F.count_if(~is_after_purge).alias("rows_before"),
            F.count_if(is_after_purge & is_expired).alias("rows_held"),
            F.count_if(is_after_purge).alias("rows_after"),
            F.min(F.when(is_after_purge, time_col)).alias("oldest_time"),
        )
    )
    return PurgeResult(retained_df, needs_rewrite, materialize(report, "purge-report"))
