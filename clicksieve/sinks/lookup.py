"""Lookup tables of expiring entries that tell ad servers which IP addresses to block."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksieve.functions import rules
from clicksieve.functions.addresses import lookup_key
from clicksieve.functions.clock import SECOND
from clicksieve.functions.summaries import format_count_summary
from clicksieve.operators import expiry
from clicksieve.operators.counts import with_category_count
from clicksieve.operators.skew import get_latest_rows
from clicksieve.settings import DEFAULTS, DetectorSettings
from clicksieve.sinks.tables import AppendTable, KeyedTable

_ENTRY_SCHEMA = (
    "write_id bigint, summary string, written_at timestamp, expires_at timestamp"
)


def build_lookup_requests(
    windows: DataFrame, settings: DetectorSettings = DEFAULTS
) -> DataFrame:
    """Build one write request per flagged window aggregate, timestamped at the window end."""
    flagged = with_category_count(windows).filter(rules.is_flagged(settings.limits))
    return flagged.select(
        F.xxhash64("ip", "window_end").alias("write_id"),
        lookup_key(F.col("ip"), settings.key_prefix).alias("lookup_key"),
        format_count_summary().alias("summary"),
        F.col("window_end").alias("written_at"),
        F.lit(settings.lookup_ttl // SECOND).alias("ttl_seconds"),
    )


class LookupTable:
    """The full history of lookup entries. A key's first write wins until it expires."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = AppendTable(spark, path, f"lookup_key string, {_ENTRY_SCHEMA}")

    def read(self) -> DataFrame:
        """Return all entries, including expired ones."""
        return self.table.read()

    def unlisted(self, windows: DataFrame, settings: DetectorSettings) -> DataFrame:
        """Return the windows that have no matching lookup entry."""
        entries = self.read()
        same_key = entries.lookup_key == lookup_key(windows.ip, settings.key_prefix)
        return windows.join(
            entries, same_key & (entries.written_at == windows.window_end), "anti"
        )

    def put(self, requests: DataFrame, commit: int) -> None:
        """Append requests, however late, whose TTL interval overlaps no entry with the same key."""
        bound_exprs = F.min(F.unix_micros("written_at")), F.max(
            F.unix_micros("expires_at")
        )
        # Literal bounds let predicate pushdown skip Parquet files outside the time range.
        bounds = expiry.filter_effective_requests(requests).agg(*bound_exprs).first()
        since, until = (F.timestamp_micros(F.lit(bound)) for bound in bounds)
        existing = self.read().filter(
            (F.col("expires_at") > since) & (F.col("written_at") < until)
        )
        self.table.append(expiry.resolve_first_writes(requests, existing), commit)

    def put_windows(
        self, windows: DataFrame, commit: int, settings: DetectorSettings
    ) -> None:
        """Add entries for flagged window aggregates. Each aggregate must be passed only once."""
        requests = build_lookup_requests(windows, settings)
        if settings.lookup_ttl <= settings.window.slide:
            # An entry expires by the end of the IP's next window, so writes cannot conflict.
            self.table.append(expiry.filter_effective_requests(requests), commit)
        else:
            self.put(requests, commit)


class LatestLookupTable:
    """A last-write-wins lookup table with one entry per IP address."""

    def __init__(
        self, spark: SparkSession, path: str, prefix: str | None = DEFAULTS.key_prefix
    ):
        self.table = KeyedTable(
            spark, path, f"ip string, {_ENTRY_SCHEMA}, writes bigint", ["ip"]
        )
        self.prefix = prefix

    def apply(self, requests: DataFrame, delivery: str) -> None:
        """Upsert requests, once per delivery name. Deliveries may arrive in any order."""
        updates = expiry.get_latest_by_address(requests, self.prefix)
        existing = self.table.read().join(updates, "ip", "left_semi")
        merged = get_latest_rows(
            updates.unionByName(existing),
            ["ip"],
            expiry.write_order(),
            F.sum("writes").alias("total"),
        ).withColumn("writes", F.col("total"))
        self.table.upsert(merged, self.table.log.commit_for(delivery), [delivery])

    def read(self) -> DataFrame:
        """Return the entries, marked `active` if unexpired as of the latest `written_at`."""
        entries = self.table.read()
        max_written_at = self.table.log.read().select(F.max("written_at")).scalar()
        return entries.withColumn("active", F.col("expires_at") > max_written_at)
