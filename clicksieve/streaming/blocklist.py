"""A change feed of additions and removals that keeps ad server blocklists up to date."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksieve.functions import rules
from clicksieve.functions.clock import DAY, add_interval
from clicksieve.operators.counts import accumulate_windows, with_category_count
from clicksieve.session import SMALL_SPLIT_CONF
from clicksieve.settings import DEFAULTS, DetectorSettings
from clicksieve.sinks.tables import AppendTable
from clicksieve.streaming.job import AppendingJob


class FlaggedWindows(AppendingJob):
    """Appends the IP and end time of each flagged window when it closes."""

    name = "flagged-windows"
    schema = "ip string, window_end timestamp"

    def conf(self) -> dict[str, str]:
        return SMALL_SPLIT_CONF

    def plan(self, events: DataFrame) -> DataFrame:
        windows = accumulate_windows(self.watermarked(events), self.settings.window)
        flagged = with_category_count(windows).filter(
            rules.is_flagged(self.settings.limits)
        )
        return flagged.select(*self.table.schema.names)


class BlocklistFeed:
    """Blocklists an IP for `period` of event time after each flagged window and logs `changes`.

    Expiry follows the stream's watermark. Open windows and the blocklist are checkpointed.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        settings: DetectorSettings = DEFAULTS,
        period: timedelta = DAY,
    ) -> None:
        self.period = period
        self.flags = FlaggedWindows(spark, f"{output}/flags", checkpoint, settings)
        self.listed = self.flags.carried("listed", "ip string")
        self.changes = AppendTable(
            spark, f"{output}/changes", "delivery_date date, ip string, change string"
        )

    def run(self, events: DataFrame, labels: DataFrame, delivery_date: date) -> None:
        """Process the available events and append the blocklist changes, once per delivery date.

        IPs whose `is_bot` is false in `labels` are never blocklisted.
        """
        self.flags.run(events)
        commit_id = delivery_date.toordinal()
        if self.changes.has(commit_id):
            return
        is_recent = F.col("window_end") > add_interval(
            self.flags.watermark(), -self.period
        )
        flagged_ips = self.flags.table.read().filter(is_recent).select("ip").distinct()
        previous_ips = self.listed.before(commit_id)
        current_ips = self.listed.save(
            flagged_ips.join(labels.filter("NOT is_bot"), "ip", "anti"), commit_id
        )
        changes = (
            current_ips.selectExpr("ip", "'add' AS change")
            .union(previous_ips.selectExpr("ip", "'remove'"))
            .groupBy("ip")
            .agg(F.min("change").alias("change"), F.count("*").alias("lists"))
            .filter("lists = 1")
        )
        self.changes.append(
            changes.withColumn("delivery_date", F.lit(delivery_date)), commit_id
        )
