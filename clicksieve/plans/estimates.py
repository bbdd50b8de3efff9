"""Approximate queries that trade a small, known error for bounded memory or much less compute."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksieve.functions.addresses import ip_from_lookup_key
from clicksieve.operators import feed, similarity, sketches
from clicksieve.session import save_table, scratch_folder
from clicksieve.settings import DEFAULTS, DetectorSettings
from clicksieve.sources.tables import read_events, read_table


def approx_window_categories(
    spark: SparkSession, data_dir: str, settings: DetectorSettings = DEFAULTS
) -> DataFrame:
    """Evaluate the category rule for each window using an approximate distinct count.

    A sender that fabricates category IDs can make an exact set grow without bound. A sketch has a
    bounded size and is effectively exact for counts near the limit.
    """
    events = read_events(spark, data_dir)
    windows = sketches.estimate_window_categories(
        events, settings.window, settings.limits
    )
    return windows.drop("window_end")


def approx_unique_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a visitor sketch per day and category, then merge them to estimate distinct IPs.

    Distinct counts are not additive, but sketches are mergeable. Reach across any days and
    categories can be estimated with about 1% error without rescanning events. `level` identifies
    each row's grouping level.
    """
    daily_sketches = sketches.visitor_sketches(read_events(spark, data_dir))
    return sketches.visitor_estimates(
        save_table(daily_sketches, scratch_folder(spark, "visitors").path)
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly quantiles of event arrival delay.

    When the upper quantiles exceed the allowed delay, windows close without their late events.
    Each quantile is an observed delay in milliseconds, within 0.05% of the true rank.
    """
    return feed.compute_hourly_delay_quantiles(read_table(spark, data_dir, "ad_events"))


def approx_blocklist_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a Bloom filter of all IPs ever blocklisted and check the traffic against it.

    At about two bytes per IP, the filter fits on every ad server, which then queries the lookup
    only for IPs marked `maybe_listed`. There are no false negatives, and the false positive rate
    is about 0.4%.
    """
    ip = ip_from_lookup_key(F.col("lookup_key"), DEFAULTS.key_prefix).alias("ip")
    blocklisted_ips = read_table(spark, data_dir, "lookup_writes").select(ip).dropna()
    bloom_filter = save_table(
        sketches.build_bloom_filter(blocklisted_ips),
        scratch_folder(spark, "blocklist").path,
    )
    visitors = (
        read_events(spark, data_dir).groupBy("ip").agg(F.count("*").alias("events"))
    )
    return sketches.probe_bloom_filter(visitors, bloom_filter, "ip", "maybe_listed")


def approx_similar_crawlers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of crawler-like IPs that visit nearly the same set of categories.

    Instances of one crawler may run at different times. IPs with 20 or more categories are paired
    if their Jaccard similarity is at least 0.7. Every candidate pair is verified exactly; about
    one in 400 pairs right at the threshold is missed.
    """
    pairs = similarity.build_crawler_graph(read_events(spark, data_dir)).pairs()
    return pairs.select(
        "ip_a", "ip_b", F.col("overlap").alias("shared_categories"), "similarity"
    )
