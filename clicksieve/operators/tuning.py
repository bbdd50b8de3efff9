"""Analyses for tuning rules and limits: rule overlap, percentiles, sampling and backtests."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import asdict, fields
from functools import reduce
from itertools import islice, product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicksieve.functions import rules
from clicksieve.functions.clock import utc_date
from clicksieve.functions.literals import explode_literals, create_literal_df
from clicksieve.operators.counts import flag_windows, with_category_count
from clicksieve.operators.sessions import aggregate_bucket_sessions
from clicksieve.operators.skew import top_n_per_key
from clicksieve.session import materialize
from clicksieve.settings import DEFAULTS, DetectorSettings, RuleLimits

Profile = tuple[int, RuleLimits]

LIMIT_NAMES = tuple(field.name for field in fields(RuleLimits))

# Maximum number of profiles embedded as literals in the query plan per pass over the data.
PROFILES_PER_PASS = 1000

_PER_MILLE = {"p50": 500, "p90": 900, "p99": 990, "p999": 999}


def rule_combinations(
    windows: DataFrame, limits: RuleLimits = DEFAULTS.limits
) -> DataFrame:
    """Count windows and IPs for each of the eight combinations of rule flags."""
    rule_flags = rules.rule_flag_columns(limits)
    ip_counts = (
        windows.withColumns(rule_flags)
        .groupBy(*rule_flags, "ip")
        .agg(
            F.count("*").alias("windows"),
            F.count_if(F.col("events") == 1).alias("single"),
        )
    )
    all_combinations = create_literal_df(
        windows.sparkSession,
        product((False, True), repeat=len(rule_flags)),
        ", ".join(f"{name} boolean" for name in rule_flags),
    )
    return (
        ip_counts.unionByName(all_combinations, allowMissingColumns=True)
        .groupBy(*rule_flags)
        .agg(
            F.sum("windows").alias("windows"),
            F.count("ip").alias("ips"),
            F.sum("single").alias("single_event_windows"),
        )
        .fillna(0)
    )


def compare_detectors(
    events: DataFrame, settings: DetectorSettings = DEFAULTS
) -> DataFrame:
    """Compare sliding-window and bucket detector flag counts for each IP flagged by either."""
    flagged_windows = flag_windows(events, settings.window, settings.limits)
    flagged_totals = with_category_count(
        aggregate_bucket_sessions(events, settings.bucket_minutes, settings.idle_gap)
    ).filter(rules.is_flagged(settings.limits))
    flagged_by = (
        F.when(F.col("flagged_totals") == 0, "sliding_only")
        .when(F.col("flagged_windows") == 0, "bucket_only")
        .otherwise("both")
    )
    return (
        flagged_windows.select("ip", F.lit(True).alias("sliding"))
        .union(flagged_totals.select("ip", F.lit(False)))
        .groupBy("ip")
        .agg(
            F.count_if("sliding").alias("flagged_windows"),
            F.count_if(~F.col("sliding")).alias("flagged_totals"),
        )
        .withColumn("verdict", flagged_by)
    )


def daily_percentiles(windows: DataFrame) -> DataFrame:
    """Compute exact daily percentiles of the three rule metrics.

    Percentiles are derived from a histogram. The metrics are counts, so n events produce only about
    sqrt(n) distinct values, and only those need to be sorted.
    """
    metrics = {
        "events": F.col("events"),
        "categories": F.col("categories"),
        "click_view": rules.clicks_per_view(),
    }
    metric_structs = [
        F.struct(F.lit(name).alias("m"), value.alias("v"))
        for name, value in metrics.items()
    ]
    daily_window = Window.partitionBy("window_date", "measure")
    histogram = (
        windows.select(
            utc_date("window_start").alias("window_date"),
            F.inline(F.array(*metric_structs)).alias("measure", "value"),
        )
        .filter(F.col("value").isNotNull())
        .groupBy("window_date", "measure", "value")
        .count()
        .withColumn("up_to", F.sum("count").over(daily_window.orderBy("value")))
        .withColumn("total", F.sum("count").over(daily_window))
    )
    percentiles = [
        F.min(
            F.when(1000 * F.col("up_to") >= per_mille * F.col("total"), F.col("value"))
        ).alias(name)
        for name, per_mille in _PER_MILLE.items()
    ]
    return histogram.groupBy("window_date", "measure").agg(
        F.sum("count").alias("windows"), *percentiles, F.max("value").alias("max_value")
    )


def sample_by_score(
    windows: DataFrame,
    limits: RuleLimits = DEFAULTS.limits,
    per_score: int = 25,
    seed: int = 0,
) -> DataFrame:
    """Return a stratified sample of `per_score` IPs per rule score, each with a sampling `weight`.

    An IP's score is the maximum over its windows. Sampling uses a hash of the IP and `seed`, so it
    is independent of row order and partitioning.
    """
    ip_scores = materialize(
        windows.groupBy("ip").agg(F.max(rules.score(limits)).alias("score")), "scores"
    )
    strata = ip_scores.groupBy("score").agg(F.count("*").alias("stratum_ips"))
    sampled_ips = top_n_per_key(
        ip_scores, ["score"], [F.xxhash64(F.lit(seed), "ip"), "ip"], per_score
    )
    weight = F.col("stratum_ips") / F.least("stratum_ips", F.lit(per_score))
    return sampled_ips.join(strata, "score").select(
        "ip", "score", "stratum_ips", weight.alias("weight")
    )


def iter_complete_profiles(profiles: DataFrame) -> Iterator[Profile]:
    """Yield `(profile_id, limits)` for each row in which all three limits are non-null."""
    for row in profiles.dropna(subset=LIMIT_NAMES).toLocalIterator():
        yield row.profile_id, RuleLimits(*(row[name] for name in LIMIT_NAMES))


def window_measures(windows: DataFrame) -> DataFrame:
    """Select `ip` and the three rule metrics for each window."""
    return windows.withColumn("click_view", rules.click_view_metric()).select(
        "ip", *rules.METRICS
    )


def peak_measures(metrics: DataFrame) -> DataFrame:
    """Return each IP's maximum metrics, which determine whether it is flagged under any limits."""
    return metrics.groupBy("ip").agg(
        *(F.max(name).alias(name) for name in rules.METRICS)
    )


def evaluate_profiles(
    metrics: DataFrame, profiles: Iterable[Profile], *group_columns: str
) -> DataFrame:
    """Evaluate rows of rule metrics against every profile.

    Rows are first grouped by their metrics and `group_columns` into a `count`, so the cost per
    profile does not grow with traffic volume. The result adds `profile_id`, `flagged` and a
    `by_<rule>` column per rule. Every profile appears, even if only with a `count` of zero.
    """
    placeholder_df = create_literal_df(metrics.sparkSession, [(0,)], "count bigint")
    histogram = (
        metrics.groupBy(*group_columns, *rules.METRICS)
        .count()
        .unionByName(placeholder_df, allowMissingColumns=True)
    )
    schema = ", ".join(f"{name} bigint" for name in ("profile_id", *LIMIT_NAMES))
    profile_rows = (
        (profile_id, *asdict(limits).values()) for profile_id, limits in profiles
    )
    batch_dfs = [histogram.select("*", explode_literals([], schema)).limit(0)]
    while batch := list(islice(profile_rows, PROFILES_PER_PASS)):
        batch_dfs.append(histogram.select("*", explode_literals(batch, schema)))

    limits = F.struct(*LIMIT_NAMES)
    click_view = F.col("click_view")
    return reduce(DataFrame.union, batch_dfs).select(
        "profile_id",
        *group_columns,
        "count",
        rules.is_flagged(limits, click_view).alias("flagged"),
        *(
            fired.alias(f"by_{rule}")
            for rule, fired in rules.evaluate_rules(limits, click_view).items()
        ),
    )


def _count_where(evaluated_df: DataFrame, **conditions: str) -> DataFrame:
    return evaluated_df.groupBy("profile_id").agg(
        *(
            F.sum(F.when(F.expr(condition), F.col("count")).otherwise(0)).alias(name)
            for name, condition in conditions.items()
        )
    )


def count_flags(windows: DataFrame, profiles: Iterable[Profile]) -> DataFrame:
    """Count `windows` and `flagged_windows` for each profile."""
    evaluated_df = evaluate_profiles(window_measures(windows), profiles)
    return _count_where(evaluated_df, windows="true", flagged_windows="flagged")


def rescore(windows: DataFrame, profiles: Iterable[Profile]) -> DataFrame:
    """Count matches per rule, flagged windows and flagged IPs for each profile."""
    metrics = materialize(window_measures(windows), "measures")
    combined_metrics = metrics.withColumn("is_window", F.lit(True)).union(
        peak_measures(metrics).withColumn("is_window", F.lit(False))
    )
    return _count_where(
        evaluate_profiles(combined_metrics, profiles, "is_window"),
        by_event_rate="is_window and by_event_rate",
        by_click_view="is_window and by_click_view",
        by_categories="is_window and by_categories",
        flagged_windows="is_window and flagged",
        flagged_ips="not is_window and flagged",
    )


def backtest(
    windows: DataFrame, labels: DataFrame, profiles: Iterable[Profile]
) -> DataFrame:
    """Compute each profile's confusion matrix, precision and recall against `is_bot` IP labels."""
    known_labels = labels.filter(F.col("is_bot").isNotNull())
    labeled_ips = peak_measures(window_measures(windows)).join(known_labels, "ip")
    return _count_where(
        evaluate_profiles(labeled_ips, profiles, "is_bot"),
        true_positives="flagged and is_bot",
        false_positives="flagged and not is_bot",
        false_negatives="not flagged and is_bot",
        true_negatives="not flagged and not is_bot",
    ).withColumns(
        {
            "precision": F.expr(
                "try_divide(true_positives, true_positives + false_positives)"
            ),
            "recall": F.expr(
                "try_divide(true_positives, true_positives + false_negatives)"
            ),
        }
    )
