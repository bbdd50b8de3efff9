"""Label propagation over the bipartite graph of IPs and the categories they click."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicksieve.models.labels import get_training_labels
from clicksieve.operators.events import is_click
from clicksieve.operators.skew import join_back
from clicksieve.session import cached, materialize

# Maximum number of category scores to broadcast. Each row holds two numbers.
BROADCAST_CATEGORIES = 2_000_000

_UNDECIDED = 0.5


def propagate_suspicion(
    events: DataFrame, labels: DataFrame, iterations: int = 10
) -> DataFrame:
    """Return a `score` from 0 to 1 for each IP with clicks; `known` marks IPs with training labels.

    Labelled IPs are fixed at 1 (bot) or 0, and unlabelled IPs start at 0.5. Each iteration sets
    every category's score to the click-weighted mean of its IPs' scores, then sets every
    unlabelled IP's score to the click-weighted mean of its categories' scores.

    Edges of unlabelled IPs are repartitioned by IP once, and an IP has at most one edge per
    category. As long as the category scores are small enough to broadcast, each iteration
    shuffles only per-category sums.
    """
    edges = materialize(
        events.filter(is_click())
        .groupBy("ip", "category_id")
        .agg(F.count("*").alias("weight"))
        .join(get_training_labels(labels), "ip", "left")
        .select(
            "ip", "category_id", "weight", F.col("is_bot").cast("double").alias("score")
        ),
        "click-edges",
    )
    weight, score = F.col("weight"), F.col("score")
    mean_score = (F.sum(weight * score) / F.sum(weight)).alias("score")
    labelled = edges.filter(score.isNotNull())
    seed_scores = labelled.groupBy("category_id").agg(
        F.sum(weight).alias("weight"), mean_score
    )
    unlabelled = (
        edges.filter(score.isNull())
        .drop("score")
        .repartition("ip")
        .sortWithinPartitions("ip")
    )
    can_broadcast = (
        edges.select("category_id").distinct().count() <= BROADCAST_CATEGORIES
    )

    def with_category_scores(scored: DataFrame) -> DataFrame:
        by_category = scored.drop("ip").unionByName(seed_scores).groupBy("category_id")
        if can_broadcast:
            return unlabelled.join(
                F.broadcast(by_category.agg(mean_score)), "category_id"
            )
        scores = materialize(
            by_category.agg(mean_score, F.count("*").alias("edges")), "scores"
        )
        return join_back(unlabelled, scores, ["category_id"], "edges").drop("edges")

    ip_window = Window.partitionBy("ip")
    ip_score = F.sum(weight * score).over(ip_window) / F.sum(weight).over(ip_window)
    with cached(seed_scores), cached(unlabelled):
        scored = unlabelled.withColumn("score", F.lit(_UNDECIDED))
        for _ in range(iterations):
            scored = with_category_scores(scored).withColumn("score", ip_score)
        all_edges = labelled.withColumn("known", F.lit(True)).unionByName(
            scored.withColumn("known", F.lit(False))
        )
        scores_by_ip = all_edges.groupBy("ip", "known").agg(F.max(score).alias("score"))
        return materialize(scores_by_ip, "suspicion")
