"""Evaluate trained models against holdout labels."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicksieve.models import classifier
from clicksieve.models.classifier import BotModel
from clicksieve.plans import learning, sql
from clicksieve.sources.tables import read_events, read_table
from tests.comparison import assert_same_rows, run_sql
from tests.made_up import collect_sorted_rows


def compute_holdout_roc_auc(scored_df, labels_df) -> float:
    max_scores_df = scored_df.groupBy("ip").agg(F.max("bot_score").alias("score"))
    labeled_scores = collect_sorted_rows(
        max_scores_df.join(labels_df.filter("holdout"), "ip").dropna(),
        "score",
        "is_bot",
    )
    bot_scores, human_scores = (
        np.array([score for score, is_bot in labeled_scores if is_bot == label])
        for label in (True, False)
    )
    return (np.sign(bot_scores[:, None] - human_scores).mean() + 1) / 2


def compute_best_kmeans_cost(points: np.ndarray, num_clusters: int) -> float:
    """Return the lowest within-cluster sum of squares across 30 k-means++ runs."""
    rng, costs = np.random.default_rng(0), []

    def compute_squared_distances(centroids):
        return ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)

    for _ in range(30):
        centroids = [rng.choice(points)]
        while len(centroids) < num_clusters:
            min_squared_distances = compute_squared_distances(centroids).min(axis=1)
            centroids.append(
                rng.choice(
                    points, p=min_squared_distances / min_squared_distances.sum()
                )
            )
        for _ in range(50):
            assignments = compute_squared_distances(centroids).argmin(axis=1)
            centroids = [
                points[assignments == cluster].mean(axis=0)
                for cluster in set(assignments)
            ]
        costs.append(compute_squared_distances(centroids).min(axis=1).sum())
    return min(costs)


def test_classifier_ranks_holdout_bots_above_humans(spark, sample_dir):
    labels_df = read_table(spark, sample_dir, "ip_labels")
    scored_df = learning.bot_classifier(spark, sample_dir)
    roc_auc = compute_holdout_roc_auc(scored_df, labels_df)
    assert roc_auc >= 0.85
    assert classifier.evaluate_holdout(scored_df, labels_df).roc_area == pytest.approx(
        roc_auc
    )

    valid_prediction_filter = (
        "bot_score between 0 and 1 and predicted_bot = (bot_score >= 0.5)"
    )
    expected_sql = f"""WITH {sql.EVENTS}
        SELECT DISTINCT ip, is_bot IS NOT NULL AND NOT holdout AS trained_on
        FROM e LEFT JOIN ip_labels USING (ip)"""
    assert_same_rows(
        scored_df.filter(valid_prediction_filter).select("ip", "trained_on"),
        run_sql(expected_sql, sample_dir),
    )


def fit_and_score(events_df, labels_df) -> list[float]:
    features_df = classifier.build_address_features(events_df)
    return [
        row[0]
        for row in collect_sorted_rows(
            BotModel.fit(features_df, labels_df).score(features_df), "bot_score"
        )
    ]


def test_scores_are_independent_of_ip_strings_and_holdout_labels(spark, awkward_dir):
    events_df = read_events(spark, awkward_dir)
    labels_df = read_table(spark, awkward_dir, "ip_labels")
    flipped_labels_df = labels_df.withColumn(
        "is_bot", F.col("is_bot") != F.col("holdout")
    )
    hashed_ip_dfs = (
        df.withColumn("ip", F.md5("ip")) for df in (events_df, flipped_labels_df)
    )
    assert fit_and_score(*hashed_ip_dfs) == pytest.approx(
        fit_and_score(events_df, labels_df), abs=1e-6
    )


@pytest.mark.parametrize("only", ["is_bot", "not is_bot", "false"])
def test_scores_are_constant_without_both_classes(spark, awkward_dir, only):
    labels_df = read_table(spark, awkward_dir, "ip_labels").filter(only)
    assert set(fit_and_score(read_events(spark, awkward_dir), labels_df)) == {0.5}


def test_model_trained_on_registry_detects_bots_in_streaming_windows(spark, sample_dir):
    scored_df = learning.stream_model_scoring(spark, sample_dir)
    assert (
        compute_holdout_roc_auc(scored_df, read_table(spark, sample_dir, "ip_labels"))
        >= 0.8
    )
    closed_windows_sql = f"""WITH {sql.EVENTS}, {sql.WINDOWS}
        SELECT ip, make_timestamp(w) AS window_start, events, clicks, categories
        FROM windows WHERE {sql.CLOSED}"""
    valid_df = scored_df.filter("bot_score between 0 and 1").drop("bot_score")
    assert_same_rows(valid_df, run_sql(closed_windows_sql, sample_dir))


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_clusters_converge_with_near_optimal_cost(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    clustered_df = learning.behaviour_clusters(spark, data_dir)
    expected_sql = f"""WITH {sql.EVENTS}
        SELECT ip, ln(1 + clicks) AS log_clicks, ln(1 + views) AS log_views,
               ln(1 + categories) AS log_categories
        FROM (SELECT ip, {sql.COUNTS} FROM e GROUP BY ip)"""
    assert_same_rows(
        clustered_df.drop("cluster", "distance"), run_sql(expected_sql, data_dir)
    )

    rows = np.array(collect_sorted_rows(clustered_df.drop("ip")))
    points = rows[:, :3]
    assignments = rows[:, 3].astype(int)
    distances = rows[:, 4]
    centroids = np.array(
        [points[assignments == cluster].mean(axis=0) for cluster in range(6)]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(rows)), assignments]
    )
    assert (centroid_distances.argmin(axis=1) == assignments).mean() >= 0.99
    assert (distances**2).sum() <= 1.15 * compute_best_kmeans_cost(points, 6)
