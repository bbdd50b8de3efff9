"""Unsupervised models for clustering and anomaly detection."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksieve.functions.clock import add_interval
from clicksieve.operators.counts import counts
from clicksieve.operators.ordered import with_previous
from clicksieve.operators.skew import join_back
from clicksieve.session import materialize, save_table
from clicksieve.settings import DEFAULTS

_COUNT_COLUMNS = ("clicks", "views", "categories")
_FEATURE_COLUMNS = tuple(f"log_{name}" for name in _COUNT_COLUMNS)

# Maximum number of equal-weight replicas per point. Points are split in proportion to their weight.
_WEIGHT_PARTS = 2000


def _log_counts() -> dict[str, Column]:
    return {
        feature: F.log1p(name)
        for feature, name in zip(_FEATURE_COLUMNS, _COUNT_COLUMNS)
    }


def _squared_distance(point: Sequence[Column | float]) -> Column:
    return sum(
        (F.col(name) - point[index]) ** 2 for index, name in enumerate(_FEATURE_COLUMNS)
    )


def cluster_addresses(
    events: DataFrame, centroids_path: str, num_clusters: int = 6, restarts: int = 4
) -> DataFrame:
    """Cluster IPs with k-means on their log-transformed click, view and category counts.

    Returns each IP's `cluster` and its `distance` from that cluster's centroid. The centroids are
    saved as a new table at `centroids_path`.
    """
    totals = events.groupBy("ip").agg(*counts())
    ip_features = materialize(
        totals.withColumns(_log_counts()).select("ip", *_FEATURE_COLUMNS), "points"
    )
    centroids = _fit_centres(ip_features, num_clusters, restarts)
    distances = F.array(*map(_squared_distance, centroids))
    nearest_cluster = F.array_position(distances, F.array_min(distances)) - 1
    assignments = ip_features.withColumn("cluster", nearest_cluster.cast("int"))

    cluster_means = assignments.groupBy("cluster").agg(
        F.count("*").alias("ips"),
        *(F.avg(name).alias(name) for name in _FEATURE_COLUMNS),
    )
    for row in save_table(cluster_means, centroids_path).collect():
        centroids[row.cluster] = [row[name] for name in _FEATURE_COLUMNS]
    assigned_centroid = F.get(F.lit(centroids), F.col("cluster"))
    return assignments.withColumn(
        "distance", F.sqrt(_squared_distance(assigned_centroid))
    )


def _fit_centres(
    ip_features: DataFrame, num_clusters: int, restarts: int
) -> list[list[float]]:
    """Return the centroids of the lowest-cost weighted k-means run over the distinct points."""
    ip_count = ip_features.count()
    if not ip_count:
        return [[0.0] * len(_FEATURE_COLUMNS)]
    # MLlib ignores weights when sampling initial centroids. Splitting high-weight points into
    # replicas restores their sampling probability without changing the cost of any clustering.
    num_replicas = F.ceil(F.col("count") * _WEIGHT_PARTS / ip_count).cast("int")
    points = (
        ip_features.groupBy(*_FEATURE_COLUMNS)
        .count()
        .select(
            array_to_vector(F.array(*_FEATURE_COLUMNS)).alias("features"),
            F.explode(
                F.array_repeat(F.col("count") / num_replicas, num_replicas)
            ).alias("weight"),
        )
    )

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_clusters, seed=seed, weightCol="weight", maxIter=100, tol=1e-3
        ).fit(points)

    points = materialize(points, "weighted-points")
    with ThreadPoolExecutor(restarts) as pool:
        best = min(
            pool.map(fit, range(restarts)), key=lambda model: model.summary.trainingCost
        )
    return sorted(centroid.tolist() for centroid in best.clusterCenters())


def with_anomaly_score(buckets: DataFrame, ridge: float = 0.001) -> DataFrame:
    """Add `anomaly_score`, each row's squared Mahalanobis distance from the mean of all rows.

    The features are log-transformed click, view and category counts. `ridge` is added to each
    variance to keep the covariance matrix invertible when a feature is constant.
    """
    points = materialize(buckets, "buckets").withColumns(_log_counts())
    row_count, means, covariance = points.agg(
        F.count("*"),
        F.array(*map(F.avg, _FEATURE_COLUMNS)),
        F.array(
            *(
                F.array(*(F.covar_pop(row, column) for column in _FEATURE_COLUMNS))
                for row in _FEATURE_COLUMNS
            )
        ),
    ).first()
    score = F.lit(0.0)
    if row_count:
        # With the Cholesky factorization C = L L', the score is the squared norm of inv(L) (x - m).
        lower = np.linalg.cholesky(
            np.array(covariance) + ridge * np.eye(len(_FEATURE_COLUMNS))
        )
        for weights in np.linalg.inv(lower).tolist():
            terms = zip(weights, _FEATURE_COLUMNS, means)
            score += (
                sum(weight * (F.col(name) - mean) for weight, name, mean in terms) ** 2
            )
    return points.select(*buckets.columns, score.alias("anomaly_score"))


def compute_transition_surprisal(
    events: DataFrame, max_gap: timedelta = DEFAULTS.idle_gap
) -> DataFrame:
    """Compute the mean surprisal of each IP's category transitions, in bits per transition.

    A transition is a pair of consecutive records at most `max_gap` apart. The model is a
    first-order Markov chain with add-one smoothing. It counts distinct IPs per transition rather
    than occurrences, so a bot cannot make its own sequence look normal by repeating it.
    """
    record_cols = ["unix_time", "record_id", "category_id"]
    # Duplicate records are adjacent once sorted, so deduplication needs no extra shuffle.
    is_duplicate = F.col("previous") == F.struct(*record_cols)
    pair_keys = ["origin", "category_id"]
    transitions = materialize(
        with_previous(events.select("ip", *record_cols), ["ip"], record_cols)
        .filter(
            ~is_duplicate
            & (F.col("unix_time") <= add_interval("previous.unix_time", max_gap))
        )
        .groupBy("ip", F.col("previous.category_id").alias("origin"), "category_id")
        .agg(F.count("*").alias("moves")),
        "moves",
    )
    num_categories = events.select("category_id").distinct().count()
    pair_counts = materialize(
        transitions.groupBy(*pair_keys).agg(F.count("*").alias("walkers")), "steps"
    )
    origin_totals = pair_counts.groupBy("origin").agg(
        F.sum("walkers").alias("departures"), F.count("*").alias("exits")
    )
    bits = F.log2(
        (F.col("departures") + num_categories) / (F.col("walkers") + 1)
    ).alias("bits")
    model = join_back(pair_counts, origin_totals, ["origin"], "exits").select(
        *pair_keys, "walkers", bits
    )
    return (
        join_back(transitions, model, pair_keys, "walkers")
        .groupBy("ip")
        .agg(
            F.sum("moves").alias("moves"),
            (F.sum(F.col("moves") * F.col("bits")) / F.sum("moves")).alias("surprise"),
        )
    )
