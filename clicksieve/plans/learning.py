"""Model training and scoring queries over the stored tables."""

from __future__ import annotations

import logging
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksieve.functions.literals import create_literal_df
from clicksieve.models import classifier, unsupervised
from clicksieve.models.classifier import BotModel, Features
from clicksieve.models.labels import get_training_labels
from clicksieve.models.limits import fit_limits
from clicksieve.models.propagation import propagate_suspicion
from clicksieve.operators.counts import (
    count_buckets,
    count_windows,
    with_category_count,
)
from clicksieve.operators.versions import current_windows
from clicksieve.plans import sql
from clicksieve.session import materialize, save_table, scratch_folder
from clicksieve.settings import DEFAULTS, DetectorSettings
from clicksieve.sources.tables import read_events, read_table, stream_table
from clicksieve.streaming.scoring import ScoredWindows

log = logging.getLogger(__name__)


def bot_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on labelled IPs, then save it, reload it and score every IP.

    Combining features catches bots that stay below each individual threshold. `bot_score` ranges
    from 0 to 1 and uses only behavioural features. Holdout metrics are logged and saved alongside
    the model.
    """
    scratch_dir = scratch_folder(spark, "classifier")
    labels = read_table(spark, data_dir, "ip_labels")
    lazy_features = classifier.build_address_features(read_events(spark, data_dir))
    features = Features(
        materialize(lazy_features.rows, "features"), lazy_features.names
    )

    BotModel.fit(features, labels).save((scratch_dir / "model").path)
    predictions = (
        BotModel.load((scratch_dir / "model").path)
        .score(features)
        .select("ip", "bot_score")
    )
    scores = save_table(predictions, (scratch_dir / "scores").path)

    metrics = classifier.evaluate_holdout(scores, labels)
    log.info("the classifier in %s has %s", scratch_dir.path, metrics)
    save_table(
        create_literal_df(spark, [astuple(metrics)], metrics.SCHEMA),
        (scratch_dir / "quality").path,
    )
    return scores.join(get_training_labels(labels), "ip", "left").select(
        "ip",
        F.col("is_bot").isNotNull().alias("trained_on"),
        "bot_score",
        (F.col("bot_score") >= classifier.BOT_THRESHOLD).alias("predicted_bot"),
    )


def stream_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the stored registry, then score the windows of the event stream as they close.

    This replaces the binary rule flag with a continuous `bot_score`. The model uses only window
    counts as features, so it can be trained from the registry without the raw events.
    """
    scratch_dir = scratch_folder(spark, "scoring")
    model_path, output_path, checkpoint_path = (
        (scratch_dir / name).path for name in ("model", "scores", "checkpoint")
    )
    windows = with_category_count(
        current_windows(read_table(spark, data_dir, "window_registry"))
    )
    labels = read_table(spark, data_dir, "ip_labels")
    BotModel.fit(classifier.build_window_features(windows), labels).save(model_path)

    job = ScoredWindows(spark, output_path, checkpoint_path, model_path)
    job.run(stream_table(spark, data_dir, "ad_events"))
    return job.table.read()


def learned_rule_limits(
    spark: SparkSession, data_dir: str, settings: DetectorSettings = DEFAULTS
) -> DataFrame:
    """Grid-search the three rule thresholds on the training labels and evaluate them on holdout.

    Unlike a model, tuned thresholds keep every flag easy to explain. Returns the single row with
    the best training F1 among the 36,000 combinations in `models.limits.PARAM_GRID`.
    """
    windows = count_windows(read_events(spark, data_dir), settings.window)
    return fit_limits(windows, read_table(spark, data_dir, "ip_labels"))


LEARNED_RULE_LIMITS_SQL = f"""
WITH {sql.EVENTS}, {sql.WINDOWS},
peaks AS (
    SELECT is_bot, holdout, max(events) AS events, max(clicks // greatest(views, 1)) AS ratio,
           max(categories) AS categories
    FROM windows JOIN ip_labels USING (ip) WHERE is_bot IS NOT NULL GROUP BY ip, is_bot, holdout),
grid AS (
    SELECT a::INT AS event_rate, b::INT AS click_view_rate, c::INT AS categories_rate
    FROM range(25, 1001, 25) x(a), range(1, 31) y(b), range(1, 31) z(c)),
judged AS (
    SELECT grid.*, holdout, is_bot::INT AS bot,
           (events > event_rate OR ratio > click_view_rate
            OR categories > categories_rate)::INT AS hit
    FROM grid LEFT JOIN peaks ON true)
SELECT event_rate, click_view_rate, categories_rate,
       2 * {sql.sum_or_zero("hit * bot", "NOT holdout")}
           / greatest({sql.sum_or_zero("hit + bot", "NOT holdout")}, 1) AS train_f1,
       2 * {sql.sum_or_zero("hit * bot", "holdout")}
           / greatest({sql.sum_or_zero("hit + bot", "holdout")}, 1) AS holdout_f1
FROM judged GROUP BY 1, 2, 3 ORDER BY train_f1 DESC, 1 DESC, 2 DESC, 3 DESC LIMIT 1"""


def behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each IP to one of six behavioural clusters and save the centroids.

    Clustering is unsupervised, so a small, isolated cluster can reveal a type of bot that has not
    been labelled yet. `distance` is the distance from the IP to its cluster centroid.
    """
    centroids_path = scratch_folder(spark, "cluster-centres").path
    return unsupervised.cluster_addresses(read_events(spark, data_dir), centroids_path)


def bucket_anomaly_scores(
    spark: SparkSession, data_dir: str, settings: DetectorSettings = DEFAULTS
) -> DataFrame:
    """Score each IP's time buckets by squared Mahalanobis distance from the mean bucket.

    No labels or thresholds are needed. The score accounts for the covariance of log-scaled click,
    view and category counts, so an unusual mix stands out even if no single count is large.
    """
    buckets = count_buckets(read_events(spark, data_dir), settings.bucket_minutes).drop(
        "events"
    )
    return unsupervised.with_anomaly_score(buckets)


BUCKET_ANOMALY_SCORES_SQL = f"""
WITH {sql.EVENTS}, {sql.BUCKETS},
centred AS (
    SELECT *, ln(1 + clicks) - avg(ln(1 + clicks)) OVER () AS x,
           ln(1 + views) - avg(ln(1 + views)) OVER () AS y,
           ln(1 + categories) - avg(ln(1 + categories)) OVER () AS z
    FROM buckets),
spread AS (
    SELECT avg(x * x) + 0.001 AS xx, avg(y * y) + 0.001 AS yy, avg(z * z) + 0.001 AS zz,
           avg(x * y) AS xy, avg(x * z) AS xz, avg(y * z) AS yz
    FROM centred)
SELECT ip, make_timestamp(b) AS bucket_start, clicks, views, categories,
       (x * x * (yy * zz - yz * yz) + y * y * (xx * zz - xz * xz) + z * z * (xx * yy - xy * xy)
        + 2 * x * y * (xz * yz - xy * zz) + 2 * x * z * (xy * yz - xz * yy)
        + 2 * y * z * (xy * xz - xx * yz))
       / (xx * (yy * zz - yz * yz) + xy * (xz * yz - xy * zz) + xz * (xy * yz - xz * yy))
           AS anomaly_score
FROM centred, spread"""


def category_path_surprise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each IP's category transitions against the transition probabilities of all IPs.

    Humans tend to follow common navigation paths, unlike crawlers and random clickers. `surprise`
    is the mean surprisal in bits per transition, and `moves` is the number of transitions.
    """
    return unsupervised.compute_transition_surprisal(read_events(spark, data_dir))


CATEGORY_PATH_SURPRISE_SQL = f"""
WITH {sql.EVENTS},
made AS (
    SELECT ip, lag(category_id) OVER path AS a, category_id AS b FROM (SELECT DISTINCT * FROM e)
    WINDOW path AS (PARTITION BY ip ORDER BY t, record_id)
    QUALIFY t - lag(t) OVER path <= {sql.WINDOW}),
model AS (
    SELECT a, b, (count(DISTINCT ip) + 1) / (sum(count(DISTINCT ip)) OVER (PARTITION BY a)
           + (SELECT count(DISTINCT category_id) FROM e)) AS p
    FROM made GROUP BY a, b)
SELECT ip, count(*) AS moves, avg(log2(1 / p)) AS surprise
FROM made JOIN model USING (a, b) GROUP BY ip"""


def suspicion_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each IP that has clicks by label propagation through shared categories.

    Bots tend to click the same categories. After ten iterations, `score` (0 to 1) ranks the IPs
    without a training label (`known` is false) for review. Holdout labels are not used.
    """
    labels = read_table(spark, data_dir, "ip_labels")
    return propagate_suspicion(read_events(spark, data_dir), labels)


SUSPICION_PROPAGATION_SQL = f"""
WITH RECURSIVE {sql.EVENTS},
spread AS (
    SELECT 0 AS step, ip, category_id, is_bot::DOUBLE AS verdict, coalesce(verdict, 0.5) AS score
    FROM e LEFT JOIN (FROM ip_labels WHERE NOT holdout) USING (ip) WHERE click
    UNION ALL
    SELECT step + 1, ip, category_id, verdict, coalesce(verdict, avg(mean) OVER (PARTITION BY ip))
    FROM (SELECT *, avg(score) OVER (PARTITION BY category_id) AS mean FROM spread WHERE step < 10))
SELECT ip, verdict IS NOT NULL AS known, max(score) AS score
FROM spread WHERE step = 10 GROUP BY ip, known"""
