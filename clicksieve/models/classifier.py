"""Bot classifier that scores IP addresses or windows.

Features are behavioural only; the IP string itself is never used as a feature.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import PolynomialExpansion
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksieve.functions.clock import bucket_start
from clicksieve.functions.literals import create_literal_df
from clicksieve.models.labels import get_holdout_labels, get_training_labels
from clicksieve.operators.counts import counts
from clicksieve.operators.skew import join_back
from clicksieve.session import cached
from clicksieve.settings import DEFAULTS

BOT_THRESHOLD = 0.5


@dataclass(frozen=True)
class Features:
    """A DataFrame with an `ip` column, and the names of its numeric feature columns."""

    rows: DataFrame
    names: tuple[str, ...]

    def vectors(self) -> DataFrame:
        """Add a `features` vector with the degree-2 polynomial expansion of the feature columns.

        The interaction terms let a linear model separate bot types that lie on opposite sides of
        human traffic in feature space, such as click bots and crawlers.
        """
        raw_vector = array_to_vector(F.array(*self.names).cast("array<double>"))
        expansion = PolynomialExpansion(
            degree=2, inputCol="_plain", outputCol="features"
        )
        return expansion.transform(self.rows.withColumn("_plain", raw_vector)).drop(
            "_plain"
        )


def _smoothed_share(count: Column, total: Column) -> Column:
    """Return a Laplace-smoothed ratio, which stays near 0.5 when there are few events."""
    return (count + 1) / (total + 2)


def build_address_features(
    events: DataFrame, minutes: int = DEFAULTS.bucket_minutes
) -> Features:
    """Build per-IP features for volume, intensity, click share, category variety and pace."""
    seconds = F.unix_seconds("unix_time")
    buckets = events.groupBy("ip", bucket_start("unix_time", minutes)).agg(
        *counts(), (F.max(seconds) - F.min(seconds)).alias("busy_seconds")
    )
    total_events = F.sum("events")
    features = {
        "volume": F.log(total_events),
        "presence": F.log(F.count("*")),
        "intensity": F.log(F.max("events")),
        "reach": F.log(F.max("categories")),
        "click_share": _smoothed_share(F.sum("clicks"), total_events),
        "variety": _smoothed_share(F.sum("categories"), total_events),
        "pace": F.log1p(F.sum("busy_seconds") / total_events),
    }
    rows = buckets.groupBy("ip").agg(
        *(expr.alias(name) for name, expr in features.items())
    )
    return Features(rows, tuple(features))


def build_window_features(windows: DataFrame) -> Features:
    """Build features from each window's counts. Supports batch and streaming DataFrames."""
    features = {
        "intensity": F.log1p(F.greatest("events", F.lit(0))),
        "reach": F.log1p("categories"),
        "click_share": _smoothed_share(F.col("clicks"), F.greatest("events", F.lit(0))),
        "variety": _smoothed_share(F.col("categories"), F.greatest("events", F.lit(0))),
    }
    return Features(windows.withColumns(features), tuple(features))


class BotModel:
    """Logistic regression classifier. Uses no sampling, so scores don't depend on partitioning."""

    def __init__(self, model: LogisticRegressionModel) -> None:
        self._model = model

    @classmethod
    def fit(cls, features: Features, labels: DataFrame) -> BotModel:
        """Fit on the training labels, weighting each IP equally regardless of its row count.

        If the training data lacks either class, the model scores every row 0.5.
        """
        row_counts = (
            features.rows.groupBy("ip").count().join(get_training_labels(labels), "ip")
        )
        training_data = join_back(features.rows, row_counts, ["ip"], "count").select(
            *features.names,
            F.col("is_bot").cast("double").alias("label"),
            (1 / F.col("count")).alias("weight"),
        )
        estimator = LogisticRegression(
            weightCol="weight", regParam=0.003, maxIter=50, tol=1e-4
        )
        with cached(training_data):
            if training_data.select("label").distinct().count() < 2:
                training_data = create_literal_df(
                    labels.sparkSession, [(0, 1), (1, 1)], "label double, weight double"
                ).withColumns({name: F.lit(0.0) for name in features.names})
            return cls(estimator.fit(Features(training_data, features.names).vectors()))

    @classmethod
    def load(cls, path: str) -> BotModel:
        return cls(LogisticRegressionModel.load(path))

    def save(self, path: str) -> None:
        self._model.save(path)

    def score(self, features: Features) -> DataFrame:
        """Add `bot_score`, the predicted probability of being a bot, to each row."""
        return self._model.transform(features.vectors()).select(
            *features.rows.columns, vector_to_array("probability")[1].alias("bot_score")
        )


@dataclass(frozen=True)
class EvaluationMetrics:
    """Classification metrics on the holdout set. Undefined metrics are None."""

    SCHEMA = (
        "bots bigint, others bigint, precision double, recall double, roc_area double"
    )

    bots: int
    others: int
    precision: float | None
    recall: float | None
    roc_area: float | None


def evaluate_holdout(scored: DataFrame, labels: DataFrame) -> EvaluationMetrics:
    """Evaluate `bot_score` against the holdout labels, using each IP's maximum score."""
    labelled_scores = (
        scored.groupBy("ip")
        .agg(F.max("bot_score").alias("bot_score"))
        .join(get_holdout_labels(labels), "ip")
        .withColumn("label", F.col("is_bot").cast("double"))
    )
    is_bot = F.col("is_bot")
    predicted_bot = F.col("bot_score") >= BOT_THRESHOLD
    true_positives = F.count_if(is_bot & predicted_bot)
    with cached(labelled_scores):
        bot_count, non_bot_count, precision, recall = labelled_scores.agg(
            F.count_if(is_bot),
            F.count_if(~is_bot),
            F.try_divide(true_positives, F.count_if(predicted_bot)),
            F.try_divide(true_positives, F.count_if(is_bot)),
        ).first()
        # By default the ROC curve is downsampled to 1,000 bins, which makes the AUC approximate.
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="bot_score", numBins=0
        )
        roc_auc = (
            evaluator.evaluate(labelled_scores) if bot_count and non_bot_count else None
        )
    return EvaluationMetrics(bot_count, non_bot_count, precision, recall, roc_auc)
