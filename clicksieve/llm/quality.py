"""A document quality classifier trained with co-training.

Two logistic regression models use different feature views: document content and page metadata. In
each round Spark scores all unlabelled documents with both, and each model's most confident
predictions are added to the other's training set (Blum and Mitchell, "Combining labeled and
unlabeled data with co-training", 1998). Confidence is calibrated on held-out ground-truth labels,
so an uninformative view produces no pseudo-labels.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksieve.llm.blocks import to_matrix, sanitize_text
from clicksieve.llm.logistic import LinearModel, fit_calibration, fit_logistic
from clicksieve.llm.quality_features import RIDGE_PENALTIES, build_feature_columns
from clicksieve.session import materialize

VIEWS = ("content", "metadata")
_FOLDS = 3
# Predictions share a confidence bin if their log odds are within about one percent.
_BINS_PER_DOUBLING = 64


@dataclass(frozen=True)
class CoTrainingSettings:
    """Training settings. Each model uses at most `max_labelled + 2 * rounds * per_round` rows."""

    # Labelled documents are downsampled to this limit by a hash of their ids.
    max_labelled: int = 20_000
    rounds: int = 3
    # Approximate number of pseudo-labels per view per round, capped at half the number of
    # ground-truth labels. The quota is split to match the ground-truth class distribution.
    per_round: int = 2_000
    # Minimum calibrated probability for a pseudo-label.
    confidence: float = 0.95


@dataclass(frozen=True)
class QualityModel:
    """The calibrated model of each view, and the model that combines their log odds."""

    category_cols: tuple[str, ...]
    views: dict[str, LinearModel]
    combination: LinearModel
    # Number of pseudo-labels each view produced for the other, per round.
    exchanged: tuple[dict[str, int], ...]


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: CoTrainingSettings = CoTrainingSettings(),
    *,
    category_cols: Sequence[str] = ("source", "lang"),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Train on the documents that `labels` rates 1 (good) or 0 (bad), plus the unlabelled ones.

    A document counts as unlabelled if its labels are null, other numbers or conflicting. Rows with
    a null id or no words are ignored, and duplicate rows are not removed. With no labels at all,
    the model predicts 0.5. The texts are read once and never shuffled.
    """
    feature_cols = build_feature_columns(text_col, category_cols)
    features_df = materialize(
        docs.filter(F.col(id_col).isNotNull() & _has_word(text_col)).select(
            F.col(id_col).alias("id"),
            *(feature_cols[view].alias(view) for view in VIEWS),
        ),
        "quality-features",
    )
    label = F.col(label_col).try_cast("double")
    valid_labels_df = (
        labels.filter(label.isin(0, 1))
        .groupBy(F.col(id_col).alias("id"))
        .agg(F.avg(label).alias("label"))
        .filter("label IN (0, 1)")
    )
    features_df = materialize(
        features_df.join(valid_labels_df, "id", "left"), "quality-examples"
    )
    labelled = _sample(features_df.filter("label IS NOT NULL"), settings.max_labelled)
    unlabelled_df = features_df.filter("label IS NULL")

    pseudo_labelled = (
        labelled.drop_columns("fold")
        .slice(0, 0)
        .append_column("teacher", pa.array([], "str"))
    )
    fits = {view: _fit_view(view, labelled, pseudo_labelled) for view in VIEWS}
    pseudo_label_counts = []
    for _ in range(settings.rounds if len(labelled) else 0):
        used_ids_df = docs.sparkSession.createDataFrame(
            pseudo_labelled.select(["id"]).combine_chunks()
        )
        # Safe to broadcast: `used_ids_df` has at most 2 * rounds * per_round rows.
        candidates_df = unlabelled_df.join(F.broadcast(used_ids_df), "id", "left_anti")
        models = {view: fits[view][0] for view in VIEWS}
        new_rows = (
            _select_pseudo_labels(candidates_df, models, labelled, settings)
            .toArrow()
            .cast(pseudo_labelled.schema)
        )
        if not len(new_rows):
            break
        pseudo_label_counts.append(
            {view: new_rows["teacher"].to_pylist().count(view) for view in VIEWS}
        )
        pseudo_labelled = pa.concat_tables([pseudo_labelled, new_rows])
        fits = {view: _fit_view(view, labelled, pseudo_labelled) for view in VIEWS}

    oof_log_odds = np.column_stack([fits[view][1] for view in VIEWS])
    combination = fit_calibration(oof_log_odds, labelled["label"].to_numpy())
    models = {view: fits[view][0] for view in VIEWS}
    return QualityModel(
        tuple(category_cols), models, combination, tuple(pseudo_label_counts)
    )


def _fit_view(
    view: str, labelled: pa.Table, pseudo_labelled: pa.Table
) -> tuple[LinearModel, np.ndarray]:
    """Return a view's calibrated model and calibrated out-of-fold log odds for `labelled`."""
    from_other_view = pseudo_labelled.filter(pc.field("teacher") != view)
    ridge = RIDGE_PENALTIES[view]
    n_labelled = len(labelled)
    features = np.vstack(
        [to_matrix(table[view], len(ridge)) for table in (labelled, from_other_view)]
    )
    targets = np.concatenate(
        [table["label"].to_numpy() for table in (labelled, from_other_view)]
    )
    folds = np.concatenate(
        [labelled["fold"].to_numpy(), np.full(len(from_other_view), -1)]
    )

    oof_log_odds = np.zeros((n_labelled, 1))
    models = []
    for fold in range(_FOLDS):
        is_held_out = folds == fold
        models.append(
            fit_logistic(features[~is_held_out], targets[~is_held_out], ridge)
        )
        oof_log_odds[is_held_out[:n_labelled], 0] = models[-1].log_odds(
            features[is_held_out]
        )
    calibration = fit_calibration(oof_log_odds, targets[:n_labelled])
    averaged_model = LinearModel(
        np.mean([model.weights for model in models], axis=0),
        np.mean([model.bias for model in models]),
        # Clip features to the training range so length cannot dominate a very long text's score.
        *((features.min(axis=0), features.max(axis=0)) if n_labelled else ()),
    )
    return averaged_model.rescaled(calibration), calibration.log_odds(oof_log_odds)


def _uniform_hash() -> Column:
    """Hash each id to a deterministic, uniformly distributed value in [0, 1)."""
    return F.pmod(F.xxhash64("id"), F.lit(1 << 53)) / (1 << 53)


def _sample(df: DataFrame, size: int) -> pa.Table:
    """Sample approximately `size` rows, never more, and assign each a cross-validation `fold`."""
    # Filter before the limit so that each partition does not send `size` rows of its own.
    sampled_df = (
        df.filter(_uniform_hash() < size / max(df.count(), 1))
        .orderBy(_uniform_hash(), "id")
        .limit(size)
    )
    return sampled_df.withColumn("fold", F.pmod(F.hash("id"), F.lit(_FOLDS))).toArrow()


def _select_pseudo_labels(
    candidates_df: DataFrame,
    models: dict[str, LinearModel],
    labelled: pa.Table,
    settings: CoTrainingSettings,
) -> DataFrame:
    """Select each view's highest-confidence candidates, labelled with that view's prediction.

    A histogram of prediction confidence gives the lowest bin needed to fill each quota and the
    fraction of that bin to sample, so tasks emit only about as many rows as are needed.
    """
    min_log_odds = math.log(settings.confidence / (1 - settings.confidence))
    log_odds = (
        F.struct(F.lit(view), _log_odds(models[view], F.col(view))) for view in VIEWS
    )
    predictions_df = (
        candidates_df.select(
            "id", *VIEWS, F.inline(F.array(*log_odds)).alias("teacher", "odds")
        )
        .filter(F.abs("odds") >= min_log_odds)
        .withColumn("label", (F.col("odds") > 0).cast("double"))
        .withColumn("grade", F.floor(_BINS_PER_DOUBLING * F.log2(1 + F.abs("odds"))))
    )
    n_per_view = min(settings.per_round, math.ceil(len(labelled) / 2))
    n_positive = round(n_per_view * pc.mean(labelled["label"]).as_py())
    quotas = {
        (view, label): n
        for view in VIEWS
        for label, n in [(1, n_positive), (0, n_per_view - n_positive)]
    }

    cutoffs = {}
    histogram = predictions_df.groupBy("teacher", "label", "grade").count().collect()
    for view, label, confidence_bin, count in sorted(histogram, reverse=True):
        if quotas[view, label] > 0:
            cutoffs[view, label] = confidence_bin + max(
                0, 1 - quotas[view, label] / count
            )
            quotas[view, label] -= count
    is_selected = F.lit(False)
    rank = F.col("grade") + _uniform_hash()
    for (view, label), cutoff in cutoffs.items():
        is_selected |= (
            (F.col("teacher") == view) & (F.col("label") == label) & (rank >= cutoff)
        )
    selected_df = (
        predictions_df.filter(is_selected)
        .orderBy(_uniform_hash(), "teacher")
        .limit(len(VIEWS) * n_per_view)
    )
    return selected_df.select("id", *VIEWS, "label", "teacher")


def _log_odds(model: LinearModel, features: Column) -> Column:
    params = np.column_stack(np.broadcast_arrays(model.weights, model.low, model.high))
    sql_rows = (", ".join(f"'{value}'" for value in row) for row in params.tolist())
    terms = F.expr(f"array(array({'), array('.join(sql_rows)}))").cast(
        "array<array<double>>"
    )
    products = F.zip_with(
        features, terms, lambda x, t: t[0] * F.least(F.greatest(x, t[1]), t[2])
    )
    return F.aggregate(products, F.lit(float(model.bias)), lambda acc, x: acc + x)


def _has_word(text_col: str) -> Column:
    return sanitize_text(text_col).rlike(r"\S")


def _probabilities(model: QualityModel, text_col: str) -> dict[str, Column]:
    feature_cols = build_feature_columns(text_col, model.category_cols)
    log_odds = {
        view: _log_odds(model.views[view], feature_cols[view]) for view in VIEWS
    }
    log_odds["quality"] = _log_odds(model.combination, F.array(*log_odds.values()))
    return {
        f"{name}_score": F.when(_has_word(text_col), 1 / (1 + F.exp(-logit))).otherwise(
            0.0
        )
        for name, logit in log_odds.items()
    }


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5, text_col: str = "text"
) -> DataFrame:
    """Add `content_score`, `metadata_score`, their combined `quality_score`, and `keep`.

    Scores are probabilities that the row is good, and `keep` is true if the combined score is at
    least `threshold`. Null, empty or whitespace-only text scores 0. Requires no shuffle.
    """
    scored_df = docs.withColumns(_probabilities(model, text_col))
    return scored_df.withColumn("keep", F.col("quality_score") >= threshold)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5, text_col: str = "text"
) -> DataFrame:
    """Filter to the rows that `score_quality` would keep, leaving the schema unchanged."""
    return docs.filter(_probabilities(model, text_col)["quality_score"] >= threshold)
