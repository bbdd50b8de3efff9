"""Split labels into training and holdout sets."""

from __future__ import annotations

from pyspark.sql import DataFrame


def get_training_labels(labels: DataFrame) -> DataFrame:
    """Return the non-null labels in the training set."""
    return labels.filter("is_bot is not null and not holdout").select("ip", "is_bot")


def get_holdout_labels(labels: DataFrame) -> DataFrame:
    """Return the non-null labels held out for evaluation."""
    return labels.filter("is_bot is not null and holdout").select("ip", "is_bot")
