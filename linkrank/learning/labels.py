"""Helpers for building ``(id, label)`` rows and splitting them into training and holdout sets."""

from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from linkrank.functions.columns import is_finite, aliased_columns

HOLDOUT_CONDITION = "id % 5 = 0"


class TrainingResult(NamedTuple):
    """Predictions for every vertex, holdout metrics as ``(metric, value)``, and the fitted model."""

    predictions: DataFrame
    quality: DataFrame
    model: PipelineModel | None = None


def get_latest_labels(reviews: DataFrame, column: str) -> DataFrame:
    """Return each page's latest non-null review value of ``column`` as its label."""
    non_null_reviews = reviews.filter(f"{column} IS NOT NULL")
    return non_null_reviews.groupBy("id").agg(
        *aliased_columns(label=f"max_by({column}, review_id)")
    )


def get_trusted_pages(reviews: DataFrame) -> DataFrame:
    """Return the pages whose latest spam label is false."""
    return get_latest_labels(reviews, "is_spam").filter("NOT label").select("id")


def compute_log_traffic(visits: DataFrame) -> DataFrame:
    """Return ``log1p`` of the sum of each page's finite, non-negative ``(id, value)`` visit counts."""
    valid_visits = visits.filter("id IS NOT NULL AND value >= 0").filter(
        is_finite("value")
    )
    return (
        valid_visits.groupBy("id")
        .agg(*aliased_columns(label="log1p(sum(value))"))
        .filter(is_finite("label"))
    )


def get_training_labels(labels: DataFrame) -> DataFrame:
    return labels.filter(f"NOT ({HOLDOUT_CONDITION})")


def join_holdout_labels(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Join the predictions for holdout pages to their labels."""
    return predictions.filter("held_out").join(labels, "id")
