"""Page traffic estimation from rank and degree features."""

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.columns import aliased_columns
from linkrank.learning.features import build_feature_graph, fit, build_page_features
from linkrank.learning.labels import (
    HOLDOUT_CONDITION,
    TrainingResult,
    join_holdout_labels,
    compute_log_traffic,
    get_training_labels,
)
from linkrank.plans.workspace import Workspace

# Keeps the fit well-posed, since degrees with and without duplicate links are nearly collinear.
REGULARIZATION = 0.001


def build_traffic_features(edges: DataFrame) -> DataFrame:
    with Workspace(edges.sparkSession) as work:
        return work.result(build_page_features(build_feature_graph(work, edges)))


def predict_traffic(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Predict ``(id, held_out, log_visits)`` from any crawl's ``build_traffic_features`` output."""
    return model.transform(features).select(
        "id", *aliased_columns(held_out=HOLDOUT_CONDITION, log_visits="prediction")
    )


def learn_traffic(edges: DataFrame, visits: DataFrame) -> TrainingResult:
    """Fit a linear regression to the logarithm of measured ``(id, value)`` visits."""
    labels = compute_log_traffic(visits)
    features = build_traffic_features(edges)
    regression = LinearRegression(regParam=REGULARIZATION, solver="normal")
    model = fit(regression, features, get_training_labels(labels), default=0)
    predictions = predict_traffic(model, features)

    training_mean = get_training_labels(labels).agg(F.avg("label")).scalar()
    metric_exprs = {
        "Held-out Pages": "double(count(*))",
        "Mean Squared Error": "avg(pow(label - log_visits, 2))",
        "Mean Squared Error of the Mean": "avg(pow(label - mean, 2))",
    }
    metrics = (
        join_holdout_labels(predictions, labels)
        .withColumn("mean", training_mean)
        .agg(*aliased_columns(**metric_exprs))
    )
    return TrainingResult(
        predictions, metrics.unpivot([], None, "metric", "value"), model
    )
