"""Link spam detection using rank, degree and neighborhood features.

Spam pages mostly link to one another, so the labels of a page's neighbors are used as
features (Castillo et al., "Know your Neighbors", 2007). The page's own label is always excluded.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame

from linkrank.functions.columns import aliased_columns
from linkrank.learning.features import (
    build_feature_graph,
    fit,
    build_page_features,
    with_neighbor_aggregates,
)
from linkrank.learning.labels import (
    HOLDOUT_CONDITION,
    TrainingResult,
    join_holdout_labels,
    get_latest_labels,
    get_training_labels,
)
from linkrank.plans.workspace import Workspace, materialize
from linkrank.session import local_table

# Keeps the coefficients finite when spam and non-spam pages are perfectly separable.
REGULARIZATION = 0.001


def build_spam_features(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Build features for every vertex, given the boolean spam ``labels`` available for training."""
    with Workspace(edges.sparkSession) as work:
        graph = build_feature_graph(work, edges)
        pages = work.checkpoint(
            build_page_features(graph).join(graph.adopt(labels), "id", "left")
        ).frame
        mean_exprs = {
            name: f"avg({name})" for name in ("log_rank", "log_targets", "log_sources")
        }
        enriched = with_neighbor_aggregates(
            graph,
            pages,
            **mean_exprs,
            spam="count_if(label)",
            good="count_if(NOT label)",
        )
        ratio_exprs = {
            f"{side}_{class_name}": f"{side}_{class_name} / (1 + {side}_spam + {side}_good)"
            for side in ("sources", "targets")
            for class_name in ("spam", "good")
        }
        passthrough_cols = enriched.drop("label", *ratio_exprs).columns
        return work.result(
            enriched.select(*passthrough_cols, *aliased_columns(**ratio_exprs))
        )


def predict_spam_scores(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Predict spam probabilities as ``(id, held_out, score)`` from any crawl's ``build_spam_features`` output."""
    return model.transform(features).select(
        "id", *aliased_columns(held_out=HOLDOUT_CONDITION, score="prediction")
    )


def learn_spam(edges: DataFrame, reviews: DataFrame) -> TrainingResult:
    """Fit a logistic regression to the reviewed pages and score every vertex."""
    labels = get_latest_labels(reviews, "is_spam")
    features = build_spam_features(edges, get_training_labels(labels))
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=REGULARIZATION, tol=1e-3
    )
    model = fit(regression, features, get_training_labels(labels), default=0.5)
    scores = materialize(predict_spam_scores(model, features))

    holdout_df = join_holdout_labels(scores, labels).selectExpr(
        "score", "double(label) AS label"
    )
    holdout_stats = holdout_df.agg(
        *aliased_columns(pages="count(*)", mixed="min(label) < max(label)")
    ).first()
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0).evaluate(
            holdout_df
        )
        if holdout_stats.mixed
        else None
    )
    metrics = [("Held-out Pages", float(holdout_stats.pages)), ("Area Under ROC", auc)]
    return TrainingResult(
        scores,
        local_table(edges.sparkSession, metrics, "metric string, value double"),
        model,
    )
