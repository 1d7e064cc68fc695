"""Numeric page features derived from the link graph, keyed by ``id``."""

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame

from linkrank.functions.columns import double_literal, aliased_columns
from linkrank.operators.power import RankSpec
from linkrank.operators.ranking import rank_graph
from linkrank.parameters import DEFAULT_STEPS
from linkrank.plans.layout import LinkGraph
from linkrank.plans.workspace import Workspace
from linkrank.session import clone_session

PAGE_FEATURES = {
    "log_rank": "ln(value)",
    "log_targets": "log1p(fan_out)",
    "log_sources": "log1p(fan_in)",
    "log_out_degree": "log1p(out_weight)",
    "log_in_degree": "log1p(in_weight)",
    "dangling": "double(fan_out = 0)",
    "unlinked": "double(fan_in = 0)",
}


def build_feature_graph(work: Workspace, edges: DataFrame) -> LinkGraph:
    """Build a graph with partitions small enough for the wide rows that ``with_neighbor_aggregates`` processes."""
    return LinkGraph(work, edges, width=len(PAGE_FEATURES))


def build_page_features(graph: LinkGraph) -> DataFrame:
    """Build rank and degree features per vertex. Ranks average 1, so they are comparable across crawl sizes."""
    ranks = rank_graph(graph, RankSpec(leaks=True), DEFAULT_STEPS)
    return graph.vertices.join(ranks.hint("shuffle_hash"), "id").select(
        "id", *aliased_columns(**PAGE_FEATURES)
    )


def with_neighbor_aggregates(
    graph: LinkGraph, pages: DataFrame, **aggregates: str
) -> DataFrame:
    """Add SQL aggregates over each page's in-neighbors and over its out-neighbors, excluding self-loops."""
    enriched = pages
    for side, links in (("sources", graph.forward), ("targets", graph.backward)):
        agg_exprs = {
            f"{side}_{name}": f"{sql} FILTER (WHERE id <> receiver)"
            for name, sql in aggregates.items()
        }
        enriched = links.deliver(pages, enriched, **agg_exprs).fillna(
            0, list(agg_exprs)
        )
    return enriched


def fit(
    estimator: Estimator, features: DataFrame, labels: DataFrame, default: float
) -> PipelineModel:
    """Fit an estimator to the labeled rows, using every column of ``features`` except ``id``.

    If all labels are equal there is nothing to learn, so the model predicts that constant, or
    ``default`` if there are no labels.
    """
    feature_cols = [column for column in features.columns if column != "id"]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=feature_cols, outputCol="features"),
            estimator,
        ]
    )
    with Workspace(features.sparkSession) as work:
        labeled_df = features.join(labels, "id").selectExpr(
            *feature_cols, "double(label) AS label"
        )
        examples = work.save(labeled_df, low="min(label)", high="max(label)")
        # A model is sent to the executors together with the session it was fitted in, and a session
        # that has observed metrics cannot be serialized.
        training_df = examples.opened_in(clone_session(work.spark, {})).frame
        if (label := examples.metrics["low"]) == examples.metrics["high"]:
            constant = double_literal(default if label is None else label)
            return PipelineModel(
                [
                    SQLTransformer(
                        statement=f"SELECT *, {constant} AS prediction FROM __THIS__"
                    )
                ]
            )
        return pipeline.fit(training_df)
