"""Semi-supervised topic classification from a few reviewed pages, since pages mostly link within their topic.

Each topic runs a random walk with restart from its labeled pages over the undirected graph, and a page
is assigned the topic with the highest score (Lin and Cohen, "Semi-Supervised Classification of
Network Data Using Very Few Labels", 2010).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.columns import aliased_columns
from linkrank.learning.labels import (
    HOLDOUT_CONDITION,
    TrainingResult,
    join_holdout_labels,
    get_latest_labels,
    get_training_labels,
)
from linkrank.operators.power import PowerIteration, RankSpec
from linkrank.parameters import check_count
from linkrank.plans.lanes import iter_pivot_batches, union_all
from linkrank.plans.layout import LinkGraph
from linkrank.plans.workspace import Workspace


def learn_topics(
    edges: DataFrame, reviews: DataFrame, steps: int = 6
) -> TrainingResult:
    """Predict ``(id, held_out, topic)``. Pages that no walk reaches default to the most frequent topic."""
    check_count("steps", steps, 1)
    labels = get_latest_labels(reviews, "topic")
    with Workspace(edges.sparkSession) as work:
        graph = LinkGraph(work, _symmetrize_edges(edges), merge=False)
        training_labels = graph.adopt(get_training_labels(labels))
        most_frequent = (
            training_labels.groupBy("label")
            .count()
            .orderBy(F.desc("count"), "label")
            .first()
        )
        fallback = F.lit(most_frequent.label if most_frequent else None).cast("string")
        votes = [graph.vertices.select("id", _vote(F.lit(0), fallback).alias("vote"))]
        for batch in iter_pivot_batches(training_labels, "label"):
            rank_specs = [
                RankSpec(name, restart=f"coalesce({name}, 0)", leaks=True)
                for name in batch.names
            ]
            vertices = graph.vertices_with(batch.widen(training_labels, "1"))
            ranks = PowerIteration(graph, rank_specs, vertices).advance(steps).ranks
            top_vote = F.array_max(
                F.array(
                    *[
                        _vote(F.col(name), F.lit(topic))
                        for name, topic in batch.values.items()
                    ]
                )
            )
            votes.append(
                ranks.select("id", top_vote.alias("vote")).filter("vote.score > 0")
            )
        top_topics = (
            union_all(votes)
            .groupBy("id")
            .agg(*aliased_columns(topic="max(vote).topic"))
        )
        predictions = work.result(
            top_topics.select(
                "id", *aliased_columns(held_out=HOLDOUT_CONDITION), "topic"
            )
        )

    metric_exprs = {
        "Held-out Pages": "double(count(*))",
        "Accuracy": "avg(int(topic <=> label))",
    }
    metrics = join_holdout_labels(predictions, labels).agg(
        *aliased_columns(**metric_exprs)
    )
    return TrainingResult(predictions, metrics.unpivot([], None, "metric", "value"))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each linked pair once per direction, deduplicating before adding the reverse edges."""
    pairs = edges.selectExpr(
        "if(src < dst, src, dst) AS low", "if(src < dst, dst, src) AS high"
    ).distinct()
    bidirectional = pairs.selectExpr(
        "stack(2, low, high, true, high, low, low <> high) AS (src, dst, needed)"
    )
    return bidirectional.filter("needed").drop("needed")


def _vote(score, topic):
    """Build a ``(score, topic)`` struct, casting to float so scores that differ only by summation order tie."""
    return F.struct(score.cast("float").alias("score"), topic.alias("topic"))
