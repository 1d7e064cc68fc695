"""Partition a graph into balanced shards with a small edge cut.

An edge belongs to the shard of its source. Crawlers assign nearby ids to pages on the same host, so
shards are initialized as id ranges with equal loads. In each round, vertices then move to the shard
with most of their neighbours, subject to its capacity (based on Ugander and Backstrom, "Balanced label
propagation for partitioning massive graphs", 2013).
"""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions import draws
from linkrank.functions.columns import aliased_columns
from linkrank.operators.block_shards import (
    MOVE_FRACTION,
    NUM_TIERS,
    compute_tier_cutoffs,
    refine_shard_assignments,
)
from linkrank.parameters import check_count
from linkrank.plans import lanes
from linkrank.plans.layout import LinkGraph
from linkrank.plans.ordering import with_prefix_sum
from linkrank.plans.workspace import IterationState, Workspace


def partition_graph(
    edges: DataFrame, shards: int = 8, slack: float = 0.1, rounds: int = 14
) -> DataFrame:
    """Return ``(id, shard, out_degree, cut_edges)``, where ``cut_edges`` counts out-edges to other shards.

    No shard exceeds the mean load by more than the larger of the fraction ``slack`` and one vertex's edges.
    """
    check_count("shards", shards, 1)
    check_count("rounds", rounds, 0)
    with Workspace(edges.sparkSession) as workspace:
        directed = LinkGraph(workspace, edges, merge=False)
        num_edges = max(directed.link_count, 1)
        degrees = directed.vertices.selectExpr("id", "fan_out AS out_degree")
        offsets = with_prefix_sum(
            degrees, "earlier", ["id"], "out_degree", work=workspace
        )
        initial_shard = aliased_columns(
            shard=f"int(least(earlier * {shards} div {num_edges}, {shards - 1}))"
        )
        capacity = (1 + slack) * num_edges / shards
        # A block stores votes for every vertex and shard, so block execution only supports a few shards.
        if directed.suits_blocks and shards <= lanes.MAX_PIVOT_COLUMNS:
            initial_assignments = directed.adopt(offsets.select("id", *initial_shard))
            return workspace.result(
                refine_shard_assignments(
                    directed, initial_assignments, shards, capacity, rounds
                )
            )

        undirected = edges.selectExpr(
            "stack(2, src, dst, true, dst, src, false) AS (src, dst, along)"
        )
        graph = LinkGraph(
            workspace,
            undirected,
            weights={
                "weight": "count_if(src <> dst)",
                "against": "count_if(NOT along)",
            },
        )
        state, loop = graph.vertices_with(
            offsets.select("id", "out_degree", *initial_shard)
        ), IterationState(workspace)
        for round_index in range(rounds):
            proposals = loop.advance(_propose_moves(graph, state, round_index), 2).frame
            state = _apply_moves(proposals, shards, capacity)

        return workspace.result(
            _aggregate_shard_votes(
                graph, state, "against", cut_edges="sum(if(other = shard, 0, votes))"
            )
        )


def _aggregate_shard_votes(
    graph: LinkGraph, state: DataFrame, weight_col: str, /, **aggregates: str
) -> DataFrame:
    """Sum edge weights into ``votes`` per vertex and ``other`` shard, then add SQL ``aggregates`` to the state."""
    messages = graph.forward.meet(state.selectExpr("id", "shard AS other"))
    votes = messages.groupBy("other", *aliased_columns(id="receiver")).agg(
        *aliased_columns(votes=f"sum({weight_col})")
    )
    return (
        votes.join(state.hint("shuffle_hash"), "id")
        .groupBy("id", "shard", "out_degree")
        .agg(*aliased_columns(**aggregates))
    )


def _propose_moves(graph: LinkGraph, state: DataFrame, round_index: int) -> DataFrame:
    """Add each vertex's preferred shard (``wanted``) and, if it is eligible to move, its priority ``tier``."""
    target_sql = f"max_by(other, votes + {draws.uniform('id', 'other')} / 2)"
    gains = _aggregate_shard_votes(
        graph,
        state,
        "weight",
        wanted=target_sql,
        gain="max(votes) - sum(if(other = shard, votes, 0))",
    )
    tier_sql = f"int(floor({NUM_TIERS} * (log2(gain / (out_degree + 0.01D)) + {draws.uniform('id')} / 2)))"
    move_condition = (
        f"gain > 0 AND {draws.uniform(round_index, 'id')} < {MOVE_FRACTION}"
    )
    return gains.select(
        "*", *aliased_columns(tier=f"if({move_condition}, {tier_sql}, NULL)")
    )


def _apply_moves(proposals: DataFrame, shards: int, capacity: float) -> DataFrame:
    """Apply the highest-tier moves that fit each shard's capacity. Only one total per shard and tier is collected."""
    entries = proposals.selectExpr(
        "stack(2, shard, NULL, out_degree, wanted, tier, if(tier IS NULL, 0, out_degree))"
    )
    totals = (
        entries.toDF("shard", "tier", "edges")
        .groupBy("shard", "tier")
        .sum("edges")
        .collect()
    )
    loads = Counter(
        {shard: num_edges for shard, tier, num_edges in totals if tier is None}
    )
    cutoffs = compute_tier_cutoffs(
        loads, (row for row in totals if row.tier is not None), shards, capacity
    )
    is_accepted = F.col("tier") >= F.get(F.lit(cutoffs), "wanted")
    return proposals.withColumn(
        "shard", F.when(is_accepted, F.col("wanted")).otherwise(F.col("shard"))
    )
