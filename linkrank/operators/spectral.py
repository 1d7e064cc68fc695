"""Leading singular vectors by power iteration, with HITS (hubs and authorities) as a special case."""

import math

import numpy as np
from pyspark.sql import DataFrame

from linkrank.functions.columns import double_literal, l2, aliased_columns, zero_below
from linkrank.parameters import DEFAULT_STEPS, check_count
from linkrank.plans.blocks import (
    STATE_ADDRESS,
    inbox,
    get_links_to_block,
    accumulate_partial_sums,
    send_partial_sums,
)
from linkrank.plans.layout import CHAINED_STEPS, LinkGraph
from linkrank.plans.workspace import IterationState, Workspace

ZERO_TOLERANCE = 1e-12


def leading_singular_vector(matrix: DataFrame, steps: int = DEFAULT_STEPS) -> DataFrame:
    """Compute the leading right singular vector of a ``(src, dst, weight)`` matrix M, with unit norm.

    Starting from ones, the vector is multiplied ``steps`` times by M and then by its transpose.
    The result has a row for every non-empty column; duplicate matrix entries are summed.
    """
    check_count("steps", steps, 1)
    with Workspace(matrix.sparkSession) as workspace:
        graph = LinkGraph(workspace, matrix, weights={"weight": "sum(weight)"})
        ones = graph.vertices.filter("fan_in > 0").selectExpr("id", "1D AS value")
        vector = _multiply_and_normalize(graph, ones, ["backward", "forward"] * steps)
        return workspace.result(
            vector.withColumn("value", zero_below("value", ZERO_TOLERANCE))
        )


def hubs_and_authorities(edges: DataFrame, steps: int = DEFAULT_STEPS) -> DataFrame:
    """Compute HITS ``hub`` and ``authority`` scores as unit vectors (Kleinberg, 1999).

    A good hub links to good authorities, and a good authority is linked to by good hubs.
    """
    check_count("steps", steps, 1)
    with Workspace(edges.sparkSession) as workspace:
        graph = LinkGraph(workspace, edges)
        if graph.suits_blocks:
            return workspace.result(_compute_scores_in_blocks(graph, steps))
        ones = graph.vertices.selectExpr("id", "1D AS value")
        authorities = _multiply_and_normalize(
            graph, ones, ["forward", *["backward", "forward"] * (steps - 1)]
        )
        hubs = _multiply_and_normalize(graph, authorities, ["backward"])
        scores = hubs.toDF("id", "hub").join(
            authorities.toDF("id", "authority"), "id", "full"
        )
        return workspace.result(scores.fillna(0.0, ["hub", "authority"]))


def _compute_scores_in_blocks(graph: LinkGraph, steps: int) -> DataFrame:
    """Compute HITS scores on a large, block-partitioned graph.

    Authority messages include their block's squared norm, which is used to scale the next hub vector.
    """
    blocks = graph.blocks
    iteration_state = IterationState(graph.work)
    num_blocks = graph.blocks.count

    def make_hub_update(is_first: bool, is_last: bool):
        def update_hubs(_block, state, incoming, vertices, links):
            hub = np.full(len(vertices["id"]), float(is_first))
            squared_norm = float(is_first)
            weights = links.get("weight_weight")
            for sender, message in incoming:
                link_slice = slice(*links["link_cuts"][sender : sender + 2])
                src_indices, message_indices = get_links_to_block(links, sender)
                dst_scores = message["value"][message_indices]
                np.add.at(
                    hub,
                    src_indices,
                    dst_scores if weights is None else dst_scores * weights[link_slice],
                )
                squared_norm += message["squares"][0]
            hub /= math.sqrt(squared_norm)
            if is_last:
                yield STATE_ADDRESS, {**vertices, **state, "hub": hub}
            else:
                yield from send_partial_sums(links, {"value": hub}, {"value": weights})

        return update_hubs

    def update_authorities(_block, _state, incoming, vertices, links):
        authority = np.zeros(len(vertices["id"]))
        for sender, partial_sums in incoming:
            accumulate_partial_sums(links, sender, partial_sums, {"value": authority})
        squared_norm = np.square(authority).sum(keepdims=True)
        for receiver in range(num_blocks):
            yield receiver, {
                "value": authority[inbox(links, receiver)],
                "squares": squared_norm,
            }
        yield STATE_ADDRESS, {"authority": authority}

    tables = blocks.ids, blocks.matrix
    messages = blocks.exchange(blocks.ids, make_hub_update(True, False), *tables)
    for step in range(1, steps + 1):
        messages = blocks.exchange(messages, update_authorities, *tables)
        messages = blocks.exchange(
            messages, make_hub_update(False, step == steps), *tables
        )
        if step == steps or 2 * step % CHAINED_STEPS == 0:
            messages = iteration_state.advance(messages, 1).frame
    scores = blocks.rows(messages, "id long, hub double, authority double")
    norms = (
        scores.agg(*aliased_columns(hub=l2("hub"), authority=l2("authority")))
        .first()
        .asDict()
    )
    return scores.select(
        "id",
        *aliased_columns(
            **{name: f"{name} / {double_literal(norm)}" for name, norm in norms.items()}
        ),
    )


def _multiply_and_normalize(
    graph: LinkGraph, vector: DataFrame, directions: list[str]
) -> DataFrame:
    """Multiply a vector by the adjacency matrix in each direction in turn, and normalize it to unit L2 norm.

    Scaling commutes with the products, so it is done once per batch of them. Dividing the weights
    by a power of two near the largest prevents overflow within a batch without losing precision.
    """
    _, exponent = math.frexp(graph.heaviest_link)
    product_expr = (
        f"sum(value * (weight / {double_literal(math.ldexp(0.5, exponent))}))"
    )
    iteration_state = IterationState(graph.work)
    for batch_start in range(0, len(directions), CHAINED_STEPS):
        for direction in directions[batch_start : batch_start + CHAINED_STEPS]:
            vector = getattr(graph, direction).gather(vector, value=product_expr)
        checkpoint = iteration_state.advance(vector, 1, norm=l2("value"))
        vector = checkpoint.frame.selectExpr(
            "id", f"value / {double_literal(checkpoint.metrics['norm'] or 1)} AS value"
        )
    return vector
