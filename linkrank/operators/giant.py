"""Contract the giant strongly connected component of a large graph into one vertex.

Vertices that are mutually reachable with a well-connected pivot can be merged without changing
reachability. Most links in a crawl connect such vertices, so little is left for the exact algorithms.
Members missed by the bounded search remain separate vertices, and the exact algorithms find them.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.arrays import Arrays
from linkrank.operators.graph import VALID_EDGE_CONDITION
from linkrank.plans.blocks import STATE_ADDRESS, Messages, inbox, get_links_to_block
from linkrank.plans.layout import LinkGraph, is_large_graph
from linkrank.plans.workspace import Workspace

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of message exchanges between blocks, and the maximum hops within a block between exchanges.
ROUNDS = 8
LOCAL_HOPS = 8


@dataclass(frozen=True)
class ContractedGraph:
    """A graph's ``edges`` after contraction. ``others`` counts the higher-id vertices merged into ``head``."""

    edges: DataFrame
    head: int | None = None
    others: int = 0

    def resized(self, components: DataFrame) -> DataFrame:
        """Add the contracted vertices to the ``vertices`` count of the component containing ``head``."""
        if not self.others:
            return components
        giant_id = components.filter(F.col("id") == self.head).first().component
        size_delta = F.when(F.col("component") == giant_id, self.others).otherwise(0)
        return components.withColumn("vertices", F.col("vertices") + size_delta)


def apply_with_giant_contracted(
    edges: DataFrame, func: Callable[[ContractedGraph], DataFrame]
) -> DataFrame:
    """Apply ``func`` and return one row per ``id``. Contracted vertices inherit their head's result."""
    if (
        not is_large_graph(edges)
        or not edges.filter(f"NOT ({VALID_EDGE_CONDITION})").isEmpty()
    ):
        return func(ContractedGraph(edges))
    with Workspace(edges.sparkSession) as workspace:
        with Workspace(workspace.spark) as scratch:
            graph = LinkGraph(scratch, edges, merge=False)
            contracted = workspace.save(
                _contract_giant_component(graph),
                head="min(if(member, id, NULL))",
                size="count_if(member)",
            )
        head = contracted.metrics["head"]
        giant_size = contracted.metrics["size"]
        endpoint_cols = [
            F.when(F.col(f"{name}_folded"), head).otherwise(F.col(name))
            for name in ("id", "dst")
        ]
        links = workspace.save(
            contracted.frame.select(*endpoint_cols).toDF("src", "dst").distinct()
        ).frame
        result = func(ContractedGraph(links, head, max(giant_size - 1, 0)))
        if giant_size > 1:
            head_values = result.filter(F.col("id") == head).drop("id").first().asDict()
            merged_ids = contracted.frame.filter(
                F.col("member") & (F.col("id") != head)
            ).select("id")
            result = result.unionByName(
                merged_ids.withColumns(
                    {name: F.lit(x) for name, x in head_values.items()}
                )
            )
        return workspace.result(result)


def _contract_giant_component(graph: LinkGraph) -> DataFrame:
    """Return ``(id, dst)`` edges with an endpoint outside the giant component, plus a self-loop per ``member``."""
    flags = ("id_folded", "dst_folded", "member")
    if not graph.suits_blocks:
        return graph.links.selectExpr(
            "src AS id", "dst", *[f"false AS {flag}" for flag in flags]
        )
    blocks = graph.blocks
    pivot = graph.vertices.selectExpr("max_by(id, double(fan_in) * fan_out)").first()[0]
    messages = blocks.exchange(blocks.ids, partial(_start_search, pivot), blocks.matrix)
    for _ in range(ROUNDS - 1):
        messages = blocks.exchange(messages, _search_step, blocks.matrix)
    messages = blocks.exchange(messages, _send_membership, blocks.ids, blocks.matrix)
    schema = ", ".join(["id long", "dst long", *[f"{flag} boolean" for flag in flags]])
    return blocks.rows(
        blocks.exchange(messages, _emit_remaining_edges, blocks.ids, blocks.matrix),
        schema,
    )


def _start_search(
    pivot: int, block: int, own: Arrays, mail: Messages, links: Arrays
) -> Messages:
    is_pivot = own["id"] == pivot
    return _search_step(block, {"below": is_pivot, "above": is_pivot}, mail, links)


def _search_step(block: int, note: Arrays, mail: Messages, links: Arrays) -> Messages:
    is_descendant, is_ancestor = _propagate_reachability(block, note, mail, links)
    for peer in range(len(links["inbox_cuts"]) - 1):
        sources, entries = get_links_to_block(links, peer)
        reached = np.bincount(entries[is_descendant[sources]]) > 0
        yield peer, {
            "below": reached.view(np.int8),
            "above": is_ancestor[inbox(links, peer)].view(np.int8),
        }
    yield STATE_ADDRESS, {
        "below": is_descendant.view(np.int8),
        "above": is_ancestor.view(np.int8),
    }


def _propagate_reachability(
    block: int, note: Arrays, mail: Messages, links: Arrays
) -> tuple[np.ndarray, np.ndarray]:
    """Return boolean masks of the pivot's descendants and ancestors found so far in this block."""
    is_descendant = note["below"] > 0
    is_ancestor = note["above"] > 0
    for peer, payload in mail:
        sources, entries = get_links_to_block(links, peer)
        is_descendant[inbox(links, peer)[np.flatnonzero(payload["below"])]] = True
        is_ancestor[sources[payload["above"][entries] > 0]] = True
    sources, entries = get_links_to_block(links, block)
    targets = inbox(links, block)[entries]
    for visited, starts, ends in (
        (is_descendant, sources, targets),
        (is_ancestor, targets, sources),
    ):
        for _ in range(LOCAL_HOPS):
            unvisited = ~visited[ends]
            starts, ends = starts[unvisited], ends[unvisited]
            if not len(frontier := ends[visited[starts]]):
                break
            visited[frontier] = True
    return is_descendant, is_ancestor


def _send_membership(
    block: int, note: Arrays, mail: Messages, own: Arrays, links: Arrays
) -> Messages:
    is_member = np.logical_and(*_propagate_reachability(block, note, mail, links)).view(
        np.int8
    )
    masked_ids = np.where(is_member, 0, own["id"])
    for peer in range(len(links["inbox_cuts"]) - 1):
        yield peer, {
            "member": is_member[inbox(links, peer)],
            "name": masked_ids[inbox(links, peer)],
        }
    yield STATE_ADDRESS, {"member": is_member}


def _emit_remaining_edges(
    block: int, note: Arrays, mail: Messages, own: Arrays, links: Arrays
) -> Messages:
    is_member = note["member"]
    zero = np.array([0])
    one = np.array([1])
    for peer, targets in mail:
        sources, entries = get_links_to_block(links, peer)
        src_in_giant = is_member[sources] > 0
        dst_in_giant = targets["member"][entries] > 0
        edge_indices = [np.flatnonzero(~src_in_giant & ~dst_in_giant)]
        for is_boundary, external in (
            (src_in_giant & ~dst_in_giant, entries),
            (dst_in_giant & ~src_in_giant, sources),
        ):
            edge_indices.append(
                np.flatnonzero(is_boundary)[
                    np.unique(external[is_boundary], return_index=True)[1]
                ]
            )
        sources = sources[np.concatenate(edge_indices)]
        entries = entries[np.concatenate(edge_indices)]
        flags = {
            "id_folded": is_member[sources],
            "dst_folded": targets["member"][entries],
            "member": zero,
        }
        yield block, {
            "id": own["id"][sources],
            "dst": targets["name"][entries],
            **flags,
        }
    yield STATE_ADDRESS, {
        "id": own["id"][is_member > 0],
        "dst": zero,
        "id_folded": one,
        "dst_folded": one,
        "member": one,
    }
