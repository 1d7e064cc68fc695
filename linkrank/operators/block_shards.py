"""Block-partitioned implementation of the ``partition_graph`` rounds, with identical random draws and moves."""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterable
from functools import partial

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from linkrank.functions.arrays import Arrays, narrow, hash_keys, uniform_from_hashes
from linkrank.plans.blocks import STATE_ADDRESS, Messages, inbox, get_links_to_block
from linkrank.plans.layout import CHAINED_STEPS, LinkGraph
from linkrank.plans.workspace import IterationState

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The fraction of vertices that may move in one round. If all could, two neighbours would swap forever.
MOVE_FRACTION = 0.8
# Moves are accepted in tiers of gain per edge moved, with this many tiers per doubling.
NUM_TIERS = 16


def refine_shard_assignments(
    graph: LinkGraph,
    initial_assignments: DataFrame,
    shards: int,
    capacity: float,
    rounds: int,
) -> DataFrame:
    """Refine ``initial_assignments`` into ``(id, shard, out_degree, cut_edges)``. Requires one link per edge."""
    blocks = graph.blocks
    iteration_state = IterationState(graph.work)
    messages = blocks.table(initial_assignments)
    for round_number in range(rounds):
        messages = blocks.exchange(
            messages, partial(_vote, shards, capacity), blocks.matrix
        )
        messages = blocks.exchange(
            messages,
            partial(_propose_moves, shards, round_number),
            blocks.ids,
            blocks.matrix,
        )
        if 2 * (round_number + 1) % CHAINED_STEPS == 0:
            messages = iteration_state.advance(messages, 1).frame
    messages = blocks.exchange(
        messages, partial(_vote, shards, capacity), blocks.matrix
    )
    cut_counts = blocks.exchange(messages, _count_cut_edges, blocks.ids, blocks.matrix)
    return blocks.rows(
        cut_counts, "id long, shard int, out_degree long, cut_edges long"
    )


def compute_tier_cutoffs(
    loads: Counter, proposals: Iterable[tuple], shards: int, capacity: float
) -> list[int]:
    """Return each shard's lowest tier within capacity, given its load and one ``(shard, tier, edges)`` per tier."""
    loads = loads.copy()
    cutoffs = [2**31 - 1] * shards
    for shard, tier, edges in sorted(proposals, reverse=True):
        loads[shard] += edges
        if loads[shard] <= capacity:
            cutoffs[shard] = tier
    return cutoffs


def _vote(
    shards: int,
    capacity: float,
    _block: int,
    note: Arrays,
    mail: Messages,
    links: Arrays,
) -> Messages:
    """Apply the moves that fit within capacity, then send each link endpoint the other endpoint's shard."""
    shard = note["shard"].astype(np.int64)
    loads = Counter()
    proposals = Counter()
    for _, totals in mail:
        loads.update(dict(enumerate(totals["loads"].tolist())))
        proposals.update(dict(zip(totals["wishes"].tolist(), totals["edges"].tolist())))
    if proposals:
        tiers = [
            (key % shards, key // shards, edges) for key, edges in proposals.items()
        ]
        is_accepted = (
            note["tier"]
            >= np.array(compute_tier_cutoffs(loads, tiers, shards, capacity))[
                note["wanted"]
            ]
        )
        shard[note["at"][is_accepted]] = note["wanted"][is_accepted]
    shard = narrow(shard)
    for receiver in range(len(links["inbox_cuts"]) - 1):
        sources, entries = get_links_to_block(links, receiver)
        flat_indices, votes = np.unique(
            entries * shards + shard[sources], return_counts=True
        )
        index_deltas = narrow(np.diff(flat_indices, prepend=0))
        yield receiver, {
            "gaps": index_deltas,
            "votes": narrow(votes),
            "shard": shard[inbox(links, receiver)],
        }
    yield STATE_ADDRESS, {"shard": shard}


def _propose_moves(
    shards: int,
    number: int,
    block: int,
    note: Arrays,
    mail: Messages,
    own: Arrays,
    links: Arrays,
) -> Messages:
    """Record the proposed vertex moves and send every block the totals needed to accept or reject them."""
    shard, degree = note["shard"], links["fan_out"]
    votes = np.zeros((len(shard), shards), np.int64)
    for peer_block, message in mail:
        entries, voted_shards = np.divmod(
            np.cumsum(message["gaps"], dtype=np.int64), shards
        )
        votes[inbox(links, peer_block)[entries], voted_shards] += message["votes"]
        sources, entries = get_links_to_block(links, peer_block)
        flat_indices = sources * shards + message["shard"][entries]
        np.add.at(votes.ravel(), flat_indices, 1)
        if peer_block == block:
            np.subtract.at(
                votes.ravel(), flat_indices[inbox(links, block)[entries] == sources], 2
            )

    gain = votes.max(axis=1) - votes[np.arange(len(shard)), shard]
    candidates = np.flatnonzero(
        (gain > 0)
        & (
            uniform_from_hashes(hash_keys(own["id"], hash_keys(np.int32([number]))))
            < MOVE_FRACTION
        )
    )
    id_hashes = hash_keys(own["id"][candidates])
    target_shards = (
        votes[candidates]
        + uniform_from_hashes(
            hash_keys(np.arange(shards, dtype=np.int32), id_hashes[:, None])
        )
        / 2
    ).argmax(axis=1)
    tier = np.floor(
        NUM_TIERS
        * (
            np.log(gain[candidates] / (degree[candidates] + 0.01)) / np.log(2)
            + uniform_from_hashes(id_hashes) / 2
        )
    ).astype(np.int32)
    proposal_keys, proposal_indices = np.unique(
        tier * shards + target_shards, return_inverse=True
    )
    totals = {
        "loads": np.bincount(shard, degree),
        "wishes": proposal_keys,
        "edges": np.bincount(proposal_indices, degree[candidates]),
    }
    for peer_block in range(len(links["inbox_cuts"]) - 1):
        yield peer_block, totals
    yield STATE_ADDRESS, {
        "shard": shard,
        "at": narrow(candidates),
        "wanted": narrow(target_shards),
        "tier": tier,
    }


def _count_cut_edges(
    _block: int, note: Arrays, mail: Messages, own: Arrays, links: Arrays
) -> Messages:
    cut_counts = np.zeros(len(own["id"]), np.int64)
    for sender, message in mail:
        sources, entries = get_links_to_block(links, sender)
        np.add.at(
            cut_counts, sources[message["shard"][entries] != note["shard"][sources]], 1
        )
    yield STATE_ADDRESS, {
        **own,
        **note,
        "out_degree": links["fan_out"],
        "cut_edges": cut_counts,
    }
