"""Block-partitioned implementation of the link suggestions in ``links``, for a graph of distinct links.

Pages are identified by their global popularity rank (``place``), so lower ranks win ties. Each adjacency list
is sent once to every block that links to its page. Candidates are generated, checked and pruned within the
block of their source page, and are never shuffled.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from linkrank.functions.arrays import Arrays, narrow, split, hash_keys
from linkrank.functions.columns import aliased_columns
from linkrank.plans.blocks import STATE_ADDRESS, Messages, inbox, get_links_to_block
from linkrank.plans.layout import LinkGraph

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CANDIDATE_TYPES = ("returned", "second")
# Approximate number of adjacency list entries expanded per batch.
CANDIDATE_BATCH_SIZE = 500_000


def get_top_candidates(
    graph: LinkGraph, ranked_pages: DataFrame, count: int
) -> DataFrame:
    """Return each page's top candidates as ``(id, position, place, score)``.

    ``ranked_pages`` must contain ``(id, popularity, place)`` for all pages.
    """
    blocks = graph.blocks
    num_sources = graph.size - graph.dangling["weight"]
    # Distinct popularities sum to at most the number of links E, so there are about sqrt(2E) at most.
    popularity_levels = (
        ranked_pages.groupBy("popularity")
        .agg(*aliased_columns(place="min(place)"))
        .toArrow()
        .sort_by("place")
    )
    aggregate_examples = partial(
        _examples,
        popularity_levels["place"].to_numpy(),
        popularity_levels["popularity"].to_numpy() / num_sources,
    )

    tables = blocks.keep(blocks.table(ranked_pages)), blocks.matrix
    rank_messages = blocks.exchange(tables[0], _send_popularity_ranks, blocks.matrix)
    adjacency_messages = graph.work.checkpoint(
        blocks.exchange(
            rank_messages, partial(_send_adjacency_lists, graph.size), *tables
        )
    ).frame
    partial_sums = blocks.rows(
        blocks.exchange(adjacency_messages, aggregate_examples, *tables),
        "id int, excess double, weight double",
    )
    rates_df = partial_sums.groupBy("id").agg(
        *aliased_columns(
            rate="greatest(float(try_divide(sum(excess), sum(weight))), 0)"
        )
    )
    rates = {CANDIDATE_TYPES[type_idx]: rate for type_idx, rate in rates_df.collect()}
    top_candidates = blocks.exchange(
        adjacency_messages, partial(_score_candidates, rates, count), *tables
    )
    return blocks.rows(
        top_candidates, "id long, position int, place long, score double"
    )


def _send_popularity_ranks(
    _block: int, pages: Arrays, _mail: Messages, links: Arrays
) -> Messages:
    for receiver in range(len(links["inbox_cuts"]) - 1):
        yield receiver, {"place": narrow(pages["place"][inbox(links, receiver)])}


def _send_adjacency_lists(
    size: int, _block: int, _note: Arrays, mail: Messages, pages: Arrays, links: Arrays
) -> Messages:
    """Send each block the in-neighbors of its pages and the adjacency lists of the pages it links to.

    The block state encodes each link as one key, ``page_index * size + target_rank``, in ascending order.
    """
    target_ranks = np.concatenate(
        [
            message["place"][get_links_to_block(links, sender)[1]]
            for sender, message in mail
        ]
    )
    edge_keys = np.sort(links["sources"].astype(np.int64) * size + target_ranks)
    lengths = links["fan_out"]
    adjacency_lists = narrow(edge_keys % size)
    starts = np.cumsum(lengths) - lengths
    for receiver in range(len(links["inbox_cuts"]) - 1):
        (sources, entries), via_idx = get_links_to_block(links, receiver), inbox(
            links, receiver
        )
        list_idx, offsets = _explode_indices(lengths[via_idx])
        in_neighbors = {
            "copies": narrow(np.bincount(entries)),
            "linking": narrow(pages["place"][sources]),
        }
        out_neighbors = {
            "via": pages["id"][via_idx],
            "length": lengths[via_idx],
            "lists": adjacency_lists[starts[via_idx][list_idx] + offsets],
        }
        yield receiver, in_neighbors | out_neighbors
    yield STATE_ADDRESS, {"pairs": edge_keys, "size": np.array([size])}


def _get_in_neighbors(
    links: Arrays, sender: int, message: Arrays
) -> tuple[np.ndarray, np.ndarray]:
    """Pair the index of each non-dangling page with the rank of each of its in-neighbors in block ``sender``."""
    page_idx = np.repeat(inbox(links, sender), message["copies"]).astype(np.int64)
    has_out_links = links["fan_out"][page_idx] > 0
    return page_idx[has_out_links], message["linking"][has_out_links]


def _get_first_hops(
    pages: Arrays, links: Arrays, sender: int, message: Arrays
) -> Arrays:
    """Return links into block ``sender``, with the ``start`` and ``length`` of each target's adjacency list."""
    page_idx, entries = get_links_to_block(links, sender)
    is_valid = (message["length"][entries] > 0) & (
        message["via"][entries] != pages["id"][page_idx]
    )
    order = np.flatnonzero(is_valid)[np.argsort(page_idx[is_valid])]
    entries = entries[order]
    lengths = message["length"].astype(np.int64)
    starts = np.cumsum(lengths) - lengths
    return {
        "at": page_idx[order],
        "via": message["via"][entries],
        "start": starts[entries],
        "length": lengths[entries],
    }


def _examples(
    firsts: np.ndarray,
    chances: np.ndarray,
    _block: int,
    note: Arrays,
    mail: Messages,
    pages: Arrays,
    links: Arrays,
) -> Messages:
    """Yield the total example weight and the linked weight in excess of chance for each candidate type."""
    excess_weight = np.zeros(len(CANDIDATE_TYPES))
    total_weight = np.zeros(len(CANDIDATE_TYPES))
    for sender, message in mail:
        hops = _get_first_hops(pages, links, sender, message)
        sampled_ranks = message["lists"][
            hops["start"]
            + hash_keys(hops["via"], hash_keys(pages["id"][hops["at"]]))
            % hops["length"]
        ]
        examples_by_type = (
            *_get_in_neighbors(links, sender, message),
            pages["popularity"],
        ), (hops["at"], sampled_ranks, links["fan_out"])
        for type_idx, (page_idx, rank, degrees) in enumerate(examples_by_type):
            weight = (rank != pages["place"][page_idx]) / degrees[page_idx]
            baseline_prob = chances[np.searchsorted(firsts, rank, "right") - 1]
            excess_weight[type_idx] += (
                weight * (_is_linked(note, page_idx, rank) - baseline_prob)
            ).sum()
            total_weight[type_idx] += weight.sum()
    yield STATE_ADDRESS, {
        "id": np.arange(len(CANDIDATE_TYPES)),
        "excess": excess_weight,
        "weight": total_weight,
    }


def _score_candidates(
    rates: Mapping[str, float],
    count: int,
    _block: int,
    note: Arrays,
    mail: Messages,
    pages: Arrays,
    links: Arrays,
) -> Messages:
    size = note["size"][0]
    scan_limits = links["fan_out"].astype(np.int64) + 1 + count
    top_scores = np.full((len(scan_limits), count), -1.0)
    top_ranks = np.zeros((len(scan_limits), count), np.int64)

    def add_candidates(page_idx, rank, score):
        beats_cutoff = (score > top_scores[page_idx, -1]) | (
            (score == top_scores[page_idx, -1]) & (rank < top_ranks[page_idx, -1])
        )
        eligible = np.flatnonzero(beats_cutoff & (rank != pages["place"][page_idx]))
        eligible = eligible[~_is_linked(note, page_idx[eligible], rank[eligible])]
        if len(eligible):
            _merge_top_candidates(
                top_scores,
                top_ranks,
                page_idx[eligible] * size + rank[eligible],
                score[eligible],
                size,
            )

    for sender, message in mail:
        page_idx, rank = _get_in_neighbors(links, sender, message)
        add_candidates(
            page_idx, rank, rates["returned"] / pages["popularity"][page_idx]
        )
        first_hops = _get_first_hops(pages, links, sender, message)
        for _, hops in split(
            first_hops, np.log2(first_hops["length"]).astype(np.int64)
        ):
            page_idx, score = hops["at"], rates["second"] / hops["length"]
            for hop_idx, offsets in _iter_index_batches(
                np.minimum(hops["length"], scan_limits[page_idx])
                * (score >= top_scores[page_idx, -1])
            ):
                add_candidates(
                    page_idx[hop_idx],
                    message["lists"][hops["start"][hop_idx] + offsets],
                    score[hop_idx],
                )
    for page_idx, rank in _iter_index_batches(
        np.minimum(size, scan_limits)
        * ((links["fan_out"] > 0) & (top_scores[:, -1] <= 0))
    ):
        add_candidates(page_idx, rank, np.zeros(len(page_idx)))
    page_idx, position = np.nonzero(top_scores >= 0)
    yield STATE_ADDRESS, {
        "id": pages["id"][page_idx],
        "position": position + 1,
        "place": top_ranks[page_idx, position],
        "score": top_scores[page_idx, position],
    }


def _merge_top_candidates(
    top_scores: np.ndarray,
    top_ranks: np.ndarray,
    edge_keys: np.ndarray,
    score: np.ndarray,
    size: int,
) -> None:
    """Merge candidates into each page's top-k row in place, keeping only the highest score per target."""
    affected_pages = np.flatnonzero(np.bincount(edge_keys // size))
    is_filled = top_scores[affected_pages] >= 0
    edge_keys = np.r_[
        edge_keys,
        (affected_pages[:, None] * size + top_ranks[affected_pages])[is_filled],
    ]
    order = np.argsort(edge_keys)
    group_starts = np.flatnonzero(np.diff(edge_keys[order], prepend=-1))
    score = np.maximum.reduceat(
        np.r_[score, top_scores[affected_pages][is_filled]][order], group_starts
    )
    page_idx, rank = np.divmod(edge_keys[order[group_starts]], size)
    _, position = _explode_indices(np.bincount(page_idx)[affected_pages])
    in_top_k = position < top_scores.shape[1]
    top_idx = np.lexsort((-score, page_idx))[in_top_k]
    position = position[in_top_k]
    top_scores[page_idx[top_idx], position], top_ranks[page_idx[top_idx], position] = (
        score[top_idx],
        rank[top_idx],
    )


def _is_linked(note: Arrays, page_idx: np.ndarray, rank: np.ndarray) -> np.ndarray:
    edge_keys = page_idx * note["size"][0] + rank
    return (
        note["pairs"].take(np.searchsorted(note["pairs"], edge_keys), mode="clip")
        == edge_keys
    )


def _explode_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the list index and within-list offset of every entry, given the list lengths."""
    list_idx = np.repeat(np.arange(len(lengths)), lengths)
    return list_idx, np.arange(len(list_idx)) - (np.cumsum(lengths) - lengths)[list_idx]


def _iter_index_batches(lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``_explode_indices`` in batches of about ``CANDIDATE_BATCH_SIZE`` entries, never splitting a list."""
    batch_starts = np.flatnonzero(
        np.diff(np.cumsum(lengths) // CANDIDATE_BATCH_SIZE, prepend=-1)
    )
    for start, stop in pairwise([*batch_starts, len(lengths)]):
        list_idx, offsets = _explode_indices(lengths[start:stop])
        yield list_idx + start, offsets
