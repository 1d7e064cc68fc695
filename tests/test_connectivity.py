"""Connectivity tests on graphs much deeper than a typical crawl and on small random graphs."""

import random
from functools import partial
from itertools import pairwise

import pytest

import linkrank
from linkrank.jobs.exports import collapse_series
from linkrank.operators.reachability import (
    filter_core_edges,
    dangling_peel,
    topic_hop_distance,
)
from linkrank.operators.shape import bow_tie
from linkrank.session import local_table, run_concurrently
from tests import brute_force
from tests.support import collect_as_dict, edge_table, rows

DEPTH = 600


def make_deep_graph() -> list[tuple]:
    """Build a long cycle that links to a long chain with side branches, ending in a sparse random graph."""
    rng = random.Random(1)
    ids = rng.sample(range(-5000, 5000), 3 * DEPTH)
    cycle = ids[: DEPTH + 1]
    chain = ids[DEPTH + 1 : 2 * DEPTH]
    rest = ids[2 * DEPTH :]
    edges = [
        *pairwise([*cycle, cycle[0], *chain, rest[0]]),
        *zip(chain[::20], rest[100:]),
    ]
    edges += [tuple(sorted(rng.sample(rest[:40], 2))) for _ in range(70)]
    return edges + [
        (rng.choice(rest[40:90]), rng.choice(rest[:90])) for _ in range(110)
    ]


def test_disjoint_random_graphs_match_brute_force(spark):
    rng, edges = random.Random(4), []
    for start_id in range(0, 20_000, 20):
        ids = range(start_id, start_id + rng.randint(1, 20))
        edges += [
            (rng.choice(ids), rng.choice(ids))
            for _ in range(rng.randint(1, 2 * len(ids)))
        ]
    edges_df = edge_table(spark, edges)
    weak_df, strong_df, peeled_df = run_concurrently(
        spark,
        *[
            partial(algorithm, edges_df)
            for algorithm in (
                linkrank.weak_components,
                linkrank.strong_components,
                dangling_peel,
            )
        ],
    )
    assert rows(weak_df) == brute_force.weak_components(edges)
    assert rows(strong_df) == brute_force.strong_components(edges)
    assert collect_as_dict(
        peeled_df, "removed_in"
    ) == brute_force.peel_dangling_vertices(edges)


def test_weak_components(spark, writes):
    edges = make_deep_graph()
    assert rows(
        linkrank.weak_components(edge_table(spark, edges))
    ) == brute_force.weak_components(edges)
    assert len(writes) < 40


def test_strong_components(spark, writes):
    edges = make_deep_graph()
    assert rows(
        linkrank.strong_components(edge_table(spark, edges))
    ) == brute_force.strong_components(edges)
    assert len(writes) < 100


def test_dangling_peel(spark, writes):
    edges = make_deep_graph()
    peeled_df = dangling_peel(edge_table(spark, edges))
    expected = brute_force.peel_dangling_vertices(edges)
    assert collect_as_dict(peeled_df, "removed_in") == expected
    assert len(writes) < 50
    core_edges = [
        (src, dst)
        for src, dst in edges
        if expected[src] is None and expected[dst] is None
    ]
    assert rows(filter_core_edges(edge_table(spark, edges), peeled_df)) == sorted(
        core_edges
    )


def test_hop_distance(spark, writes):
    edges = make_deep_graph()
    sources = [edges[5][0], edges[DEPTH + 300][0]]
    pages_df = local_table(
        spark,
        [("t", id, 1.0) for id in sources],
        "topic string, id long, weight double",
    )
    distances_df = topic_hop_distance(edge_table(spark, edges), pages_df)
    assert collect_as_dict(distances_df, "hops") == brute_force.bfs_distances(
        sources, brute_force.successors(edges)
    )
    assert len(writes) < 60


def test_strong_components_on_long_chain_of_small_cycles(spark, writes):
    ids = random.Random(2).sample(range(10_000), 3 * DEPTH)
    edges = []
    for a, b, c in zip(ids[::3], ids[1::3], ids[2::3]):
        edges += [(a, b), (b, c), (c, a)]
    edges += zip(ids[1::3], ids[3::3])
    assert rows(
        linkrank.strong_components(edge_table(spark, edges))
    ) == brute_force.strong_components(edges)
    assert len(writes) < 160


@pytest.mark.parametrize("measure", ["removed_in", "hops"])
def test_extra_dag_levels_do_not_rewrite_unrelated_rows(spark, writes, measure):
    def count_rows_written(depth: int) -> int:
        edges = [
            (2 * level + a, 2 * level + 2 + b)
            for level in range(depth)
            for a in (0, 1)
            for b in (0, 1)
        ]
        edges += [(page, page) for page in range(1000, 6000)]
        writes.clear()
        if measure == "hops":
            pages_df = local_table(
                spark, [("t", 0, 1.0)], "topic string, id long, weight double"
            )
            distances_df = topic_hop_distance(edge_table(spark, edges), pages_df)
            assert collect_as_dict(distances_df, measure) == brute_force.bfs_distances(
                [0], brute_force.successors(edges)
            )
        else:
            assert collect_as_dict(
                dangling_peel(edge_table(spark, edges)), measure
            ) == brute_force.peel_dangling_vertices(edges)
        return sum(
            table.metrics.get("rows", table.metrics.get("size", 0)) for table in writes
        )

    assert count_rows_written(55) - count_rows_written(30) < 25 * 50


def test_collapses_long_linear_paths_and_cycles(spark, writes, tmp_path):
    cycle = random.Random(3).sample(range(10_000, 20_000), DEPTH)
    edges = [
        *make_deep_graph(),
        *pairwise([*cycle, cycle[0]]),
        (cycle[5], cycle[5]),
        (cycle[7], cycle[8]),
    ]
    collapsed_df = collapse_series(edge_table(spark, edges), str(tmp_path), steps=1)
    assert rows(collapsed_df.drop("value")) == brute_force.find_series(edges)
    assert len(writes) < 25


def test_bow_tie_classifies_all_regions(spark):
    edges = [
        (1, 2),
        (2, 1),
        (3, 1),
        (2, 4),
        (3, 5),
        (5, 4),
        (3, 6),
        (7, 4),
        (8, 9),
        (9, 8),
    ]
    regions = [
        "core",
        "core",
        "in",
        "out",
        "tube",
        "tendril",
        "tendril",
        "apart",
        "apart",
    ]
    assert collect_as_dict(bow_tie(edge_table(spark, edges)), "region") == dict(
        enumerate(regions, 1)
    )
