"""Tests for scan, sort and shuffle costs on large graphs."""

import random
from itertools import pairwise

import pytest
from pytest import approx
from linkrank.learning import links, spam, topics
from linkrank.operators import (
    chains,
    components,
    giant,
    hosts,
    partition,
    shape,
)
from linkrank.plans import blocks, layout
from linkrank.plans.blocks import Blocks
from linkrank.plans.workspace import Workspace
from linkrank.session import local_table
from linkrank.streaming.links import RankPublisher
from tests import brute_force
from tests.support import (
    IRREGULAR,
    timestamp_at,
    collect_as_dict,
    edge_table,
    rows,
    make_skewed_graph,
)


def make_clustered_graph() -> list[tuple]:
    """Return the edges of ``make_skewed_graph`` plus clusters of pages with mostly intra-cluster links."""
    rng = random.Random(2)
    pages = [rng.randrange(100, 400) for _ in range(900)]
    return make_skewed_graph() + [
        (page, page + 30 * rng.randint(-3, 3) + (rng.random() < 0.1)) for page in pages
    ]


def test_topic_propagation_edges_are_symmetric_and_deduplicated(spark):
    expected = sorted(
        {*make_skewed_graph(), *[edge[::-1] for edge in make_skewed_graph()]}
    )
    assert (
        rows(topics._symmetrize_edges(edge_table(spark, make_skewed_graph())))
        == expected
    )


@pytest.mark.parametrize("ring", [4, 9])
def test_contracting_a_dense_component_preserves_bow_tie_regions(
    spark, monkeypatch, ring
):
    dense_edges = [(src, dst) for src in range(10, 17) for dst in range(10, 17)]
    peripheral_edges = [(1, 12), (1, 2), (2, 20), (13, 20), (1, 3), (4, 5), (6, 6)]
    edges = (
        dense_edges
        + peripheral_edges
        + [(20 + n, 20 + (n + 1) % ring) for n in range(ring)]
    )
    edge_counts = []
    weak_components = shape.weak_components
    monkeypatch.setattr(blocks, "MIN_LINKS", len(edges))
    monkeypatch.setattr(giant, "ROUNDS", 2)
    monkeypatch.setattr(
        shape,
        "weak_components",
        lambda df: edge_counts.append(df.count()) or weak_components(df),
    )
    dense_region, ring_region, bypass_region = (
        ("core", "out", "tube") if ring < 7 else ("in", "core", "in")
    )
    expected = dict.fromkeys(range(10, 17), dense_region) | dict.fromkeys(
        range(20, 20 + ring), ring_region
    )
    expected |= {
        1: "in",
        2: bypass_region,
        3: "tendril",
        4: "apart",
        5: "apart",
        6: "apart",
    }
    assert (
        collect_as_dict(shape.bow_tie(edge_table(spark, edges)), "region") == expected
    )
    assert edge_counts == [len(edges) - len(dense_edges) + 1]


def test_rank_flow_is_aggregated_by_host_before_target_lookup(spark, monkeypatch):
    join_inputs, lookup = [], hosts.lookup
    monkeypatch.setattr(
        hosts,
        "lookup",
        lambda *args, **kwargs: join_inputs.append(args[0]) or lookup(*args, **kwargs),
    )
    edges = edge_table(
        spark, [(page, target) for page in range(10) for target in (0, 10, 10, 11)]
    )
    pages = spark.range(11).selectExpr("id", "if(id < 10, 'a', 'b') AS host")
    flow = hosts.host_rank_flow(
        spark.range(12).selectExpr("id", "1D AS value"), edges, pages, damping=1
    )
    assert rows(flow) == [("a", 10, 10, 2.5, 0, 7.5), ("b", 1, 1, 0, 5, 0)]
    assert [df.count() for df in join_inputs] == [40, 3]


def test_wide_features_are_aggregated_in_smaller_partitions(spark, monkeypatch, writes):
    monkeypatch.setattr(layout, "MAX_TASK_ROWS", 10)
    spam.build_spam_features(
        edge_table(spark, IRREGULAR),
        local_table(spark, [(10, True)], "id long, label boolean"),
    )
    assert writes[1].frame.rdd.getNumPartitions() == 4


def test_strong_components_are_exact_when_giant_component_search_stops_early(
    spark, monkeypatch, writes
):
    edges = make_skewed_graph()
    monkeypatch.setattr(blocks, "MIN_LINKS", len(edges))
    monkeypatch.setattr(giant, "ROUNDS", 1)
    monkeypatch.setattr(giant, "LOCAL_HOPS", 1)
    assert rows(
        components.strong_components(edge_table(spark, edges))
    ) == brute_force.strong_components(edges)
    (contracted_size,) = [
        table.metrics["size"] for table in writes if "head" in table.metrics
    ]
    assert (
        1
        < contracted_size
        < max(size for _, _, size in brute_force.strong_components(edges))
    )


def test_linear_path_search_processes_fewer_pointers_in_later_passes(
    spark, monkeypatch, writes
):
    monkeypatch.setattr(chains, "ANCHOR_ROWS", 1)
    ids = random.Random(6).sample(range(-5000, 5000), 500)
    paths, cycles = [ids[:300], ids[300:303]], [ids[303:305], ids[305:310], ids[310:]]
    edges = [
        edge
        for path in paths + [cycle + cycle[:1] for cycle in cycles]
        for edge in pairwise(path)
    ]
    paths += [
        cycle[cycle.index(min(cycle)) :] + cycle[: cycle.index(min(cycle))]
        for cycle in cycles
    ]
    with Workspace(spark) as workspace:
        actual = rows(
            chains.find_linear_paths(workspace, edge_table(spark, edges)).frame
        )
    assert actual == sorted(
        (page, path[0], position)
        for path in paths
        for position, page in enumerate(path)
    )
    assert sum(table.rows > len(ids) / 2 for table in writes) == 8
