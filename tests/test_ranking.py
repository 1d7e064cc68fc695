import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

import linkrank
from linkrank.jobs.comparison import benchmark_methods
from linkrank.operators.ranking import pagerank_with_static
from linkrank.operators.spectral import leading_singular_vector
from linkrank.session import local_table
from tests import brute_force
from tests.support import (
    IRREGULAR,
    NO_DANGLING,
    ONE_DANGLING,
    TWO_DANGLING,
    collect_as_dict,
    edge_table,
    rows,
    vector,
)

# Each case is (edges, steps, power iteration ranks, static PageRank ranks), with ranks ordered by vertex ID.
KNOWN_RANKS = [
    (NO_DANGLING, 10, *[[1.523489765, 0.579912275, 1.316685686, 0.579912275]] * 2),
    (
        ONE_DANGLING,
        1,
        [0.787500000, 0.645833333, 1.920833333, 0.645833333],
        [0.730158730, 0.550264550, 2.169312169, 0.550264550],
    ),
    (
        ONE_DANGLING,
        10,
        [0.824742301, 0.742788585, 1.689680529, 0.742788585],
        [0.824712153, 0.742731767, 1.689824313, 0.742731767],
    ),
    (
        TWO_DANGLING,
        50,
        *[[0.914536314, 0.823617499, 1.523692374, 0.823617499, 0.914536314]] * 2,
    ),
    (
        IRREGULAR,
        10,
        [1.286938768, 1.770681492, 0.653508708, 0.288871033],
        [1.286506546, 1.786498415, 0.647820150, 0.279174888],
    ),
]


@pytest.mark.parametrize("edges, steps, power, static", KNOWN_RANKS)
def test_known_ranks(spark, edges, steps, power, static):
    ranks = rows(pagerank_with_static(edge_table(spark, edges), steps=steps))
    assert [value for _, value, _ in ranks] == approx(power, abs=1e-8)
    assert [value for _, _, value in ranks] == approx(static, abs=1e-8)


def test_known_errors_between_pagerank_variants(spark):
    errors, _ = benchmark_methods(edge_table(spark, TWO_DANGLING))
    expected = [
        7.206795e-05,
        8.057844e-05,
        4.729852e-05,
        3.483362e-05,
        4.729628e-05,
        3.483331e-05,
    ]
    assert [row.value for row in errors.collect()] == approx(expected, rel=1e-5)


def test_static_pagerank_and_edge_list_reader_match_graphx(spark, tmp_path):
    path = tmp_path / "edges.txt"
    path.write_text(
        "# header\n\n"
        + "".join(f"{src} \t{dst} 1\n" for src, dst in IRREGULAR + TWO_DANGLING)
    )
    storage_level = spark._jvm.org.apache.spark.storage.StorageLevel.MEMORY_ONLY()
    graph = spark._jvm.org.apache.spark.graphx.GraphLoader.edgeListFile(
        spark._jsc.sc(), str(path), False, 2, storage_level, storage_level
    )
    expected = {
        pair._1(): pair._2()
        for pair in graph.ops().staticPageRank(3, 0.15).vertices().collect()
    }
    assert collect_as_dict(
        linkrank.static_pagerank(linkrank.read_edge_list(spark, str(path)), steps=3)
    ) == approx(expected)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    edges=st.lists(
        st.tuples(st.integers(-2, 6), st.integers(-2, 9)), min_size=3, max_size=25
    ),
    steps=st.integers(2, 5),
    damping=st.sampled_from([0.3, 0.85, 1.0]),
)
def test_pagerank_matches_dense_reference_on_random_graphs(
    spark, edges, steps, damping
):
    ranks = collect_as_dict(
        linkrank.pagerank(edge_table(spark, edges), steps=steps, damping=damping)
    )
    assert ranks == approx(brute_force.pagerank(edges, steps, damping))


@pytest.mark.parametrize("options", [{"steps": 0}, {"steps": 2, "damping": 0}])
def test_ranks_stay_uniform_without_steps_or_damping(spark, options):
    ranks = linkrank.pagerank(edge_table(spark, ONE_DANGLING), scale="one", **options)
    assert collect_as_dict(ranks) == approx(dict.fromkeys(range(4), 0.25))


def test_pagerank_includes_isolated_vertices(spark):
    ranks = linkrank.pagerank(edge_table(spark, [(1, 2)]), spark.range(1, 4), steps=1)
    assert collect_as_dict(ranks) == approx(
        {1: 0.716666667, 2: 1.566666667, 3: 0.716666667}
    )


def test_pagerank_step_falls_back_to_uniform_vector(spark):
    ranks = linkrank.pagerank_step(
        edge_table(spark, ONE_DANGLING), vector(spark, {0: -1, 99: 5})
    )
    assert collect_as_dict(ranks) == approx(
        {id: rank / 4 for id, rank in brute_force.pagerank(ONE_DANGLING, 1).items()}
    )


@pytest.mark.parametrize(
    "edges, options, steps, converged",
    [
        (ONE_DANGLING, {}, 9, True),
        (IRREGULAR, {"tolerance": 1e-6}, 13, True),
        (NO_DANGLING, {"max_steps": 3}, 3, False),
    ],
)
def test_pagerank_stops_at_first_iteration_within_tolerance(
    spark, edges, options, steps, converged
):
    ranks = linkrank.pagerank_until_converged(edge_table(spark, edges), **options)
    assert {row[2:] for row in rows(ranks)} == {(steps, converged)}
    assert collect_as_dict(ranks) == approx(brute_force.pagerank(edges, steps))


@pytest.mark.parametrize("steps", [3, 4, 5, 6])
def test_pagerank_checks_convergence_every_iteration_but_checkpoints_every_two(
    spark, writes, steps
):
    before, after = (
        brute_force.pagerank(TWO_DANGLING, num_steps)
        for num_steps in (steps - 1, steps)
    )
    max_delta = max(abs(after[id] - before[id]) for id in after)
    edges = edge_table(spark, TWO_DANGLING)
    ranks = linkrank.pagerank_until_converged(edges, tolerance=max_delta * 1.000001)
    assert {row[2:] for row in rows(ranks)} == {(steps, True)} and collect_as_dict(
        ranks
    ) == approx(after)
    assert len(writes) == 2 + (steps + 1) // 2
    unconverged = linkrank.pagerank_until_converged(
        edges, tolerance=max_delta * 0.999999, max_steps=steps
    )
    assert {row[2:] for row in rows(unconverged)} == {(steps, False)}


def test_settled_pagerank_meets_error_bound_from_poor_initial_ranks(spark):
    """Rank from many source pages must propagate down a long chain before the last pages converge."""
    edges = (
        [(page, 0) for page in range(100, 400)]
        + [(page, page + 1) for page in range(25)]
        + [(25, 24)]
    )
    ranks = linkrank.settled_pagerank(
        edge_table(spark, edges), vector(spark, {100: 1e6, 25: 1e-6, 999: 3})
    )
    assert collect_as_dict(ranks) == approx(brute_force.exact_ranks(edges), rel=0.01)


@pytest.mark.parametrize(
    "entries, expected",
    [
        ([(0, 0, 3e200), (0, 1, 4e200)], {0: 0.6, 1: 0.8}),
        ([(0, 0, 3e-200), (0, 1, 4e-200)], {0: 0.6, 1: 0.8}),
        ([(0, 0, 3.0), (0, 1, -3.0), (1, 2, 0.0)], {0: 0, 1: 0, 2: 0}),
    ],
)
def test_singular_vector_of_extreme_matrices(spark, entries, expected):
    matrix = local_table(spark, entries, "src long, dst long, weight double")
    assert collect_as_dict(leading_singular_vector(matrix, steps=3)) == approx(expected)


@pytest.mark.parametrize(
    "function, options",
    [
        (linkrank.pagerank, {"damping": 1.1}),
        (linkrank.pagerank, {"damping": float("nan")}),
        (linkrank.pagerank, {"scale": "percent"}),
        (linkrank.static_pagerank, {"steps": -1}),
        (linkrank.pagerank_until_converged, {"tolerance": 0}),
        (linkrank.settled_pagerank, {"damping": 1}),
    ],
)
def test_invalid_parameters_are_rejected(spark, function, options):
    with pytest.raises(ValueError, match=next(iter(options))):
        function(edge_table(spark, ONE_DANGLING), **options)


def test_null_ids_are_rejected(spark):
    with pytest.raises(ValueError, match="null"):
        linkrank.pagerank(edge_table(spark, [(1, 2), (1, None)]))
