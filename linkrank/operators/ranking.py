"""PageRank by power iteration, for a fixed number of steps or until convergence.

Every function takes an edge table. Where it also takes ``vertices``, those ids are ranked even if
they have no edges. ``scale`` is ``"n"`` for ranks that sum to the number of vertices, so that 1
is average, or ``"one"`` for probabilities.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from linkrank.functions.columns import double_literal, aliased_columns
from linkrank.operators import graph as structure
from linkrank.operators.power import PowerIteration, RankSpec
from linkrank.operators.vectors import vector_normalize
from linkrank.parameters import (
    DEFAULT_DAMPING,
    DEFAULT_STEPS,
    check_choice,
    check_iteration_params,
    check_positive,
    check_convergence_params,
)
from linkrank.plans.layout import LinkGraph
from linkrank.plans.workspace import Workspace

SCALES = ("n", "one")
CONVERGENCE_TOLERANCE = 0.01
# Number of iterations between convergence checks.
CONVERGENCE_CHECK_INTERVAL = 5


def uniform_ranks(edges: DataFrame, vertices: DataFrame | None = None) -> DataFrame:
    """Return the initial rank vector: 1/N for each of the N vertices."""
    return vector_normalize(
        structure.vertices(edges, vertices).selectExpr("id", "1D AS value")
    )


def dangling_mass(
    edges: DataFrame, vector: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the count and sum of a vector's entries on dangling vertices (those without out-edges)."""
    dangling = structure.dangling_vertices(edges).selectExpr("id", "true AS dangling")
    agg_exprs = aliased_columns(
        dangling_entries="count(dangling)",
        mass="coalesce(sum(if(dangling, value, 0D)), 0D)",
    )
    return vector.join(dangling, "id", "left").groupBy(*by).agg(*agg_exprs)


def pagerank_step(
    edges: DataFrame,
    ranks: DataFrame,
    vertices: DataFrame | None = None,
    damping: float = DEFAULT_DAMPING,
) -> DataFrame:
    """Apply one damped update to a probability vector; the result covers every vertex and sums to 1.

    The positive entries of ``ranks`` that match a vertex are first normalized to sum to 1. If there
    are none, the update starts from the uniform vector.
    """
    check_iteration_params(1, damping)
    with Workspace(edges.sparkSession) as workspace:
        graph = LinkGraph(workspace, edges, vertices, merge=False)
        initial_ranks = graph.vertices_with(
            ranks.filter("value > 0").selectExpr("id", "value AS given")
        )
        total = initial_ranks.agg(*aliased_columns(total="sum(given)")).first().total
        start_expr = (
            f"coalesce(given, 0D) / {double_literal(total)} * {graph.size}"
            if total
            else None
        )
        solver = PowerIteration(
            graph, [RankSpec(damping=damping, start=start_expr)], initial_ranks
        ).advance(1)
        return workspace.result(_rescale_ranks(solver, graph, "one"))


def pagerank(
    edges: DataFrame,
    vertices: DataFrame | None = None,
    steps: int = DEFAULT_STEPS,
    damping: float = DEFAULT_DAMPING,
    scale: str = "n",
) -> DataFrame:
    """Run ``steps`` PageRank iterations, each redistributing dangling mass uniformly over all vertices."""
    return _run_fixed_steps(edges, vertices, RankSpec(damping=damping), steps, scale)


def static_pagerank(
    edges: DataFrame,
    vertices: DataFrame | None = None,
    steps: int = DEFAULT_STEPS,
    damping: float = DEFAULT_DAMPING,
    scale: str = "n",
) -> DataFrame:
    """Run ``steps`` PageRank iterations that drop dangling mass, then rescale once at the end.

    This matches GraphX's ``staticPageRank``. It has the same limit as ``pagerank`` but
    differs from it after finitely many steps if the graph has dangling vertices.
    """
    return _run_fixed_steps(
        edges, vertices, RankSpec(damping=damping, leaks=True), steps, scale
    )


def pagerank_with_static(
    edges: DataFrame,
    vertices: DataFrame | None = None,
    steps: int = DEFAULT_STEPS,
    damping: float = DEFAULT_DAMPING,
) -> DataFrame:
    """Compute ``pagerank`` as ``value`` and ``static_pagerank`` as ``static_value`` in the same passes."""
    check_iteration_params(steps, damping)
    rank_specs = [
        RankSpec("value", damping),
        RankSpec("static_value", damping, leaks=True),
    ]
    with Workspace(edges.sparkSession) as workspace:
        graph = LinkGraph(workspace, edges, vertices, merge=False)
        solver = PowerIteration(graph, rank_specs).advance(steps)
        return workspace.result(
            solver.ranks.selectExpr(
                "id", "value", solver.scaled_to(graph.size, "static_value")
            )
        )


def pagerank_until_converged(
    edges: DataFrame,
    vertices: DataFrame | None = None,
    tolerance: float = 0.001,
    max_steps: int = 200,
    damping: float = DEFAULT_DAMPING,
    scale: str = "n",
) -> DataFrame:
    """Run PageRank until a step changes every rank by less than ``tolerance``, on the scale ``"n"``.

    Every row also includes the number of ``iterations`` run and whether the ranks ``converged``.
    """
    check_iteration_params(max_steps, damping)
    check_positive("tolerance", tolerance)
    check_choice("scale", scale, SCALES)
    with Workspace(edges.sparkSession) as workspace:
        graph = LinkGraph(workspace, edges, vertices, merge=False)
        solver = PowerIteration(graph, [RankSpec(damping=damping)])
        steps, converged = solver.converge(tolerance, max_steps)
        convergence_cols = aliased_columns(
            iterations=f"int({steps})", converged=str(converged)
        )
        return workspace.result(
            _rescale_ranks(solver, graph, scale).select("*", *convergence_cols)
        )


def settled_pagerank(
    edges: DataFrame,
    start: DataFrame | None = None,
    error: float = CONVERGENCE_TOLERANCE,
    damping: float = DEFAULT_DAMPING,
) -> DataFrame:
    """Compute ranks that sum to N, each guaranteed to be within relative ``error`` of its limit.

    ``start`` holds previous ranks for a warm start; it need not cover the same vertices.
    """
    check_convergence_params(error, damping)
    with Workspace(edges.sparkSession) as workspace:
        return workspace.result(
            run_until_converged(
                LinkGraph(workspace, edges, merge=False), start, error, damping
            )
        )


def rank_graph(
    graph: LinkGraph, surfer: RankSpec, steps: int, scale: str = "n"
) -> DataFrame:
    """Rank a prebuilt graph using one ``RankSpec``. The result is valid while the graph's workspace is open."""
    return _rescale_ranks(PowerIteration(graph, [surfer]).advance(steps), graph, scale)


def run_until_converged(
    graph: LinkGraph, start: DataFrame | None, error: float, damping: float
) -> DataFrame:
    """Run ``settled_pagerank`` on a prebuilt graph. The result is valid while the graph's workspace is open.

    The limit is the same whether dangling mass is redistributed or dropped, and dropping it allows
    steps to be chained into batches. Let ``young`` be the ranks after one batch starting from zero.
    The limit is the sum of ``young`` propagated through all later batches, and the error is the same
    sum for the last batch's delta. So a delta of at most ``e * young`` at every vertex bounds the
    relative error of every rank by ``e``.
    """
    vertices, start_expr = (
        (None, None) if start is None else _warm_start(graph, start, damping)
    )
    rank_specs = [
        RankSpec("value", damping, start=start_expr, leaks=True),
        RankSpec("young", damping, start="0", leaks=True),
    ]
    initial_ranks = (
        PowerIteration(graph, rank_specs, vertices)
        .advance(CONVERGENCE_CHECK_INTERVAL)
        .ranks
    )
    solver = PowerIteration(
        graph,
        [RankSpec("value", damping, start="value", leaks=True)],
        initial_ranks,
        carry=["young"],
    )

    decay = damping**CONVERGENCE_CHECK_INTERVAL
    delta_expr = "abs(value - previous_value)"
    # This bound holds even if all rank starts on the wrong vertex, so the loop always terminates.
    worst_case_bound = error_bound = 4 * graph.size * decay / (1 - damping)
    while error_bound > error / (1 + 2 * error):
        metrics = solver.measure(
            CONVERGENCE_CHECK_INTERVAL,
            each=f"max({delta_expr} / young)",
            total=f"sum({delta_expr}) / sum(value)",
        )
        # Rescaling adds the relative error of the total to that of each rank.
        worst_case_bound *= decay
        error_bound = min(
            worst_case_bound, metrics["each"] + metrics["total"] * decay / (1 - decay)
        )
    return _rescale_ranks(solver, graph, "n")


def _warm_start(
    graph: LinkGraph, ranks: DataFrame, damping: float
) -> tuple[DataFrame, str | None]:
    """Return the vertices joined with their previous ranks, and a SQL expression for the initial rank.

    The expression scales the ranks so that the mass lost per step, with dangling mass dropped, equals
    the mass added by teleportation. It is None if no vertex has a positive previous rank.
    """
    vertices = graph.vertices_with(
        ranks.filter("value > 0").selectExpr("id", "value AS earlier")
    )
    lost_mass_expr = (
        f"sum(earlier * if(out_weight > 0, {double_literal(1 - damping)}, 1D))"
    )
    stats = vertices.agg(
        *aliased_columns(lost=lost_mass_expr, size="count(earlier)")
    ).first()
    if not stats.size:
        return vertices, None
    return (
        vertices,
        f"{double_literal(1 - damping)} * coalesce(earlier * {double_literal(stats.size / stats.lost)}, 1D)",
    )


def _run_fixed_steps(
    edges: DataFrame,
    vertices: DataFrame | None,
    surfer: RankSpec,
    steps: int,
    scale: str,
) -> DataFrame:
    check_iteration_params(steps, surfer.damping)
    check_choice("scale", scale, SCALES)
    with Workspace(edges.sparkSession) as workspace:
        return workspace.result(
            rank_graph(
                LinkGraph(workspace, edges, vertices, merge=False), surfer, steps, scale
            )
        )


def _rescale_ranks(solver: PowerIteration, graph: LinkGraph, scale: str) -> DataFrame:
    return solver.ranks.selectExpr(
        "id", solver.scaled_to(graph.size if scale == "n" else 1)
    )
