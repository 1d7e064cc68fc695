"""Jobs that rank a graph with several methods and report the differences between the results."""

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from linkrank.functions.columns import zero_below
from linkrank.jobs.from_files import prepare_output
from linkrank.operators.compare import NOISE, estimate_errors, rank_errors
from linkrank.operators.graph import valid_edges
from linkrank.operators.power import RankSpec
from linkrank.operators.ranking import rank_graph
from linkrank.operators.vectors import vector_scale
from linkrank.operators.walks import walk_graph
from linkrank.parameters import (
    DEFAULT_DAMPING,
    DEFAULT_SEED,
    DEFAULT_STEPS,
    check_iteration_params,
    check_walk_params,
)
from linkrank.plans.layout import LinkGraph
from linkrank.plans.workspace import Workspace, write_table
from linkrank.session import local_table, run_concurrently
from linkrank.sources.edge_files import read_edge_list
from linkrank.sources.files import require_absent
from linkrank.sources.vector_files import read_report, write_ranks, write_report

# Output directories for the power iteration ranks and the static PageRank ranks, respectively.
VECTOR_OUTPUTS = ("matrixOutput", "graphOutput")


def compare_methods(
    spark: SparkSession,
    path: str,
    output_root: str,
    label: str = "unknown",
    steps: int = DEFAULT_STEPS,
    damping: float = DEFAULT_DAMPING,
    walks: int | None = None,
    strict: bool = False,
    keep_vectors: bool = False,
    single_file: bool = False,
) -> DataFrame:
    """Run both PageRank variants on edge lists and write the ``errors`` and ``times`` reports.

    Reports go to ``output_root/label``, so runs on different clusters can be stored side by side. Returns
    the error metrics, where "Matrix" is power iteration and "Graph" is static PageRank. If ``walks`` is
    set, a Monte Carlo estimate with that many walks per vertex is also compared, as "MC". If
    ``keep_vectors`` is set, the compared rank vectors are written alongside the reports, as (id,value)
    lines in ``matrixOutput`` and ``graphOutput``.
    """
    _validate_method_params(steps, damping, walks)
    if label in ("", ".", "..") or "/" in label:
        raise ValueError(f"label must be a plain folder name, got {label!r}")
    output = f"{output_root}/{label}"
    edges = read_edge_list(
        spark,
        path,
        prepare_output(spark, output, strict, "errors", "times", *VECTOR_OUTPUTS),
    )

    def write_vectors(*vectors: DataFrame) -> None:
        for name, ranks in zip(VECTOR_OUTPUTS, vectors):
            write_ranks(ranks, f"{output}/{name}", single_file=single_file)

    errors, timings = benchmark_methods(
        edges, steps, damping, walks, write_vectors if keep_vectors else None
    )
    write_report(timings, f"{output}/times")
    write_report(errors, f"{output}/errors")
    return read_report(spark, f"{output}/errors")


def benchmark_methods(
    edges: DataFrame,
    steps: int = DEFAULT_STEPS,
    damping: float = DEFAULT_DAMPING,
    walks: int | None = None,
    ranks_callback: Callable[[DataFrame, DataFrame], None] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return error metrics between the methods, with ranks scaled to sum to N, and runtimes in seconds.

    The graph layout is built once up front. Each timing excludes that step and includes materializing the ranks.
    ``ranks_callback`` is called with the ranks of both PageRank variants before they are released.
    """
    _validate_method_params(steps, damping, walks)
    timings = []
    with Workspace(edges.sparkSession) as workspace:
        graph = LinkGraph(workspace, edges, merge=False)
        graph.forward.load()

        def run_timed(name: str, method: Callable[..., DataFrame], *args) -> DataFrame:
            start_time = time.perf_counter()
            ranks = method(graph, *args)
            timings.append((name, time.perf_counter() - start_time))
            return ranks

        power_ranks = run_timed(
            "Power Iteration", rank_graph, RankSpec(damping=damping), steps
        )
        static_ranks = run_timed(
            "Built-in", rank_graph, RankSpec(damping=damping, leaks=True), steps
        )
        if ranks_callback:
            ranks_callback(power_ranks, static_ranks)
        errors = rank_errors(power_ranks, static_ranks)
        if walks:
            estimate = vector_scale(
                run_timed("Monte Carlo", walk_graph, walks, damping, DEFAULT_SEED),
                graph.size,
            )
            errors = errors.union(
                estimate_errors(power_ranks, estimate).select("metric", "value")
            )
        errors = workspace.result(
            errors.withColumn("value", zero_below("value", NOISE)).coalesce(1)
        )
    return errors, local_table(edges.sparkSession, timings, errors.schema)


def _validate_method_params(steps: int, damping: float, walks: int | None) -> None:
    check_iteration_params(steps, damping)
    if walks is not None:
        check_walk_params(walks, damping)


def compare_rankings(
    old: DataFrame,
    new: DataFrame,
    output: str,
    old_name: str = "Old",
    new_name: str = "New",
) -> DataFrame:
    """Write an ``errors`` report with six distance metrics between two stored rank vectors."""
    write_report(rank_errors(old, new, (old_name, new_name)), f"{output}/errors")
    return read_report(old.sparkSession, f"{output}/errors")


def monte_carlo_error(
    links: DataFrame,
    output: str,
    walks: int = 50,
    seed: int = DEFAULT_SEED,
    steps: int = 50,
    damping: float = DEFAULT_DAMPING,
) -> DataFrame:
    """Write the ``power_ranks`` and ``walk_ranks`` tables, each summing to 1, and their ``errors`` report."""
    _validate_method_params(steps, damping, walks)
    spark = links.sparkSession
    require_absent(spark, output, "power_ranks", "walk_ranks", "errors")
    with Workspace(spark) as workspace:
        graph = LinkGraph(workspace, valid_edges(links), merge=False)
        baseline, estimate = run_concurrently(
            spark,
            lambda: rank_graph(graph, RankSpec(damping=damping), steps, "one"),
            lambda: walk_graph(graph, walks, damping, seed),
        )
        baseline = write_table(baseline, f"{output}/power_ranks", spark)
        estimate = write_table(estimate, f"{output}/walk_ranks", spark)
    errors = estimate_errors(baseline, estimate)
    write_report(errors, f"{output}/errors")
    return errors
