"""Approximate graph statistics computed from compact, mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.columns import double_literal, aliased_columns, utc_day
from linkrank.parameters import check_count
from linkrank.plans.blocks import Blocks
from linkrank.plans.layout import LinkGraph
from linkrank.plans.workspace import Workspace
from linkrank.session import clone_session

# A HyperLogLog sketch with 2^bits registers has a standard error of 1.04 / sqrt(2^bits).
GROWTH_HLL_PRECISION = 14
SUPPORTER_HLL_PRECISION = 8
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

IN_NEIGHBOR_SKETCH_SQL = f"hll_sketch_agg(src, {SUPPORTER_HLL_PRECISION})"
SKETCH_UNION_SQL = "hll_union_agg(sketch)"
SKETCH_ESTIMATE_SQL = "hll_sketch_estimate(sketch) AS estimate"
# Memory a block needs for sketches, as a multiple of what it needs for ranks.
SKETCH_WIDTH = 4
# Let aggregates reuse the existing sort order, and joins reuse the block partitioning without a shuffle.
STREAMING_MERGE_SETTINGS = {
    "spark.sql.execution.useObjectHashAggregateExec": "false",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}


def build_daily_summaries(edges: DataFrame) -> DataFrame:
    """Aggregate edges by UTC day of ``seen_at`` into an edge count and HLL sketches of vertices and links."""
    agg_exprs = aliased_columns(
        edges="count(*)",
        vertex_sketch=f"hll_union(hll_sketch_agg(src, {GROWTH_HLL_PRECISION}), hll_sketch_agg(dst, {GROWTH_HLL_PRECISION}))",
        link_sketch=f"hll_sketch_agg(xxhash64(src, dst), {GROWTH_HLL_PRECISION})",
    )
    return (
        edges.filter("seen_at IS NOT NULL")
        .groupBy(utc_day("seen_at").alias("day"))
        .agg(*agg_exprs)
    )


def estimate_graph_growth(summaries: DataFrame) -> DataFrame:
    """Return cumulative totals per day: the edge count and estimated distinct vertex and link counts.

    Only the output of ``build_daily_summaries`` is needed. A day may have several summaries, for example
    from late-arriving data. The window runs over one row per calendar day.
    """
    merge_aggs = aliased_columns(
        edges="sum(edges)",
        vertex_sketch="hll_union_agg(vertex_sketch)",
        link_sketch="hll_union_agg(link_sketch)",
    )
    cumulative_window = "OVER (ORDER BY day)"
    running_totals = aliased_columns(
        edges=f"sum(edges) {cumulative_window}",
        vertices=f"hll_sketch_estimate(hll_union_agg(vertex_sketch) {cumulative_window})",
        distinct_edges=f"hll_sketch_estimate(hll_union_agg(link_sketch) {cumulative_window})",
    )
    return summaries.groupBy("day").agg(*merge_aggs).select("day", *running_totals)


def find_heavy_hitter_targets(edges: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return ``(id, in_edges, total_edges)`` for targets that receive more than ``1 / one_in`` of all edges.

    A frequent-items summary yields at most ``one_in`` candidates with no false negatives (Karp et
    al., 2003). A second scan counts only those, so the counts are exact and the shuffle is small.
    """
    check_count("one_in", one_in, 1)
    frequent_items = edges.stat.freqItems(["dst"], 1 / one_in)
    candidates = frequent_items.selectExpr("explode(dst_freqItems) AS id")
    joined = edges.join(F.broadcast(candidates), F.expr("dst = id"), "left")
    counts = joined.groupBy("id").agg(*aliased_columns(in_edges="count(*)"))
    with_total = counts.selectExpr("*", "sum(in_edges) OVER () AS total_edges")
    return with_total.filter(f"id IS NOT NULL AND in_edges * {one_in} > total_edges")


def score_quantiles(
    vectors: DataFrame,
    by: Sequence[str] = (),
    percents: Sequence[int] = (1, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Return the approximate percentiles of each vector as ``(percent, entries, value)``."""
    fractions = ", ".join(double_literal(percent / 100) for percent in percents)
    agg_exprs = aliased_columns(
        entries="count(*)",
        cuts=f"percentile_approx(value, array({fractions}), {QUANTILE_ACCURACY})",
    )
    quantiles = (
        vectors.groupBy(*by)
        .agg(*agg_exprs)
        .selectExpr("*", "posexplode(cuts) AS (number, value)")
    )
    return quantiles.select(
        *by, F.lit(list(percents))[F.col("number")].alias("percent"), "entries", "value"
    )


def approx_supporters(edges: DataFrame, hops: int = 3) -> DataFrame:
    """Estimate for each vertex how many others have a path of at most ``hops`` edges to it.

    Each vertex propagates a sketch of its known supporters along its links, so the cost is linear in the
    number of links regardless of the number of paths (Boldi et al., "HyperANF", 2011).
    """
    check_count("hops", hops, 1)
    with Workspace(edges.sparkSession) as workspace:
        # Add self-loops so that each vertex's own sketch is included when incoming sketches are merged.
        graph = LinkGraph(
            workspace,
            edges.selectExpr("stack(3, src, dst, src, src, dst, dst) AS (src, dst)"),
        )
        estimates = (
            _propagate_sketches_in_blocks(graph, hops)
            if graph.suits_blocks
            else _estimate_supporters(graph, hops)
        )
        supporters_expr = "greatest(estimate, fan_in) - 1 AS supporters"
        return workspace.result(
            estimates.join(graph.vertices.hint("shuffle_hash"), "id").selectExpr(
                "id", supporters_expr
            )
        )


def _estimate_supporters(graph: LinkGraph, hops: int) -> DataFrame:
    sketches = graph.links.groupBy(F.expr("dst AS id")).agg(
        *aliased_columns(sketch=IN_NEIGHBOR_SKETCH_SQL)
    )
    for _ in range(hops - 1):
        sketches = graph.forward.gather(sketches, sketch=SKETCH_UNION_SQL)
    return sketches.selectExpr("id", SKETCH_ESTIMATE_SQL)


def _propagate_sketches_in_blocks(graph: LinkGraph, hops: int) -> DataFrame:
    """Estimate supporters with a streaming merge of sketches over each block's links, sorted by target.

    No sketch is sorted or spilled per link, and only one per block and target is shuffled.
    """
    blocks = Blocks(graph, SKETCH_WIDTH)
    session = clone_session(graph.session, STREAMING_MERGE_SETTINGS)

    def aggregate_by_target(df: DataFrame, sketch_expr: str) -> DataFrame:
        partial_sketches = (
            df.groupBy("block", "dst")
            .agg(*aliased_columns(sketch=sketch_expr))
            .selectExpr("dst AS src", "sketch")
        )
        return (
            blocks.place(partial_sketches, "src")
            .groupBy("block", "src")
            .agg(*aliased_columns(sketch=SKETCH_UNION_SQL))
        )

    links = blocks.place(
        graph.links_in(session).select("src", "dst"), "src"
    ).sortWithinPartitions("block", "dst")
    sketches = aggregate_by_target(links, IN_NEIGHBOR_SKETCH_SQL)
    for _ in range(hops - 1):
        sketches = aggregate_by_target(
            links.join(sketches.hint("shuffle_hash"), ["block", "src"]),
            SKETCH_UNION_SQL,
        )
    return graph.adopt(sketches.selectExpr("src AS id", SKETCH_ESTIMATE_SQL))
