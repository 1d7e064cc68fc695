"""Reports on a rank vector: top pages, rank distribution, contributors and sinks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions.columns import double_literal, aliased_columns
from linkrank.operators.graph import distinct_links, out_degrees
from linkrank.parameters import DEFAULT_DAMPING, check_count
from linkrank.plans.ordering import top_per_group, top_rows, with_prefix_sum
from linkrank.plans.skew import lookup

# Floating-point sums vary in their last digits between runs; rounding to this precision makes equal ranks tie.
ORDER_DECIMALS = 6


def descending_rank_order(
    value_col: str = "value", tiebreak_col: str = "id"
) -> list[Column]:
    return [F.round(value_col, ORDER_DECIMALS).desc(), F.asc(tiebreak_col)]


def top_ranks(ranks: DataFrame, count: int = 20) -> DataFrame:
    """Return ``(position, id, value)`` for the highest ranks, breaking ties by ascending id."""
    check_count("count", count, 1)
    return top_rows(ranks, descending_rank_order(), count).select(
        "position", "id", "value"
    )


def top_pages(
    ranks: DataFrame, edges: DataFrame, pages: DataFrame, count: int = 20
) -> DataFrame:
    """Return ``top_ranks`` with each page's ``url`` (null if missing from ``pages``) and ``in_degree``."""
    top = top_ranks(ranks, count)
    top_ids = top.select("id")
    urls = (
        pages.join(top_ids, "id", "left_semi")
        .groupBy("id")
        .agg(*aliased_columns(url="max(url)"))
    )
    targets = edges.selectExpr("dst AS id").join(top_ids, "id", "left_semi")
    in_degrees = targets.groupBy("id").agg(*aliased_columns(in_degree="count(*)"))
    enriched = top.join(urls, "id", "left").join(in_degrees, "id", "left")
    return enriched.selectExpr(
        "position", "id", "url", "value", "coalesce(in_degree, 0) AS in_degree"
    )


def rank_concentration(ranks: DataFrame, buckets: int = 100) -> DataFrame:
    """Split ranks that sum to N into equal-sized buckets, highest first, and compute each bucket's share."""
    check_count("buckets", buckets, 1)
    num_vertices = max(ranks.count(), 1)
    indexed_ranks = with_prefix_sum(
        ranks.select("id", "value"), "place", [F.desc("value"), "id"]
    )
    agg_exprs = aliased_columns(
        vertices="count(*)",
        min_value="min(value)",
        max_value="max(value)",
        share=f"sum(value) / {num_vertices}",
    )
    shares = indexed_ranks.groupBy(
        *aliased_columns(bucket=f"int(1 + {buckets} * place div {num_vertices})")
    ).agg(*agg_exprs)
    return shares.selectExpr(
        "*", "sum(share) OVER (ORDER BY bucket) AS cumulative_share"
    )


def rank_per_edge(
    ranks: DataFrame, edges: DataFrame, damping: float = DEFAULT_DAMPING
) -> DataFrame:
    """Add ``per_edge``, the rank a vertex contributes along each out-edge; null for dangling vertices."""
    per_edge = F.expr(f"{double_literal(damping)} * value / out_degree")
    return (
        ranks.join(out_degrees(edges), "id", "left")
        .withColumn("per_edge", per_edge)
        .drop("out_degree")
    )


def rank_contributors(
    ranks: DataFrame, edges: DataFrame, count: int = 3, damping: float = DEFAULT_DAMPING
) -> DataFrame:
    """Return each vertex's top contributors, with their ``amount`` and ``share`` of its incoming rank."""
    check_count("count", count, 1)
    sources = rank_per_edge(ranks, edges, damping).selectExpr("id AS src", "per_edge")
    contributions = lookup(
        distinct_links(edges), sources, ["src"], sample_of=edges
    ).selectExpr("dst AS id", "src", "copies * per_edge AS amount")
    totals = contributions.groupBy("id").agg(*aliased_columns(total="sum(amount)"))
    top_contributors = top_per_group(
        contributions, ["id"], descending_rank_order("amount", "src"), count
    ).join(totals, "id")
    return top_contributors.selectExpr(
        "id", "position", "src", "amount", "try_divide(amount, total) AS share"
    )


def rank_sinks(ranks: DataFrame, edges: DataFrame, components: DataFrame) -> DataFrame:
    """Return the strongly connected ``components`` with internal but no outgoing edges, and their total rank."""
    membership = components.select("id", "component")
    with_src_component = lookup(
        edges.select("src", "dst"), membership.toDF("src", "src_component"), ["src"]
    )
    edge_counts = with_src_component.groupBy("src_component", "dst").agg(
        *aliased_columns(copies="count(*)")
    )
    links = lookup(
        edge_counts, membership.toDF("dst", "dst_component"), ["dst"], sample_of=edges
    )
    endpoints = links.selectExpr(
        "stack(2, src_component, true, dst_component, false) AS (component, leaving)",
        "src_component = dst_component AS inside",
        "copies",
    )
    boundary_aggs = aliased_columns(
        closed="bool_or(inside) AND NOT bool_or(leaving AND NOT inside)",
        entering_edges="sum(if(leaving OR inside, 0, copies))",
    )
    sinks = endpoints.groupBy("component").agg(*boundary_aggs).filter("closed")
    component_totals = (
        ranks.join(membership, "id")
        .groupBy("component")
        .agg(*aliased_columns(vertices="count(*)", rank_total="sum(value)"))
    )
    return sinks.join(component_totals, "component").selectExpr(
        "component AS sink", "vertices", "entering_edges", "rank_total"
    )
