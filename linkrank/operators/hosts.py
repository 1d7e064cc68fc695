"""Host-level graph operators. ``hosts`` is always the table returned by ``get_page_hosts``."""

from pyspark.sql import DataFrame

from linkrank.functions.columns import aliased_columns
from linkrank.operators.graph import distinct_links
from linkrank.operators.power import RankSpec
from linkrank.operators.ranking import rank_graph
from linkrank.operators.reports import descending_rank_order, rank_per_edge
from linkrank.parameters import (
    DEFAULT_DAMPING,
    DEFAULT_STEPS,
    check_count,
    check_iteration_params,
)
from linkrank.plans.layout import LinkGraph
from linkrank.plans.ordering import top_per_group
from linkrank.plans.skew import lookup, lookup_endpoints
from linkrank.plans.workspace import Workspace


def get_page_hosts(pages: DataFrame) -> DataFrame:
    """Return distinct ``(id, host)`` rows for pages with a non-null host."""
    return pages.filter("host IS NOT NULL").select("id", "host").distinct()


def build_host_graph(edges: DataFrame, hosts: DataFrame) -> DataFrame:
    """Count the edges between different hosts, returning ``(src_host, dst_host, links)``."""
    links = lookup_endpoints(distinct_links(edges), hosts, sample_of=edges).filter(
        "src_host <> dst_host"
    )
    return links.groupBy("src_host", "dst_host").agg(
        *aliased_columns(links="sum(copies)")
    )


def host_pagerank(
    host_graph: DataFrame, steps: int = DEFAULT_STEPS, damping: float = DEFAULT_DAMPING
) -> DataFrame:
    """Return PageRank as ``(host, value)`` for the output of ``build_host_graph``, weighted by link count."""
    check_iteration_params(steps, damping)
    edges = host_graph.selectExpr("src_host AS src", "dst_host AS dst", "links")
    with Workspace(host_graph.sparkSession) as workspace:
        graph = LinkGraph(workspace, edges, weights={"weight": "sum(links)"})
        return workspace.result(
            rank_graph(graph, RankSpec(damping=damping), steps).toDF("host", "value")
        )


def top_pages_per_host(ranks: DataFrame, hosts: DataFrame, count: int = 3) -> DataFrame:
    """Return each host's highest-ranked pages, with their ``host_share`` of its total rank."""
    check_count("count", count, 1)
    pages = ranks.join(hosts, "id")
    totals = pages.groupBy("host").agg(*aliased_columns(total="sum(value)"))
    top_pages = top_per_group(pages, ["host"], descending_rank_order(), count).join(
        totals, "host"
    )
    return top_pages.selectExpr(
        "host", "position", "id", "value", "try_divide(value, total) AS host_share"
    )


def host_rank_flow(
    ranks: DataFrame,
    edges: DataFrame,
    hosts: DataFrame,
    damping: float = DEFAULT_DAMPING,
) -> DataFrame:
    """Return each host's page count, total rank, and internal, inbound and outbound rank flow."""
    pages = rank_per_edge(ranks, edges, damping).join(hosts, "id", "left")
    contribs = lookup(
        edges.select("src", "dst"),
        pages.selectExpr("id AS src", "host AS src_host", "per_edge"),
        ["src"],
    )
    # Pages on a host share most of their targets, so pre-aggregating leaves few rows for the dst join.
    flows = contribs.groupBy("src_host", "dst").agg(
        *aliased_columns(amount="sum(per_edge)")
    )
    dst_hosts = ranks.join(hosts, "id", "left").selectExpr(
        "id AS dst", "host AS dst_host"
    )
    links = lookup(flows, dst_hosts, ["dst"], sample_of=edges)
    endpoints = links.selectExpr(
        "stack(2, src_host, true, dst_host, false) AS (host, leaving)",
        "src_host <=> dst_host AS inside",
        "amount",
    )
    page_ranks = ranks.join(hosts, "id").select("host", "value")
    host_aggs = aliased_columns(
        pages="count(value)",
        rank_total="sum(value)",
        internal="sum(if(inside AND leaving, amount, 0D))",
        inflow="sum(if(NOT inside AND NOT leaving, amount, 0D))",
        outflow="sum(if(NOT inside AND leaving, amount, 0D))",
    )
    combined = page_ranks.unionByName(
        endpoints.filter("host IS NOT NULL"), allowMissingColumns=True
    )
    return combined.groupBy("host").agg(*host_aggs)
