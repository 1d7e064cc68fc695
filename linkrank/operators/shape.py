"""Global and local graph structure: bow-tie decomposition and triangle counting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.columns import aliased_columns
from linkrank.operators import graph as structure
from linkrank.operators.components import folded_strong_components, weak_components
from linkrank.operators.giant import ContractedGraph, apply_with_giant_contracted
from linkrank.operators.reachability import mark_reachable
from linkrank.plans.layout import LinkGraph
from linkrank.plans.skew import lookup_endpoints
from linkrank.plans.workspace import Workspace
from linkrank.session import run_concurrently


def bow_tie(edges: DataFrame) -> DataFrame:
    """Return ``(id, region)``, assigning each vertex to a bow-tie region.

    The ``core`` is the largest strongly connected component, with ties broken by smallest id. Vertices
    that reach the core are ``in``, and those reachable from it are ``out``. A ``tube`` vertex is on a path
    from ``in`` to ``out`` that bypasses the core. Any other vertex weakly connected to the core is a
    ``tendril``, and the rest are ``apart`` (Broder et al., "Graph structure in the Web", 2000).
    """
    return apply_with_giant_contracted(edges, _classify_bow_tie_regions)


def _classify_bow_tie_regions(folded: ContractedGraph) -> DataFrame:
    edges = folded.edges
    spark = folded.edges.sparkSession
    scc_df, wcc_df = run_concurrently(
        spark, lambda: folded_strong_components(folded), lambda: weak_components(edges)
    )
    core = scc_df.orderBy(F.desc("vertices"), "component").first()
    if core is None:
        return wcc_df.selectExpr("id", "'apart' AS region")
    core_wcc_id = wcc_df.filter(F.col("id") == core.component).first().component
    with Workspace(spark) as workspace:
        forward_graph, reverse_graph = (
            LinkGraph(workspace, links)
            for links in (edges, edges.selectExpr("dst AS src", "src AS dst"))
        )

        def compute_reachability(
            sources: DataFrame,
            targets: DataFrame,
            downstream_col: str,
            upstream_col: str,
        ) -> DataFrame:
            """Flag the vertices reachable from ``sources`` and those that can reach ``targets``."""
            results = run_concurrently(
                spark,
                lambda: mark_reachable(forward_graph, sources),
                lambda: mark_reachable(reverse_graph, targets),
            )
            return workspace.save(
                results[0]
                .toDF("id", downstream_col)
                .join(results[1].toDF("id", upstream_col), "id")
            ).frame

        core_seed = wcc_df.filter(F.col("id") == core.component)
        core_flags = compute_reachability(
            core_seed, core_seed, "below_core", "above_core"
        )
        tube_flags = compute_reachability(
            core_flags.filter("above_core"),
            core_flags.filter("below_core"),
            "below_in",
            "above_out",
        )
        region_expr = f"""CASE
            WHEN above_core AND below_core THEN 'core' WHEN above_core THEN 'in' WHEN below_core THEN 'out'
            WHEN below_in AND above_out THEN 'tube' WHEN component = {core_wcc_id}L THEN 'tendril' ELSE 'apart' END"""
        return workspace.result(
            wcc_df.join(core_flags, "id")
            .join(tube_flags, "id")
            .select("id", *aliased_columns(region=region_expr))
        )


def count_triangles(edges: DataFrame) -> DataFrame:
    """Return ``(id, degree, triangles, clustering)``, ignoring direction, duplicate edges and self-loops.

    ``clustering`` is the local clustering coefficient: the fraction of a vertex's neighbour pairs that
    are adjacent, or null if it has fewer than two neighbours. Each edge is stored only in the adjacency
    list of its lower-degree endpoint. This bounds every list by ``sqrt(2 * edge count)`` regardless of
    degree skew, and each triangle is found exactly once by intersecting the adjacency lists of an
    edge's endpoints (Chiba and Nishizeki, 1985).
    """
    with Workspace(edges.sparkSession) as workspace:
        unique_edges = workspace.save(
            edges.selectExpr(
                "least(src, dst) AS src", "greatest(src, dst) AS dst"
            ).distinct()
        )
        edges_by_vertex = structure.to_undirected(unique_edges.frame).groupBy(
            *aliased_columns(id="src")
        )
        degrees = workspace.save(
            edges_by_vertex.agg(*aliased_columns(degree="count_if(src <> dst)"))
        ).frame
        orientation_expr = "if(src_degree <= dst_degree, (src AS src, dst AS dst), (dst AS src, src AS dst))"
        edges_with_degrees = lookup_endpoints(
            unique_edges.frame.filter("src <> dst"), degrees, size=unique_edges.rows
        )
        oriented_edges = workspace.save(
            edges_with_degrees.selectExpr(f"inline(array({orientation_expr}))")
        )
        adjacency_lists = workspace.save(
            oriented_edges.frame.groupBy(*aliased_columns(id="src")).agg(
                *aliased_columns(higher="collect_list(dst)")
            )
        ).frame

        edges_with_neighbours = lookup_endpoints(
            oriented_edges.frame, adjacency_lists, size=oriented_edges.rows
        )
        triangles = edges_with_neighbours.selectExpr(
            "src", "dst", "explode(array_intersect(src_higher, dst_higher)) AS third"
        )
        triangle_counts = (
            triangles.selectExpr("stack(3, src, dst, third) AS id")
            .groupBy("id")
            .agg(*aliased_columns(triangles="count(*)"))
        )
        clustering = aliased_columns(
            clustering="try_divide(2D * triangles, double(degree) * (degree - 1))"
        )
        return workspace.result(
            degrees.join(triangle_counts, "id", "left")
            .fillna({"triangles": 0})
            .select("*", *clustering)
        )
