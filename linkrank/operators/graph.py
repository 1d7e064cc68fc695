"""Graph structure operators: vertices, degrees, neighbours and the transition matrix."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.columns import aliased_columns
from linkrank.parameters import check_count
from linkrank.plans.layout import choose_num_partitions
from linkrank.plans.ordering import with_prefix_sum
from linkrank.plans.skew import (
    select_hot_keys,
    lookup_endpoints,
    repeat_rows,
    salted_join,
)

VALID_EDGE_CONDITION = "src IS NOT NULL AND dst IS NOT NULL"
STACK_ENDPOINTS_SQL = "stack(2, src, true, dst, false) AS (id, leaving)"
DEGREE_AGGREGATES = {
    "out_degree": "count_if(leaving)",
    "in_degree": "count_if(NOT leaving)",
}
# Number of hash tables built by each graph_summary task.
SUMMARY_TABLES = 3


class Graph(NamedTuple):
    vertices: DataFrame
    edges: DataFrame


def valid_edges(links: DataFrame) -> DataFrame:
    """Drop rows with a null endpoint. Such rows contribute neither edges nor vertices to a graph."""
    return links.filter(VALID_EDGE_CONDITION)


def distinct_links(edges: DataFrame) -> DataFrame:
    """Deduplicate edges by ``(src, dst)``, counting occurrences in ``copies``."""
    return edges.groupBy("src", "dst").agg(*aliased_columns(copies="count(*)"))


def to_undirected(edges: DataFrame) -> DataFrame:
    """Return every edge once in each direction."""
    return edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")


def vertices(edges: DataFrame, listed_vertices: DataFrame | None = None) -> DataFrame:
    """Return the distinct ids from the edge endpoints and ``listed_vertices``."""
    ids = edges.selectExpr("explode(array(src, dst)) AS id")
    return (
        ids if listed_vertices is None else ids.union(listed_vertices.select("id"))
    ).distinct()


def vertex_count(
    edges: DataFrame, listed_vertices: DataFrame | None = None
) -> DataFrame:
    """Return one row with the number of ``vertices``. Ids may have gaps, so this is not the maximum id."""
    return vertices(edges, listed_vertices).agg(*aliased_columns(vertices="count(*)"))


def degrees(edges: DataFrame) -> DataFrame:
    """Return the ``out_degree`` and ``in_degree`` of every vertex. A self-loop counts in both."""
    return (
        edges.selectExpr(STACK_ENDPOINTS_SQL)
        .groupBy("id")
        .agg(*aliased_columns(**DEGREE_AGGREGATES))
    )


def out_degrees(edges: DataFrame) -> DataFrame:
    """Return the ``out_degree`` of every vertex that has an out-edge."""
    return edges.groupBy(F.expr("src AS id")).agg(
        *aliased_columns(out_degree="count(*)")
    )


def dangling_vertices(edges: DataFrame) -> DataFrame:
    """Return the vertices with in-edges but no out-edges."""
    return degrees(edges).filter("out_degree = 0").select("id")


def build_graph(edges: DataFrame, listed_vertices: DataFrame | None = None) -> Graph:
    """Build a graph whose vertex table has every id in ``edges`` or ``listed_vertices``, with its degrees."""
    endpoints = edges.selectExpr(STACK_ENDPOINTS_SQL)
    if listed_vertices is not None:
        endpoints = endpoints.unionByName(
            listed_vertices.select("id"), allowMissingColumns=True
        )
    return Graph(
        endpoints.groupBy("id").agg(
            *aliased_columns(listed="bool_or(leaving IS NULL)", **DEGREE_AGGREGATES)
        ),
        edges,
    )


def transition_matrix(edges: DataFrame) -> DataFrame:
    """Set each edge's ``weight`` to 1 / out-degree of its source, ignoring any existing weight."""
    sources = out_degrees(edges.filter("src IS NOT NULL")).withColumnRenamed(
        "id", "src"
    )
    weights = sources.selectExpr("src", "1D / out_degree AS weight")
    return salted_join(
        edges.select("src", "dst"),
        weights,
        ["src"],
        select_hot_keys(sources, ["src"], "out_degree"),
    )


def out_neighbors(edges: DataFrame) -> DataFrame:
    """Return each vertex's adjacency list in ascending order, including duplicates.

    Duplicates are shuffled as counts, but each list must fit in a single row. Neither
    ``out_neighbor_blocks`` nor any other operator has this limit.
    """
    endpoints = distinct_links(edges).selectExpr(
        "stack(2, src, struct(dst, copies), dst, NULL) AS (id, link)"
    )
    neighbors_sql = "flatten(transform(sort_array(collect_list(link)), l -> array_repeat(l.dst, int(l.copies))))"
    return endpoints.groupBy("id").agg(*aliased_columns(neighbors=neighbors_sql))


def out_neighbor_blocks(edges: DataFrame, size: int = 1000) -> DataFrame:
    """Return the non-empty lists of ``out_neighbors``, split into blocks of ``size`` numbered from 0."""
    check_count("size", size, 1)
    links = with_prefix_sum(
        distinct_links(edges), "first", ["dst"], "copies", by=["src"]
    )
    num_blocks_sql = f"((first + copies - 1) div {size} - first div {size} + 1)"
    chunks = repeat_rows(links, num_blocks_sql, "piece").selectExpr(
        "*", f"first div {size} + piece AS block"
    )
    block_copies_sql = (
        f"least(first + copies, (block + 1) * {size}) - greatest(first, block * {size})"
    )
    neighbors_sql = (
        f"sort_array(flatten(collect_list(array_repeat(dst, int({block_copies_sql})))))"
    )
    return chunks.groupBy(F.expr("src AS id"), "block").agg(
        *aliased_columns(neighbors=neighbors_sql)
    )


def graph_summary(links: DataFrame) -> DataFrame:
    """Return one row of summary statistics for a raw link table, scanning its columns once.

    Rows are aggregated by unordered pair, then by vertex, then globally. Rows with a null endpoint
    are grouped under a null vertex id. The input is counted first to choose a partition count that
    bounds the number of pairs per task regardless of file sizes.
    """
    pairs = (
        links.selectExpr(
            f"if({VALID_EDGE_CONDITION}, least(src, dst), NULL) AS low",
            f"if({VALID_EDGE_CONDITION}, greatest(src, dst), NULL) AS high",
            "src <= dst AS rising",
        )
        .repartition(
            choose_num_partitions(links.sparkSession, SUMMARY_TABLES * links.count()),
            "low",
            "high",
        )
        .groupBy("low", "high")
        .agg(
            *aliased_columns(
                up="count_if(rising)",
                down="count_if(NOT rising)",
                rejected="count_if(rising IS NULL)",
            )
        )
    )
    endpoints = pairs.selectExpr(
        "stack(2, low, up, down, true, high, down, up, false) AS (id, sent, received, is_low)",
        "low = high AS is_loop",
        "rejected",
    )
    vertex_aggs = aliased_columns(
        out_degree="sum(sent)",
        in_degree="sum(received)",
        targets="count_if(sent > 0)",
        loops="sum(if(is_loop, sent, 0))",
        mutual="count_if(is_low AND sent > 0 AND received > 0)",
        rejected="sum(if(is_low, rejected, 0))",
    )
    global_aggs = aliased_columns(
        edges="sum(out_degree)",
        rejected_rows="sum(rejected)",
        distinct_edges="sum(targets)",
        self_loops="sum(loops)",
        vertices="count(id)",
        dangling="count_if(id IS NOT NULL AND out_degree = 0)",
        unlinked="count_if(id IS NOT NULL AND in_degree = 0)",
        max_out_degree="max(out_degree)",
        max_in_degree="max(in_degree)",
        mutual_pairs="sum(mutual)",
    )
    return endpoints.groupBy("id").agg(*vertex_aggs).agg(*global_aggs).fillna(0)


def degree_distribution(edges: DataFrame) -> DataFrame:
    """Count ``vertices`` per direction and degree, with the reverse cumulative count in ``at_least``."""
    counts = (
        degrees(edges)
        .selectExpr(
            "stack(2, 'in', in_degree, 'out', out_degree) AS (direction, degree)"
        )
        .groupBy("direction", "degree")
        .agg(*aliased_columns(vertices="count(*)"))
    )
    # Distinct degrees sum to at most the number of edges E, so a window holds about sqrt(2E) rows.
    cumulative_sql = "sum(vertices) OVER (PARTITION BY direction ORDER BY degree DESC)"
    return counts.select("*", *aliased_columns(at_least=cumulative_sql))


def assign_dense_ids(edges: DataFrame) -> DataFrame:
    """Assign each vertex a ``dense_id`` from 0 to N - 1, preserving id order."""
    return with_prefix_sum(vertices(edges), "dense_id", ["id"])


def renumber_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their ``dense_id``, preserving duplicate edges."""
    renumbered = lookup_endpoints(edges.select("src", "dst"), mapping)
    return renumbered.selectExpr("src_dense_id AS src", "dst_dense_id AS dst")
