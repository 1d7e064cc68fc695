"""Queries on the structure of the crawl's link graph."""

from pyspark.sql import DataFrame, SparkSession

from linkrank.jobs import exports, refresh
from linkrank.operators import components, graph, reachability, shape
from linkrank.plans.workspace import new_checkpoint_path
from linkrank.queries import sql
from linkrank.sources.archive import Archive


def build_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Write the graph and return the vertex table of all listed or linked pages, with their degrees."""
    archive = Archive(spark, folder)
    return exports.store_graph(
        archive.table("web_links"),
        new_checkpoint_path(spark, "graph"),
        archive.table("web_nodes"),
    )


VERTEX_TABLE_SQL = f"""
WITH {sql.EDGES}, {sql.ALL_PAGES}, {sql.DEGREES}
SELECT id, id IN (SELECT id FROM web_nodes) AS listed, out_degree, in_degree FROM degrees"""


def vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct pages that appear as a link source or destination."""
    return graph.vertices(Archive(spark, folder).edges())


VERTICES_SQL = f"WITH {sql.EDGES}, {sql.VERTICES} SELECT id FROM vertices"


def vertex_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count the distinct pages that appear as a link source or destination."""
    return graph.vertex_count(Archive(spark, folder).edges())


VERTEX_COUNT_SQL = (
    f"WITH {sql.EDGES}, {sql.VERTICES} SELECT count(*) AS vertices FROM vertices"
)


def graph_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the link table with edge and vertex counts and the graph statistics that affect ranking."""
    return graph.graph_summary(Archive(spark, folder).table("web_links"))


GRAPH_SUMMARY_SQL = f"""
WITH {sql.EDGES}, {sql.VERTICES}, {sql.DEGREES}, pairs AS (SELECT DISTINCT src, dst FROM edges)
SELECT (SELECT count(*) FROM edges) AS edges,
       (SELECT count(*) FROM web_links WHERE src IS NULL OR dst IS NULL) AS rejected_rows,
       (SELECT count(*) FROM pairs) AS distinct_edges,
       (SELECT count(*) FROM edges WHERE src = dst) AS self_loops,
       count(*) AS vertices, count(*) FILTER (out_degree = 0) AS dangling,
       count(*) FILTER (in_degree = 0) AS unlinked,
       coalesce(max(out_degree), 0) AS max_out_degree, coalesce(max(in_degree), 0) AS max_in_degree,
       (SELECT count(*) FROM pairs a JOIN pairs b ON a.src = b.dst AND a.dst = b.src
        WHERE a.src < a.dst) AS mutual_pairs
FROM degrees"""


def out_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Return the out-degree of each source page."""
    return graph.out_degrees(Archive(spark, folder).edges())


OUT_DEGREES_SQL = (
    f"WITH {sql.EDGES} SELECT src AS id, count(*) AS out_degree FROM edges GROUP BY src"
)


def dangling_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pages with incoming links but no outgoing links."""
    return graph.dangling_vertices(Archive(spark, folder).edges())


DANGLING_VERTICES_SQL = (
    f"WITH {sql.EDGES} SELECT dst AS id FROM edges EXCEPT SELECT src FROM edges"
)


def transition_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the crawl's transition matrix."""
    return exports.store_transitions(
        Archive(spark, folder).table("web_links"),
        new_checkpoint_path(spark, "transitions"),
    )


TRANSITION_MATRIX_SQL = f"WITH {sql.EDGES} SELECT src, dst, 1 / count(*) OVER (PARTITION BY src) AS weight FROM edges"


def out_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's sorted adjacency list."""
    return graph.out_neighbors(Archive(spark, folder).edges())


OUT_NEIGHBORS_SQL = f"""
WITH {sql.EDGES}, {sql.VERTICES}
SELECT id, coalesce(list(dst ORDER BY dst) FILTER (dst IS NOT NULL), []) AS neighbors
FROM vertices LEFT JOIN edges ON id = src GROUP BY id"""


def out_neighbor_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Split each source page's sorted adjacency list into blocks of up to 100 to limit row size."""
    return graph.out_neighbor_blocks(Archive(spark, folder).edges(), size=100)


OUT_NEIGHBOR_BLOCKS_SQL = f"""
WITH {sql.EDGES}
SELECT src AS id, block, list(dst ORDER BY dst) AS neighbors
FROM (SELECT *, (row_number() OVER (PARTITION BY src ORDER BY dst) - 1) // 100 AS block FROM edges) GROUP BY ALL"""


def degree_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count pages by in-degree and by out-degree."""
    return graph.degree_distribution(Archive(spark, folder).edges())


DEGREE_DISTRIBUTION_SQL = f"""
WITH {sql.EDGES}, {sql.VERTICES}, {sql.DEGREES}
SELECT direction, degree, count(*) AS vertices,
       (sum(count(*)) OVER (PARTITION BY direction ORDER BY degree DESC))::BIGINT AS at_least
FROM (SELECT 'in' AS direction, in_degree AS degree FROM degrees UNION ALL SELECT 'out', out_degree FROM degrees)
GROUP BY direction, degree"""


def compact_vertex_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Export the graph with dense ids 0 .. N-1 and return the mapping from page id to dense id."""
    return exports.store_dense_graph(
        Archive(spark, folder).table("web_links"), new_checkpoint_path(spark, "dense")
    )


DENSE_IDS_SQL = f"""
WITH {sql.EDGES}, {sql.VERTICES} SELECT id, row_number() OVER (ORDER BY id) - 1 AS dense_id FROM vertices"""


def apply_link_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the change feed into the link table and return the result."""
    archive = Archive(spark, folder)
    table_path = new_checkpoint_path(spark, "links")
    return refresh.merge_link_changes(
        archive.table("web_links"), archive.table("link_changes"), table_path
    )


MERGED_LINKS_SQL = f"WITH {sql.EDGES}, {sql.CHANGED_EDGES} SELECT * FROM changed_edges"


def weak_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the weakly connected components over all listed or linked pages."""
    archive = Archive(spark, folder)
    return components.weak_components(archive.edges(), archive.table("web_nodes"))


def strong_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the strongly connected components of the link graph."""
    return components.strong_components(Archive(spark, folder).edges())


def dangling_peel(spark: SparkSession, folder: str) -> DataFrame:
    """Iteratively prune dangling pages, write the remaining edges and return each page's removal round."""
    return exports.store_core(
        Archive(spark, folder).table("web_links"), new_checkpoint_path(spark, "core")
    )


def topic_hop_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each page's hop distance from each topic's seed pages."""
    archive = Archive(spark, folder)
    return reachability.topic_hop_distance(
        archive.edges(), archive.table("topic_pages")
    )


def series_collapse_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each series in the archive crawl as one document and return each page's series and series rank."""
    return exports.collapse_series(
        Archive(spark, folder).table("archive_links"),
        new_checkpoint_path(spark, "series"),
    )


def bow_tie_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return each page's bow-tie region: the core, upstream or downstream of it, or elsewhere."""
    return exports.store_bow_tie(
        Archive(spark, folder).table("web_links"), new_checkpoint_path(spark, "bow-tie")
    )


def graph_partition_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the graph in eight shards and report each page's shard assignment and cross-shard edges."""
    return exports.store_shards(
        Archive(spark, folder).table("web_links"), new_checkpoint_path(spark, "shards")
    )


def link_triangles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each page's triangle count and local clustering coefficient."""
    return shape.count_triangles(Archive(spark, folder).edges())


LINK_TRIANGLES_SQL = f"""
WITH {sql.EDGES}, {sql.VERTICES},
near AS (SELECT src AS id, dst AS other FROM edges WHERE src <> dst UNION SELECT dst, src FROM edges WHERE src <> dst),
corners AS (
    SELECT unnest([a.id, b.id, b.other]) AS id
    FROM near a JOIN near b ON a.other = b.id JOIN near c ON c.id = a.id AND c.other = b.other
    WHERE a.id < a.other AND b.id < b.other)
SELECT id, coalesce(neighbours, 0) AS degree, coalesce(closed, 0) AS triangles,
       2 * triangles / nullif(degree * (degree - 1), 0) AS clustering
FROM vertices
LEFT JOIN (SELECT id, count(*) AS neighbours FROM near GROUP BY id) USING (id)
LEFT JOIN (SELECT id, count(*) AS closed FROM corners GROUP BY id) USING (id)"""
