"""Reports on PageRank after ten power iterations."""

from pyspark.sql import DataFrame, SparkSession

from linkrank.operators import hosts, reports
from linkrank.operators.components import strong_components
from linkrank.operators.graph import valid_edges
from linkrank.operators.ranking import pagerank
from linkrank.plans.skew import lookup
from linkrank.queries import sql
from linkrank.session import run_concurrently
from linkrank.sources.archive import Archive

_RANKS = f"WITH RECURSIVE {sql.WEB_RANKS}, {sql.DEGREES}"
_POSITION = "row_number() OVER (ORDER BY round(value, 6) DESC, id)::INT AS position"


def top_ranked_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 highest-ranked pages with their URLs."""
    archive = Archive(spark, folder)
    edges = archive.edges()
    return reports.top_pages(pagerank(edges), edges, archive.table("web_nodes"))


TOP_RANKED_PAGES_SQL = f"""
{_RANKS} SELECT {_POSITION}, id, url, value, in_degree
FROM ranks JOIN degrees USING (id) LEFT JOIN (SELECT DISTINCT id, url FROM web_nodes) USING (id)
QUALIFY position <= 20"""


def purchase_graph_top_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 highest-ranked vertices of the customer-to-part purchase graph.

    Customer and part keys share one id space, so equal keys map to the same vertex.
    """
    archive = Archive(spark, folder)
    line_items = archive.table("lineitem").selectExpr(
        "l_orderkey AS order_key", "l_partkey AS dst"
    )
    orders = archive.table("orders").selectExpr(
        "o_orderkey AS order_key", "o_custkey AS src"
    )
    return reports.top_ranks(
        pagerank(valid_edges(lookup(line_items, orders, ["order_key"])))
    )


TOP_PURCHASE_RANKS_SQL = f"""
WITH RECURSIVE edges AS (
    SELECT o_custkey AS src, l_partkey AS dst FROM orders JOIN lineitem ON o_orderkey = l_orderkey
    WHERE src IS NOT NULL AND dst IS NOT NULL),
{sql.VERTICES}, {sql.ranks()} SELECT {_POSITION}, id, value FROM ranks QUALIFY position <= 20"""


def top_pages_per_host(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three highest-ranked pages per host."""
    archive = Archive(spark, folder)
    return hosts.top_pages_per_host(pagerank(archive.edges()), archive.hosts())


TOP_PAGES_PER_HOST_SQL = f"""
{_RANKS}, {sql.HOSTS}
SELECT host, row_number() OVER (PARTITION BY host ORDER BY round(value, 6) DESC, id)::INT AS position,
       id, value, value / sum(value) OVER (PARTITION BY host) AS host_share
FROM ranks JOIN hosts USING (id) QUALIFY position <= 3"""


def host_rank_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each host's total rank and its internal, inbound and outbound rank flow."""
    archive = Archive(spark, folder)
    edges = archive.edges()
    return hosts.host_rank_flow(pagerank(edges), edges, archive.hosts())


HOST_RANK_FLOW_SQL = f"""
{_RANKS}, {sql.HOSTS},
flows AS (
    SELECT a.host AS giver, b.host AS taker, sum(0.85 * value / out_degree) AS amount
    FROM ranks JOIN degrees USING (id) JOIN edges ON src = id
    LEFT JOIN hosts a ON a.id = src LEFT JOIN hosts b ON b.id = dst GROUP BY ALL)
SELECT host, count(*) AS pages, sum(value) AS rank_total,
       coalesce((SELECT sum(amount) FROM flows WHERE giver = host AND taker = host), 0) AS internal,
       coalesce((SELECT sum(amount) FROM flows WHERE taker = host AND giver IS DISTINCT FROM taker), 0) AS inflow,
       coalesce((SELECT sum(amount) FROM flows WHERE giver = host AND giver IS DISTINCT FROM taker), 0) AS outflow
FROM ranks JOIN hosts USING (id) GROUP BY host"""


def rank_contributors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three rank contributors for each page."""
    edges = Archive(spark, folder).edges()
    return reports.rank_contributors(pagerank(edges), edges)


RANK_CONTRIBUTORS_SQL = f"""
{_RANKS},
gifts AS (
    SELECT dst AS id, src, sum(0.85 * value / out_degree) AS amount
    FROM ranks JOIN degrees USING (id) JOIN edges ON src = id GROUP BY dst, src)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY round(amount, 6) DESC, src)::INT AS position,
       src, amount, amount / sum(amount) OVER (PARTITION BY id) AS share
FROM gifts QUALIFY position <= 3"""


def rank_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of total rank in each percentile of pages."""
    return reports.rank_concentration(pagerank(Archive(spark, folder).edges()))


RANK_CONCENTRATION_SQL = f"""
{_RANKS},
placed AS (
    SELECT value, count(*) OVER () AS n,
           (1 + 100 * (row_number() OVER (ORDER BY value DESC) - 1) // count(*) OVER ())::INT AS bucket FROM ranks)
SELECT bucket, count(*) AS vertices, min(value) AS min_value, max(value) AS max_value, sum(value / n) AS share,
       sum(sum(value / n)) OVER (ORDER BY bucket) AS cumulative_share
FROM placed GROUP BY bucket"""


def rank_sinks(spark: SparkSession, folder: str) -> DataFrame:
    """Find rank sinks (strongly connected components with no outgoing edges) and the total rank of each."""
    edges = Archive(spark, folder).edges()
    ranks, components = run_concurrently(
        spark, lambda: pagerank(edges), lambda: strong_components(edges)
    )
    return reports.rank_sinks(ranks, edges, components)
