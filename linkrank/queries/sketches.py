"""Sketch-based approximate queries over the crawl."""

from pyspark.sql import DataFrame, SparkSession

from linkrank.jobs.exports import track_growth
from linkrank.operators import sketches
from linkrank.plans.workspace import new_checkpoint_path
from linkrank.queries import sql
from linkrank.sources.archive import Archive


def approx_graph_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate cumulative distinct page and link counts by day."""
    return track_growth(
        Archive(spark, folder).table("web_links"), new_checkpoint_path(spark, "growth")
    )


def heavy_link_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters: pages that receive more than 0.1% of all links."""
    return sketches.find_heavy_hitter_targets(Archive(spark, folder).edges())


HEAVY_LINK_TARGETS_SQL = f"""
WITH {sql.EDGES}
SELECT dst AS id, count(*) AS in_edges, (sum(count(*)) OVER ())::BIGINT AS total_edges
FROM edges GROUP BY dst QUALIFY in_edges > total_edges / 1000"""


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate score quantiles for each stored vector."""
    return sketches.score_quantiles(
        Archive(spark, folder).vectors(), by=["vector_name"]
    )


def approx_supporters(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct pages that can reach each page within three hops."""
    return sketches.approx_supporters(Archive(spark, folder).edges())
