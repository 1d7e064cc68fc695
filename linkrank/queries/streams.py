"""Queries that replay the archive through streaming jobs, stopping and resuming each job between batches."""

from pyspark.sql import DataFrame, SparkSession

from linkrank.operators.graph import distinct_links
from linkrank.plans.layout import choose_num_partitions
from linkrank.plans.workspace import new_checkpoint_path
from linkrank.queries import sql
from linkrank.sources.archive import Archive
from linkrank.streaming.base import StreamJob
from linkrank.streaming.changes import BurstDetector, HostActivity, LinkStateTracker
from linkrank.streaming.links import DegreeTracker, EdgeIngest, RankPublisher

DELIVERIES = 2


def _replay_stream(
    kind: type[StreamJob], archive: Archive, table: str, **options
) -> DataFrame:
    folder = new_checkpoint_path(archive.spark, "stream")
    num_partitions = choose_num_partitions(archive.spark, archive.table(table).count())
    job = kind(
        archive.spark,
        f"{folder}/landing",
        f"{folder}/job",
        partitions=num_partitions,
        **options,
    )
    for _ in archive.replay(table, job.landing, DELIVERIES):
        job.run()
    return job.read()


def stream_edge_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the edge files into the link table and count the occurrences of each link."""
    return distinct_links(
        _replay_stream(EdgeIngest, Archive(spark, folder), "edge_lines")
    )


LINK_COPIES_SQL = f"WITH {sql.SPACE_EDGES} SELECT src, dst, count(*) AS copies FROM edges GROUP BY src, dst"


def stream_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all links and return each page's degrees, dangling flag and first-seen timestamp."""
    return _replay_stream(DegreeTracker, Archive(spark, folder), "web_links")


VERTEX_STATES_SQL = f"""
WITH {sql.EDGES}, {sql.VERTICES}, {sql.DEGREES},
sightings AS (SELECT src AS id, seen_at FROM edges UNION ALL SELECT dst, seen_at FROM edges)
SELECT id, out_degree, in_degree, out_degree = 0 AS dangling, min(seen_at) AS first_seen
FROM degrees JOIN sightings USING (id) GROUP BY ALL"""


def stream_link_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest state of each link in the change feed."""
    return _replay_stream(LinkStateTracker, Archive(spark, folder), "link_changes")


LINK_STATES_SQL = f"""
WITH {sql.LATEST_CHANGES}
SELECT src, dst, op = 'add' AS present, CASE WHEN op = 'add' THEN weight END AS weight, changed_at, change_id
FROM latest"""


def stream_host_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Count inbound link additions and removals per host and day."""
    archive = Archive(spark, folder)
    return _replay_stream(
        HostActivity, archive, "link_changes", pages=archive.table("web_nodes")
    )


HOST_ACTIVITY_SQL = f"""
WITH {sql.CHANGES}, {sql.HOSTS}
SELECT make_timestamp(epoch_us(changed_at))::DATE AS day, coalesce(host, '(unknown)') AS host,
       count(*) FILTER (op = 'add') AS adds, count(*) FILTER (op = 'remove') AS removes,
       count(*) FILTER (epoch_us(received_at) > epoch_us(changed_at) + 3600000000) AS late
FROM changes LEFT JOIN hosts ON id = dst GROUP BY 1, 2"""


def stream_inlink_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Find one-hour sliding windows in which a page gained links from at least 20 distinct sources."""
    return _replay_stream(BurstDetector, Archive(spark, folder), "link_changes")


INLINK_BURSTS_SQL = """
SELECT to_timestamp(900 * quarter) AS window_start, dst, count(DISTINCT src) AS sources
FROM (SELECT src, dst, floor(epoch_us(changed_at) / 900000000) - unnest([0, 1, 2, 3]) AS quarter
      FROM link_changes WHERE op = 'add' AND src <> dst AND changed_at IS NOT NULL)
GROUP BY quarter, dst HAVING sources >= 20"""


def stream_rank_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the crawl and return the latest published rank table."""
    return _replay_stream(RankPublisher, Archive(spark, folder), "web_links")
