"""Queries that run PageRank and its variants on the crawl."""

from pyspark.sql import DataFrame, SparkSession

from linkrank.jobs import comparison, exports, refresh, resumable
from linkrank.learning.labels import get_trusted_pages
from linkrank.operators import ranking, spectral, variants
from linkrank.plans.workspace import new_checkpoint_path
from linkrank.queries import sql
from linkrank.sources.archive import Archive

_GRAPH = f"WITH RECURSIVE {sql.EDGES}, {sql.VERTICES}"


def uniform_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the uniform initial rank vector."""
    return ranking.uniform_ranks(Archive(spark, folder).edges())


UNIFORM_RANKS_SQL = f"{_GRAPH} SELECT id, 1 / count(*) OVER () AS value FROM vertices"


def dangling_mass(spark: SparkSession, folder: str) -> DataFrame:
    """Sum each stored vector over the dangling pages (those with no outgoing links)."""
    archive = Archive(spark, folder)
    return ranking.dangling_mass(archive.edges(), archive.vectors(), by=["vector_name"])


DANGLING_MASS_SQL = f"""
WITH {sql.EDGES}, {sql.VECTORS}, dangling AS (SELECT dst FROM edges EXCEPT SELECT src FROM edges)
SELECT vector_name, count(dst) AS dangling_entries, coalesce(sum(value) FILTER (dst IS NOT NULL), 0) AS mass
FROM vectors LEFT JOIN dangling ON id = dst GROUP BY vector_name"""


def pagerank_step(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize ``score_old`` to probabilities and apply one damped PageRank iteration."""
    archive = Archive(spark, folder)
    return ranking.pagerank_step(archive.edges(), archive.vector("score_old"))


PAGERANK_STEP_SQL = f"""
{_GRAPH}, {sql.DEGREES}, {sql.SCORES},
given AS (
    SELECT id, out_degree, coalesce(coalesce(value, 0) / sum(value) OVER (), 1 / count(*) OVER ()) AS p
    FROM degrees LEFT JOIN (FROM old_scores WHERE value > 0) USING (id))
SELECT id, 0.85 * coalesce(inflow, 0)
           + (0.85 * sum(CASE WHEN out_degree = 0 THEN p ELSE 0 END) OVER () + 0.15) / count(*) OVER () AS value
FROM given LEFT JOIN (
    SELECT dst AS id, sum(p / out_degree) AS inflow FROM edges JOIN given ON src = id GROUP BY dst) USING (id)"""


def pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the crawl's PageRank with ten power iterations."""
    return ranking.pagerank(Archive(spark, folder).edges())


PAGERANK_SQL = f"{_GRAPH}, {sql.ranks()} SELECT id, value FROM ranks"


def static_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Run ten iterations of static PageRank on the crawl."""
    return ranking.static_pagerank(Archive(spark, folder).edges())


STATIC_PAGERANK_SQL = (
    f"{_GRAPH}, {sql.ranks(leaks=True)} SELECT id, rescaled AS value FROM ranks"
)


def compare_methods(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the six error metrics between power-iteration and static PageRank on the crawl."""
    errors, _ = comparison.benchmark_methods(Archive(spark, folder).edges())
    return errors


METHOD_ERRORS_SQL = f"""
{_GRAPH}, {sql.ranks()}, {sql.ranks("leaky", leaks=True)},
{sql.aligned_vectors_cte("ranks", "(SELECT id, rescaled AS value FROM leaky)")}, {sql.error_metrics_cte("Matrix", "Graph")}
SELECT metric, CASE WHEN value < 1e-9 THEN 0 ELSE value END AS value FROM errors"""


def pagerank_all_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Compute power-iteration and static PageRank for all listed or linked pages, including isolated ones."""
    archive = Archive(spark, folder)
    return ranking.pagerank_with_static(archive.edges(), archive.table("web_nodes"))


ALL_PAGE_RANKS_SQL = f"""
WITH RECURSIVE {sql.EDGES}, {sql.ALL_PAGES}, {sql.ranks()}, {sql.ranks("leaky", leaks=True)}
SELECT id, ranks.value, leaky.rescaled AS static_value FROM ranks JOIN leaky USING (id)"""


def pagerank_until_converged(spark: SparkSession, folder: str) -> DataFrame:
    """Iterate until every rank changes by less than 0.001 and return the ranks and iteration count."""
    return ranking.pagerank_until_converged(Archive(spark, folder).edges())


CONVERGED_RANKS_SQL = f"""
{_GRAPH}, {sql.ranks(steps=200)},
calm AS (
    SELECT r.step FROM ranks_steps r JOIN ranks_steps earlier ON r.id = earlier.id AND r.step = earlier.step + 1
    GROUP BY r.step HAVING max(abs(r.value - earlier.value)) < 0.001)
SELECT id, value, step AS iterations, EXISTS (FROM calm) AS converged
FROM ranks_steps WHERE step = coalesce((SELECT min(step) FROM calm), 200)"""


def resumable_rank_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run 50 power iterations, stopping after iteration 20 and resuming from the checkpoint."""
    links = Archive(spark, folder).table("web_links")
    checkpoint_path = new_checkpoint_path(spark, "resumable")
    resumable.resumable_rank(links, checkpoint_path, stop_after=20)
    return resumable.resumable_rank(links, checkpoint_path)


FIFTY_STEP_RANKS_SQL = f"{_GRAPH}, {sql.ranks(steps=50)} SELECT id, value FROM ranks"


def rank_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the stored rank table from the change feed and return the inserts, updates and deletes."""
    archive = Archive(spark, folder)
    table_path = new_checkpoint_path(spark, "ranks")
    return refresh.refresh_ranks(
        archive.table("web_links"), archive.table("link_changes"), table_path
    )


RANK_MERGE_SQL = f"""
{_GRAPH}, {sql.CHANGED_EDGES}, {sql.ranks()},
changed_vertices AS (SELECT src AS id FROM changed_edges UNION SELECT dst FROM changed_edges),
{sql.ranks("fresh", "SELECT 0, src, dst, 1 FROM changed_edges", "SELECT 0, id, 1 FROM changed_vertices")}
SELECT id, ranks.value AS old_value, fresh.value AS new_value,
       CASE WHEN old_value IS NULL THEN 'insert' WHEN new_value IS NULL THEN 'delete' ELSE 'update' END AS action
FROM ranks FULL JOIN fresh USING (id)"""


def incremental_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Run PageRank to convergence on the updated graph, warm-starting from the original graph's stored ranks."""
    archive = Archive(spark, folder)
    table_path = new_checkpoint_path(spark, "settled")
    return refresh.refresh_settled_ranks(
        archive.table("web_links"), archive.table("link_changes"), table_path
    )


def weighted_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute PageRank with contributions proportional to edge weight."""
    return variants.weighted_pagerank(Archive(spark, folder).edges())


WEIGHTED_PAGERANK_SQL = f"""
{_GRAPH}, {sql.ranks(edges="SELECT 0, src, dst, coalesce(weight, 1) AS w FROM edges WHERE isfinite(w)")}
SELECT id, value FROM ranks"""


def topic_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute personalized PageRank per topic, restarting at the topic's seed pages."""
    archive = Archive(spark, folder)
    return variants.topic_pagerank(archive.edges(), archive.table("topic_pages"))


TOPIC_PAGERANK_SQL = f"""
{_GRAPH},
pulls AS (
    SELECT topic, id, sum(weight) / sum(sum(weight)) OVER (PARTITION BY topic) AS pull
    FROM topic_pages SEMI JOIN vertices USING (id)
    WHERE topic IS NOT NULL AND weight > 0 AND isfinite(weight) GROUP BY topic, id),
topic_edges AS (SELECT unnest((SELECT list(DISTINCT topic) FROM pulls)), src, dst, 1 FROM edges),
topic_starts AS (
    SELECT topic, id, coalesce(pull, 0)
    FROM (SELECT unnest((SELECT list(DISTINCT topic) FROM pulls)) AS topic, id FROM vertices)
    LEFT JOIN pulls USING (topic, id)),
{sql.ranks(edges="FROM topic_edges", starts="FROM topic_starts")}
SELECT lane AS topic, id, value FROM ranks WHERE value > 0"""


def trusted_rank_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fraction of each page's rank that originates from pages reviewed as non-spam."""
    archive = Archive(spark, folder)
    return variants.trusted_rank_share(
        archive.edges(), get_trusted_pages(archive.table("page_reviews"))
    )


TRUSTED_RANK_SHARE_SQL = f"""
{_GRAPH},
good AS (SELECT id FROM page_reviews WHERE is_spam IS NOT NULL GROUP BY id HAVING NOT arg_max(is_spam, review_id)),
{sql.ranks(leaks=True)}, {sql.ranks("trust", starts="SELECT 0, id, (id IN (FROM good))::INT FROM vertices", leaks=True)}
SELECT id, ranks.value, trust.value AS trusted_value, trust.value / ranks.value AS trusted_share
FROM ranks JOIN trust USING (id)"""


def host_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Write the host-level link graph and return each host's PageRank."""
    archive = Archive(spark, folder)
    output_dir = new_checkpoint_path(spark, "hosts")
    return exports.store_host_ranks(
        archive.table("web_links"), archive.table("web_nodes"), output_dir
    )


HOST_PAGERANK_SQL = f"""
WITH RECURSIVE {sql.HOSTS},
edges AS (
    SELECT a.host AS src, b.host AS dst
    FROM web_links l JOIN hosts a ON a.id = l.src JOIN hosts b ON b.id = l.dst WHERE a.host <> b.host),
{sql.VERTICES}, {sql.ranks()} SELECT id AS host, value FROM ranks"""


def hubs_and_authorities(spark: SparkSession, folder: str) -> DataFrame:
    """Compute HITS hub and authority scores for each page."""
    return spectral.hubs_and_authorities(Archive(spark, folder).edges())


HUBS_AND_AUTHORITIES_SQL = f"""
{_GRAPH},
scores(half_step, id, value) AS (
    SELECT 0, id, 1::DOUBLE FROM vertices
    UNION ALL
    SELECT half_step + 1, receiver, sum(value) / sqrt(sum(sum(value) ** 2) OVER ())
    FROM scores JOIN (
        SELECT 0 AS parity, src AS id, dst AS receiver FROM edges UNION ALL SELECT 1, dst, src FROM edges) USING (id)
    WHERE half_step < 20 AND parity = half_step % 2 GROUP BY half_step, receiver)
SELECT id, coalesce(max(value) FILTER (half_step = 20), 0) AS hub,
       coalesce(max(value) FILTER (half_step = 19), 0) AS authority
FROM scores GROUP BY id"""


def convergence_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Track convergence and the distance between power-iteration and static PageRank over 20 iterations."""
    return variants.convergence_trace(Archive(spark, folder).edges())


CONVERGENCE_TRACE_SQL = f"""
{_GRAPH}, {sql.ranks(steps=20)}, {sql.ranks("leaky", steps=20, leaks=True)},
moves AS (
    SELECT step, r.value - lag(r.value) OVER (PARTITION BY id ORDER BY step) AS change,
           CASE WHEN r.dangling THEN r.value ELSE 0 END AS held,
           r.value - s.value / avg(s.value) OVER (PARTITION BY step) AS gap
    FROM ranks_steps r JOIN leaky_steps s USING (step, id))
SELECT step, max(abs(change)) AS linf_change, sqrt(sum(change * change)) AS l2_change, sum(held) AS dangling_rank,
       max(abs(gap)) AS linf_gap, sqrt(sum(gap * gap)) AS l2_gap
FROM moves WHERE step > 0 GROUP BY step"""


def damping_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compare ranks across damping factors of 0.50, 0.70, 0.85 and 0.95."""
    return exports.sweep_damping(
        Archive(spark, folder).table("web_links"), new_checkpoint_path(spark, "damping")
    )


DAMPING_EFFECTS_SQL = f"""
{_GRAPH},
swept_edges AS (SELECT unnest([50, 70, 85, 95]), src, dst, 1 FROM edges),
swept_starts AS (SELECT unnest([50, 70, 85, 95]), id, 1 FROM vertices),
{sql.ranks(edges="FROM swept_edges", starts="FROM swept_starts", damping="(lane / 100)")}
SELECT r.lane AS damping_percent, max(r.value) AS top_value, max(abs(r.value - usual.value)) AS linf_distance,
       sqrt(sum((r.value - usual.value) ** 2)) AS l2_distance
FROM ranks r JOIN ranks usual ON r.id = usual.id AND usual.lane = 85 GROUP BY r.lane"""


def rank_history(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill and return weekly rank snapshots of the cumulative crawl."""
    return exports.backfill_history(
        Archive(spark, folder).table("web_links"), new_checkpoint_path(spark, "history")
    )


WEEKLY_RANKS_SQL = f"""
WITH RECURSIVE {sql.EDGES},
dated AS (SELECT src, dst, date_trunc('week', make_timestamp(epoch_us(seen_at)))::DATE AS seen FROM edges),
snapshots AS (SELECT week, src, dst, 1 FROM (SELECT DISTINCT seen AS week FROM dated) JOIN dated ON seen <= week),
members AS (SELECT week, src, 1 FROM snapshots UNION SELECT week, dst, 1 FROM snapshots),
{sql.ranks(edges="FROM snapshots", starts="FROM members")} SELECT lane AS week_start, id, value FROM ranks"""


def clean_link_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each page's rank inflation from duplicate links, self-loops and intra-host links."""
    archive = Archive(spark, folder)
    return variants.clean_link_pagerank(archive.edges(), archive.hosts())


RANK_INFLATION_SQL = f"""
{_GRAPH}, {sql.HOSTS}, {sql.ranks()},
clean_edges AS (
    SELECT DISTINCT 0, src, dst, 1 FROM edges LEFT JOIN hosts a ON a.id = src LEFT JOIN hosts b ON b.id = dst
    WHERE src <> dst AND coalesce(a.host <> b.host, true)),
{sql.ranks("clean", "FROM clean_edges")}
SELECT id, ranks.value AS raw_value, clean.value AS clean_value, raw_value / clean_value AS inflation
FROM ranks JOIN clean USING (id)"""


def sampled_edge_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate ranks for the pages in a random 10% sample of the edges."""
    return variants.sampled_edge_rank(Archive(spark, folder).edges())
