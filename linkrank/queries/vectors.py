"""Linear algebra queries on stored vectors, and comparisons of ``score_old`` and ``score_new``."""

from pyspark.sql import DataFrame, SparkSession

from linkrank.jobs.comparison import compare_rankings
from linkrank.operators import compare, spectral, vectors
from linkrank.parameters import DEFAULT_DAMPING
from linkrank.plans.workspace import new_checkpoint_path
from linkrank.queries import sql
from linkrank.sources.archive import Archive

BY_NAME = ["vector_name"]


def _load_score_vectors(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    archive = Archive(spark, folder)
    return archive.vector("score_old"), archive.vector("score_new")


_ALIGNED_SCORES = (
    f"WITH {sql.SCORES}, {sql.aligned_vectors_cte('old_scores', 'new_scores')}"
)


def vector_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Scale each vector by the damping factor."""
    return vectors.vector_scale(Archive(spark, folder).vectors(), DEFAULT_DAMPING)


SCALED_VECTORS_SQL = (
    f"WITH {sql.VECTORS} SELECT vector_name, id, 0.85 * value AS value FROM vectors"
)


def vector_add(spark: SparkSession, folder: str) -> DataFrame:
    """Add the ``boost`` and ``correction`` vectors."""
    archive = Archive(spark, folder)
    return vectors.vector_add(archive.vector("boost"), archive.vector("correction"))


VECTOR_SUM_SQL = f"""
WITH {sql.VECTORS}
SELECT id, sum(value) AS value FROM vectors WHERE vector_name IN ('boost', 'correction') GROUP BY id"""


def vector_matrix_product(spark: SparkSession, folder: str) -> DataFrame:
    """Multiply the ``boost`` vector by the page-feature matrix."""
    archive = Archive(spark, folder)
    return vectors.vector_matrix_product(archive.vector("boost"), archive.matrix())


VECTOR_MATRIX_PRODUCT_SQL = f"""
WITH {sql.VECTORS}, {sql.MATRIX}
SELECT dst AS id, sum(value * weight) AS value
FROM vectors JOIN matrix ON id = src WHERE vector_name = 'boost' GROUP BY dst"""


def vector_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize each vector so its entries sum to 1."""
    return vectors.vector_normalize(Archive(spark, folder).vectors(), BY_NAME)


VECTOR_SHARES_SQL = f"""
WITH {sql.VECTORS}
SELECT vector_name, id, value / nullif(sum(value) OVER (PARTITION BY vector_name), 0) AS value FROM vectors"""


def vector_norms(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the entry count, L2 norm, L-infinity norm and maximum value of each vector."""
    return vectors.vector_norms(Archive(spark, folder).vectors(), BY_NAME)


VECTOR_NORMS_SQL = f"""
WITH {sql.VECTORS}
SELECT vector_name, count(*) AS entries, sqrt(sum(value * value)) AS l2_norm,
       max(abs(value)) AS linf_norm, max(value) AS max_value
FROM vectors GROUP BY vector_name"""


def l2_norm(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the L2 (Euclidean) norm of each vector."""
    return vectors.l2_norm(Archive(spark, folder).vectors(), BY_NAME)


L2_NORMS_SQL = f"SELECT vector_name, l2_norm FROM ({VECTOR_NORMS_SQL})"


def linf_norm(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the L-infinity norm of each vector."""
    return vectors.linf_norm(Archive(spark, folder).vectors(), BY_NAME)


LINF_NORMS_SQL = f"SELECT vector_name, linf_norm FROM ({VECTOR_NORMS_SQL})"


def vector_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise L2 and L-infinity distances between vectors."""
    return vectors.vector_distances(Archive(spark, folder).vectors(), "vector_name")


VECTOR_DISTANCES_SQL = f"""
WITH {sql.VECTORS}, names AS (SELECT DISTINCT vector_name AS name FROM vectors),
gaps AS (
    SELECT a.name AS name_a, b.name AS name_b, sum(CASE WHEN vector_name = a.name THEN value ELSE -value END) AS gap
    FROM names a JOIN names b ON a.name < b.name JOIN vectors ON vector_name IN (a.name, b.name)
    GROUP BY a.name, b.name, id)
SELECT name_a, name_b, sqrt(sum(gap * gap)) AS l2_distance, max(abs(gap)) AS linf_distance FROM gaps GROUP BY ALL"""


def l2_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the L2 (Euclidean) distance between the old and new scores."""
    return vectors.l2_distance(*_load_score_vectors(spark, folder))


L2_DISTANCE_SQL = f"{_ALIGNED_SCORES} SELECT coalesce(sqrt(sum((a - b) ** 2)), 0) AS l2_distance FROM aligned"


def linf_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the maximum absolute difference between the old and new scores."""
    return vectors.linf_distance(*_load_score_vectors(spark, folder))


LINF_DISTANCE_SQL = f"{_ALIGNED_SCORES} SELECT coalesce(max(abs(a - b)), 0) AS linf_distance FROM aligned"


def leading_singular_vector(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the leading right singular vector of the page-feature matrix."""
    return spectral.leading_singular_vector(Archive(spark, folder).matrix())


LEADING_SINGULAR_VECTOR_SQL = f"""
WITH RECURSIVE {sql.MATRIX},
steps(step, id, value) AS (
    SELECT DISTINCT 0, dst, 1::DOUBLE FROM matrix
    UNION ALL
    SELECT step + 1, dst, y / coalesce(nullif(sqrt(sum(y * y) OVER ()), 0), 1) FROM (
        SELECT step, dst, sum(x * weight) AS y FROM matrix JOIN (
            SELECT step, src, sum(weight * value) AS x FROM steps JOIN matrix ON id = dst GROUP BY ALL) USING (src)
        WHERE step < 10 GROUP BY ALL))
SELECT id, CASE WHEN abs(value) < 1e-12 THEN 0 ELSE value END AS value FROM steps WHERE step = 10"""


def rank_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return a report of six error metrics comparing the old and new scores."""
    return compare_rankings(
        *_load_score_vectors(spark, folder), new_checkpoint_path(spark, "errors")
    )


SCORE_ERRORS_SQL = f"{_ALIGNED_SCORES}, {sql.error_metrics_cte('Old', 'New')} SELECT metric, value FROM errors"


def rank_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the Spearman and Kendall rank correlations between the old and new scores."""
    return compare.rank_correlation(*_load_score_vectors(spark, folder))


RANK_CORRELATION_SQL = f"""
WITH {sql.SCORES},
shared AS (SELECT id, o.value AS a, n.value AS b FROM old_scores o JOIN new_scores n USING (id)),
placed AS (
    SELECT rank() OVER (ORDER BY a) - 1 AS under_a, rank() OVER (ORDER BY b) - 1 AS under_b,
           count(*) OVER (PARTITION BY a) AS equal_a, count(*) OVER (PARTITION BY b) AS equal_b FROM shared),
counted AS (
    SELECT count(*) AS shared_ids, corr(under_a + equal_a / 2, under_b + equal_b / 2) AS spearman,
           (SELECT count(*) FROM shared x JOIN shared y ON x.a < y.a AND x.b < y.b) AS concordant,
           (SELECT count(*) FROM shared x JOIN shared y ON x.a < y.a AND x.b > y.b) AS discordant,
           sum(under_a) * sum(under_b) AS untied FROM placed)
SELECT shared_ids, nullif(spearman, 'NaN'::DOUBLE) AS spearman, concordant, discordant,
       (concordant - discordant) / nullif(sqrt(untied), 0) AS kendall_tau FROM counted"""


def top_k_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the top-k overlap of the old and new rankings for four values of k."""
    return compare.top_k_overlap(*_load_score_vectors(spark, folder))


TOP_K_OVERLAP_SQL = f"""
WITH {sql.SCORES},
placed AS (
    SELECT a, b FROM (SELECT id, row_number() OVER (ORDER BY value DESC, id) AS a FROM old_scores)
    FULL JOIN (SELECT id, row_number() OVER (ORDER BY value DESC, id) AS b FROM new_scores) USING (id))
SELECT k, count(*) FILTER (a <= k AND b <= k) AS shared, shared / nullif(count(least(a, b)), 0) AS jaccard
FROM (VALUES (10), (100), (1000), (10000)) AS depths(k) LEFT JOIN placed ON least(a, b) <= k GROUP BY k"""


def rank_position_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's old and new rank positions and the number of positions gained."""
    return compare.rank_position_changes(*_load_score_vectors(spark, folder))


POSITION_CHANGES_SQL = f"""
WITH {sql.SCORES}
SELECT id, old_position, new_position, old_position - new_position AS gain
FROM (SELECT id, rank() OVER (ORDER BY value DESC) AS old_position FROM old_scores)
FULL JOIN (SELECT id, rank() OVER (ORDER BY value DESC) AS new_position FROM new_scores) USING (id)"""
