"""Queries that load, rank and export text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.jobs import comparison, from_files
from linkrank.operators.compare import rank_errors
from linkrank.operators.ranking import pagerank
from linkrank.plans.lanes import union_all
from linkrank.plans.workspace import new_checkpoint_path
from linkrank.queries import sql
from linkrank.sources import vector_files
from linkrank.sources.archive import Archive
from linkrank.sources.edge_files import audit_edge_files
from linkrank.sources.labels import LabelDictionary


def _run(job, spark: SparkSession, folder: str, table: str, **options) -> DataFrame:
    """Unpack a table of lines into text files and run ``job`` on them."""
    return job(
        spark,
        Archive(spark, folder).unpack(table),
        new_checkpoint_path(spark, job.__name__),
        **options,
    )


def read_edges_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the edge files as strict TSV."""
    return _run(from_files.load_edges, spark, folder, "edge_lines", syntax="tsv")


TAB_SEPARATED_EDGES_SQL = (
    f"WITH {sql.TAB_EDGES} SELECT src, dst, 1::DOUBLE AS weight FROM edges"
)


def read_edge_list(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the edge files as whitespace-delimited edge lists, skipping comments."""
    return _run(from_files.load_edges, spark, folder, "edge_lines", syntax="list")


EDGE_LIST_SQL = (
    f"WITH {sql.SPACE_EDGES} SELECT src, dst, 1::DOUBLE AS weight FROM edges"
)


def read_labeled_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Load the labeled edges with integer ids for their source and destination labels."""
    return _run(from_files.load_labeled_graph, spark, folder, "label_lines")


def edge_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report loader compatibility and line-level data quality issues for each edge file."""
    return audit_edge_files(Archive(spark, folder).table("edge_lines"))


EDGE_FILE_AUDIT_SQL = f"""
WITH split AS (SELECT *, {sql.TAB_FIELDS} AS tabbed, {sql.SPACE_FIELDS} AS spaced FROM edge_lines),
classed AS (
    SELECT file_name, line_id, {sql.integer("spaced[1]")} AS src, {sql.integer("spaced[2]")} AS dst,
           CASE WHEN len(spaced) = 0 THEN 'blank'
                WHEN starts_with(spaced[1], '#') THEN 'comment'
                WHEN {sql.integer("tabbed[1]")} IS NOT NULL AND {sql.integer("tabbed[2]")} IS NOT NULL THEN 'tab'
                WHEN src IS NOT NULL AND dst IS NOT NULL THEN 'space' ELSE 'bad' END AS kind
    FROM split)
SELECT file_name, count(*) AS lines, count(*) FILTER (kind = 'blank') AS blank,
       count(*) FILTER (kind = 'comment') AS comments, count(*) FILTER (kind = 'tab') AS tab_edges,
       count(*) FILTER (kind = 'space') AS space_edges, count(*) FILTER (kind = 'bad') AS bad,
       count(*) FILTER (kind IN ('tab', 'space')
                        AND (try_cast(src AS INT) IS NULL OR try_cast(dst AS INT) IS NULL)) AS wide_ids,
       min(line_id) FILTER (kind = 'bad') AS first_bad_line, bool_and(kind = 'tab') AS strict_ok
FROM classed GROUP BY file_name"""


def label_dictionary_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the labeled files into the label dictionary in three batches and return the result."""
    dictionary = LabelDictionary(spark, new_checkpoint_path(spark, "labels"))
    for batch in Archive(spark, folder).file_deliveries("label_lines", 3):
        dictionary.add(batch)
    return dictionary.read()


def compare_methods_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the error report comparing power-iteration and static PageRank on the edge files."""
    return _run(comparison.compare_methods, spark, folder, "edge_lines")


FILE_METHOD_ERRORS_SQL = f"""
WITH RECURSIVE {sql.SPACE_EDGES}, {sql.VERTICES}, {sql.ranks()}, {sql.ranks("leaky", leaks=True)},
{sql.aligned_vectors_cte("ranks", "(SELECT id, rescaled AS value FROM leaky)")}, {sql.error_metrics_cte("Matrix", "Graph")}
SELECT metric, CASE WHEN value < 1e-9 THEN 0 ELSE value END AS value FROM errors"""


def compared_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the comparison job on the edge files and join the two rank vectors written with its reports."""
    output_dir = new_checkpoint_path(spark, "comparison")
    comparison.compare_methods(
        spark,
        Archive(spark, folder).unpack("edge_lines"),
        output_dir,
        "run",
        keep_vectors=True,
    )
    power, static = (
        vector_files.read_ranks(spark, f"{output_dir}/run/{name}")
        for name in comparison.VECTOR_OUTPUTS
    )
    return power.toDF("id", "matrix_value").join(static.toDF("id", "graph_value"), "id")


FILE_RANKS_BOTH_WAYS_SQL = f"""
WITH RECURSIVE {sql.SPACE_EDGES}, {sql.VERTICES}, {sql.ranks()}, {sql.ranks("leaky", leaks=True)}
SELECT id, ranks.value AS matrix_value, leaky.rescaled AS graph_value FROM ranks JOIN leaky USING (id)"""


def power_rank_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return power-iteration PageRank for the TSV edges."""
    return _run(from_files.power_rank, spark, folder, "edge_lines")


FILE_PAGERANK_SQL = f"WITH RECURSIVE {sql.TAB_EDGES}, {sql.VERTICES}, {sql.ranks()} SELECT id, value FROM ranks"


def static_rank_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return static PageRank for the edge lists."""
    return _run(from_files.static_rank, spark, folder, "edge_lines")


FILE_STATIC_PAGERANK_SQL = f"""
WITH RECURSIVE {sql.SPACE_EDGES}, {sql.VERTICES}, {sql.ranks(leaks=True)} SELECT id, rescaled AS value FROM ranks"""


def monte_carlo_rank_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return Monte Carlo PageRank for the edge lists, counting one walk start per vertex."""
    return _run(from_files.monte_carlo_rank, spark, folder, "edge_lines")


def labeled_rank_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return static PageRank for the labeled edges, keyed by label."""
    return _run(from_files.labeled_rank, spark, folder, "label_lines")


LABEL_RANKS_SQL = f"""
WITH RECURSIVE {sql.LABEL_EDGES}, {sql.VERTICES}, {sql.ranks(leaks=True)}
SELECT id AS label, rescaled AS value FROM ranks"""


def vector_export(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip all stored vectors through tuple text, CSV and Parquet, and union the results."""
    vectors = Archive(spark, folder).vectors()
    output_dir = new_checkpoint_path(spark, "vectors")
    format_dfs = []
    for file_format in vector_files.FORMATS:
        vector_files.write_vectors(vectors, f"{output_dir}/{file_format}", file_format)
        reloaded_df = vector_files.read_vectors(
            spark, f"{output_dir}/{file_format}", file_format
        )
        format_dfs.append(reloaded_df.select(F.lit(file_format).alias("format"), "*"))
    return union_all(format_dfs)


VECTOR_COPIES_SQL = f"WITH {sql.VECTORS} SELECT unnest(['text', 'csv', 'parquet']) AS format, * FROM vectors"


def write_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Write the crawl's PageRank as ``(id,value)`` lines and read it back."""
    path = new_checkpoint_path(spark, "ranks")
    vector_files.write_ranks(pagerank(Archive(spark, folder).edges()), path)
    return vector_files.read_ranks(spark, path)


def write_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write an error report comparing the ``boost`` and ``correction`` vectors and read it back."""
    archive = Archive(spark, folder)
    path = new_checkpoint_path(spark, "report")
    errors = rank_errors(
        archive.vector("boost"), archive.vector("correction"), ("Boost", "Correction")
    )
    vector_files.write_report(errors, path)
    return vector_files.read_report(spark, path)


BOOST_ERRORS_SQL = f"""
WITH {sql.VECTORS},
{sql.aligned_vectors_cte("(FROM vectors WHERE vector_name = 'boost')", "(FROM vectors WHERE vector_name = 'correction')")},
{sql.error_metrics_cte("Boost", "Correction")} SELECT metric, value FROM errors"""
