"""Read and write text files with one edge (source id, target id) per line.

Readers fail on malformed lines unless a ``quarantine`` path is given, in which case those lines are
written there with their file name and the load continues.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions import lines as syntax
from linkrank.functions.columns import aliased_columns
from linkrank.plans.ordering import with_prefix_sum
from linkrank.plans.workspace import materialize
from linkrank.sources.quarantine import quarantine_or_fail

EDGE, SKIPPED, BAD = "edge", "skipped", "bad"
LINE_COLUMNS = ("_metadata.file_name AS file_name", "value")
# The range of ids that tools with 32-bit integers can load.
INT32_RANGE_SQL = "BETWEEN -2147483648 AND 2147483647"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 text file or directory as one ``(file_name, value, file)`` row per line.

    ``file`` distinguishes files with the same name. Part files in a ``file_name=<name>`` partition
    are treated as one logical file with that name.
    """
    lines = spark.read.text(path)
    if "file_name" in lines.columns:
        # Partition discovery costs a task per directory, so re-read only if file_name was not inferred as a string.
        if ("file_name", "string") not in lines.dtypes:
            lines = spark.read.schema("value string, file_name string").text(path)
        return lines.selectExpr("file_name", "value", "file_name AS file")
    return lines.selectExpr(*LINE_COLUMNS, "_metadata.file_path AS file")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(line_id, file_name, value)`` rows, where ``line_id`` is the 1-based line number in each file."""
    lines_with_offsets = spark.read.text(path).selectExpr(
        *LINE_COLUMNS,
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS row",
    )
    numbered = with_prefix_sum(
        materialize(lines_with_offsets), "earlier", ["block", "row"], by=["file"]
    )
    return numbered.selectExpr("earlier + 1 AS line_id", "file_name", "value")


def parse_tsv(lines: DataFrame) -> DataFrame:
    """Parse tab-separated lines, adding ``src``, ``dst`` and ``status``. Blanks and comments are malformed."""
    return _parse_lines(lines, syntax.TAB_EDGE_PATTERN, F.lit(BAD))


def parse_edge_list(lines: DataFrame) -> DataFrame:
    """Parse like ``parse_tsv``, but accept spaces or tabs and mark blanks and comments as skipped."""
    is_skipped = F.col("value").rlike(
        f"{syntax.BLANK_LINE_PATTERN}|{syntax.COMMENT_PATTERN}"
    )
    return _parse_lines(
        lines, syntax.SPACE_EDGE_PATTERN, F.when(is_skipped, SKIPPED).otherwise(BAD)
    )


def _parse_lines(lines: DataFrame, pattern: str, fallback_status: Column) -> DataFrame:
    status = F.when(F.expr("src IS NOT NULL AND dst IS NOT NULL"), EDGE).otherwise(
        fallback_status
    )
    return syntax.with_edge_ids(lines, pattern).withColumn("status", status)


def extract_valid_edges(
    parsed: DataFrame,
    quarantine: str | None,
    endpoint_cols: Sequence[str] = ("src", "dst"),
) -> DataFrame:
    """Quarantine or fail on malformed lines, then return the ``endpoint_cols`` of the valid edges.

    Valid and malformed rows are materialized together, so the text is read and parsed only once.
    """
    quarantine_exprs = [
        f"if(status = '{BAD}', {name}, NULL) AS {name}"
        for name in ("file_name", "value")
    ]
    staged = materialize(
        parsed.filter(f"status <> '{SKIPPED}'").selectExpr(
            *endpoint_cols, *quarantine_exprs, f"status = '{BAD}' AS bad"
        )
    )
    quarantine_or_fail(staged.filter("bad").select("file_name", "value"), quarantine)
    return staged.filter("NOT bad").select(*endpoint_cols)


def read_edges_tsv(
    spark: SparkSession, path: str, quarantine: str | None = None
) -> DataFrame:
    """Read tab-separated edge files as ``(src, dst, weight)`` with weight 1."""
    parsed = parse_tsv(read_lines(spark, path))
    return extract_valid_edges(parsed, quarantine).selectExpr(
        "src", "dst", "1D AS weight"
    )


def read_edge_list(
    spark: SparkSession, path: str, quarantine: str | None = None
) -> DataFrame:
    """Read whitespace-separated edge lists as ``(src, dst, weight)`` with weight 1, skipping ``#`` comments."""
    parsed = parse_edge_list(read_lines(spark, path))
    return extract_valid_edges(parsed, quarantine).selectExpr(
        "src", "dst", "1D AS weight"
    )


def write_edges_tsv(edges: DataFrame, path: str) -> None:
    edges.select(F.concat_ws("\t", "src", "dst")).write.text(path)


def audit_edge_files(lines: DataFrame) -> DataFrame:
    """Count each file's lines by type, given ``(line_id, file_name, value)`` rows.

    ``read_edges_tsv`` accepts files that are ``strict_ok``; ``read_edge_list`` accepts files with no
    ``bad`` lines. ``wide_ids`` counts edges with an id outside the signed 32-bit range.
    """
    line_type = (
        F.when(F.col("value").rlike(syntax.BLANK_LINE_PATTERN), "blank")
        .when(F.col("value").rlike(syntax.COMMENT_PATTERN), "comments")
        .when(F.col("status") == BAD, "bad")
        .when(F.col("value").rlike(syntax.TAB_EDGE_PATTERN), "tab_edges")
        .otherwise("space_edges")
    )
    count_exprs = {
        name: f"count_if(kind = '{name}')"
        for name in ("blank", "comments", "tab_edges", "space_edges", "bad")
    }
    audit_metrics = aliased_columns(
        lines="count(*)",
        **count_exprs,
        wide_ids=f"count_if(status = '{EDGE}' AND NOT (src {INT32_RANGE_SQL} AND dst {INT32_RANGE_SQL}))",
        first_bad_line="min(if(kind = 'bad', line_id, NULL))",
        strict_ok="bool_and(kind = 'tab_edges')",
    )
    return (
        parse_edge_list(lines)
        .withColumn("kind", line_type)
        .groupBy("file_name")
        .agg(*audit_metrics)
    )
