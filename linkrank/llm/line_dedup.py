"""Per-host boilerplate line removal, using only built-in Spark functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions.columns import double_literal, aliased_columns
from linkrank.llm.columns import WHITE_SPACE, extract_host
from linkrank.llm.staging import StagingWorkspace, skew_aware_join
from linkrank.parameters import check_count
from linkrank.plans.workspace import MaterializedFrame

MAX_RATIO = 0.02
MIN_PAGES = 3


def drop_boilerplate_lines(
    docs: DataFrame,
    host: str = "source",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    count_column: str | None = None,
    spare_whole_pages: bool = False,
) -> DataFrame:
    """Remove lines that are frequently repeated within a host, preserving all input columns.

    A line is dropped, regardless of position, if it occurs in more than ``max_ratio`` of its host's pages
    and in at least ``min_pages`` pages; the latter protects small sites. Text is split on line feeds and
    lines are trimmed before comparison. ``host`` names a column containing a hostname or URL.
    ``count_column`` names an output column for the number of dropped lines. With ``spare_whole_pages``,
    a page that would end up blank is left unchanged, since it may be a widely copied article.

    Every row counts as a page, including duplicates and rows with a null id or text, and every row is
    returned, even if its text becomes empty. Null text stays null. Blank lines, lines exactly at
    ``max_ratio`` and all lines of rows without a host are kept.
    """
    if not 0 < max_ratio <= 1:
        raise ValueError(f"max_ratio must be above 0 and at most 1, got {max_ratio}")
    check_count("min_pages", min_pages, 2)
    hostname = extract_host(host)
    pages = docs.select(F.struct("*"), F.xxhash64(hostname), hostname.isNotNull()).toDF(
        "row", "host", "known"
    )
    with StagingWorkspace(docs.sparkSession) as work:
        boilerplate = _find_boilerplate_hashes(work, pages, max_ratio, min_pages)

    lines = F.split("row.text", "\n")
    boilerplate_mask = F.transform(
        F.transform(lines, _line_hash),
        lambda line_hash: _sorted_array_contains(F.col("boilerplate"), line_hash),
    )
    content_lines = F.array_compact(
        F.zip_with(
            lines,
            boilerplate_mask,
            lambda line, is_boilerplate: F.when(~is_boilerplate, line),
        )
    )
    cleaned_pages = skew_aware_join(
        pages, boilerplate, ["host"], "host_pages", "left"
    ).select("row", content_lines.alias("kept"))
    if spare_whole_pages:
        has_text = F.exists("kept", lambda line: _line_hash(line).isNotNull())
        cleaned_pages = cleaned_pages.withColumn(
            "kept", F.when(has_text, F.col("kept")).otherwise(lines)
        )
    row = F.col("row").withField("text", F.array_join("kept", "\n"))
    if count_column:
        row = row.withField(
            count_column,
            F.coalesce(F.array_size(lines) - F.array_size("kept"), F.lit(0)).cast(
                "long"
            ),
        )
    return cleaned_pages.select(row.alias("row")).select("row.*")


def _find_boilerplate_hashes(
    work: StagingWorkspace, pages: DataFrame, max_ratio: float, min_pages: int
) -> MaterializedFrame:
    """Return ``(host, host_pages, boilerplate)``, where ``boilerplate`` holds the sorted hashes of lines to drop.

    Regardless of host size, the number of hashes is below its mean lines per page divided by ``max_ratio``.
    """
    host_sizes = work.save(
        pages.groupBy("host")
        .agg(*aliased_columns(host_pages="count(*)"))
        .filter(f"host_pages >= {min_pages}")
    )
    line_hashes = F.array_compact(
        F.array_distinct(F.transform(F.split("row.text", "\n"), _line_hash))
    )
    host_lines = pages.filter("known").select(
        "host", F.explode(line_hashes).alias("line")
    )
    repeated_lines = (
        host_lines.groupBy("host", "line")
        .agg(*aliased_columns(pages="count(*)"))
        .filter(f"pages >= {min_pages}")
    )
    frequent_lines = skew_aware_join(
        repeated_lines, host_sizes, ["host"], "host_pages"
    ).filter(f"pages / host_pages > {double_literal(max_ratio)}")
    hashes_by_host = frequent_lines.groupBy("host").agg(
        *aliased_columns(boilerplate="sort_array(collect_list(line))")
    )
    return work.keep(
        host_sizes.frame.join(hashes_by_host, "host", "left"),
        entries="sum(array_size(boilerplate))",
    )


def _line_hash(line: Column) -> Column:
    """Hash the trimmed line, returning null if it is blank."""
    trimmed = F.btrim(line, F.lit(WHITE_SPACE))
    return F.when(trimmed != "", F.xxhash64(trimmed))


def _sorted_array_contains(sorted_array: Column, value: Column) -> Column:
    """Check whether a sorted array contains a value using binary search; false if either is null."""
    steps = F.transform(
        F.sequence(F.floor(F.log2(F.array_size(sorted_array))), F.lit(0)),
        lambda bit: (2**bit).cast("int"),
    )
    is_present = F.aggregate(
        steps,
        F.lit(0),
        lambda index, step: F.when(
            F.get(sorted_array, index + step) <= value, index + step
        ).otherwise(index),
        lambda index: F.get(sorted_array, index) == value,
    )
    return is_present.eqNullSafe(True)
