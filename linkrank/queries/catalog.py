"""Registry of built-in queries by name, used by the CLI."""

import inspect

from pyspark.sql import DataFrame, SparkSession

from linkrank.parameters import check_choice
from linkrank.plans.workspace import write_table
from linkrank.queries import (
    files,
    models,
    ranking,
    reports,
    sketches,
    streams,
    structure,
    vectors,
    walks,
)
from linkrank.sources.files import require_absent

QUERIES = {
    name: function
    for module in (
        files,
        structure,
        vectors,
        ranking,
        reports,
        walks,
        sketches,
        streams,
        models,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def run_query(
    spark: SparkSession, name: str, archive: str, output: str | None = None
) -> DataFrame:
    """Run a built-in query on an archived crawl, writing the result as Parquet if ``output`` is given."""
    check_choice("name", name, QUERIES)
    if output is None:
        return QUERIES[name](spark, archive)
    require_absent(spark, output)
    return write_table(QUERIES[name](spark, archive), output)
