"""Read and write rank vectors and metric reports as ``(key,value)`` text, CSV or Parquet at full precision.

Writers never overwrite: they fail if the output path exists.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.lines import parse_tuple_line, format_tuple_line
from linkrank.parameters import check_choice
from linkrank.session import local_table
from linkrank.sources import files

FORMATS = ("text", "csv", "parquet")
# Names that are safe in partition paths on any file system. Others are hex-encoded with a tilde prefix.
SAFE_NAME_PATTERN = r"^[a-z][a-z0-9_-]*\z"


def write_ranks(
    ranks: DataFrame, path: str, format: str = "text", single_file: bool = False
) -> None:
    """Write an ``(id, value)`` vector. ``single_file`` writes from a single task; avoid it at scale."""
    _write(ranks.repartition(1) if single_file else ranks, "id", path, format)


def read_ranks(spark: SparkSession, path: str, format: str = "text") -> DataFrame:
    return _read(spark, "id", "long", path, format)


def write_report(report: DataFrame, path: str, format: str = "text") -> None:
    """Write a small ``(metric, value)`` report to a single file, preserving row order."""
    _write(report.coalesce(1), "metric", path, format)


def read_report(spark: SparkSession, path: str, format: str = "text") -> DataFrame:
    return _read(spark, "metric", "string", path, format)


def write_vectors(
    vectors: DataFrame, path: str, format: str = "text", single_file: bool = False
) -> None:
    """Write ``(vector_name, id, value)`` rows partitioned by vector name."""
    name = F.col("vector_name")
    encoded_name = F.when(name.rlike(SAFE_NAME_PATTERN), name).otherwise(
        F.concat(F.lit("~"), F.hex(name))
    )
    df = vectors.withColumn("vector_name", encoded_name)
    _write(
        df.repartition("vector_name") if single_file else df,
        "id",
        path,
        format,
        ["vector_name"],
    )


def read_vectors(spark: SparkSession, path: str, format: str = "text") -> DataFrame:
    """Read vectors written by ``write_vectors``."""
    if files.exists(spark, path) and not any(
        "=" in child for child in files.children(spark, path)
    ):
        return local_table(spark, [], "vector_name string, id long, value double")
    decoded_name = "if(startswith(vector_name, '~'), string(unhex(substr(vector_name, 2))), vector_name)"
    df = _read(spark, "id", "long", path, format, ["vector_name"])
    return df.selectExpr(f"{decoded_name} AS vector_name", "id", "value")


def _write(
    df: DataFrame, key: str, path: str, format: str, partition_cols: Sequence[str] = ()
) -> None:
    check_choice("format", format, FORMATS)
    columns = [format_tuple_line(key)] if format == "text" else [key, "value"]
    df.select(*columns, *partition_cols).write.partitionBy(*partition_cols).save(
        path, format, header=True
    )


def _read(
    spark: SparkSession,
    key: str,
    key_type: str,
    path: str,
    format: str,
    partition_cols: Sequence[str] = (),
) -> DataFrame:
    check_choice("format", format, FORMATS)
    fields = "value string" if format == "text" else f"{key} {key_type}, value double"
    schema = ", ".join([fields, *[f"{col} string" for col in partition_cols]])
    df = spark.read.load(path, format, schema, header=True)
    if format != "text":
        return df
    parsed_key, parsed_value = parse_tuple_line()
    return df.select(
        parsed_key.cast(key_type).alias(key),
        parsed_value.alias("value"),
        *partition_cols,
    )
