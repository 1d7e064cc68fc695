"""Row numbers, prefix sums and top-N queries that avoid sorting a whole table or group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from linkrank.plans.workspace import Workspace, materialize

Order = Sequence[Column | str]


def sum_preceding(value_expr: str, window: WindowSpec) -> Column:
    """Sum a SQL expression over the preceding rows of a window, returning 0 for the first row."""
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.expr(f"sum({value_expr})").over(preceding), F.lit(0))


def with_prefix_sum(
    df: DataFrame,
    output_col: str,
    order: Order,
    value_expr: str = "1",
    by: Sequence[str] = (),
    work: Workspace | None = None,
) -> DataFrame:
    """Add the exclusive prefix sum of ``value_expr`` within each group; by default, a 0-based row number.

    ``order`` must have no ties within a group. Rows are range-partitioned and summed in parallel, and
    only one subtotal per range is accumulated sequentially. The ranges are materialized first, in
    ``work`` if given, because their bounds are sampled and must match on both sides of the join.
    """
    keys = [*by, "_range"]
    partitioned = df.repartitionByRange(*by, *order).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = work.save(partitioned).frame if work else materialize(partitioned)
    offset = sum_preceding("_subtotal", Window.partitionBy(*by).orderBy("_range"))
    offsets = (
        partitioned.groupBy(*keys)
        .agg(F.expr(f"sum({value_expr}) AS _subtotal"))
        .select(*keys, offset.alias("_offset"))
    )
    local_sum = sum_preceding(value_expr, Window.partitionBy(*keys).orderBy(*order))
    return partitioned.join(offsets, keys).select(
        *df.columns, (F.col("_offset") + local_sum).alias(output_col)
    )


def top_rows(df: DataFrame, order: Order, limit: int) -> DataFrame:
    """Return the first ``limit`` rows with a 1-based ``position``. Each task keeps only its local top rows."""
    position = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(limit).withColumn("position", position)


def top_per_group(
    df: DataFrame, by: Sequence[str], order: Order, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group with a 1-based ``position``.

    Spark plans this filter as a window group limit on both sides of the shuffle (for limits up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so even a very large group shuffles only
    ``limit`` rows per task.
    """
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("position", position).filter(f"position <= {limit}")
