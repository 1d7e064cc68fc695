"""Sparse vector algebra.

A table may hold many vectors; ``by`` names the grouping columns that identify each one. Norms and
distances are returned as DataFrames, so they stay lazy and can be joined.
"""

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.columns import is_finite, l2, linf, aliased_columns
from linkrank.plans.lanes import (
    PivotColumns,
    aggregate_rows,
    iter_pivot_batches,
    union_all,
)

# Pairwise distances among this many vectors need 84 aggregates, which still fits whole-stage codegen.
DISTANCE_BATCH_SIZE = 7


def clean_vectors(entries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Drop entries with null ids or non-finite values, and sum duplicate ids within each vector."""
    valid_entries = entries.filter("id IS NOT NULL").filter(is_finite("value"))
    return valid_entries.groupBy(*by, "id").agg(*aliased_columns(value="sum(value)"))


def clean_matrix(entries: DataFrame) -> DataFrame:
    """Return the ``(src, dst, weight)`` entries with non-null indices and a finite weight."""
    valid_entries = entries.filter("src IS NOT NULL AND dst IS NOT NULL").filter(
        is_finite("weight")
    )
    return valid_entries.select("src", "dst", "weight")


def vector_scale(vector: DataFrame, factor: float) -> DataFrame:
    """Multiply every entry by ``factor``."""
    return vector.withColumn("value", F.col("value") * float(factor))


def vector_add(a: DataFrame, b: DataFrame) -> DataFrame:
    """Add two vectors over the union of their ids. Entries that cancel are kept as explicit zeros."""
    combined = a.select("id", "value").union(b.select("id", "value"))
    return combined.groupBy("id").agg(*aliased_columns(value="sum(value)"))


def vector_matrix_product(vector: DataFrame, matrix: DataFrame) -> DataFrame:
    """Multiply a row vector by a ``(src, dst, weight)`` matrix, omitting columns with no matching entry.

    Nothing after the join needs a matrix row in one task, so adaptive execution can split skewed rows.
    """
    terms = matrix.select("src", "dst", "weight").join(
        vector.selectExpr("id AS src", "value"), "src"
    )
    return terms.groupBy(F.expr("dst AS id")).agg(
        *aliased_columns(value="sum(value * weight)")
    )


def vector_normalize(vector: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Divide every entry by the signed sum of its vector, returning null where that sum is 0.

    Adaptive execution broadcasts the totals, one per vector, if they are small enough at runtime.
    """
    totals = vector.groupBy(*by).agg(*aliased_columns(_total="sum(value)"))
    if not by:
        return vector.withColumn("value", F.try_divide("value", totals.scalar()))
    normalized = vector.join(totals, list(by)).withColumn(
        "value", F.try_divide("value", "_total")
    )
    return normalized.select(*vector.columns)


def l2_norm(vector: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the Euclidean norm; 0 for an empty vector."""
    return vector.groupBy(*by).agg(*aliased_columns(l2_norm=l2("value")))


def linf_norm(
    vector: DataFrame, by: Sequence[str] = (), signed: bool = False
) -> DataFrame:
    """Return the maximum absolute value, or the maximum value if ``signed``; 0 for an empty vector."""
    norm_expr = "coalesce(max(value), 0D)" if signed else linf("value")
    return vector.groupBy(*by).agg(*aliased_columns(linf_norm=norm_expr))


def vector_norms(vector: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the entry count, L2 and L-infinity norms and maximum value in one pass."""
    agg_exprs = aliased_columns(
        entries="count(*)",
        l2_norm=l2("value"),
        linf_norm=linf("value"),
        max_value="max(value)",
    )
    return vector.groupBy(*by).agg(*agg_exprs)


def align_vectors(a: DataFrame, b: DataFrame) -> DataFrame:
    """Full outer join two vectors into ``(id, a, b)``, filling missing entries with 0."""
    joined = a.selectExpr("id", "value AS a").join(
        b.selectExpr("id", "value AS b"), "id", "full"
    )
    return joined.selectExpr("id", "coalesce(a, 0D) AS a", "coalesce(b, 0D) AS b")


def l2_distance(a: DataFrame, b: DataFrame) -> DataFrame:
    """Return one row with the Euclidean distance between two vectors."""
    return align_vectors(a, b).agg(*aliased_columns(l2_distance=l2("a - b")))


def linf_distance(a: DataFrame, b: DataFrame) -> DataFrame:
    """Return one row with the largest absolute difference between two vectors."""
    return align_vectors(a, b).agg(*aliased_columns(linf_distance=linf("a - b")))


def vector_distances(vectors: DataFrame, name_col: str) -> DataFrame:
    """Compute pairwise L2 and L-infinity distances between vectors, with ``name_a`` sorting before ``name_b``.

    The vectors are pivoted into columns and each distance is an aggregate, which avoids a self-join.
    """
    batches = list(iter_pivot_batches(vectors, name_col, DISTANCE_BATCH_SIZE))
    output_cols = aliased_columns(
        name_a=name_col, name_b=name_col, l2_distance="0D", linf_distance="0D"
    )
    distances = [vectors.limit(0).select(*output_cols)]
    for left, right in combinations_with_replacement(batches, 2):
        pairs = list(
            combinations(left.names, 2)
            if left is right
            else product(left.names, right.names)
        )
        if pairs:
            distances.append(
                _compute_batch_distances(
                    vectors, PivotColumns(name_col, left.values | right.values), pairs
                )
            )
    return union_all(distances)


def _compute_batch_distances(
    vectors: DataFrame, pivot: PivotColumns, pairs: list[tuple[str, str]]
) -> DataFrame:
    aggs_by_pair = {
        (pivot.values[a], pivot.values[b]): {
            "l2_distance": l2(f"{a} - {b}"),
            "linf_distance": linf(f"{a} - {b}"),
        }
        for a, b in pairs
    }
    return aggregate_rows(
        pivot.widen(vectors, "value").fillna(0.0, pivot.names),
        ["name_a", "name_b"],
        aggs_by_pair,
    )
