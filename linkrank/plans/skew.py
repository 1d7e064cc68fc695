"""Salted joins and row expansion that keep tasks balanced under data skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.columns import double_literal, aliased_columns
from linkrank.session import local_table

SHARD = "_shard"
SHARDS = "_shards"

# Target number of rows per task for a single key.
ROWS_PER_SHARD = 250_000
SAMPLE_RATE = 0.002
# A hot key must account for more than this fraction of all rows, which caps the number of hot keys
# at 1 / HOT_KEY_FRACTION.
HOT_KEY_FRACTION = 1e-5


def select_hot_keys(counts: DataFrame, keys: Sequence[str], rows: str) -> DataFrame:
    """Return keys too frequent for one task, with their shard counts. ``rows`` is SQL for a key's row count."""
    total_rows = counts.agg(*aliased_columns(total=f"sum({rows})")).scalar()
    hot_keys = counts.filter(f"{rows} > {ROWS_PER_SHARD}").filter(
        F.expr(rows) > total_rows * HOT_KEY_FRACTION
    )
    return hot_keys.select(
        *keys, *aliased_columns(**{SHARDS: f"ceil({rows} / {ROWS_PER_SHARD})"})
    )


def estimate_hot_keys(
    rows: DataFrame, keys: Sequence[str], size: int | None = None
) -> DataFrame | None:
    """Apply ``select_hot_keys`` to counts estimated from a sample. Return None if there are no hot keys.

    The estimates affect only how a join is partitioned, never its result. Sampling is skipped if
    ``size``, a known row count, already rules out a hot key.
    """
    if size is not None and size <= ROWS_PER_SHARD:
        return None
    sample_counts = (
        rows.select(*keys)
        .sample(SAMPLE_RATE, seed=0)
        .groupBy(*keys)
        .agg(*aliased_columns(_sampled="count(*)"))
    )
    hot_keys = select_hot_keys(
        sample_counts, keys, f"_sampled / {double_literal(SAMPLE_RATE)}"
    )
    hot_key_rows = hot_keys.collect()
    return (
        local_table(rows.sparkSession, hot_key_rows, hot_keys.schema)
        if hot_key_rows
        else None
    )


def with_shard_count(rows: DataFrame, keys: Sequence[str], hot: DataFrame) -> DataFrame:
    """Add each key's shard count from ``hot``, defaulting to 1. ``hot`` may have a subset of the key columns."""
    return rows.join(
        F.broadcast(hot), [key for key in keys if key in hot.columns], "left"
    ).fillna({SHARDS: 1})


def salt_rows(rows: DataFrame, keys: Sequence[str], hot: DataFrame) -> DataFrame:
    """Assign each row to one of its key's shards using a deterministic salt.

    Including the input partition id in the hash spreads out even identical rows. Unlike a random
    salt, it gives the same shard when a retried task reads its rows in a different order. Doubles
    are excluded, as a recomputed sum may differ in its last digit.
    """
    hash_columns = [
        name for name, dtype in rows.dtypes if dtype in ("bigint", "int", "string")
    ]
    shard = F.pmod(F.xxhash64(F.spark_partition_id(), *hash_columns), F.col(SHARDS))
    return with_shard_count(rows, keys, hot).withColumn(SHARD, shard).drop(SHARDS)


def replicate_to_shards(
    table: DataFrame, keys: Sequence[str], hot: DataFrame
) -> DataFrame:
    """Replicate each row to all of its key's shards."""
    shard = F.expr(f"explode(sequence(0L, {SHARDS} - 1))")
    return with_shard_count(table, keys, hot).withColumn(SHARD, shard).drop(SHARDS)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    hot: DataFrame | None,
    how: str = "inner",
) -> DataFrame:
    """Join rows to a table with one row per key, salting the ``hot`` keys to spread them across tasks."""
    if hot is None:
        return rows.join(table, list(keys), how)
    return (
        salt_rows(rows, keys, hot)
        .join(replicate_to_shards(table, keys, hot), [*keys, SHARD], how)
        .drop(SHARD)
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sample_of: DataFrame | None = None,
    size: int | None = None,
) -> DataFrame:
    """Run a ``salted_join`` with automatic hot key detection.

    ``sample_of`` is a DataFrame with the same keys that is cheaper to sample than ``rows``.
    """
    hot_keys = estimate_hot_keys(rows if sample_of is None else sample_of, keys, size)
    return salted_join(rows, table, keys, hot_keys, how)


def lookup_endpoints(
    edges: DataFrame,
    vertices: DataFrame,
    how: str = "inner",
    sample_of: DataFrame | None = None,
    size: int | None = None,
) -> DataFrame:
    """Join vertex columns to both endpoints of each edge, as in ``lookup``, prefixed ``src_`` and ``dst_``."""
    endpoint_ids = (edges if sample_of is None else sample_of).selectExpr(
        "stack(2, src, dst) AS id"
    )
    hot_keys = estimate_hot_keys(endpoint_ids, ["id"], size)
    attributes = [column for column in vertices.columns if column != "id"]
    for endpoint in ("src", "dst"):
        lookup_table = vertices.selectExpr(
            f"id AS {endpoint}",
            *[f"{attr} AS {endpoint}_{attr}" for attr in attributes],
        )
        endpoint_hot_keys = (
            None if hot_keys is None else hot_keys.withColumnRenamed("id", endpoint)
        )
        edges = salted_join(edges, lookup_table, [endpoint], endpoint_hot_keys, how)
    return edges


def repeat_rows(
    rows: DataFrame, count_expr: str, index_col: str, max_count: int | None = None
) -> DataFrame:
    """Repeat each row ``count_expr`` times, numbering the copies from 0 in ``index_col``.

    Large counts are first split into chunks and repartitioned across the cluster. That shuffle is
    skipped when ``max_count``, a known upper bound on the counts, fits in one shard.
    """
    columns = rows.columns
    rows = rows.filter(f"{count_expr} > 0")
    if max_count is not None and max_count <= ROWS_PER_SHARD:
        return rows.selectExpr(
            "*", f"explode(sequence(0L, {count_expr} - 1)) AS {index_col}"
        )
    # The chunks are tiny until they are exploded, so their partitions must not be coalesced.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        rows.selectExpr(
            "*", f"explode(sequence(0L, {count_expr} - 1, {ROWS_PER_SHARD}L)) AS _first"
        )
        .repartition(num_partitions, *columns, "_first")
        .selectExpr(
            *columns,
            f"explode(sequence(_first, least(_first + {ROWS_PER_SHARD}, {count_expr}) - 1)) AS {index_col}",
        )
    )
