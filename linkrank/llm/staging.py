"""Staging tables for intermediate results, and skew-aware joins against them."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.columns import row_key
from linkrank.plans.skew import SHARDS, salted_join
from linkrank.plans.workspace import MaterializedFrame, Workspace
from linkrank.session import clone_session

# Maximum number of fixed-width rows for an explicit broadcast.
BROADCAST_ROWS = 200_000
# Minimum shard size, in rows, when salting a hot key.
MIN_SHARD_ROWS = 10_000
# A Bloom filter has at most 2 ** FILTER_BITS words of 64 bits.
FILTER_BITS = 21

STAGE_SETTINGS = {
    # Shuffle files are no longer needed once a table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Rows contain full texts, so keep batches small.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


class StagingWorkspace(Workspace):
    """A workspace that materializes tables in a separate session configured with ``STAGE_SETTINGS``."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark)
        self._session = clone_session(spark, STAGE_SETTINGS)

    def save(self, frame: DataFrame, /, **metrics: str) -> MaterializedFrame:
        # A union runs in the session of its first input. The optimizer then prunes that empty input.
        empty_df = (
            self._session.range(0)
            .select(*(F.lit(None).alias(name) for name in frame.columns))
            .limit(0)
        )
        return super().save(empty_df.union(frame), **metrics)

    def keep(self, frame: DataFrame, /, **metrics: str) -> MaterializedFrame:
        """Save a table and exclude it from workspace cleanup, because a returned DataFrame still reads it."""
        materialized = self.save(frame, **metrics)
        self._made.remove(materialized.path)
        return materialized


def get_shuffle_partitions(frame: DataFrame) -> int:
    return int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def grouped(rows: DataFrame, key: str, *order: str) -> DataFrame:
    """Repartition by ``key`` and sort within partitions, so one task can process many small groups.

    The partitions are not coalesced, since these tasks are compute-heavy relative to their input size.
    """
    return rows.repartition(get_shuffle_partitions(rows), key).sortWithinPartitions(
        key, *order
    )


def broadcast_if_small(table: MaterializedFrame) -> DataFrame:
    """Add a broadcast hint if the table has at most ``BROADCAST_ROWS`` rows. Assumes narrow rows."""
    return F.broadcast(table.frame) if table.rows <= BROADCAST_ROWS else table.frame


def skew_aware_join(
    rows: DataFrame,
    table: MaterializedFrame,
    keys: Sequence[str],
    count: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a table whose ``count`` column holds the number of rows per join key.

    A table within ``BROADCAST_ROWS`` is broadcast. Tables with array columns must provide an ``entries``
    metric, which counts toward that limit. For larger tables, every key with more than a quarter of a
    partition's rows is salted, so there are at most four hot keys per partition.
    """
    if table.rows + (table.metrics.get("entries") or 0) <= BROADCAST_ROWS:
        return rows.join(F.broadcast(table.frame), list(keys), how)
    key_counts = table.frame.select(*keys, count).distinct()
    total_rows = key_counts.agg(F.sum(count)).first()[0] or 0
    threshold = max(
        MIN_SHARD_ROWS, math.ceil(total_rows / (4 * get_shuffle_partitions(rows)))
    )
    hot_keys = key_counts.filter(f"{count} > {threshold}").selectExpr(
        *keys, f"ceil({count} / {threshold}) AS {SHARDS}"
    )
    return salted_join(rows, table.frame, keys, hot_keys, how)


def bloom_prefilter(
    rows: DataFrame, wanted: DataFrame, key: str, how: str = "left_semi"
) -> DataFrame:
    """Return all rows whose key is in ``wanted``, plus false positives, without shuffling ``rows``.

    Uses a blocked Bloom filter with one row per word, so its size is bounded regardless of the key count.
    More keys only add false positives, which an exact join must remove afterwards. With
    ``how="left_anti"``, returns the complement: rows whose key is definitely not in ``wanted``.
    """
    hash_expr = f"xxhash64({key})"
    word_index = F.expr(f"shiftrightunsigned({hash_expr}, {64 - FILTER_BITS})")
    bit_mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_expr}, {6 * n}) & 63))"
            for n in range(3)
        )
    )
    bloom_filter = wanted.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    might_contain = (F.col("_word") == word_index) & (
        F.col("_bits").bitwiseAND(bit_mask) == bit_mask
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, how)


def only_listed(rows: DataFrame, listed: MaterializedFrame, key: str) -> DataFrame:
    """Semi-join ``rows`` to ``listed``. If it is too large to broadcast, a Bloom filter reduces the shuffle."""
    candidates = (
        rows
        if listed.rows <= BROADCAST_ROWS
        else bloom_prefilter(rows, listed.frame, key)
    )
    return candidates.join(broadcast_if_small(listed), key, "left_semi")


def not_listed(rows: DataFrame, listed: MaterializedFrame, key: str) -> DataFrame:
    """Anti-join ``rows`` to ``listed``. Rows that the Bloom filter proves unmatched bypass the shuffle."""
    if listed.rows <= BROADCAST_ROWS:
        return rows.join(F.broadcast(listed.frame), key, "left_anti")
    false_positives = bloom_prefilter(rows, listed.frame, key).join(
        listed.frame, key, "left_anti"
    )
    return false_positives.unionByName(
        bloom_prefilter(rows, listed.frame, key, "left_anti")
    )


def exclude_documents(docs: DataFrame, listed: DataFrame) -> DataFrame:
    """Drop documents whose ``(doc_id, text_hash)`` is in ``listed``, preserving all columns."""
    return not_listed(_to_keyed_rows(docs), _materialize_keys(listed), "key").select(
        "row.*"
    )


def deduplicate_listed_documents(docs: DataFrame, listed: DataFrame) -> DataFrame:
    """Return one row per document whose ``(doc_id, text_hash)`` is in ``listed``: the first in JSON sort order."""
    rows_by_key = only_listed(
        _to_keyed_rows(docs), _materialize_keys(listed), "key"
    ).groupBy("key")
    return rows_by_key.agg(F.min_by("row", F.to_json("row")).alias("row")).select(
        "row.*"
    )


def _to_keyed_rows(docs: DataFrame) -> DataFrame:
    return docs.select(F.struct("*").alias("row"), row_key().alias("key"))


def _materialize_keys(listed: DataFrame) -> MaterializedFrame:
    with StagingWorkspace(listed.sparkSession) as work:
        return work.keep(
            listed.select(F.struct("doc_id", "text_hash").alias("key")).distinct()
        )
