"""Helpers for pivoting multiple vectors into the columns of one table.

Ranking eight topics as eight columns joins and shuffles every link once instead of eight times.
The number of topics, weeks or vectors depends on the data, so they are processed in bounded batches.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions.columns import aliased_columns

MAX_PIVOT_COLUMNS = 24


@dataclass(frozen=True)
class PivotColumns:
    """A batch of pivot columns, mapping each column name to the value of ``key`` it represents."""

    key: str
    values: dict[str, Any]

    @property
    def names(self) -> list[str]:
        return list(self.values)

    def widen(self, df: DataFrame, value_expr: str) -> DataFrame:
        """Pivot ``(key, id, value)`` rows to one row per id, with null for missing entries."""
        key = F.col(self.key)
        pivot_columns = [
            F.sum(F.when(key == key_value, F.expr(value_expr))).alias(name)
            for name, key_value in self.values.items()
        ]
        return (
            df.filter(key.isin(list(self.values.values())))
            .groupBy("id")
            .agg(*pivot_columns)
        )

    def narrow(self, df: DataFrame, value_col: str) -> DataFrame:
        """Unpivot to one ``(key, id, value)`` row per non-null entry; the inverse of ``widen``."""
        entries = [self._entry(name, value_col) for name in self.values]
        unpivoted = df.select("id", F.inline(F.array(*entries)))
        return unpivoted.filter(f"{value_col} IS NOT NULL").select(
            self.key, "id", value_col
        )

    def _entry(self, name: str, value_col: str) -> Column:
        return F.struct(
            F.lit(self.values[name]).alias(self.key), F.col(name).alias(value_col)
        )


def iter_pivot_batches(
    df: DataFrame, key: str, batch_size: int | None = None
) -> Iterator[PivotColumns]:
    """Yield the distinct values of ``key`` in ascending order, collecting one batch at a time."""
    batch_size = batch_size or MAX_PIVOT_COLUMNS
    remaining = distinct_keys = df.select(key).distinct()
    offset = 0
    while values := [
        row[0] for row in remaining.orderBy(key).limit(batch_size).collect()
    ]:
        yield PivotColumns(
            key, {f"lane_{offset + index}": value for index, value in enumerate(values)}
        )
        if len(values) < batch_size:
            return
        offset += batch_size
        remaining = distinct_keys.filter(F.col(key) > values[-1])


def aggregate_rows(
    df: DataFrame,
    keys: Sequence[str],
    row_specs: Mapping[tuple, Mapping[str, str]],
    none_if_empty: bool = False,
) -> DataFrame:
    """Compute several result rows in one pass. ``row_specs`` maps values of ``keys`` to named SQL aggregates."""
    structs = [
        F.struct(
            *[F.lit(value).alias(key) for key, value in zip(keys, key_values)],
            *aliased_columns(**aggregates),
        )
        for key_values, aggregates in row_specs.items()
    ]
    aggregated = df.agg(
        F.array(*structs).alias("rows"), *aliased_columns(size="count(*)")
    )
    return (aggregated.filter("size > 0") if none_if_empty else aggregated).selectExpr(
        "inline(rows)"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
