"""Intermediate results on shared storage.

Lineage is truncated only by writing to the ``spark.checkpoint.dir`` directory. Caches are backed by
written data, so losing an executor causes a re-read rather than a restart.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession

from linkrank.functions.columns import aliased_columns
from linkrank.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# A checkpoint inherits its plan's size estimate, and a join's estimate is the product of its
# inputs', so repeated self-joins of the state give an estimate with exponentially many digits.
# Once the digit count has grown by this factor, a Parquet round trip resets it to the actual size.
MAX_ESTIMATE_GROWTH = 500


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions get a default, which is deleted on JVM exit."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or files.create_session_temp_dir(spark))
    return configured_dir or sc.getCheckpointDir()


def new_checkpoint_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def write_table(
    frame: DataFrame, path: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write a new Parquet table and read it back, by default in the DataFrame's session."""
    frame.write.parquet(path)
    return (spark or frame.sparkSession).read.schema(frame.schema).parquet(path)


def materialize(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a Parquet table that is retained in the checkpoint directory."""
    return write_table(frame, new_checkpoint_path(frame.sparkSession, "result"))


@dataclass(frozen=True)
class MaterializedFrame:
    """A materialized DataFrame and the metrics observed while writing it."""

    frame: DataFrame
    path: str
    metrics: dict[str, Any]

    @property
    def rows(self) -> int:
        """The row count, which ``Workspace.save`` always records."""
        return self.metrics["rows"]

    def opened_in(self, session: SparkSession) -> MaterializedFrame:
        """Read the same Parquet table using another session's settings."""
        return replace(
            self, frame=session.read.schema(self.frame.schema).parquet(self.path)
        )


class Workspace:
    """Context manager that tracks a computation's intermediate data and cleans it up on exit.

    ``save`` and ``checkpoint`` accept SQL aggregates as keyword arguments and evaluate them during
    the write, so a loop can get its totals and check its stopping condition without a second job.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._prefix = new_checkpoint_path(spark, "work")
        self._made: set[str] = set()
        self._cached: list[DataFrame] = []

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_exc_info) -> None:
        for frame in self._cached:
            frame.unpersist()
        for path in self._made:
            files.remove_temp_dir(self.spark, path)

    def folder(self) -> str:
        """Return a new path for intermediate data and register it for cleanup."""
        path = f"{self._prefix}-{uuid.uuid4().hex[:12]}"
        self._made.add(path)
        return path

    def save(self, frame: DataFrame, /, **metrics: str) -> MaterializedFrame:
        """Write to Parquet, giving the planner an accurate size, and read it back in the caller's session."""
        path = self.folder()
        frame, get_metrics = observe(frame, {"rows": "count(*)", **metrics})
        table = write_table(frame, path, self.spark)
        return MaterializedFrame(table, path, get_metrics())

    def checkpoint(self, frame: DataFrame, /, **metrics: str) -> MaterializedFrame:
        """Write a reliable checkpoint, which preserves the DataFrame's partitioning."""
        frame, get_metrics = observe(frame, metrics)
        table = frame.checkpoint()
        path = table._jdf.logicalPlan().rdd().getCheckpointFile().get()
        self._made.add(path)
        return MaterializedFrame(table, path, get_metrics())

    def cache(self, frame: DataFrame) -> DataFrame:
        self._cached.append(frame.persist())
        return frame

    def discard(self, materialized: MaterializedFrame) -> None:
        """Delete a DataFrame written by this workspace without waiting for the final cleanup."""
        self._made.remove(materialized.path)
        files.remove_temp_dir(self.spark, materialized.path)

    def result(self, frame: DataFrame) -> DataFrame:
        """Materialize a DataFrame as a table that outlives the workspace, read in the caller's session."""
        return write_table(frame, new_checkpoint_path(self.spark, "result"), self.spark)


class IterationState:
    """Materializes the state of each iteration, then deletes the previous one."""

    def __init__(self, work: Workspace):
        self._work = work
        self._latest: MaterializedFrame | None = None
        self._growth = 1

    def advance(
        self, frame: DataFrame, num_references: int, /, **metrics: str
    ) -> MaterializedFrame:
        """Materialize the next state, whose plan reads the current state ``num_references`` times."""
        self._growth *= num_references
        if self._growth > MAX_ESTIMATE_GROWTH:
            self._growth = 1
            materialized = self._work.save(frame, **metrics).opened_in(
                frame.sparkSession
            )
        else:
            materialized = self._work.checkpoint(frame, **metrics)
        if self._latest:
            self._work.discard(self._latest)
        self._latest = materialized
        return materialized


class DeltaIterationState:
    """Iteration state, one row per ``id``, for algorithms that may update only a few vertices per step.

    The state is stored as a cached base snapshot plus a delta of changed rows. Only deltas are written
    until their cumulative cost reaches that of a full write, which triggers compaction into a new base.
    """

    def __init__(self, work: Workspace):
        self._work = work
        self._base: MaterializedFrame | None = None
        self._patch: MaterializedFrame | None = None
        self._credit = 0

    def advance(self, state: DataFrame, active: str) -> tuple[DataFrame, int]:
        """Store the next state and return it with the number of rows matching the predicate ``active``."""
        session = state.sparkSession
        active_count_expr = f"count_if({active})"
        stale_tables = [self._patch]
        if self._credit <= 0:
            materialized = self._work.save(state, active=active_count_expr).opened_in(
                session
            )
            if self._base:
                self._base.frame.unpersist()
                stale_tables.append(self._base)
            state = self._work.cache(materialized.frame.repartition("id"))
            self._base, self._patch = replace(materialized, frame=state), None
            self._credit = materialized.rows - 4 * materialized.metrics["active"]
        else:
            value_columns = [name for name in state.columns if name != "id"]
            struct_expr = f"struct({', '.join(value_columns)})"
            base = self._base.frame.selectExpr("id", f"{struct_expr} AS base")
            delta = state.join(base.hint("shuffle_hash"), "id", "left").filter(
                f"{active} OR NOT {struct_expr} <=> base"
            )
            materialized = self._patch = self._work.save(
                delta.drop("base"), active=active_count_expr
            ).opened_in(session)
            patched = base.join(
                materialized.frame.selectExpr("id", f"{struct_expr} AS patch").hint(
                    "shuffle_hash"
                ),
                "id",
                "left",
            )
            state = patched.selectExpr(
                "id",
                *[f"coalesce(patch, base).{name} AS {name}" for name in value_columns],
            )
            self._credit -= materialized.rows
        for table in filter(None, stale_tables):
            self._work.discard(table)
        return state, materialized.metrics["active"]


def observe(
    frame: DataFrame, metrics: dict[str, str]
) -> tuple[DataFrame, Callable[[], dict[str, Any]]]:
    """Attach SQL aggregate metrics to a DataFrame; return it with a function that fetches them after the write.

    Metrics are observed at the root of the plan, where Spark counts each partition once despite retries.
    """
    if not metrics:
        return frame, dict
    observation = Observation()
    return (
        frame.observe(observation, *aliased_columns(**metrics)),
        lambda: observation.get,
    )
