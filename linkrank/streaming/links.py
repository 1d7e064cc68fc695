"""Structured Streaming jobs that process crawl links incrementally."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from linkrank.functions.columns import aliased_columns
from linkrank.operators.graph import (
    STACK_ENDPOINTS_SQL,
    DEGREE_AGGREGATES,
    distinct_links,
    valid_edges,
)
from linkrank.operators.ranking import CONVERGENCE_TOLERANCE, run_until_converged
from linkrank.parameters import DEFAULT_DAMPING
from linkrank.plans.layout import LinkGraph
from linkrank.plans.workspace import Workspace
from linkrank.sources.archive import LINK_SCHEMA
from linkrank.sources.edge_files import (
    BAD,
    EDGE,
    LINE_COLUMNS,
    SKIPPED,
    parse_edge_list,
)
from linkrank.sources.tables import CountTable, SnapshotTable, UpsertTable
from linkrank.streaming.base import StreamJob, foreach_batch_idempotent


class EdgeIngest(StreamJob):
    """Ingests edge list files exactly once, appending valid edges and quarantining malformed lines.

    Both outputs are partitions of the same file sink, so they are written in one pass and one commit.
    """

    def writers(self) -> dict[str, DataStreamWriter]:
        parsed = parse_edge_list(
            self.source("value string", "text").selectExpr(*LINE_COLUMNS)
        )
        rows = parsed.filter(f"status <> '{SKIPPED}'").selectExpr(
            "file_name",
            f"if(status = '{BAD}', value, NULL) AS value",
            "src",
            "dst",
            "status",
        )
        return {
            "lines": rows.writeStream.format("parquet")
            .partitionBy("status")
            .option("path", self._path)
        }

    def read(self) -> DataFrame:
        return self._stored(EDGE).select("src", "dst")

    def quarantined(self) -> DataFrame:
        return self._stored(BAD).select("file_name", "value")

    @property
    def _path(self) -> str:
        return f"{self.folder}/lines"

    def _stored(self, status: str) -> DataFrame:
        schema = "file_name string, value string, src long, dst long, status string"
        return (
            self.spark.read.schema(schema)
            .parquet(self._path)
            .filter(f"status = '{status}'")
        )


class DegreeTracker(StreamJob):
    """Upserts ``(id, out_degree, in_degree, dangling, first_seen)`` for each vertex as links arrive."""

    @cached_property
    def table(self) -> UpsertTable:
        return UpsertTable(self.spark, f"{self.folder}/vertices", ["id"])

    def writers(self) -> dict[str, DataStreamWriter]:
        endpoints = valid_edges(self.source(LINK_SCHEMA)).selectExpr(
            STACK_ENDPOINTS_SQL, "seen_at"
        )
        aggregates = aliased_columns(
            **DEGREE_AGGREGATES,
            dangling="NOT bool_or(leaving)",
            first_seen="min(seen_at)",
        )
        return {
            "vertices": foreach_batch_idempotent(
                endpoints.groupBy("id").agg(*aggregates),
                self.table.log,
                self.table.upsert,
            )
        }

    def read(self) -> DataFrame:
        return self.table.read()


class RankPublisher(StreamJob):
    """Merges each micro-batch into the stored graph and publishes converged ranks, warm-started from the last snapshot."""

    @cached_property
    def links(self) -> CountTable:
        return CountTable(self.spark, f"{self.folder}/links", ["src", "dst"])

    @cached_property
    def table(self) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.folder}/ranks")

    def writers(self) -> dict[str, DataStreamWriter]:
        return {
            "ranks": foreach_batch_idempotent(
                valid_edges(self.source(LINK_SCHEMA)), self.table.log, self._publish
            )
        }

    def read(self) -> DataFrame:
        return self.table.read()

    def _publish(self, batch_id: int, edges: DataFrame) -> None:
        if not self.links.log.has(batch_id):
            self.links.upsert(batch_id, distinct_links(edges))
        previous_ranks = self.table.read() if self.table.log.latest() else None
        with Workspace(self.spark) as workspace:
            graph = LinkGraph(
                workspace, self.links.read(), weights={"weight": "copies"}, merge=False
            )
            self.table.log.add(
                batch_id,
                run_until_converged(
                    graph, previous_ranks, CONVERGENCE_TOLERANCE, DEFAULT_DAMPING
                ),
            )
