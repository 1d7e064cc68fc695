"""Graph layout for iterative algorithms: links are partitioned once, then only messages are shuffled."""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.columns import aliased_columns
from linkrank.plans import blocks, skew
from linkrank.plans.workspace import Workspace
from linkrank.session import clone_session

# A small graph uses more cores only while each task gets MIN_TASK_ROWS. A large graph gets enough
# partitions to stay under MAX_TASK_ROWS, which bounds the size of every hash table in a loop. Raise
# that limit with TASK_ROWS_SETTING if the executors have enough memory.
MIN_TASK_ROWS = 60_000
MAX_TASK_ROWS = 4_000_000
TASK_ROWS_SETTING = "spark.linkrank.maxTaskRows"

# Number of steps planned as one job when no global aggregate is needed between them.
CHAINED_STEPS = 10

VERTEX_ID_COLUMNS = ("src", "dst", "id")

LOOP_SETTINGS = {
    # Adaptive execution would re-plan after every stage and make checkpoints lose their
    # partitioning. It has no benefit here: partitions are sized and hubs are salted up front.
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    # Chained steps produce deep plans, which make constraint propagation and explain output slow.
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    # Without codegen stage ids in class names, all steps share one compiled class.
    "spark.sql.codegen.useIdInClassName": "false",
    # Each Arrow batch is split across all blocks, so small batches would produce many tiny messages.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "500000",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}


def choose_num_partitions(spark: SparkSession, rows: int) -> int:
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(rows / MIN_TASK_ROWS)
    )
    max_task_rows = int(spark.conf.get(TASK_ROWS_SETTING, str(MAX_TASK_ROWS)))
    return max(2, parallelism, math.ceil(rows / max_task_rows))


def is_large_graph(edges: DataFrame) -> bool:
    """Return whether there are enough edges for block partitioning, without building a ``LinkGraph``."""
    return edges.count() >= blocks.MIN_LINKS


class LinkGraph:
    """The deduplicated links and the vertices of a graph, in a dedicated Spark session.

    ``links`` has the schema ``(src, dst, <weights>)``. ``weights`` maps column names to SQL aggregates
    over the edges of one link; the default, ``weight``, counts them. ``vertices`` has the schema
    ``(id, fan_out, fan_in)``, giving out-degree and in-degree, plus ``out_<weight>`` and ``in_<weight>``
    totals. The ids in ``listed`` are included as vertices even if they have no edges.

    Merging duplicate edges costs an extra shuffle. Algorithms that only sum weights can skip it with
    ``merge=False``: each edge is then a link, and ``weights`` are row-level SQL expressions.
    For messages ``width`` times as large as a rank, the partition size is divided by ``width``.
    """

    def __init__(
        self,
        work: Workspace,
        edges: DataFrame,
        listed: DataFrame | None = None,
        weights: Mapping[str, str] | None = None,
        merge: bool = True,
        width: int = 1,
    ):
        self.work = work
        self._merged = merge
        weights = weights or {"weight": "count(*)" if merge else "1L"}
        self.unit_weights = [name for name, sql in weights.items() if sql == "1L"]
        weight_columns = aliased_columns(**weights)
        links = work.save(
            (
                edges.groupBy("src", "dst").agg(*weight_columns)
                if merge
                else edges.select("src", "dst", *weight_columns)
            ),
            broken="count_if(src IS NULL OR dst IS NULL)",
            heaviest=f"coalesce(max(abs({next(iter(weights))})), 0)",
        )
        tables = [links]
        if listed is not None:
            tables.append(work.save(listed.select("id"), broken="count_if(id IS NULL)"))
        if any(table.metrics["broken"] for table in tables):
            raise ValueError("vertex ids must not be null; see linkrank.valid_edges")

        self._stored_links = links
        self.link_count: int = links.rows
        self.heaviest_link: float = links.metrics["heaviest"]
        self.partitions = choose_num_partitions(
            work.spark, width * sum(table.rows for table in tables)
        )
        self.session = clone_session(
            work.spark,
            {**LOOP_SETTINGS, "spark.sql.shuffle.partitions": str(self.partitions)},
        )
        self.links, *extra_vertices = (
            table.opened_in(self.session).frame for table in tables
        )

        vertices = work.checkpoint(
            _aggregate_vertex_totals(
                self.links, list(weights), self.unit_weights, extra_vertices
            ),
            size="count(*)",
            fan_out="coalesce(max(fan_out), 0)",
            fan_in="coalesce(max(fan_in), 0)",
            **{
                f"dangling_{weight}": f"count_if(NOT out_{weight} > 0)"
                for weight in weights
            },
        )
        self.vertices = vertices.frame
        self.size: int = vertices.metrics["size"]
        self.dangling: dict[str, int] = {
            weight: vertices.metrics[f"dangling_{weight}"] for weight in weights
        }
        self._widest = vertices.metrics

    @cached_property
    def forward(self) -> Adjacency:
        """The adjacency for sending messages from ``src`` to ``dst``."""
        return Adjacency(self, self.links, "src", "dst", self.hubs("fan_out", "id"))

    @cached_property
    def backward(self) -> Adjacency:
        """The adjacency for sending messages from ``dst`` to ``src``."""
        return Adjacency(self, self.links, "dst", "src", self.hubs("fan_in", "id"))

    @property
    def suits_blocks(self) -> bool:
        """Whether the graph is large, has 64-bit ids, and each vertex's outgoing links fit in one block."""
        has_bigint_ids = all(
            dtype == "bigint"
            for name, dtype in self.links.dtypes + self.vertices.dtypes
            if name in VERTEX_ID_COLUMNS
        )
        return (
            has_bigint_ids
            and self.link_count >= blocks.MIN_LINKS
            and self._widest["fan_out"] <= blocks.TARGET_BLOCK_COST
        )

    @cached_property
    def blocks(self) -> blocks.Blocks:
        """The block layout for array-based message passing. Requires ``suits_blocks``."""
        return blocks.Blocks(self)

    @cached_property
    def fingerprint(self) -> str:
        """A digest of the links and vertices that is independent of row order."""
        hashes = self.links.selectExpr("xxhash64(*) AS hash").union(
            self.vertices.selectExpr("xxhash64(id)")
        )
        if not self._merged:
            # Duplicate links would cancel out under XOR. Summing 16-bit chunks avoids overflow.
            sums = hashes.selectExpr(
                *[
                    f"sum(shiftright(hash, {shift}) & 65535)"
                    for shift in range(0, 64, 16)
                ]
            ).first()
            return "-".join(
                str(number or 0) for number in (self.size, self.link_count, *sums)
            )
        digest = (
            hashes.agg(*aliased_columns(digest="coalesce(bit_xor(hash), 0)"))
            .first()
            .digest
        )
        return f"{self.size}-{self.link_count}-{digest % 2**64:016x}"

    def hubs(self, degree_col: str, key: str) -> DataFrame | None:
        """Return vertices whose degree exceeds half a partition's rows, as hot keys in the column ``key``.

        There are at most two per partition, so they are safe to broadcast.
        """
        threshold = max(MIN_TASK_ROWS, math.ceil(self.link_count / self.partitions / 2))
        if self._widest[degree_col] <= threshold:
            return None
        shard_count_expr = f"ceil(4 * {degree_col} / {threshold}) AS {skew.SHARDS}"
        hubs = self.vertices.filter(f"{degree_col} > {threshold}").selectExpr(
            f"id AS {key}", shard_count_expr
        )
        return self.adopt(hubs.repartition(1))

    def links_in(self, session: SparkSession) -> DataFrame:
        """Read ``links`` using another session's settings."""
        return self._stored_links.opened_in(session).frame

    def adopt(self, frame: DataFrame) -> DataFrame:
        """Materialize a DataFrame using its own session's settings and read it back in the graph's session."""
        return self.work.save(frame).opened_in(self.session).frame

    def vertices_with(self, attributes: DataFrame) -> DataFrame:
        """Left join the vertices with ``attributes``, which must have at most one row per ``id``."""
        return self.work.checkpoint(
            self.vertices.join(self.adopt(attributes), "id", "left")
        ).frame


class Adjacency:
    """A graph's links, partitioned by sender and cached, with each hub's links salted across shards."""

    def __init__(
        self,
        graph: LinkGraph,
        links: DataFrame,
        sender: str,
        receiver: str,
        hubs: DataFrame | None,
    ):
        self._hubs = hubs
        self._keys = ["id"] if hubs is None else ["id", skew.SHARD]
        links = links.withColumnsRenamed({sender: "id", receiver: "receiver"})
        if hubs is not None:
            links = skew.salt_rows(links, ["id"], hubs)
        self._links = graph.work.cache(
            links.repartition(graph.partitions, *self._keys).sortWithinPartitions("id")
        )

    def load(self) -> None:
        """Populate the cache eagerly instead of during the first step."""
        self._links.count()

    def meet(self, senders: DataFrame) -> DataFrame:
        """Join ``senders`` to their links, returning each link with its sender's columns and its ``receiver``."""
        if self._hubs is not None:
            senders = skew.replicate_to_shards(senders, ["id"], self._hubs)
        return self._links.join(senders.hint("shuffle_hash"), self._keys)

    def gather(self, senders: DataFrame, /, **aggregates: str) -> DataFrame:
        """Compute SQL aggregates over link and sender columns, grouped by the receiving ``id``.

        Messages are partially aggregated before the shuffle, so even a vertex that most links point to receives
        one row per task. Without hubs this is the only shuffle, as its output is co-partitioned with the links.
        """
        return (
            self.meet(senders)
            .groupBy(F.expr("receiver AS id"))
            .agg(*aliased_columns(**aggregates))
        )

    def deliver(
        self, senders: DataFrame, receivers: DataFrame, /, **aggregates: str
    ) -> DataFrame:
        """Left join ``receivers`` with the output of ``gather``, leaving nulls where no message was received."""
        return receivers.join(
            self.gather(senders, **aggregates).hint("shuffle_hash"), "id", "left"
        )


def _aggregate_vertex_totals(
    links: DataFrame,
    weights: list[str],
    unit_weights: list[str],
    extra: list[DataFrame],
) -> DataFrame:
    endpoints = links.selectExpr(
        "stack(2, src, true, dst, false) AS (id, leaving)", *weights
    )
    for ids in extra:
        endpoints = endpoints.unionByName(ids, allowMissingColumns=True)
    totals = {"fan_out": "count_if(leaving)", "fan_in": "count_if(NOT leaving)"}
    for weight in weights:
        totals[f"out_{weight}"] = (
            totals["fan_out"]
            if weight in unit_weights
            else f"sum(if(leaving, {weight}, 0))"
        )
        totals[f"in_{weight}"] = (
            totals["fan_in"]
            if weight in unit_weights
            else f"sum(if(NOT leaving, {weight}, 0))"
        )
    return endpoints.groupBy("id").agg(*aliased_columns(**totals))
