"""Block partitioning for large graphs, so that Spark shuffles whole arrays instead of rows.

A block is a range of vertex ids with their outgoing links, and occupies one partition. For each pair of
blocks, the list of target vertices is exchanged once. Later messages need no ids: each is an array with
one value per entry of that list.

Message DataFrames have the schema ``(block, sender, data)``. A block's *state* is the row whose sender is
``STATE_ADDRESS``, and a *block table* is a DataFrame that contains only state rows.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator, Mapping
from functools import cached_property
from itertools import groupby, pairwise
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkrank.functions import draws
from linkrank.functions.arrays import (
    Arrays,
    Compressed,
    compress_if_sparse,
    concatenate,
    narrow,
    serialize_arrays,
    split,
    take,
    unpack,
)
from linkrank.functions.columns import double_literal
from linkrank.session import clone_session

if TYPE_CHECKING:
    from linkrank.plans.layout import LinkGraph

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Below this link count, building the blocks takes longer than row-based joins.
MIN_LINKS = 2_000_000
# Target cost per block, where a link costs 1 and a vertex VERTEX_COST. Bounds the array sizes in a task.
TARGET_BLOCK_COST = 10_000_000
VERTEX_COST = 6
SAMPLES_PER_BLOCK = 500
BATCH_ROWS = 50_000
# With any lower limit, Spark checks the Arrow batch size after every row, which costs more than writing a link.
# Link batches are still bounded by row count, and batches of a block's compressed links by TARGET_BLOCK_COST.
LINK_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)}

MESSAGE_SCHEMA = "block int, sender int, data binary"
STATE_ADDRESS = -1

Messages = Iterator[tuple[int, Arrays]]


class Blocks:
    """Runs message-passing steps on all blocks of a graph with 64-bit integer ids.

    A step is called as ``step(block, note, mail, *tables)``, where ``note`` is the block's state and
    ``mail`` iterates over incoming ``(sender, arrays)`` messages. It yields ``(receiver, arrays)`` pairs,
    addressing its next state to ``STATE_ADDRESS``.
    For workloads that need ``width`` times the usual memory, the block size is divided by ``width``.
    """

    def __init__(self, graph: LinkGraph, width: int = 1):
        self._graph = graph
        self._borders = _borders(graph, width)
        self.count = len(self._borders) + 1

    @cached_property
    def ids(self) -> DataFrame:
        """The block table of vertex ids, in ascending order."""
        return self.keep(self.table(self._graph.vertices.select("id")))

    @cached_property
    def matrix(self) -> DataFrame:
        """The sparse matrix block table used by ``send_partial_sums`` and ``accumulate_partial_sums``.

        Floating-point weights are normalized by their source vertex's total. The table also holds each
        vertex's ``fan_out`` and its sum of each stored weight, prefixed with ``out_``.
        """
        return self.arrange(_as_matrix)

    def arrange(self, transform: Callable[[Arrays], Arrays]) -> DataFrame:
        """Apply ``transform`` to each block's ``_sort_links`` output, add the inbox index and cache the table."""
        graph = self._graph
        links_df = graph.links_in(clone_session(graph.session, LINK_SETTINGS)).drop(
            *graph.unit_weights
        )
        boundaries = self._borders
        empty_links = dict.fromkeys(links_df.columns, np.empty(0, np.int64))

        def build_block(_block, _state, mail, own):
            links = _sort_links(
                concatenate([empty_links, *(part for _, part in mail)]),
                own["id"],
                boundaries,
            )
            yield STATE_ADDRESS, Compressed(transform(links))
            for receiver, (start, end) in enumerate(pairwise(links["target_cuts"])):
                yield receiver, Compressed(id=links["targets"][start:end])

        target_messages = self.exchange(
            self._deal(links_df, "src", links_df.sparkSession), build_block, self.ids
        )
        return self.keep(self.exchange(target_messages, _add_inbox_index, self.ids))

    def deal(self, rows: DataFrame, key: str = "id") -> DataFrame:
        """Pack non-null numeric rows into messages, addressed to the block that owns each row's vertex ``key``."""
        return self._deal(rows, key, self._graph.session)

    def _deal(self, rows: DataFrame, key: str, session: SparkSession) -> DataFrame:
        boundaries = self._borders

        def split_by_block(batches):
            for batch in batches:
                columns = {name: batch[name].to_numpy() for name in batch.schema.names}
                for block, part in split(
                    columns, np.searchsorted(boundaries, columns[key], "right")
                ):
                    yield _encode_message(block, 0, Compressed(part))

        empty_states = session.range(0, self.count, numPartitions=1)
        empty_states = empty_states.selectExpr(
            "int(id) AS block", f"{STATE_ADDRESS} AS sender", "binary(NULL) AS data"
        )
        return empty_states.union(rows.mapInArrow(split_by_block, MESSAGE_SCHEMA))

    def place(self, rows: DataFrame, key: str) -> DataFrame:
        """Repartition plain rows by the ``block`` that owns their vertex ``key``, found by binary search."""
        boundaries = F.lit(self._borders.tolist()).cast("array<long>")
        block = F.col("block")
        rows = rows.withColumn("block", F.lit(0))
        for bit in reversed(range(self.count.bit_length())):
            in_upper_half = F.get(boundaries, block + (2**bit - 1)) <= F.col(key)
            rows = rows.withColumn(
                "block", block + F.when(in_upper_half, 2**bit).otherwise(0)
            )
        return self._placed(rows)

    def table(self, vertices: DataFrame) -> DataFrame:
        """Convert a DataFrame with one row for every vertex to a block table of arrays sorted by id."""

        def sort_by_id(_block, _state, mail):
            columns = concatenate(part for _, part in mail)
            yield STATE_ADDRESS, compress_if_sparse(
                take(columns, np.argsort(columns["id"]))
            )

        return self.exchange(self.deal(vertices), sort_by_id)

    def rows(self, messages: DataFrame, schema: str, key: str = "id") -> DataFrame:
        """Unpack every state and message that contains the array ``key`` into one row per element."""
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def unpack_batches(batches):
            for arrays in (
                unpack(payload) for batch in batches for payload in batch["data"]
            ):
                if key in arrays:
                    columns = {
                        field.name: _to_arrow_column(
                            arrays[field.name], field, len(arrays[key])
                        )
                        for field in arrow_schema
                    }
                    yield from pa.table(columns).cast(arrow_schema).to_batches(
                        BATCH_ROWS
                    )

        return messages.select("data").mapInArrow(unpack_batches, schema)

    def exchange(
        self, messages: DataFrame, step: Callable[..., Messages], *tables: DataFrame
    ) -> DataFrame:
        """Shuffle messages to their blocks and run ``step`` on each. Tables cached by ``keep`` are not shuffled."""
        return self._run(self._placed(messages), step, *tables)

    def relay(
        self, messages: DataFrame, step: Callable[..., Messages], table: DataFrame
    ) -> DataFrame:
        """Run a sparse ``exchange``: blocks with no incoming messages keep their state and are not passed the table."""

        def step_if_active(block, note, mail, own):
            return step(block, note, mail, own) if own else [(STATE_ADDRESS, note)]

        sender = F.expr("if(count(*) OVER (PARTITION BY block) > 1, sender, NULL)")
        return self._run(
            self._placed(messages).withColumn("sender", sender), step_if_active, table
        )

    def _run(
        self, messages: DataFrame, step: Callable[..., Messages], *tables: DataFrame
    ) -> DataFrame:
        """Join the tables to each block's state row and run ``step``.

        The joins leave the rows in their final order, which avoids sorting the large tables with them.
        """
        for index, table in enumerate(tables):
            partitioned_table = (
                table if table.is_cached else self._placed(table)
            ).toDF("home", "note", f"table_{index}")
            messages = messages.join(
                partitioned_table, F.expr("block = home AND sender = note"), "left"
            ).drop("home", "note")
        return _apply_block_step(messages.sortWithinPartitions("block", "sender"), step)

    def keep(self, table: DataFrame) -> DataFrame:
        """Checkpoint and cache a table. Without the checkpoint, a plan that uses it twice would recompute it."""
        work = self._graph.work
        return work.cache(
            work.checkpoint(
                self._placed(table).sortWithinPartitions("block", "sender")
            ).frame
        )

    def _placed(self, messages: DataFrame) -> DataFrame:
        return messages.repartitionById(self.count, "block")


def send_partial_sums(
    links: Arrays, values: Arrays, weights: Mapping[str, np.ndarray | None]
) -> Messages:
    """For each receiving block, yield per-target sums of the source ``values``, scaled by any link ``weights``."""
    for receiver, (start, end) in enumerate(pairwise(links["link_cuts"])):
        sources, entries = get_links_to_block(links, receiver)
        partial_sums = {}
        for name, value in values.items():
            weight = weights.get(name)
            partial_sums[name] = np.bincount(
                entries,
                (
                    value[sources]
                    if weight is None
                    else value[sources] * weight[start:end]
                ),
            )
        yield receiver, partial_sums


def accumulate_partial_sums(
    links: Arrays, sender: int, partial_sums: Arrays, totals: Arrays
) -> None:
    """Add the partial sums from block ``sender`` to the per-vertex ``totals`` in place."""
    indices = inbox(links, sender).astype(np.intp)
    for name, total in totals.items():
        total[indices] += partial_sums[name]


def inbox(links: Arrays, sender: int) -> np.ndarray:
    """Return the local indices of this block's vertices that block ``sender`` links to."""
    return links["inbox"][links["inbox_cuts"][sender] : links["inbox_cuts"][sender + 1]]


def get_links_to_block(links: Arrays, receiver: int) -> tuple[np.ndarray, np.ndarray]:
    """For each link to block ``receiver``, return its local source index and its index in the receiver's inbox."""
    start, end = links["link_cuts"][receiver : receiver + 2]
    is_first_link = np.unpackbits(links["firsts"][start // 8 : end // 8 + 1])[
        start % 8 :
    ][: end - start]
    return (
        links["sources"][start:end].astype(np.intp),
        np.cumsum(is_first_link, dtype=np.intp) - 1,
    )


def _borders(graph: LinkGraph, width: int) -> np.ndarray:
    """Return the starting id of every block after the first, based on a cost-weighted sample of vertices."""
    total_cost = graph.link_count + VERTEX_COST * graph.size
    parallelism = min(graph.partitions, graph.session.sparkContext.defaultParallelism)
    num_blocks = parallelism * math.ceil(
        width * total_cost / TARGET_BLOCK_COST / parallelism
    )
    cost_expr = f"fan_out + {VERTEX_COST}"
    cost_per_sample = double_literal(total_cost / num_blocks / SAMPLES_PER_BLOCK)
    sampled_vertices = graph.vertices.where(
        f"{draws.uniform('id')} * {cost_per_sample} < {cost_expr}"
    )
    sample = (
        sampled_vertices.selectExpr(
            "id", f"greatest({cost_expr}, {cost_per_sample}) AS load"
        )
        .toArrow()
        .sort_by("id")
    )
    ids = sample["id"].to_numpy()
    costs = sample["load"].to_numpy()
    block_ids = (np.cumsum(costs) - costs / 2) * num_blocks // costs.sum()
    return ids[1:][np.diff(block_ids) > 0]


def _sort_links(links: Arrays, ids: np.ndarray, boundaries: np.ndarray) -> Arrays:
    """Sort a block's links by target and build their index arrays.

    For each link, ``sources`` holds the local index of its source, and ``entries`` the index of its target
    among the distinct ``targets`` in the receiving block. ``link_cuts`` and ``target_cuts`` are the offsets
    of each receiving block. ``firsts`` is a bitmap marking each target's first link, from which ``entries``
    can be reconstructed. Weights that are 1 for every link are omitted.
    """
    source_order = np.argsort(links["src"])
    links["src"][source_order] = np.searchsorted(ids, links["src"][source_order])
    links = take(links, np.argsort(links["dst"]))
    sources = links.pop("src")
    dst_ids = links.pop("dst")
    is_first_link = np.ones(len(dst_ids), bool)
    is_first_link[1:] = dst_ids[1:] != dst_ids[:-1]
    targets = dst_ids[is_first_link]
    link_offsets, target_offsets = (
        np.r_[0, np.searchsorted(array, boundaries), len(array)]
        for array in (dst_ids, targets)
    )
    entries = (
        np.cumsum(is_first_link)
        - 1
        - np.repeat(target_offsets[:-1], np.diff(link_offsets))
    )
    return {
        "id": ids,
        "sources": narrow(sources),
        "entries": narrow(entries),
        "firsts": np.packbits(is_first_link),
        "targets": targets,
        "link_cuts": link_offsets,
        "target_cuts": target_offsets,
        **{
            f"weight_{name}": weight
            for name, weight in links.items()
            if (weight != 1).any()
        },
    }


def _as_matrix(links: Arrays) -> Arrays:
    matrix = {name: links[name] for name in ("sources", "firsts", "link_cuts")}
    sources = links["sources"]
    num_vertices = len(links["id"])
    matrix["fan_out"] = narrow(np.bincount(sources, minlength=num_vertices))
    for name, weight in links.items():
        if name.startswith("weight_"):
            totals = np.bincount(sources, weight, num_vertices)
            if weight.dtype.kind == "f":
                matrix[name], totals = (
                    weight / np.where(totals > 0, totals, 1)[sources],
                    totals > 0,
                )
            else:
                matrix[name] = narrow(weight)
            matrix[f"out_{name}"] = narrow(totals)
    return matrix


def _add_inbox_index(
    _block: int, note: Arrays, mail: Messages, own: Arrays
) -> Messages:
    indices = [np.searchsorted(own["id"], targets["id"]) for _, targets in mail]
    yield STATE_ADDRESS, {
        **note,
        "inbox": narrow(np.concatenate(indices)),
        "inbox_cuts": np.cumsum([0, *map(len, indices)]),
    }


def _apply_block_step(messages: DataFrame, step: Callable[..., Messages]) -> DataFrame:
    """Run ``step`` on each block, reading its messages lazily. Each block's state row must come first."""

    def process_partition(batches):
        rows = (row for batch in batches for row in zip(*batch.columns))
        for block, group in groupby(rows, lambda row: row[0].as_py()):
            state, *tables = map(unpack, next(group)[2:])
            incoming = ((row[1].as_py(), unpack(row[2])) for row in group)
            next_state = {}
            for receiver, arrays in step(block, state, incoming, *tables):
                if receiver == STATE_ADDRESS:
                    next_state = arrays
                else:
                    yield _encode_message(receiver, block, arrays)
            yield _encode_message(block, STATE_ADDRESS, next_state)

    return messages.mapInArrow(process_partition, MESSAGE_SCHEMA)


def _to_arrow_column(values: np.ndarray, field: pa.Field, rows: int) -> pa.Array:
    """Build an Arrow column. A single value is broadcast; list columns split their values evenly across rows."""
    if pa.types.is_list(field.type):
        return pa.ListArray.from_arrays(
            np.arange(0, len(values) + 1, len(values) // rows, np.int32), values
        )
    return pa.array(np.ascontiguousarray(np.broadcast_to(values, rows)))


def _encode_message(block: int, sender: int, arrays: Arrays) -> pa.RecordBatch:
    header = {
        "block": pa.array([block], pa.int32()),
        "sender": pa.array([sender], pa.int32()),
    }
    return pa.record_batch({**header, "data": serialize_arrays(arrays)})
