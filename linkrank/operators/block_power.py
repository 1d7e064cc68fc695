"""Power iteration on a block-partitioned graph.

Each block sends its dangling rank and maximum rank change with its messages. Every block therefore has both
global values at the next step, so any number of steps can run in a single job.

With many rank vectors, messages dominate a job's shuffle, so they are compressed. Until a job's last step,
their contributions to dangling vertices are also sent as a single sum, since only the total is used.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Mapping, Sequence
from typing import TYPE_CHECKING

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from linkrank.functions.arrays import (
    Arrays,
    Compressed,
    compress_if_sparse,
    encode_float_rows,
    decode_float_rows,
)
from linkrank.plans.blocks import (
    STATE_ADDRESS,
    inbox,
    accumulate_partial_sums,
    send_partial_sums,
)
from linkrank.plans.layout import LinkGraph
from linkrank.plans.workspace import IterationState

if TYPE_CHECKING:
    from linkrank.operators.power import RankSpec

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# With fewer rank vectors than this, compressing messages is not worth the CPU time.
WIDE_RANK_THRESHOLD = 3

# Computes a block's next state from its previous state, new ranks and links. The initial state is the vertex
# columns. Alongside the ranks, ``_lost`` holds each rank vector's total dangling rank before the step.
StepCallback = Callable[[Arrays, Arrays, Arrays], Arrays]


class BlockRanks:
    """Advances the ``ranks`` of a ``PowerIteration``, given the total restart weight of each surfer."""

    def __init__(
        self,
        graph: LinkGraph,
        ranks: DataFrame,
        specs: Sequence[RankSpec],
        restart_totals: Mapping[str, float],
    ):
        self._blocks = graph.blocks
        self._loop = IterationState(graph.work)
        self._start = ranks
        self._state: DataFrame | None = None
        self._begun: DataFrame | None = None
        # Per rank vector: weight, damping, constant restart weight (if any) and dangling redistribution factor.
        self._rules = {
            spec.name: (
                spec.weight,
                spec.damping,
                int(spec.restart) if spec.restart.isdigit() else None,
                (
                    0.0
                    if spec.leaks or not restart_totals[spec.name]
                    else spec.damping / restart_totals[spec.name]
                ),
            )
            for spec in specs
        }

    def advance(
        self,
        steps: int,
        previous: bool = False,
        tolerance: float = 0,
        watcher: StepCallback | None = None,
    ) -> DataFrame:
        """Return the ranks after ``steps`` steps, or once every rank changes by less than ``tolerance``.

        With a tolerance, ``_taken`` counts the steps, and the maximum ``_move`` is the last step's largest change.
        With ``previous``, the rows also include the ``previous_`` ranks from before these steps. Iteration
        usually continues after such a comparison, so the next step's messages are stored with the ranks.
        """
        blocks = self._blocks
        if self._state is None:
            self._state = self._loop.advance(blocks.table(self._start), 1).frame
        is_personalized = any(
            restart is None for _, _, restart, _ in self._rules.values()
        )
        messages, first_step = (
            (self._state, 0)
            if self._begun is None or tolerance or not steps
            else (self._begun, 1)
        )
        for step_number in range(first_step, steps + 1):
            step_fn = _make_step_function(
                self._rules, step_number, steps, previous, tolerance, watcher
            )
            state_tables = (
                [self._state]
                if step_number == steps or (step_number and is_personalized)
                else []
            )
            messages = blocks.exchange(messages, step_fn, *state_tables, blocks.matrix)
        materialized = self._loop.advance(messages, steps + 1).frame
        self._state = materialized.filter(f"sender = {STATE_ADDRESS}")
        drop_state_expr = f"if(sender = {STATE_ADDRESS}, NULL, data) AS data"
        self._begun = (
            materialized.selectExpr("block", "sender", drop_state_expr)
            if previous
            else None
        )
        columns = [f"{name} {dtype}" for name, dtype in self._start.dtypes] + [
            "_taken long",
            "_move double",
        ]
        columns += [f"previous_{name} double" for name in self._rules if previous]
        return blocks.rows(self._state, ", ".join(columns))

    def log(self, schema: str) -> DataFrame:
        """Return the values recorded by the ``watcher`` callback, one row per block and ``step``."""
        return self._blocks.rows(self._state, schema, "step")


def _make_step_function(
    rank_params: Mapping[str, tuple],
    step_number: int,
    steps: int,
    previous: bool,
    tolerance: float,
    watcher: StepCallback | None,
):
    """Build the per-block function that completes step ``step_number`` of ``steps`` and starts the next, if any.

    A block's initial state is the vertex columns. Later it receives them only for restart weights and at the end.
    """
    is_last_step = step_number == steps
    is_wide = len(rank_params) >= WIDE_RANK_THRESHOLD

    def update_ranks(block_state, messages, vertex_columns, links, dangling_masks):
        inflows = {name: np.zeros(len(links["fan_out"])) for name in rank_params}
        dangling = np.zeros(len(rank_params))
        max_delta = 0.0
        for sender, message in messages:
            accumulate_partial_sums(
                links,
                sender,
                (
                    dict(
                        zip(rank_params, decode_float_rows(message, len(rank_params)).T)
                    )
                    if is_wide
                    else message
                ),
                inflows,
            )
            if "_dead_ends" in message:
                dangling_masks[sender] = message["_dead_ends"].copy()
            dangling += message["_dangling"]
            max_delta = max(max_delta, message["_move"][0])
        if max_delta < tolerance:
            return block_state
        ranks = {}
        for (name, (_, damping, restart, redistribution_factor)), dangling_rank in zip(
            rank_params.items(), dangling
        ):
            restart = vertex_columns[f"restart_{name}"] if restart is None else restart
            ranks[name] = (
                damping * inflows[name]
                + (1 - damping + redistribution_factor * dangling_rank) * restart
            )
        max_delta = (
            max(np.abs(ranks[name] - block_state[name]).max() for name in rank_params)
            if tolerance
            else np.inf
        )
        return {
            **ranks,
            "_taken": np.array([step_number]),
            "_move": np.array([max_delta]),
            "_lost": dangling,
        }

    def send_contributions(ranks, links, dangling_masks):
        values, weights, dangling = {}, {}, []
        for name, (weight, *_) in rank_params.items():
            weights[name], out_weight = links.get(f"weight_{weight}"), links.get(
                f"out_weight_{weight}", links["fan_out"]
            )
            values[name] = ranks[name] / np.maximum(out_weight, 1)
            dangling.append(ranks[name][out_weight <= 0].sum())
        for receiver, sums in send_partial_sums(links, values, weights):
            metadata = {"_dangling": np.array(dangling), "_move": ranks["_move"]}
            # The reply to this message completes step ``step_number + 2``.
            if is_wide and not tolerance and step_number + 2 < steps:
                metadata["_dead_ends"] = np.packbits(
                    links["fan_out"][inbox(links, receiver)] == 0
                )
            yield receiver, (
                Compressed(
                    _compress_partial_sums(sums, dangling_masks.get(receiver)),
                    **metadata,
                )
                if is_wide
                else {**sums, **metadata}
            )

    def run_step(_block, block_state, messages, *tables):
        (vertex_columns, links), dangling_masks = ({}, *tables)[-2:], {}
        ranks = (
            update_ranks(block_state, messages, vertex_columns, links, dangling_masks)
            if step_number
            else {**block_state, "_move": np.array([np.inf])}
        )
        next_state = (
            watcher(block_state, ranks, links) if watcher and step_number else ranks
        )
        if is_last_step:
            previous_ranks = {
                f"previous_{name}": vertex_columns[name]
                for name in rank_params
                if previous
            }
            yield STATE_ADDRESS, compress_if_sparse(
                {**vertex_columns, **ranks, **next_state, **previous_ranks}
            )
        elif tolerance or watcher:
            yield STATE_ADDRESS, next_state
        if previous or not is_last_step:
            yield from send_contributions(ranks, links, dangling_masks)

    return run_step


def _compress_partial_sums(sums: Arrays, dangling_mask: np.ndarray | None) -> Arrays:
    """Compress one block's partial sums, summing the targets set in ``dangling_mask`` into the first of them."""
    table = np.stack(list(sums.values()))
    if dangling_mask is not None and len(
        dangling_indices := np.flatnonzero(np.unpackbits(dangling_mask))
    ):
        for column in table:
            total = column[dangling_indices].sum()
            column[dangling_indices] = 0
            column[dangling_indices[0]] = total
    return encode_float_rows(table.T)
