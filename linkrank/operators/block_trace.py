"""PageRank convergence metrics on a block-partitioned graph. Each block measures its own vertices at every step."""

import numpy as np
from pyspark.sql import Row

from linkrank.functions.columns import aliased_columns
from linkrank.operators.power import PowerIteration

# SQL aggregations that combine the per-block metrics. For L2 distances, each block reports its sum of squares.
TRACE_METRICS = {
    "linf_change": "max(linf_change)",
    "l2_change": "sqrt(sum(l2_change))",
    "dangling_rank": "sum(dangling_rank)",
    "linf_gap": "max(linf_gap)",
    "l2_gap": "sqrt(sum(l2_gap))",
}


def trace_in_blocks(
    iteration: PowerIteration, num_vertices: int, steps: int, damping: float
) -> list[Row]:
    """Return each step's number and ``TRACE_METRICS`` for the ``value`` and ``static`` rank vectors."""

    def record_metrics(block_state, ranks, links):
        (static_total,), (_, leaked_rank) = (
            block_state.get("static_total", [num_vertices]),
            ranks["_lost"],
        )
        static_total = (
            damping * (static_total - leaked_rank) + (1 - damping) * num_vertices
        )
        value = ranks["value"]
        change = np.abs(value - block_state["value"])
        gap = (
            np.abs(value - ranks["static"] * num_vertices / static_total)
            if static_total
            else np.zeros(1)
        )
        metrics = {
            "step": len(block_state.get("step", [])) + 1,
            "linf_change": change.max(),
            "l2_change": np.square(change).sum(),
            "dangling_rank": value[links["fan_out"] == 0].sum(),
            "linf_gap": gap.max(),
            "l2_gap": np.square(gap).sum(),
        }
        history = {
            name: np.append(block_state.get(name, []), metric)
            for name, metric in metrics.items()
        }
        return {**history, "value": value, "static_total": np.array([static_total])}

    block_metrics = iteration.watch(
        steps,
        record_metrics,
        ", ".join(["step int", *[f"{name} double" for name in TRACE_METRICS]]),
    )
    return sorted(
        block_metrics.groupBy("step").agg(*aliased_columns(**TRACE_METRICS)).collect()
    )
