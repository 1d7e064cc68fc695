"""Pointer jumping over chains of single-successor vertices, in a logarithmic number of passes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions import draws
from linkrank.functions.columns import aliased_columns
from linkrank.plans.skew import lookup, lookup_endpoints
from linkrank.plans.workspace import MaterializedFrame, Workspace

# Longer than any acyclic path. Caps distances inside a cycle, which would otherwise keep doubling.
INFINITE_DISTANCE = 2**61
# With at least this many pointers, the first passes stop at anchors: one in ANCHOR_SPACING ids, chosen by hash.
ANCHOR_ROWS = 250_000
ANCHOR_SPACING = 8
ANCHOR_PASSES = 4


def resolve_pointer_chains(
    work: Workspace, pointers: DataFrame, watch: str = "false", **merge_exprs: str
) -> MaterializedFrame:
    """Advance each ``(id, head, gap)`` pointer to the first head with no pointer of its own, summing the gaps.

    Every pass doubles the distance covered. Resolved pointers have ``ended`` set; the rest lead into a cycle.
    ``merge_exprs`` updates extra columns with SQL over a pointer's own columns and its head's, which are
    prefixed ``next_``. Passes continue while any unresolved pointer resolves or meets the ``watch`` condition.

    For large inputs, pointers first advance to anchors, after which few are still the head of another. Only
    those take part in the later passes, and a final pass updates all the others.
    """
    columns = ["head", "gap", "ended", *merge_exprs]
    jump_columns = aliased_columns(
        head="coalesce(next_head, head)",
        gap=f"least(gap + coalesce(next_gap, 0), {INFINITE_DISTANCE})",
        ended="next_ended IS NOT FALSE",
        moved=f"NOT ended AND (next_ended IS NOT FALSE OR {watch})",
        **merge_exprs,
    )

    def jump(df: DataFrame, lookup_table: MaterializedFrame, size: int) -> DataFrame:
        heads = lookup_table.frame.selectExpr(
            "id AS head", *[f"{name} AS next_{name}" for name in columns]
        )
        return lookup(df, heads, ["head"], "left", size=size).select(
            "id", *jump_columns
        )

    def replace_state(old_state: MaterializedFrame, df: DataFrame) -> MaterializedFrame:
        new_state = work.save(df, moved="count_if(moved)")
        work.discard(old_state)
        return new_state

    def jump_until_converged(state: MaterializedFrame) -> MaterializedFrame:
        while state.metrics["moved"]:
            state = replace_state(state, jump(state.frame, state, state.rows))
        return state

    state = work.save(pointers.selectExpr("*", "false AS ended"), moved="count(*)")
    if state.rows < ANCHOR_ROWS:
        return jump_until_converged(state)
    is_resolved_or_anchored = F.expr(
        f"ended OR {draws.choice(str(ANCHOR_SPACING), 'head')} = 0"
    )
    for _ in range(ANCHOR_PASSES):
        jumped = jump(state.frame.filter(~is_resolved_or_anchored), state, state.rows)
        state = replace_state(
            state,
            jumped.unionByName(
                state.frame.filter(is_resolved_or_anchored), allowMissingColumns=True
            ),
        )
    active_head_ids = (
        state.frame.filter("NOT ended").selectExpr("head AS id").distinct()
    )
    converged_heads = jump_until_converged(
        work.save(
            state.frame.join(active_head_ids, "id", "left_semi"), moved="count(*)"
        )
    )
    return replace_state(state, jump(state.frame, converged_heads, state.rows))


def find_linear_paths(work: Workspace, edges: DataFrame) -> MaterializedFrame:
    """Return ``(id, head, position)`` per vertex: the first vertex of its linear path and the hop count from it.

    Ignoring self-loops and duplicate edges, v follows u if v is u's only successor and u is v's only
    predecessor. A linear path is a maximal run of such vertices; one that forms a cycle starts at its smallest id.
    """
    endpoints = edges.selectExpr(
        "stack(2, src, nullif(dst, src), NULL, dst, NULL, nullif(src, dst)) AS (id, after, before)"
    )
    sole_neighbour_exprs = {
        side: f"if(min({side}) = max({side}), min({side}), NULL)"
        for side in ("after", "before")
    }
    vertices = work.save(
        endpoints.groupBy("id").agg(*aliased_columns(**sole_neighbour_exprs))
    ).frame
    sole_out_edges = vertices.selectExpr("after AS id", "id AS head")
    path_edges = vertices.selectExpr("id", "before AS head").join(
        sole_out_edges, ["id", "head"]
    )
    pointers = resolve_pointer_chains(
        work,
        path_edges.selectExpr("*", "1L AS gap", "id AS lowest", "0L AS way"),
        watch="next_lowest < lowest",
        lowest="least(lowest, next_lowest)",
        way="if(next_lowest < lowest, gap + next_way, way)",
    )
    path_columns = aliased_columns(
        head="coalesce(if(ended, head, lowest), id)",
        position="coalesce(if(ended, gap, way), 0L)",
    )
    return work.save(
        vertices.join(pointers.frame, "id", "left").select("id", *path_columns)
    )


def contract_linear_paths(edges: DataFrame, paths: MaterializedFrame) -> DataFrame:
    """Return the edges into each path's head, with endpoints mapped to heads. Same-path edges become self-loops."""
    edges_with_paths = lookup_endpoints(
        edges.select("src", "dst").filter("src <> dst"), paths.frame
    )
    return edges_with_paths.filter("dst_position = 0").selectExpr(
        "src_head AS src", "dst_head AS dst"
    )
