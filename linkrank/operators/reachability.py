"""Graph reachability and hop distances, with no depth limit."""

from collections.abc import Callable
from functools import cached_property
from itertools import count

from pyspark.sql import DataFrame

from linkrank.functions.columns import aliased_columns
from linkrank.operators import graph as structure
from linkrank.operators.chains import INFINITE_DISTANCE, resolve_pointer_chains
from linkrank.operators.variants import topic_starts
from linkrank.plans.lanes import iter_pivot_batches, union_all
from linkrank.plans.layout import Adjacency, LinkGraph
from linkrank.plans.skew import estimate_hot_keys, lookup, lookup_endpoints
from linkrank.plans.workspace import DeltaIterationState, Workspace

# Number of propagation steps between convergence checks.
PROPAGATION_STEPS = 5
# Number of checks after which a graph is deep enough for shortcuts to justify their extra joins.
SHALLOW_CHECKS = 4


def propagate_min_labels(
    workspace: Workspace,
    adjacency: Adjacency,
    labels: DataFrame,
    increment: int = 0,
    shortcut: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Propagate the minimum label to each vertex, adding ``increment`` for each link traversed.

    ``labels`` has an ``id`` and any number of label columns, where null means no label yet. Only its
    vertices participate, and only those whose label ``changed`` send messages. On deep graphs
    ``shortcut`` may lower labels further between steps.
    """
    label_cols = [column for column in labels.columns if column != "id"]
    message_aggs = {
        f"offer_{name}": f"min({name}) + {increment}" for name in label_cols
    }
    frontier = DeltaIterationState(workspace)

    def propagate(state: DataFrame, steps: int) -> DataFrame:
        # Each step is applied to the stored state, so vertices that have sent in this job must stay active.
        current = state
        for step in range(1, steps + 1):
            with_candidates = adjacency.deliver(
                current.filter("changed"), state, **message_aggs
            )
            current = _apply_label_updates(
                with_candidates, label_cols, "false" if step == steps else "changed"
            )
        return current

    state = labels.selectExpr(
        "*", f"coalesce({', '.join(label_cols)}) IS NOT NULL AS changed"
    )
    for num_checks in count(1):
        state, num_changed = frontier.advance(
            propagate(state, PROPAGATION_STEPS), "changed"
        )
        if num_changed:
            use_shortcut = shortcut and num_checks >= SHALLOW_CHECKS
            state, num_changed = frontier.advance(
                shortcut(state) if use_shortcut else propagate(state, 1), "changed"
            )
        if not num_changed:
            return state.drop("changed")


def _apply_label_updates(
    with_candidates: DataFrame, label_cols: list[str], already_changed_expr: str
) -> DataFrame:
    """Replace each label with its candidate ``offer_<name>`` if smaller, and flag the updated vertices."""
    min_exprs = {name: f"least({name}, offer_{name})" for name in label_cols}
    changed_expr = " OR ".join(
        [
            already_changed_expr,
            *[f"NOT {expr} <=> {name}" for name, expr in min_exprs.items()],
        ]
    )
    return with_candidates.selectExpr(
        "id",
        *[f"{expr} AS {name}" for name, expr in min_exprs.items()],
        f"{changed_expr} AS changed",
    )


def topic_hop_distance(edges: DataFrame, topic_pages: DataFrame) -> DataFrame:
    """Return ``(topic, id, hops)``: the shortest distance from a topic's start pages to each reachable vertex."""
    with Workspace(edges.sparkSession) as workspace:
        graph = LinkGraph(workspace, edges)
        starts = graph.adopt(topic_starts(topic_pages, graph.vertices))
        chain_index = _ChainIndex(graph, starts)
        distances = [starts.selectExpr("topic", "id", "0 AS hops").limit(0)]
        for batch in iter_pivot_batches(starts, "topic"):
            initial_labels = graph.vertices.select("id").join(
                batch.widen(starts, "0"), "id", "left"
            )
            hops = propagate_min_labels(
                workspace,
                graph.forward,
                initial_labels,
                increment=1,
                shortcut=chain_index.shortcut(batch.names),
            )
            distances.append(batch.narrow(hops, "hops"))
        return workspace.result(
            union_all(distances).selectExpr("topic", "id", "int(hops) AS hops")
        )


def mark_reachable(graph: LinkGraph, starts: DataFrame) -> DataFrame:
    """Return ``(id, reached)`` for every vertex, searching from ``starts``; valid while the workspace is open."""
    starts = graph.adopt(starts.selectExpr("id", "0 AS mark"))
    labels = graph.vertices.select("id").join(starts, "id", "left")
    marked = propagate_min_labels(
        graph.work,
        graph.forward,
        labels,
        shortcut=_ChainIndex(graph, starts).shortcut(["mark"], 0),
    )
    return marked.selectExpr("id", "mark IS NOT NULL AS reached")


class _ChainIndex:
    """Index of chains of non-start vertices with in-degree 1, so a search can traverse them in one join."""

    def __init__(self, graph: LinkGraph, starts: DataFrame):
        self._graph = graph
        self._starts = starts

    def shortcut(
        self, label_cols: list[str], increment: int = 1
    ) -> Callable[[DataFrame], DataFrame]:
        """Return a function that caps each chain vertex's distance at its head's distance plus its offset.

        All heads send messages on the first call; later calls use only the heads that have changed.
        """
        message_aggs = {
            f"offer_{name}": f"min({name} + {increment} * gap)" for name in label_cols
        }
        call_counter = count()

        def apply_shortcut(distances: DataFrame) -> DataFrame:
            senders = distances.filter("changed") if next(call_counter) else distances
            return _apply_label_updates(
                self._from_heads.deliver(senders, distances, **message_aggs),
                label_cols,
                "changed",
            )

        return apply_shortcut

    @cached_property
    def _from_heads(self) -> Adjacency:
        graph = self._graph
        predecessors = graph.links.groupBy(*aliased_columns(id="dst")).agg(
            *aliased_columns(head="max(src)", gap="count(*)")
        )
        pointers = resolve_pointer_chains(
            graph.work,
            predecessors.filter("gap = 1").join(self._starts, "id", "left_anti"),
        )
        links = (
            pointers.opened_in(graph.session)
            .frame.filter("ended")
            .selectExpr("head AS src", "id AS dst", "gap")
        )
        return Adjacency(
            graph,
            links,
            "src",
            "dst",
            estimate_hot_keys(links.selectExpr("src AS id"), ["id"], pointers.rows),
        )


def dangling_peel(edges: DataFrame) -> DataFrame:
    """Iteratively remove dangling vertices; ``removed_in`` is the pass that removed a vertex.

    It is null for the vertices that remain, which are those that can reach a cycle. For the others it
    is the number of vertices on their longest outgoing path, their *height*. Each level shuffles only
    its removal messages, not the links. At exponentially growing intervals the remaining graph is
    rebuilt, with each chain's links pointing directly to its end (path compression).
    """
    with Workspace(edges.sparkSession) as workspace:
        # Each link encodes the constraint height(src) >= height(dst) + gap.
        links, min_heights, removed = (
            edges.selectExpr("src", "dst", "1L AS gap"),
            None,
            [],
        )
        for num_rebuilds in count():
            with Workspace(workspace.spark) as scratch:
                graph = LinkGraph(scratch, links, weights={"gap": "max(gap)"})
                vertices = (
                    graph.vertices_with(min_heights)
                    if num_rebuilds
                    else graph.vertices.selectExpr("*", "1L AS height")
                )
                state, num_pending = _peel_dangling_vertices(
                    graph, vertices, SHALLOW_CHECKS << num_rebuilds
                )
                state = workspace.save(state).frame
                removed.append(state.filter("remaining = 0"))
                if not num_pending:
                    break
                links, min_heights = _skip_chains(
                    workspace, graph.links, state.filter("remaining > 0 OR step = 0")
                )
        heights = (
            union_all(removed)
            .groupBy("id")
            .agg(*aliased_columns(removed_in="int(max(height))"))
        )
        return workspace.result(structure.vertices(edges).join(heights, "id", "left"))


def _peel_dangling_vertices(
    graph: LinkGraph, vertices: DataFrame, max_jobs: int
) -> tuple[DataFrame, int]:
    """Run up to ``max_jobs`` jobs; return ``(id, remaining, height, step)`` and the count of unpropagated removals.

    ``remaining`` counts a vertex's links to vertices not yet known to be removed. ``step`` is the step of
    the current job that removed it, or 0 if it was removed in the last step of the previous job.
    """
    frontier = DeltaIterationState(graph.work)
    state = vertices.selectExpr(
        "id", "fan_out AS remaining", "height", "if(fan_out = 0, 0, NULL) AS step"
    )
    message_aggs = {
        "gone": "count(*)",
        "highest": "max(height + gap)",
        "latest": "max(step) + 1",
    }
    update_exprs = aliased_columns(
        remaining="remaining - coalesce(gone, 0)",
        height="greatest(height, highest)",
        step="if(remaining = gone, latest, step)",
    )
    for _ in range(max_jobs):
        current = state
        for _ in range(PROPAGATION_STEPS):
            current = graph.backward.deliver(
                current.filter("step IS NOT NULL"), state, **message_aggs
            ).select("id", *update_exprs)
        current = current.selectExpr(
            "id",
            "remaining",
            "height",
            f"if(step = {PROPAGATION_STEPS}, 0, NULL) AS step",
        )
        state, num_pending = frontier.advance(current, "step = 0")
        if not num_pending:
            break
    return state, num_pending


def _skip_chains(
    workspace: Workspace, links: DataFrame, vertices: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the links among ``vertices`` with all chains compressed, and each vertex's minimum height."""
    active_links = workspace.save(lookup_endpoints(links, vertices.drop("step"))).frame
    pointers = active_links.filter("src_remaining = 1").selectExpr(
        "src AS id", "dst AS head", "gap", "src_height AS height"
    )
    chains = resolve_pointer_chains(
        workspace,
        pointers,
        height=f"least(greatest(height, gap + next_height), {INFINITE_DISTANCE})",
    ).frame
    compressed_links = (
        active_links.filter("src_remaining > 1")
        .select("src", "dst", "gap")
        .union(chains.select("id", "head", "gap"))
    )
    return compressed_links, vertices.filter("remaining <> 1").select(
        "id", "height"
    ).union(chains.select("id", "height"))


def filter_core_edges(edges: DataFrame, peeled: DataFrame) -> DataFrame:
    """Return the edges between the vertices that ``dangling_peel`` keeps: those whose target was not removed."""
    core_vertices = peeled.filter("removed_in IS NULL").selectExpr("id AS dst")
    return lookup(edges, core_vertices, ["dst"], "left_semi").select(*edges.columns)
