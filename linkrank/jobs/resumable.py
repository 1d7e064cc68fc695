"""Long-running jobs that checkpoint to a ``state`` directory and resume from it after an interruption."""

from typing import Any

from pyspark.sql import DataFrame

from linkrank.operators.graph import valid_edges
from linkrank.operators.power import PowerIteration, RankSpec
from linkrank.operators.walkers import Walkers
from linkrank.operators.walks import even_starts, visit_shares
from linkrank.parameters import (
    DEFAULT_DAMPING,
    DEFAULT_SEED,
    DEFAULT_WALKS,
    check_count,
    check_iteration_params,
    check_walk_params,
)
from linkrank.plans.layout import LinkGraph
from linkrank.plans.slots import WalkLayout
from linkrank.plans.workspace import Workspace
from linkrank.sources.commits import CommitLog
from linkrank.sources.tables import SnapshotTable, claim_folder


def resumable_rank(
    links: DataFrame,
    state: str,
    steps: int = 50,
    damping: float = DEFAULT_DAMPING,
    save_every: int = 10,
    stop_after: int | None = None,
) -> DataFrame | None:
    """Run PageRank from the latest checkpoint and publish the ``ranks`` table under ``state``.

    If ``stop_after`` is less than ``steps``, the run pauses after checkpointing that step and returns None.
    """
    check_iteration_params(steps, damping)
    check_count("save_every", save_every, 1)
    spark = links.sparkSession
    commit_log = CommitLog(spark, f"{state}/progress")
    target_step = steps if stop_after is None else min(steps, stop_after)
    with Workspace(spark) as workspace:
        graph = LinkGraph(workspace, valid_edges(links), merge=False)
        claim_folder(
            spark,
            state,
            job="power iteration",
            graph=graph.fingerprint,
            damping=damping,
        )
        checkpoint = next(
            (commit for commit in commit_log.newest_first() if commit.number <= steps),
            None,
        )
        completed_steps, vertices = (
            (checkpoint.number, graph.vertices_with(commit_log.read([checkpoint])))
            if checkpoint
            else (0, None)
        )
        solver = PowerIteration(
            graph,
            [RankSpec(damping=damping, start="value" if checkpoint else None)],
            vertices,
        )
        while completed_steps < target_step:
            batch_steps = min(save_every, target_step - completed_steps)
            completed_steps += batch_steps
            commit_log.add(
                completed_steps, solver.advance(batch_steps).ranks.select("id", "value")
            )
        return (
            _publish(workspace, state, solver.ranks.select("id", "value"), steps=steps)
            if completed_steps == steps
            else None
        )


def resumable_walks(
    links: DataFrame,
    state: str,
    vertices: DataFrame | None = None,
    walks: int = DEFAULT_WALKS,
    damping: float = DEFAULT_DAMPING,
    seed: int = DEFAULT_SEED,
    stop_after: int | None = None,
) -> DataFrame | None:
    """Run random walks from the latest checkpoint and publish the ``ranks`` table under ``state``.

    Each walk's start vertex counts as a visit. If ``stop_after`` is set, the run pauses at the first
    checkpoint at or after that hop and returns None.
    """
    check_walk_params(walks, damping)
    spark = links.sparkSession
    with Workspace(spark) as workspace:
        graph = LinkGraph(workspace, valid_edges(links), vertices, merge=False)
        claim_folder(
            spark,
            state,
            job="walks",
            graph=graph.fingerprint,
            walks=walks,
            damping=damping,
            seed=seed,
        )
        layout = WalkLayout(graph, damping)
        walkers = Walkers(layout, seed, log=CommitLog(spark, f"{state}/progress"))
        arrivals = walkers.run(even_starts(layout, walks), pause_after=stop_after)
        return (
            None
            if walkers.under_way
            else _publish(workspace, state, visit_shares(arrivals, walks), walks=walks)
        )


def _publish(
    workspace: Workspace, state: str, ranks: DataFrame, **metadata: Any
) -> DataFrame:
    table = SnapshotTable(workspace.spark, f"{state}/ranks")
    return (
        table.read() if table.note() == metadata else table.publish(ranks, **metadata)
    )
