"""Power iteration, the loop behind every PageRank variant.

With damping ``d`` and restart weights ``b``, one step is

    r(v) = d * sum of r(u) * weight(u, v) / out_weight(u) + b(v) * (1 - d + d * D / sum(b))

where ``D`` is the rank on dangling vertices, those with nowhere to send it (Langville and Meyer,
"Deeper Inside PageRank", 2004). ``D`` is one number, so a step costs one pass over the links.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame

from linkrank.functions.columns import double_literal, linf, aliased_columns
from linkrank.operators.block_power import BlockRanks, StepCallback
from linkrank.parameters import DEFAULT_DAMPING, check_damping
from linkrank.plans.layout import CHAINED_STEPS, LinkGraph
from linkrank.plans.workspace import IterationState


@dataclass(frozen=True)
class RankSpec:
    """One rank column and the rule that updates it.

    ``restart`` and ``start`` are SQL over the vertex columns; ranks begin as ``restart`` unless
    ``start`` is given. ``weight`` names one of the graph's link weights. If ``leaks`` is set, rank
    on dangling vertices is lost instead of being sent back to the restart vertices. Otherwise the
    total is conserved, and ``start`` must have the same total as ``restart``.
    """

    name: str = "value"
    damping: float = DEFAULT_DAMPING
    restart: str = "1"
    start: str | None = None
    weight: str = "weight"
    leaks: bool = False

    def __post_init__(self):
        check_damping(self.damping)


@dataclass
class RankMass:
    """The sum of a vertex column: over all vertices, and over the dangling ones."""

    total: float
    dangling: float


class PowerIteration:
    """Advances any number of surfers together, sharing each pass over a graph's links.

    ``vertices`` is the graph's vertex table with any columns that the surfers need. Those named in
    ``carry`` stay beside the ``ranks``.
    """

    def __init__(
        self,
        graph: LinkGraph,
        surfers: Sequence[RankSpec],
        vertices: DataFrame | None = None,
        carry: Sequence[str] = (),
    ):
        self._graph = graph
        self._surfers = surfers
        self._loop = IterationState(graph.work)
        # A constant restart weight stays a literal; any other travels with the vertex.
        self._restart = {
            s.name: s.restart if s.restart.isdigit() else f"restart_{s.name}"
            for s in surfers
        }
        # Columns that already exist must not be aliased, or a checkpoint loses their partitioning.
        existing = ["id", *sorted({f"out_{s.weight}" for s in surfers}), *carry]
        restarts = {
            self._restart[s.name]: s.restart for s in surfers if not s.restart.isdigit()
        }
        starts = {s.name: f"double({s.start or s.restart})" for s in surfers}
        self._fixed = [*existing, *restarts]
        self.ranks = (graph.vertices if vertices is None else vertices).select(
            *existing, *aliased_columns(**restarts, **starts)
        )

        if all(s.restart == "1" and s.start is None for s in surfers):
            self._restart_mass = {
                s.name: RankMass(graph.size, graph.dangling[s.weight]) for s in surfers
            }
            self.mass = dict(self._restart_mass)
        else:
            sums = {**self._sums("rank"), **self._sums("restart", self._restart)}
            measured = self.ranks.agg(*aliased_columns(**sums)).collect()[0].asDict()
            self.mass = self._masses("rank", measured)
            self._restart_mass = self._masses("restart", measured)
        totals = {name: mass.total for name, mass in self._restart_mass.items()}
        self._blocks = (
            BlockRanks(graph, self.ranks, surfers, totals)
            if graph.suits_blocks
            else None
        )

    def advance(self, steps: int) -> PowerIteration:
        """Take ``steps`` steps, in as few jobs as the surfers allow."""
        stride = (
            CHAINED_STEPS if self._blocks or all(s.leaks for s in self._surfers) else 2
        )
        for done in range(0, steps, stride):
            self._run(min(stride, steps - done), {})
        return self

    def measure(self, steps: int = 1, /, **metrics: str) -> dict[str, Any]:
        """Advance, and return SQL aggregates over the new ranks and their ``previous_`` values."""
        if steps > 1 and not all(s.leaks for s in self._surfers):
            raise ValueError(
                "only leaking surfers can be measured across several steps"
            )
        measured = self._run(steps, metrics)
        return {name: measured[name] for name in metrics}

    def watch(self, steps: int, watcher: StepCallback, schema: str) -> DataFrame:
        """Advance on a graph that ``suits_blocks``, and return what ``watcher`` notes per block and ``step``.

        Unlike ``measure``, this sees every step without storing its ranks.
        """
        for done in range(0, max(steps, 1), CHAINED_STEPS):
            ranks = self._blocks.advance(
                min(CHAINED_STEPS, steps - done), watcher=watcher
            )
        self._adopt(ranks, {})
        return self._blocks.log(schema)

    def converge(self, tolerance: float, max_steps: int) -> tuple[int, bool]:
        """Stop after the first step that moves no rank by ``tolerance``: the steps taken, and whether one did.

        This is for a single surfer that restarts evenly and does not leak. A job takes two steps and stores
        the ranks after each. What the second leaks comes back to all vertices alike, so its largest
        move follows from its largest rise and fall.
        """
        (surfer,) = self._surfers
        if surfer.leaks or surfer.restart != "1":
            raise ValueError(
                "only a surfer that restarts evenly and does not leak can be run until it converges"
            )
        if self._blocks:
            return self._converge_in_blocks(tolerance, max_steps)
        name = surfer.name
        halfway = replace(surfer, name="halfway")
        sums = {**self._sums("rank"), **self._sums("halfway", {name: "halfway"})}
        moves = {
            "first": linf("halfway - earlier"),
            "rise": f"coalesce(max({name} - halfway), 0D)",
            "fall": f"coalesce(max(halfway - {name}), 0D)",
        }
        for done in range(0, max_steps, 2):
            # The second pass takes the first step again in a column of its own, which spares a third pass.
            refilled = self._restarting(surfer, refill=True)
            leaking = self._restarting(surfer, refill=False)
            first = self._update(
                self.ranks, {surfer: refilled}, keep=[f"{name} AS halfway"]
            )
            second = self._update(
                first, {surfer: leaking, halfway: refilled}, keep=[f"{name} AS earlier"]
            )
            stored = self._loop.advance(second, 3, **sums, **moves)
            found = stored.metrics
            if found["first"] < tolerance or done + 1 == max_steps:
                self.mass = self._masses("halfway", found)
                self.ranks = stored.frame.selectExpr(*self._fixed, f"halfway AS {name}")
                return done + 1, found["first"] < tolerance
            self.mass = self._masses("rank", found)
            returned = self._leaked(surfer)
            self.ranks = stored.frame.selectExpr(*self._fixed, self._hand_back(surfer))
            if max(found["rise"] + returned, found["fall"] - returned) < tolerance:
                return done + 2, True
        return max_steps, False

    def scaled_to(self, total: float, name: str = "value") -> str:
        """SQL for a rank column rescaled to sum to ``total``."""
        return f"{name} * {double_literal(_safe_divide(total, self.mass[name].total))} AS {name}"

    def _run(self, steps: int, metrics: dict[str, str]) -> dict[str, Any]:
        """Take ``steps`` steps in one job.

        Only the first knows its dangling rank. A second lets that rank leak, and the shortfall in
        the stored total then tells how much to hand back, which halves the jobs and the writes.
        """
        if self._blocks:
            return self._adopt(
                self._blocks.advance(steps, previous=bool(metrics)), metrics
            )
        ranks = self.ranks
        previous = (
            [f"{s.name} AS previous_{s.name}" for s in self._surfers] if metrics else []
        )
        for step in range(1, steps + 1):
            restarts = {
                surfer: self._restarting(surfer, refill=step == 1)
                for surfer in self._surfers
            }
            ranks = self._update(
                ranks, restarts, keep=previous if step == steps else []
            )
        stored = self._loop.advance(ranks, steps + 1, **self._sums("rank"), **metrics)
        self.mass = self._masses("rank", stored.metrics)
        columns = [
            self._hand_back(s) if steps > 1 and not s.leaks else s.name
            for s in self._surfers
        ]
        self.ranks = stored.frame.selectExpr(*self._fixed, *columns)
        return stored.metrics

    def _converge_in_blocks(self, tolerance: float, max_steps: int) -> tuple[int, bool]:
        for done in range(0, max_steps, CHAINED_STEPS):
            ranks = self._blocks.advance(
                min(CHAINED_STEPS, max_steps - done), tolerance=tolerance
            )
            found = self._adopt(ranks, {"taken": "max(_taken)", "move": "max(_move)"})
            if found["move"] < tolerance:
                return done + found["taken"], True
        return max_steps, False

    def _adopt(self, ranks: DataFrame, metrics: dict[str, str]) -> dict[str, Any]:
        """Take over the ranks that the blocks have reached, and measure them."""
        measured = (
            ranks.agg(*aliased_columns(**self._sums("rank"), **metrics))
            .collect()[0]
            .asDict()
        )
        self.mass = self._masses("rank", measured)
        self.ranks = ranks.select(*self._fixed, *[s.name for s in self._surfers])
        return measured

    def _update(
        self, senders: DataFrame, restarts: Mapping[RankSpec, str], keep: Sequence[str]
    ) -> DataFrame:
        """One step of each surfer in ``restarts``. ``keep`` is SQL over the stored ranks to put beside the new."""
        inflows, columns = {}, []
        for surfer, restarting in restarts.items():
            name, weight = surfer.name, surfer.weight
            inflows[f"inflow_{name}"] = (
                f"sum({name} * try_divide({weight}, out_{weight}))"
            )
            columns.append(
                f"{double_literal(surfer.damping)} * coalesce(inflow_{name}, 0D) + {restarting} AS {name}"
            )
        delivered = self._graph.forward.deliver(senders, self.ranks, **inflows)
        return delivered.selectExpr(*self._fixed, *columns, *keep)

    def _restarting(self, surfer: RankSpec, refill: bool) -> str:
        """SQL for the rank that restarts on a vertex; with ``refill``, its share of the dangling rank too."""
        share = 1 - surfer.damping
        if refill and not surfer.leaks:
            share += surfer.damping * _safe_divide(
                self.mass[surfer.name].dangling, self._restart_mass[surfer.name].total
            )
        return f"{_codegen_parameter(share)} * {self._restart[surfer.name]}"

    def _leaked(self, surfer: RankSpec) -> float:
        """The rank that the surfer's mass falls short of, per unit of restart weight."""
        restart = self._restart_mass[surfer.name]
        return _safe_divide(
            max(restart.total - self.mass[surfer.name].total, 0), restart.total
        )

    def _hand_back(self, surfer: RankSpec) -> str:
        """SQL that returns leaked rank to the restart vertices; the surfer's mass is updated to match."""
        mass = self.mass[surfer.name]
        restart = self._restart_mass[surfer.name]
        missing = self._leaked(surfer)
        mass.total += missing * restart.total
        mass.dangling += missing * restart.dangling
        return f"{surfer.name} + {_codegen_parameter(missing)} * {self._restart[surfer.name]} AS {surfer.name}"

    def _sums(self, kind: str, columns: dict[str, str] | None = None) -> dict[str, str]:
        sums = {}
        for surfer in self._surfers:
            column = columns[surfer.name] if columns else surfer.name
            sums[f"{kind}_total_{surfer.name}"] = f"sum({column})"
            sums[f"{kind}_dangling_{surfer.name}"] = (
                f"sum(if(out_{surfer.weight} > 0, 0, {column}))"
            )
        return sums

    def _masses(self, kind: str, measured: dict[str, Any]) -> dict[str, RankMass]:
        return {
            s.name: RankMass(
                *(
                    measured[f"{kind}_{part}_{s.name}"] or 0.0
                    for part in ("total", "dangling")
                )
            )
            for s in self._surfers
        }


def _safe_divide(part: float, whole: float) -> float:
    return part / whole if whole else 0.0


def _codegen_parameter(value: float) -> str:
    """SQL for a number that differs from step to step.

    A plain literal is pasted into the generated code, so every step would compile a new class and
    run it cold. An array is handed over as an object, and as no id is null this reads its element.
    """
    return f"array({double_literal(value)})[int(id IS NULL)]"
