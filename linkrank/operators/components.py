"""Weakly and strongly connected components of graphs with 64-bit ids.

Both return ``(id, component, vertices)``: the smallest id in the vertex's component, and its size.
"""

from pyspark.sql import DataFrame

from linkrank.functions.columns import aliased_columns
from linkrank.operators import graph as structure
from linkrank.operators.chains import find_linear_paths, contract_linear_paths
from linkrank.operators.giant import ContractedGraph, apply_with_giant_contracted
from linkrank.operators.reachability import propagate_min_labels
from linkrank.plans.layout import LinkGraph
from linkrank.plans.skew import lookup, lookup_endpoints
from linkrank.plans.workspace import MaterializedFrame, Workspace
from linkrank.session import run_concurrently

# Number of independent vertex orderings evaluated together in each pass after the first.
NUM_ORDERINGS = 8


def weak_components(edges: DataFrame, vertices: DataFrame | None = None) -> DataFrame:
    """Compute the weakly connected components, ignoring edge direction.

    Each pass contracts vertices into nearby ones with low hashes. This shrinks any graph, even a long
    path, by a constant factor, so the number of passes is logarithmic (based on Bögeholz et al.,
    "In-database connected component analysis", 2020).
    """
    with Workspace(edges.sparkSession) as workspace:
        root_mappings: list[MaterializedFrame] = []
        links = workspace.save(_unordered_pairs(edges, "src", "dst"))
        while links.rows:
            root_mappings.append(
                _choose_roots(workspace, links.frame, seed=len(root_mappings))
            )
            with_roots = lookup_endpoints(
                links.frame, root_mappings[-1].frame, size=links.rows
            )
            previous_links, links = links, workspace.save(
                _unordered_pairs(with_roots, "src_root", "dst_root")
            )
            workspace.discard(previous_links)

        # Compose the mappings in reverse order so that the largest table is joined only once.
        labels = links.frame.toDF("id", "label").limit(0)
        for mapping in reversed(root_mappings):
            joined = lookup(
                mapping.frame,
                labels.toDF("root", "label"),
                ["root"],
                "left",
                size=mapping.rows,
            )
            labels = joined.selectExpr("id", "coalesce(label, root) AS label")
        return _build_component_table(
            workspace, structure.vertices(edges, vertices), labels
        )


def _unordered_pairs(links: DataFrame, a: str, b: str) -> DataFrame:
    pairs = links.filter(f"{a} <> {b}").selectExpr(
        f"least({a}, {b}) AS src", f"greatest({a}, {b}) AS dst"
    )
    return pairs.distinct()


def _choose_roots(
    workspace: Workspace, links: DataFrame, seed: int
) -> MaterializedFrame:
    """Return ``(id, root)`` by following the min-hash neighbour twice and picking the hop with the lower hash.

    Using two hops assigns the centre and all leaves of a star the same root in a single pass.
    """
    min_hash_agg = aliased_columns(first=f"min_by(dst, xxhash64({seed}, dst))")
    neighbors = workspace.save(
        structure.to_undirected(links)
        .groupBy(*aliased_columns(id="src"))
        .agg(*min_hash_agg)
    )
    candidates = lookup(
        neighbors.frame,
        neighbors.frame.toDF("first", "second"),
        ["first"],
        size=neighbors.rows,
    )
    root_sql = f"if(xxhash64({seed}, first) < xxhash64({seed}, second), first, second)"
    return workspace.save(candidates.select("id", *aliased_columns(root=root_sql)))


def strong_components(edges: DataFrame) -> DataFrame:
    """Compute the strongly connected components of a directed graph.

    Vertices in a component share the same ancestors and descendants. Each vertex gets a random
    priority, and vertices are grouped into regions by their minimum ancestor and minimum descendant,
    so no component spans two regions. A region where both are the same vertex is exactly one
    component, which is how a giant component is found. Other regions have their linear paths
    contracted and are split again, so the number of passes is logarithmic even for a chain of cycles.
    """
    return apply_with_giant_contracted(edges, folded_strong_components)


def folded_strong_components(folded: ContractedGraph) -> DataFrame:
    """Compute ``strong_components`` for the vertices remaining after the giant component is contracted."""
    with Workspace(folded.edges.sparkSession) as workspace:
        labels = _label_strong_components(
            workspace, folded.edges.filter("src <> dst"), orders=1
        )
        return folded.resized(
            _build_component_table(workspace, structure.vertices(folded.edges), labels)
        )


def _label_strong_components(
    workspace: Workspace, edges: DataFrame, orders: int
) -> DataFrame:
    """Return ``(id, label)`` for at least the vertices on a cycle. Each label is a component member's id."""
    regions = _assign_regions(workspace, edges, orders)
    members = regions.frame.filter("found IS NOT NULL").select("id", "found.*")
    roots = members.filter("is_root").selectExpr("lane", "first", "id AS label")
    labels = lookup(members, roots, ["lane", "first"], size=regions.rows).select(
        "id", "label"
    )

    joined = lookup_endpoints(
        edges.select("src", "dst"),
        regions.frame.filter("found IS NULL").select("id", "region"),
    )
    internal_edges = workspace.save(
        joined.filter("src_region = dst_region").select("src", "dst").distinct()
    )
    if not internal_edges.rows:
        return labels
    paths = find_linear_paths(workspace, internal_edges.frame)
    contracted = workspace.save(
        contract_linear_paths(internal_edges.frame, paths),
        between="count_if(src <> dst)",
    )

    # A linear path on a cycle belongs to one component; otherwise each of its vertices is a singleton.
    on_cycles = contracted.frame.filter("src = dst").selectExpr(
        "src AS head", "bigint(NULL) AS label"
    )
    if contracted.metrics["between"]:
        sublabels = _label_strong_components(
            workspace, contracted.frame.filter("src <> dst"), NUM_ORDERINGS
        ).filter("id <> label")
        on_cycles = on_cycles.union(
            sublabels.selectExpr("stack(2, id, label) AS head", "label")
        )
    heads = workspace.save(
        on_cycles.groupBy("head").agg(
            *aliased_columns(label="coalesce(max(label), head)")
        )
    ).frame
    return labels.union(
        lookup(paths.frame, heads, ["head"], size=paths.rows).select("id", "label")
    )


def _assign_regions(
    workspace: Workspace, edges: DataFrame, orders: int
) -> MaterializedFrame:
    """Return ``(id, region, found)`` for the vertices with both in-edges and out-edges.

    ``found`` is null unless the vertex's minimum ancestor and descendant match in some ordering (lane).
    """
    lanes = range(orders)
    with Workspace(workspace.spark) as scratch:
        graph = LinkGraph(scratch, edges, merge=False)
        candidates = graph.vertices.filter("fan_in > 0 AND fan_out > 0")
        # Priorities are unique because both the hash of a 64-bit id and the XOR are bijective. The XOR
        # makes the best-connected vertex, which is most likely in the giant component, sort first.
        pivot_hash = (
            candidates.agg(
                *aliased_columns(
                    hash="coalesce(max_by(xxhash64(0, id), double(fan_in) * fan_out), 0)"
                )
            )
            .first()
            .hash
        )

        def priority_sql(lane: int | str) -> str:
            return f"(xxhash64({lane}, id) ^ {pivot_hash}L ^ {-(2**63)}L)"

        initial_labels = candidates.select(
            "id", *aliased_columns(**{f"first_{n}": priority_sql(n) for n in lanes})
        )

        def compress_paths(labels: DataFrame) -> DataFrame:
            """Apply pointer jumping to shorten long chains. This is valid because reachability is transitive."""
            exploded = labels.selectExpr(
                "*",
                f"posexplode(array({', '.join(initial_labels.columns[1:])})) AS (lane, first)",
            )
            parent_labels = exploded.selectExpr(
                "lane", f"{priority_sql('lane')} AS first", "first AS further"
            )
            current_labels = exploded.select("id", "changed", "lane", "first")
            label_aggs = {
                f"first_{n}": f"min(if(lane = {n}, further, NULL))" for n in lanes
            }
            grouped = lookup(
                current_labels, parent_labels, ["lane", "first"], size=graph.size
            ).groupBy("id")
            return grouped.agg(
                *aliased_columns(
                    **label_aggs, changed="bool_or(changed OR further < first)"
                )
            )

        ancestor_labels, descendant_labels = run_concurrently(
            workspace.spark,
            lambda: propagate_min_labels(
                scratch, graph.forward, initial_labels, shortcut=compress_paths
            ),
            lambda: propagate_min_labels(
                scratch, graph.backward, initial_labels, shortcut=compress_paths
            ),
        )
        joined = ancestor_labels.join(
            descendant_labels.toDF("id", *[f"below_{n}" for n in lanes]), "id"
        )
        cases = (
            f"WHEN first_{n} = below_{n} THEN ({n} AS lane, first_{n} AS first, first_{n} = {priority_sql(n)} AS is_root)"
            for n in lanes
        )
        region_cols = aliased_columns(
            region=f"xxhash64({', '.join(joined.columns[1:])})",
            found=f"CASE {' '.join(cases)} END",
        )
        return workspace.save(joined.select("id", *region_cols))


def _build_component_table(
    workspace: Workspace, vertices: DataFrame, labels: DataFrame
) -> DataFrame:
    """Build the result from labels, each a component member's id. Unlabelled vertices become singletons."""
    members = workspace.save(
        vertices.join(labels, "id", "left").selectExpr(
            "id", "coalesce(label, id) AS label"
        )
    )
    summary = members.frame.groupBy("label").agg(
        *aliased_columns(component="min(id)", vertices="count(*)")
    )
    components = lookup(members.frame, summary, ["label"], size=members.rows)
    return workspace.result(components.select("id", "component", "vertices"))
