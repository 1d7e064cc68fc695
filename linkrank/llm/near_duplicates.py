"""Near-duplicate document detection using a Chosen Path set similarity join.

All trees are expanded together, one pass at a time. Small nodes are compared exhaustively. Larger
nodes are split: each document is assigned to the child keyed by its minimum shingle under a
branch-specific hash function, so similar documents tend to land in the same child.

Splitting never separates a dense cluster of near-duplicates, and all-pairs comparison would be quadratic.
Each large node therefore selects a central member as its pivot. Nodes with the same pivot overlap heavily,
so they are merged into a *cluster* that is compared once, in blocks that each include the pivot. Documents
connected to the pivot are marked ``settled``: they need no comparison with each other and do not count
towards node size. A cluster is split only while that is cheaper than comparing its remaining documents.
"""

from functools import partial

from pyspark.sql import DataFrame

from linkrank.functions.columns import aliased_columns
from linkrank.llm.chosen_path import MAX_DEPTH, STRIDE, ChosenPath
from linkrank.llm.columns import doc_id, select_id_and_text, text_hash, sanitize_text
from linkrank.llm.staging import (
    StagingWorkspace,
    skew_aware_join,
    broadcast_if_small,
    grouped,
    only_listed,
)
from linkrank.operators.components import weak_components
from linkrank.parameters import DEFAULT_SEED
from linkrank.plans.lanes import union_all
from linkrank.plans.workspace import MaterializedFrame

# A node with at most this many unsettled documents is a leaf.
LEAF_SIZE = 512
NODE_SIZE_AGGREGATES = {"size": "count(*)", "unsettled": "count_if(NOT settled)"}


def near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    recall: float = 0.9999,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Group near-duplicates and return ``(doc_id, n_shingles, component_id, kept, text_hash)`` per input row.

    Each document is represented by its set of ``shingle_words``-word shingles, with ASCII letters lowercased;
    a shorter text is a single shingle. Two documents are linked if the Jaccard similarity of their full sets
    is at least ``threshold``. ``component_id`` is the smallest id in the connected component, and that document
    is marked ``kept``. Identical sets are always linked. A pair exactly at the threshold is found with
    probability at least ``recall``, and the probability increases with similarity.

    Text that is null or has no words yields an empty set and is never linked. Rows with a null id are
    also never linked; they are kept and have no component. Rows that share an id are treated as one
    document with the links of all their texts. Extra columns are ignored.
    """
    search = ChosenPath(threshold, shingle_words, recall, seed)
    schema = "doc_id long, text_hash long, n_shingles long, digest binary, sketch binary, nodes array<long>"
    summaries = docs.select(doc_id(), text_hash(), sanitize_text()).mapInArrow(
        search.summarize, schema
    )
    with StagingWorkspace(docs.sparkSession) as work:
        staged_summaries = work.save(summaries).frame
        valid_docs = staged_summaries.filter("doc_id IS NOT NULL AND n_shingles > 0")
        canonical_docs = work.save(
            valid_docs.groupBy("digest").agg(
                *aliased_columns(
                    dst="min(doc_id)", copies="count(*)", nodes="first(nodes)"
                )
            )
        ).frame
        duplicate_digests = work.save(canonical_docs.filter("copies > 1").drop("nodes"))
        exact_match_links = skew_aware_join(
            valid_docs, duplicate_digests, ["digest"], "copies"
        ).selectExpr("doc_id AS src", "dst")
        initial_frontier = canonical_docs.select(
            *aliased_columns(doc_id="dst", node="explode(nodes)", anchor="bigint(NULL)")
        )
        texts, sketches = select_id_and_text(docs), valid_docs.select(
            "doc_id", "n_shingles", "sketch"
        )
        if not valid_docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
            texts, sketches = texts.distinct(), sketches.distinct()
        links = union_all(
            [
                exact_match_links,
                *_search_trees(work, initial_frontier, sketches, texts, search),
            ]
        )

        labelled_docs = staged_summaries.join(
            weak_components(links).withColumnRenamed("id", "doc_id"), "doc_id", "left"
        )
        dedup_columns = aliased_columns(
            component_id="coalesce(component, doc_id)",
            kept="coalesce(component = doc_id, true)",
        )
        return work.keep(
            labelled_docs.select("doc_id", "n_shingles", *dedup_columns, "text_hash")
        ).frame


def _search_trees(
    work: StagingWorkspace,
    frontier: DataFrame,
    sketches: DataFrame,
    texts: DataFrame,
    search: ChosenPath,
) -> list[DataFrame]:
    """Search the trees and return ``(src, dst)`` DataFrames that together connect all matches found.

    The frontier is ``(doc_id, node, anchor)``, where ``anchor`` is the pivot a settled document is linked
    to. Each block is compared exhaustively: candidates are filtered by sketch, then verified on full shingle
    sets. The sets are computed once, for the documents still active after the first pass, and each pass
    drops the sketches and sets that are no longer needed.
    """
    links_by_pass, shingle_sets = [], None
    for depth in range(STRIDE, MAX_DEPTH + 1, STRIDE):
        members = _get_active_nodes(work, frontier)
        if not members.rows:
            break
        block_assignments = _assign_leaf_blocks(
            members.frame.filter(f"unsettled <= {LEAF_SIZE}")
        )
        clusters_to_split = None
        if members.metrics["large"]:
            large_nodes = members.frame.filter(f"unsettled > {LEAF_SIZE}")
            leaves, clusters_to_split = _split_dense_nodes(
                work,
                large_nodes,
                search.branches(depth) ** STRIDE,
                last=depth == MAX_DEPTH,
            )
            block_assignments = block_assignments.unionByName(
                _assign_leaf_blocks(leaves)
            )
        if clusters_to_split is not None:
            block_assignments = block_assignments.unionByName(
                _assign_pivot_blocks(clusters_to_split)
            )
        candidate_groups = work.save(
            _find_candidate_groups(block_assignments.join(sketches, "doc_id"), search)
        )

        active_docs = candidate_groups
        if clusters_to_split is not None:
            active_docs = work.save(
                clusters_to_split.select("doc_id").union(
                    candidate_groups.frame.select("doc_id")
                )
            )
        if shingle_sets is None:
            active_texts = only_listed(texts, active_docs, "doc_id")
            shingle_sets = work.save(
                active_texts.mapInArrow(
                    search.list_shingles, "doc_id long, shingles array<long>"
                )
            ).frame
        links_by_pass.append(
            work.save(_confirm(candidate_groups, shingle_sets, search)).frame
        )
        if clusters_to_split is None:
            break
        sketches = work.save(only_listed(sketches, active_docs, "doc_id")).frame
        shingle_sets = (
            work.save(only_listed(shingle_sets, active_docs, "doc_id")).frame
            if depth > STRIDE
            else shingle_sets
        )
        frontier = work.save(
            _children(clusters_to_split, links_by_pass[-1], shingle_sets, search, depth)
        ).frame
    return links_by_pass


def _get_active_nodes(work: StagingWorkspace, frontier: DataFrame) -> MaterializedFrame:
    """Return the members of nodes that still have pairs to compare, along with their node sizes."""
    frontier = frontier.selectExpr("*", "anchor IS NOT NULL AS settled")
    node_sizes = work.save(
        frontier.groupBy("node")
        .agg(*aliased_columns(**NODE_SIZE_AGGREGATES))
        .filter("size > 1 AND unsettled > 0")
    )
    return work.save(
        skew_aware_join(frontier, node_sizes, ["node"], "size"),
        large=f"count_if(unsettled > {LEAF_SIZE})",
    )


def _split_dense_nodes(
    work: StagingWorkspace, large: DataFrame, fanout: float, last: bool
) -> tuple[DataFrame, DataFrame | None]:
    """Cluster large nodes by pivot and return the members of leaf clusters and of clusters to split, if any.

    A node's pivot is the member that occurs in the most large nodes, or that member's anchor. A cluster is a
    leaf if its unsettled members fill no more blocks than ``fanout`` times the mean number of nodes per member.
    """
    members_with_counts = large.selectExpr(
        "node", "doc_id", "anchor", "count(*) OVER (PARTITION BY doc_id) AS nodes"
    )
    pivot_aggs = aliased_columns(
        pivot="max_by(coalesce(anchor, doc_id), struct(nodes, xxhash64(doc_id)))",
        led="count(*)",
    )
    pivots = work.save(members_with_counts.groupBy("node").agg(*pivot_aggs))
    # Add each pivot to its own cluster, since an anchor may have followed a different path.
    pivot_rows = pivots.frame.selectExpr("pivot", "pivot AS doc_id")
    pivot_assignments = skew_aware_join(large, pivots, ["node"], "led").unionByName(
        pivot_rows, allowMissingColumns=True
    )
    member_aggs = aliased_columns(
        nodes="collect_list(node)",
        settled="bool_or(doc_id = pivot OR anchor <=> pivot)",
    )
    members = work.save(
        pivot_assignments.groupBy("pivot", "doc_id").agg(*member_aggs)
    ).frame

    is_leaf_expr = f"{last} OR {NODE_SIZE_AGGREGATES['unsettled']} / {LEAF_SIZE} <= {fanout} * avg(size(nodes))"
    clusters = work.save(
        members.groupBy("pivot").agg(
            *aliased_columns(**NODE_SIZE_AGGREGATES, leaf=is_leaf_expr)
        ),
        branching="count_if(NOT leaf)",
    )
    members = skew_aware_join(members, clusters, ["pivot"], "size").selectExpr(
        "*", "xxhash64(pivot) AS node"
    )
    return members.filter("leaf"), (
        members.filter("NOT leaf") if clusters.metrics["branching"] else None
    )


def _assign_leaf_blocks(members: DataFrame) -> DataFrame:
    """Return ``(block, doc_id, settled, pivot)`` rows that pair each unsettled member with the rest of its leaf.

    The blocks form a grid, with unsettled members on one axis and the members to compare them with on
    the other. The grid is almost always a single block.
    """
    is_comparison_target_expr = f"(settled OR unsettled > {LEAF_SIZE})"
    grid = members.selectExpr(
        "*",
        f"ceil(unsettled / {LEAF_SIZE}) AS height",
        f"greatest(1, ceil(if(unsettled > {LEAF_SIZE}, size, size - unsettled) / {LEAF_SIZE})) AS width",
        "xxhash64(doc_id, node) AS place",
    )
    row_blocks_expr = "transform(sequence(0L, width - 1), x -> xxhash64(node, pmod(place, height), x))"
    column_blocks_expr = "transform(sequence(0L, height - 1), y -> xxhash64(node, y, pmod(place, width)))"
    blocks_expr = f"array_union(if(settled, array(), {row_blocks_expr}), if({is_comparison_target_expr}, {column_blocks_expr}, array()))"
    metadata_exprs = ["bigint(NULL) AS pivot", "height * width = 1 AS whole_node"]
    return grid.selectExpr(
        f"explode({blocks_expr}) AS block", "doc_id", "settled", *metadata_exprs
    )


def _assign_pivot_blocks(crowds: DataFrame) -> DataFrame:
    """Assign each cluster member to one block and replicate the pivot to every block of its cluster."""
    num_blocks_expr = f"ceil(size / {LEAF_SIZE})"
    block_indices_expr = f"if(doc_id = pivot, sequence(0L, {num_blocks_expr} - 1), array(pmod(xxhash64(doc_id, pivot), {num_blocks_expr})))"
    blocks_expr = f"transform({block_indices_expr}, number -> xxhash64(pivot, number))"
    metadata_exprs = ["pivot", "false AS whole_node"]
    return crowds.selectExpr(
        f"explode({blocks_expr}) AS block",
        "doc_id",
        "false AS settled",
        *metadata_exprs,
    )


def _find_candidate_groups(
    block_assignments: DataFrame, search: ChosenPath
) -> DataFrame:
    """Return ``(tile, doc_id, is_pivot)``, where each tile is a group of documents with similar sketches.

    Largely the same small groups appear in every tree. They are merged if the union is at most twice the
    size of the largest, so their shingle sets are shuffled once rather than once per tree.
    """
    similar_groups = grouped(block_assignments, "block", "doc_id").mapInArrow(
        search.screen, "pivot long, whole_node boolean, members array<long>"
    )
    merge_key = aliased_columns(family="if(whole_node, members[0], xxhash64(members))")
    can_merge_expr = f"size(united) <= least({LEAF_SIZE}, 2 * array_max(transform(lists, ids -> size(ids))))"
    return (
        similar_groups.groupBy("pivot", *merge_key)
        .agg(*aliased_columns(lists="collect_set(members)"))
        .selectExpr("*", "sort_array(array_distinct(flatten(lists))) AS united")
        .selectExpr(
            "pivot",
            "family",
            f"explode(if({can_merge_expr}, array(united), lists)) AS members",
        )
        .selectExpr("pivot", "members", "xxhash64(family, members, pivot) AS tile")
        .selectExpr("pivot", "tile", "explode(members) AS doc_id")
        .selectExpr("tile", "doc_id", "doc_id <=> pivot AS is_pivot")
    )


def _confirm(
    candidate_groups: MaterializedFrame, sets: DataFrame, search: ChosenPath
) -> DataFrame:
    candidates_with_shingles = sets.join(broadcast_if_small(candidate_groups), "doc_id")
    return grouped(candidates_with_shingles, "tile", "doc_id").mapInArrow(
        search.confirm, "src long, dst long"
    )


def _children(
    members: DataFrame,
    links: DataFrame,
    sets: DataFrame,
    search: ChosenPath,
    depth: int,
) -> DataFrame:
    """Build the next frontier from the clusters being split, marking members linked to their pivot as settled."""
    pivot_links = links.distinct().selectExpr(
        "src AS doc_id", "dst AS pivot", "true AS tied"
    )
    nodes_by_doc = (
        members.join(pivot_links, ["doc_id", "pivot"], "left")
        .selectExpr(
            "doc_id",
            "if(settled OR tied, pivot, NULL) AS anchor",
            "explode(nodes) AS node",
        )
        .groupBy("doc_id")
        .agg(*aliased_columns(places="collect_list(struct(node, anchor))"))
    )
    descend = partial(search.descend, depth=depth)
    return nodes_by_doc.join(sets, "doc_id").mapInArrow(
        descend, "doc_id long, node long, anchor long"
    )
