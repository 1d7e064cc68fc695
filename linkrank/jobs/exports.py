"""Jobs that derive tables from a link table and write them to a new ``output`` directory."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from linkrank.functions.columns import aliased_columns
from linkrank.learning.embeddings import compute_walk_embeddings
from linkrank.operators import graph, hosts, shape, sketches, variants
from linkrank.operators.chains import find_linear_paths, contract_linear_paths
from linkrank.operators.partition import partition_graph
from linkrank.operators.paths import random_walk_paths
from linkrank.operators.ranking import pagerank
from linkrank.operators.reachability import filter_core_edges, dangling_peel
from linkrank.parameters import (
    DEFAULT_DAMPING,
    DEFAULT_SEED,
    DEFAULT_STEPS,
    check_iteration_params,
)
from linkrank.plans.skew import select_hot_keys, lookup, salted_join
from linkrank.plans.workspace import Workspace, write_table
from linkrank.sources.commits import CommitLog
from linkrank.sources.edge_files import write_edges_tsv
from linkrank.sources.files import require_absent
from linkrank.sources.quarantine import get_invalid_rows, quarantine_or_fail
from linkrank.sources.tables import PartitionedTable
from linkrank.sources.vector_files import write_report


def store_graph(
    links: DataFrame, output: str, pages: DataFrame | None = None
) -> DataFrame:
    """Write the ``vertices`` and ``edges`` tables, sending rows with a null endpoint to ``quarantine``."""
    require_absent(links.sparkSession, output, "quarantine", "edges", "vertices")
    quarantine_or_fail(
        get_invalid_rows(links, graph.VALID_EDGE_CONDITION), f"{output}/quarantine"
    )
    link_graph = graph.build_graph(graph.valid_edges(links), pages)
    write_table(link_graph.edges, f"{output}/edges")
    return write_table(link_graph.vertices, f"{output}/vertices")


def store_transitions(links: DataFrame, output: str) -> DataFrame:
    """Write the transition matrix to the ``transitions`` table."""
    return write_table(
        graph.transition_matrix(graph.valid_edges(links)), f"{output}/transitions"
    )


def store_dense_graph(links: DataFrame, output: str) -> DataFrame:
    """Assign dense vertex ids starting at 0; write the ``mapping`` table and export ``edges`` as TSV."""
    require_absent(links.sparkSession, output, "mapping", "edges")
    edges = graph.valid_edges(links)
    mapping = write_table(graph.assign_dense_ids(edges), f"{output}/mapping")
    write_edges_tsv(graph.renumber_edges(edges, mapping), f"{output}/edges")
    return mapping


def store_core(links: DataFrame, output: str) -> DataFrame:
    """Iteratively remove dangling vertices to prevent rank leakage, and write the remaining ``edges``."""
    require_absent(links.sparkSession, output, "edges")
    edges = graph.valid_edges(links)
    peel_result = dangling_peel(edges)
    write_table(filter_core_edges(edges, peel_result), f"{output}/edges")
    return peel_result


def collapse_series(
    links: DataFrame,
    output: str,
    steps: int = DEFAULT_STEPS,
    damping: float = DEFAULT_DAMPING,
) -> DataFrame:
    """Contract each chain of next-page links into its first page, so a series is ranked as one vertex.

    Writes the ``mapping`` from pages to chain heads, the ``edges`` between heads, and the heads' ``ranks``.
    Returns each page with its head, its position in the chain, and the chain's page count and rank.
    """
    check_iteration_params(steps, damping)
    require_absent(links.sparkSession, output, "mapping", "edges", "ranks")
    edges = graph.valid_edges(links)
    with Workspace(links.sparkSession) as workspace:
        chains = find_linear_paths(workspace, edges)
        chain_sizes = chains.frame.groupBy("head").agg(
            *aliased_columns(pages="count(*)")
        )
        mapping = lookup(chains.frame, chain_sizes, ["head"], size=chains.rows).select(
            "id", "head", "position", "pages"
        )
        mapping = write_table(mapping, f"{output}/mapping")
        contracted_edges = write_table(
            contract_linear_paths(edges, chains).filter("src <> dst"), f"{output}/edges"
        )
    ranks = write_table(
        pagerank(contracted_edges, mapping.filter("position = 0"), steps, damping),
        f"{output}/ranks",
    )
    return lookup(
        mapping, ranks.toDF("head", "value"), ["head"], size=chains.rows
    ).select(*mapping.columns, "value")


def store_bow_tie(links: DataFrame, output: str) -> DataFrame:
    """Write each page's bow-tie region to the ``regions`` table, and page counts to the ``sizes`` report."""
    require_absent(links.sparkSession, output, "regions", "sizes")
    regions = write_table(shape.bow_tie(graph.valid_edges(links)), f"{output}/regions")
    write_report(
        regions.groupBy(*aliased_columns(metric="region")).agg(
            *aliased_columns(value="double(count(*))")
        ),
        f"{output}/sizes",
    )
    return regions


def store_shards(links: DataFrame, output: str, shards: int = 8) -> DataFrame:
    """Partition the graph into balanced shards with few cut edges.

    Writes the page-to-shard ``assignment``, all ``edges`` partitioned by source shard, and a
    ``report`` of vertex, edge and cut edge counts per shard.
    """
    require_absent(links.sparkSession, output, "assignment", "edges", "report")
    edges = graph.valid_edges(links).drop("shard")
    assignment = write_table(partition_graph(edges, shards), f"{output}/assignment")
    source_shards = assignment.withColumnRenamed("id", "src")
    sharded_edges = salted_join(
        edges,
        source_shards.select("src", "shard"),
        ["src"],
        select_hot_keys(source_shards, ["src"], "out_degree"),
    )
    sharded_edges.write.partitionBy("shard").parquet(f"{output}/edges")
    shard_metrics = aliased_columns(
        vertices="count(*)", edges="sum(out_degree)", cut_edges="sum(cut_edges)"
    )
    write_table(assignment.groupBy("shard").agg(*shard_metrics), f"{output}/report")
    return assignment


def store_host_ranks(
    links: DataFrame,
    pages: DataFrame,
    output: str,
    steps: int = DEFAULT_STEPS,
    damping: float = DEFAULT_DAMPING,
) -> DataFrame:
    """Write the host graph to the ``host_links`` table and its PageRank to ``ranks``."""
    require_absent(links.sparkSession, output, "host_links", "ranks")
    host_links = write_table(
        hosts.build_host_graph(graph.valid_edges(links), hosts.get_page_hosts(pages)),
        f"{output}/host_links",
    )
    return write_table(
        hosts.host_pagerank(host_links, steps, damping), f"{output}/ranks"
    )


def sweep_damping(
    links: DataFrame,
    output: str,
    percents: Sequence[int] = (50, 70, 85, 95),
    baseline: int = 85,
    steps: int = DEFAULT_STEPS,
) -> DataFrame:
    """Write ``ranks`` with one column per damping factor, and return each one's distance from the baseline."""
    require_absent(links.sparkSession, output, "ranks")
    percents = sorted({*percents, baseline})
    ranks = write_table(
        variants.ranks_by_damping(graph.valid_edges(links), percents, steps),
        f"{output}/ranks",
    )
    return variants.damping_effects(ranks, percents, baseline)


def backfill_history(
    links: DataFrame,
    output: str,
    weeks: Sequence[date] | None = None,
    steps: int = DEFAULT_STEPS,
    damping: float = DEFAULT_DAMPING,
) -> DataFrame:
    """Write weekly rank snapshots to the ``history`` table, overwriting only the computed partitions."""
    table = PartitionedTable(links.sparkSession, f"{output}/history", "week_start")
    table.replace(
        variants.weekly_pagerank(graph.valid_edges(links), weeks, steps, damping)
    )
    return table.read()


def track_growth(links: DataFrame, output: str, delivery: int = 0) -> DataFrame:
    """Add a batch of links to the stored daily ``summaries`` and return the daily growth.

    Earlier batches are not reprocessed. ``delivery`` is the batch id; replaying a committed id is a no-op.
    """
    commit_log = CommitLog(links.sparkSession, f"{output}/summaries")
    if not commit_log.has(delivery):
        commit_log.add(
            delivery, sketches.build_daily_summaries(graph.valid_edges(links))
        )
    return sketches.estimate_graph_growth(commit_log.read(commit_log.commits()))


def store_paths(
    links: DataFrame,
    output: str,
    damping: float = DEFAULT_DAMPING,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write one complete random walk from each vertex to the ``paths`` table."""
    require_absent(links.sparkSession, output, "paths")
    paths = random_walk_paths(graph.valid_edges(links), damping=damping, seed=seed)
    return write_table(
        paths.selectExpr("id", "path", "size(path) - 1 AS hops"), f"{output}/paths"
    )


def store_embeddings(
    links: DataFrame, output: str, dimensions: int = 32, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Write one unit vector per vertex to the ``embeddings`` table, for page similarity search."""
    require_absent(links.sparkSession, output, "embeddings")
    return write_table(
        compute_walk_embeddings(graph.valid_edges(links), dimensions, seed=seed),
        f"{output}/embeddings",
    )
