"""Jobs that read edges from text files and write graphs and ranks.

Each job writes to a new ``output`` directory and returns its main result, read back from storage.
Malformed lines go to ``output/quarantine``; with ``strict``, the job fails on the first one instead.
"""

from pyspark.sql import DataFrame, SparkSession

from linkrank.operators.ranking import pagerank, static_pagerank
from linkrank.operators.walks import START_RULES, monte_carlo_pagerank
from linkrank.parameters import (
    DEFAULT_DAMPING,
    DEFAULT_SEED,
    DEFAULT_STEPS,
    DEFAULT_WALKS,
    check_choice,
    check_iteration_params,
    check_walk_params,
)
from linkrank.plans.workspace import write_table
from linkrank.sources import files
from linkrank.sources.edge_files import (
    audit_edge_files,
    read_edge_list,
    read_edges_tsv,
    read_lines,
    read_numbered_lines,
)
from linkrank.sources.labels import LabelDictionary, read_labeled_edges
from linkrank.sources.vector_files import read_ranks, write_ranks

READERS = {"tsv": read_edges_tsv, "list": read_edge_list}


def audit_files(spark: SparkSession, path: str) -> DataFrame:
    """Report the compatible loader and any line validation errors for each edge file."""
    return audit_edge_files(read_numbered_lines(spark, path))


def load_edges(
    spark: SparkSession,
    path: str,
    output: str,
    syntax: str = "tsv",
    strict: bool = False,
) -> DataFrame:
    """Load tab-separated (tsv) or whitespace-separated (list) edge files into the ``edges`` table."""
    check_choice("syntax", syntax, READERS)
    edges = READERS[syntax](spark, path, prepare_output(spark, output, strict, "edges"))
    return write_table(edges, f"{output}/edges")


def load_labeled_graph(
    spark: SparkSession, path: str, output: str, strict: bool = False
) -> DataFrame:
    """Load labeled edge files into the ``vertices`` and ``edges`` tables, assigning integer ids."""
    graph = read_labeled_edges(
        spark, path, prepare_output(spark, output, strict, "vertices", "edges")
    )
    write_table(graph.vertices, f"{output}/vertices")
    return write_table(graph.edges, f"{output}/edges")


def update_dictionary(spark: SparkSession, path: str, store: str) -> DataFrame:
    """Incrementally update a stored label dictionary from labeled edge files."""
    dictionary = LabelDictionary(spark, store)
    dictionary.add(read_lines(spark, path))
    return dictionary.read()


def power_rank(
    spark: SparkSession,
    path: str,
    output: str,
    steps: int = DEFAULT_STEPS,
    damping: float = DEFAULT_DAMPING,
    strict: bool = False,
    single_file: bool = False,
) -> DataFrame:
    """Run power iteration PageRank on TSV edge files and write ``ranks`` as (id,value) lines."""
    check_iteration_params(steps, damping)
    edges = read_edges_tsv(spark, path, prepare_output(spark, output, strict, "ranks"))
    return _export_ranks(
        pagerank(edges, steps=steps, damping=damping), output, single_file
    )


def static_rank(
    spark: SparkSession,
    path: str,
    output: str,
    steps: int = DEFAULT_STEPS,
    damping: float = DEFAULT_DAMPING,
    strict: bool = False,
    single_file: bool = False,
) -> DataFrame:
    """Run static PageRank on edge lists and write ``ranks`` as (id,value) lines."""
    check_iteration_params(steps, damping)
    edges = read_edge_list(spark, path, prepare_output(spark, output, strict, "ranks"))
    return _export_ranks(
        static_pagerank(edges, steps=steps, damping=damping), output, single_file
    )


def monte_carlo_rank(
    spark: SparkSession,
    path: str,
    output: str,
    walks: int = DEFAULT_WALKS,
    damping: float = DEFAULT_DAMPING,
    seed: int = DEFAULT_SEED,
    start_rule: str = "once",
    max_hops: int | None = None,
    strict: bool = False,
    single_file: bool = False,
) -> DataFrame:
    """Run Monte Carlo PageRank on edge lists; write ``ranks`` as (id,value) lines and the ``visits`` table."""
    check_walk_params(walks, damping, max_hops)
    check_choice("start_rule", start_rule, START_RULES)
    edges = read_edge_list(
        spark, path, prepare_output(spark, output, strict, "ranks", "visits")
    )
    visits = monte_carlo_pagerank(
        edges,
        walks=walks,
        damping=damping,
        seed=seed,
        start_rule=start_rule,
        max_hops=max_hops,
    )
    _export_ranks(visits, output, single_file)
    return write_table(visits, f"{output}/visits")


def labeled_rank(
    spark: SparkSession,
    path: str,
    output: str,
    steps: int = DEFAULT_STEPS,
    damping: float = DEFAULT_DAMPING,
    strict: bool = False,
) -> DataFrame:
    """Run static PageRank on labeled edge files and write the ``ranks`` table keyed by label."""
    check_iteration_params(steps, damping)
    graph = read_labeled_edges(
        spark, path, prepare_output(spark, output, strict, "ranks")
    )
    ranks = static_pagerank(graph.edges, steps=steps, damping=damping)
    return write_table(
        ranks.join(graph.vertices, "id").select("label", "value"), f"{output}/ranks"
    )


def prepare_output(
    spark: SparkSession, output: str, strict: bool, *output_names: str
) -> str | None:
    """Check that the outputs do not already exist, and return the quarantine path (None if ``strict``)."""
    files.require_absent(spark, output, *output_names, "quarantine")
    return None if strict else f"{output}/quarantine"


def _export_ranks(ranks: DataFrame, output: str, single_file: bool) -> DataFrame:
    write_ranks(ranks, f"{output}/ranks", single_file=single_file)
    return read_ranks(ranks.sparkSession, f"{output}/ranks")
