"""Link analysis on Spark: load a graph, rank its vertices, and compare rankings.

The most commonly used operators are re-exported here. Jobs that read and write storage are in
``linkrank.jobs`` and ``linkrank.streaming``, and machine learning models are in ``linkrank.learning``.
"""

from linkrank.operators.components import strong_components, weak_components
from linkrank.operators.graph import (
    build_graph,
    dangling_vertices,
    graph_summary,
    out_degrees,
    out_neighbors,
    transition_matrix,
    valid_edges,
    vertex_count,
    vertices,
)
from linkrank.operators.ranking import (
    dangling_mass,
    pagerank,
    pagerank_step,
    pagerank_until_converged,
    settled_pagerank,
    static_pagerank,
    uniform_ranks,
)
from linkrank.operators.reports import top_ranks
from linkrank.operators.spectral import hubs_and_authorities
from linkrank.operators.vectors import (
    l2_distance,
    l2_norm,
    linf_distance,
    linf_norm,
    vector_add,
    vector_matrix_product,
    vector_normalize,
    vector_scale,
)
from linkrank.sources.edge_files import read_edge_list, read_edges_tsv
from linkrank.sources.labels import read_labeled_edges
from linkrank.sources.vector_files import read_ranks, write_ranks, write_report

__all__ = [
    "build_graph",
    "dangling_mass",
    "dangling_vertices",
    "graph_summary",
    "hubs_and_authorities",
    "l2_distance",
    "l2_norm",
    "linf_distance",
    "linf_norm",
    "out_degrees",
    "out_neighbors",
    "pagerank",
    "pagerank_step",
    "pagerank_until_converged",
    "read_edge_list",
    "read_edges_tsv",
    "read_labeled_edges",
    "read_ranks",
    "settled_pagerank",
    "static_pagerank",
    "strong_components",
    "top_ranks",
    "transition_matrix",
    "uniform_ranks",
    "valid_edges",
    "vector_add",
    "vector_matrix_product",
    "vector_normalize",
    "vector_scale",
    "vertex_count",
    "vertices",
    "weak_components",
    "write_ranks",
    "write_report",
]
