"""Low-dimensional page embeddings in which pages that co-occur on random walks are close together.

Each page is initialized with a random vector and repeatedly moved halfway towards its neighbors. The
result is a random projection of the distribution of short walks from the page (Chen et al., "Fast and
Accurate Network Embeddings via Very Sparse Random Projection", 2019). Unlike skip-gram training,
this needs no model on any single machine, only one pass over the links per step.
"""

from itertools import chain, pairwise

import numpy as np
from pyspark.sql import DataFrame

from linkrank.functions import draws
from linkrank.functions.arrays import hash_keys, uniform_from_hashes
from linkrank.functions.columns import aliased_columns
from linkrank.operators.graph import to_undirected
from linkrank.parameters import DEFAULT_SEED, check_count
from linkrank.plans.blocks import (
    STATE_ADDRESS,
    accumulate_partial_sums,
    send_partial_sums,
)
from linkrank.plans.layout import LinkGraph
from linkrank.plans.workspace import IterationState, Workspace

# Number of links per batch when generating the initial random vectors of their targets.
LINK_BATCH_SIZE = 20_000


def compute_walk_embeddings(
    edges: DataFrame, dimensions: int = 32, steps: int = 3, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return ``(id, embedding)`` for every vertex, with L2-normalized embeddings."""
    check_count("dimensions", dimensions, 2)
    check_count("steps", steps, 1)
    vector_cols = [f"x{dim}" for dim in range(dimensions)]
    with Workspace(edges.sparkSession) as work:
        graph = LinkGraph(work, to_undirected(edges))
        embedding_expr = f"array({', '.join(vector_cols)}) AS embedding"
        if graph.suits_blocks:
            return work.result(
                _propagate_in_blocks(graph, vector_cols, steps, seed).selectExpr(
                    "id", embedding_expr
                )
            )
        init_exprs = {
            column: f"{draws.uniform(seed, 'id', dim)} - 0.5D"
            for dim, column in enumerate(vector_cols)
        }
        vectors = _l2_normalize(
            graph.vertices.select("id", *aliased_columns(**init_exprs)), vector_cols
        )
        state = IterationState(work)
        for _ in range(steps):
            vectors = state.advance(vectors, 2).frame
            sum_exprs = {f"pull_{column}": f"sum({column})" for column in vector_cols}
            aggregated = _l2_normalize(
                graph.forward.deliver(vectors, vectors, **sum_exprs), list(sum_exprs)
            )
            updated = aggregated.selectExpr(
                "id",
                *[f"{column} + pull_{column} AS {column}" for column in vector_cols],
            )
            vectors = _l2_normalize(updated, vector_cols)
        return work.result(vectors.selectExpr("id", embedding_expr))


def _propagate_in_blocks(
    graph: LinkGraph, vector_cols: list[str], steps: int, seed: int
) -> DataFrame:
    """Propagate embeddings over a large graph, exchanging vectors between blocks at single precision.

    The first step needs no messages: links are symmetric, and a neighbor's initial vector is derived from its id.
    """
    blocks, batch_size = graph.blocks, LINK_BATCH_SIZE
    seed_hash = np.int64(graph.session.sql(f"SELECT {draws.token(seed)}").first()[0])

    def normalize_in_place(vectors):
        vectors /= np.sqrt(np.einsum("ij,ij->j", vectors, vectors))
        return vectors

    def init_vectors(ids):
        id_hashes = hash_keys(ids, seed_hash)
        return normalize_in_place(
            np.array(
                [
                    uniform_from_hashes(hash_keys(np.int32([dim]), id_hashes)) - 0.5
                    for dim in range(len(vector_cols))
                ]
            )
        )

    def accumulate_initial_sums(links, neighbor_sums):
        for (start, stop), offset in zip(
            pairwise(links["link_cuts"]), links["target_cuts"]
        ):
            for batch_start in range(start, stop, batch_size):
                batch = slice(batch_start, min(batch_start + batch_size, stop))
                sources = links["sources"][batch].astype(np.intp)
                entries = links["entries"][batch].astype(np.intp)
                target_vectors = init_vectors(
                    links["targets"][offset + entries[0] : offset + entries[-1] + 1]
                )
                for dim_sums, coordinates in zip(neighbor_sums, target_vectors):
                    np.add.at(dim_sums, sources, coordinates[entries - entries[0]])

    def make_step(is_first: bool, is_last: bool):
        def update_block(_block, note, mail, links):
            neighbor_sums = np.zeros((len(vector_cols), len(links["id"])))
            if is_first:
                accumulate_initial_sums(links, neighbor_sums)
            for sender, sums in mail:
                accumulate_partial_sums(
                    links, sender, sums, dict(zip(vector_cols, neighbor_sums))
                )
            for dim_sums, coordinates in zip(
                normalize_in_place(neighbor_sums),
                init_vectors(links["id"]) if is_first else note.values(),
            ):
                dim_sums += coordinates
            vectors = dict(zip(vector_cols, normalize_in_place(neighbor_sums)))
            if is_last:
                yield STATE_ADDRESS, {"id": links["id"], **vectors}
            else:
                for receiver, sums in chain(
                    send_partial_sums(links, vectors, {}), [(STATE_ADDRESS, vectors)]
                ):
                    yield receiver, {
                        column: sums[column].astype(np.float32)
                        for column in vector_cols
                    }

        return update_block

    links = blocks.arrange(
        lambda block_links: {
            name: array
            for name, array in block_links.items()
            if name != "weight_weight"
        }
    )
    messages = blocks.ids
    for step in range(steps):
        messages = blocks.exchange(
            messages, make_step(step == 0, step == steps - 1), links
        )
    return blocks.rows(
        messages,
        ", ".join(["id long", *[f"{column} double" for column in vector_cols]]),
    )


def _l2_normalize(df: DataFrame, vector_cols: list[str]) -> DataFrame:
    norm_expr = f"sqrt({' + '.join(f'{column} * {column}' for column in vector_cols)}) AS length"
    columns = [
        f"{column} / length AS {column}" if column in vector_cols else column
        for column in df.columns
    ]
    return df.selectExpr("*", norm_expr).selectExpr(*columns)
