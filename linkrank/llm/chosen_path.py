"""Parameters and executor-side Arrow functions for a chosen-path set similarity join.

Based on Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join", 2018.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from linkrank.llm.batches import (
    Batches,
    to_binary_array,
    iter_chunk_bounds,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    expand_ranges,
    is_run_start,
    runs,
    slice_batches,
    split_words,
    rebatch_by_key,
    window_hashes,
)

# Tree levels expanded per pass. In a large corpus nearly every document shares one token with
# another, so checking the nodes after every level would mostly find random collisions.
STRIDE = 2
# Maximum tree depth. Nodes at this depth are compared exhaustively regardless of size.
MAX_DEPTH = 24
# One-byte MinHash values per sketch, used to filter a node's pairs before fetching their full sets.
SKETCH_SIZE = 128
# Fraction of the false negative budget allocated to the sketch filter; the trees get the rest.
SKETCH_MISS_FRACTION = 0.1
# Approximate number of shingles per chunk of documents. A task compares two chunks at a time.
TILE_SHINGLES = 500_000
# Maximum number of cells in a temporary matrix.
MAX_MATRIX_CELLS = 4_000_000


@dataclass(frozen=True)
class ChosenPath:
    """Similarity search for pairs of texts whose shingle sets meet a Jaccard threshold."""

    threshold: float
    shingle_words: int
    recall: float
    seed: int

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and self.shingle_words >= 1
        ):
            raise ValueError(
                f"need 0 < threshold <= 1, 0 < recall < 1 and shingle_words >= 1, got {self}"
            )

    def branches(self, depth: int) -> float:
        """Return the mean branching factor (MinHash tokens per node) at ``depth``.

        With a factor of ``1 / threshold``, a pair at the threshold shares one path on average.
        The extra margin decays with depth, so it adds only linearly many paths.
        """
        max_branches = math.ceil(1.5 / self.threshold)
        return (
            max_branches
            if depth < STRIDE
            else min(max_branches, (depth + 1) / depth / self.threshold)
        )

    @property
    def trees(self) -> int:
        """Number of independent trees needed for the target recall, even for pairs that reach ``MAX_DEPTH``."""
        miss_prob = 0.0
        for depth in reversed(range(MAX_DEPTH)):
            int_part, frac_part = divmod(self.branches(depth), 1)
            branch_miss_prob = 1 - self.threshold * (1 - miss_prob)
            miss_prob = branch_miss_prob**int_part * (
                1 - frac_part * (1 - branch_miss_prob)
            )
        return (
            math.ceil(
                math.log((1 - self.recall) * (1 - SKETCH_MISS_FRACTION), miss_prob)
            )
            if miss_prob
            else 1
        )

    @property
    def min_agreement(self) -> int:
        """Minimum number of matching sketch bytes, which a pair at the threshold reaches with high probability."""
        binomial_pmf = (
            math.comb(SKETCH_SIZE, k)
            * self.threshold**k
            * (1 - self.threshold) ** (SKETCH_SIZE - k)
            for k in range(SKETCH_SIZE + 1)
        )
        return sum(
            cdf <= (1 - self.recall) * SKETCH_MISS_FRACTION
            for cdf in accumulate(binomial_pmf)
        )

    def summarize(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Compute each text's shingle count, set digest, sketch and tree nodes at depth ``STRIDE``."""
        path_counts = [
            self.trees * self.branches(0) ** depth for depth in range(1, STRIDE + 1)
        ]
        hash_seeds = mix64(
            mix64(np.array([self.seed]))
            + np.arange(sum(path_counts) + SKETCH_SIZE, dtype=np.uint64)
        )
        for batch in slice_batches(batches):
            sets = build_shingle_sets(batch["text"], self.shingle_words)
            nodes, *level_tokens, sketches = np.split(
                mix64(_compute_minhashes(sets, hash_seeds) + hash_seeds),
                np.cumsum(path_counts),
                axis=1,
            )
            for tokens in level_tokens:
                nodes = mix64(np.tile(nodes, self.branches(0))) + tokens
            row_offsets = np.arange(len(sets) + 1)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_hash": batch["text_hash"],
                    "n_shingles": np.fromiter(map(len, sets), np.int64),
                    "digest": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
                    "sketch": to_binary_array(
                        sketches.astype(np.uint8).ravel(), row_offsets * SKETCH_SIZE
                    ),
                    "nodes": to_list_array(
                        nodes.ravel().view(np.int64), row_offsets * path_counts[-1]
                    ),
                }
            )

    def list_shingles(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield each text's full shingle set, skipping empty sets."""
        for batch in slice_batches(batches):
            sets = build_shingle_sets(batch["text"], self.shingle_words)
            sizes = np.fromiter(map(len, sets), np.int64)
            shingles = to_list_array(
                np.concatenate(sets).view(np.int64), lengths_to_offsets(sizes)
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "shingles": shingles}
            ).filter(sizes > 0)

    def screen(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Compare sketches pairwise within each block and yield tiles of candidates for exact verification."""
        min_matches = self.min_agreement
        for batch in rebatch_by_key(batches, "block"):
            ids = batch["doc_id"].to_numpy()
            sizes = batch["n_shingles"].to_numpy()
            settled = batch["settled"].to_numpy(zero_copy_only=False)
            sketches = flatten_bytes(batch["sketch"])[0].reshape(-1, SKETCH_SIZE)
            tiles, block_starts = [], []
            for start, stop in runs(batch["block"].to_numpy()):
                is_candidate = (
                    _count_sketch_matches(sketches[start:stop]) >= min_matches
                )
                if np.count_nonzero(is_candidate) == len(is_candidate):
                    continue
                is_candidate &= ~np.outer(settled[start:stop], settled[start:stop])
                labels = _label_components(is_candidate)
                for label in np.flatnonzero(np.bincount(labels) > 1):
                    rows = start + np.flatnonzero(labels == label)
                    for tile in _build_tiles(ids[rows], sizes[rows]):
                        tiles.append(tile)
                        block_starts.append(start)
            if tiles:
                members = pa.array(tiles, pa.list_(pa.int64()))
                yield batch.select(["pivot", "whole_node"]).take(
                    block_starts
                ).append_column("members", members)

    def confirm(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Check exact Jaccard similarity within each tile and link documents to their component's representative.

        The representative is the pivot if the component contains it. A tile of n documents yields fewer than n edges.
        """
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()
        )
        for batch in rebatch_by_key(batches, "tile"):
            ids = batch["doc_id"].to_numpy()
            is_pivot = batch["is_pivot"].to_numpy(zero_copy_only=False)
            shingles, offsets = flatten_lists(batch["shingles"])
            shingles = shingles.to_numpy()
            representatives = np.empty_like(ids)
            for start, stop in runs(batch["tile"].to_numpy()):
                sizes = np.diff(offsets[start : stop + 1])
                intersections = _compute_intersection_sizes(
                    shingles[offsets[start] : offsets[stop]], sizes
                )
                labels = _label_components(
                    denominator * intersections
                    >= numerator * (sizes[:, None] + sizes - intersections)
                )
                for pivot in np.flatnonzero(is_pivot[start:stop]):
                    labels[labels == labels[pivot]] = pivot
                representatives[start:stop] = ids[start + labels]
            yield pa.record_batch({"src": ids, "dst": representatives}).filter(
                ids != representatives
            )

    def descend(self, batches: Batches, depth: int) -> Iterator[pa.RecordBatch]:
        """Route each document ``STRIDE`` levels down from ``places``, its current nodes at ``depth``.

        A node's hash determines whether its branching factor rounds up or down. On each branch, the
        document's MinHash token selects the child node.
        """
        for batch in batches:
            shingles, set_offsets = flatten_lists(batch["shingles"])
            sets = np.split(shingles.to_numpy().view(np.uint64), set_offsets[1:-1])
            places, offsets = flatten_lists(batch["places"])
            nodes, doc_indices = places.field("node").to_numpy().view(
                np.uint64
            ), lengths_to_segment_ids(np.diff(offsets))
            source_indices = np.arange(len(places))
            for level in range(depth, depth + STRIDE):
                counts = (self.branches(level) + (nodes >> 32) / 2**32).astype(np.int64)
                branch_seeds = mix64(
                    np.repeat(mix64(nodes), counts)
                    + expand_ranges(np.zeros_like(counts), counts).view(np.uint64)
                )
                source_indices = np.repeat(source_indices, counts)
                tokens = [
                    (sets[i] * multiplier).min()
                    for i, multiplier in zip(
                        doc_indices[source_indices], branch_seeds | 1
                    )
                ]
                nodes = mix64(np.array(tokens, np.uint64) + branch_seeds)
            ids = batch["doc_id"].take(doc_indices[source_indices])
            anchors = places.field("anchor").take(source_indices)
            yield pa.record_batch(
                {"doc_id": ids, "node": nodes.view(np.int64), "anchor": anchors}
            )


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    A text with fewer than ``width`` words produces a single shingle, or none if it has no words.
    """
    words = split_words(pc.ascii_lower(texts))
    pad_width = width - 1
    padded = np.zeros(len(words.ids) + pad_width * len(texts), np.uint64)
    padded[np.arange(len(words.ids)) + pad_width * words.owners] = words.hashes()
    shingles = mix64(window_hashes(padded, width))
    sizes = np.maximum(words.counts - pad_width, words.counts > 0)
    sorted_shingles = (
        np.sort(shingles[start : start + size])
        for start, size in zip(lengths_to_offsets(words.counts + pad_width), sizes)
    )
    return [values[is_run_start(values)] for values in sorted_shingles]


def _compute_minhashes(sets: list[np.ndarray], hash_seeds: np.ndarray) -> np.ndarray:
    """Compute each set's MinHash signature with one multiplicative hash per seed. Empty sets get zeros."""
    sizes = np.fromiter(map(len, sets), np.int64)
    non_empty = np.flatnonzero(sizes)
    values = np.concatenate(sets)
    starts = lengths_to_offsets(sizes)[non_empty]
    hashed = np.empty_like(values)
    minhashes = np.zeros((len(sets), len(hash_seeds)), np.uint64)
    for column, multiplier in enumerate(hash_seeds | 1):
        minhashes[non_empty, column] = np.minimum.reduceat(
            np.multiply(values, multiplier, out=hashed), starts
        )
    return minhashes


def _count_sketch_matches(sketches: np.ndarray) -> np.ndarray:
    """Count the matching bytes for every pair of sketches."""
    chunk_size = max(1, MAX_MATRIX_CELLS // sketches.size)
    matches = (
        sketches[start : start + chunk_size, None] == sketches
        for start in range(0, len(sketches), chunk_size)
    )
    return np.concatenate(
        [
            np.bitwise_count(chunk.view(np.uint64)).sum(axis=2, dtype=np.uint8)
            for chunk in matches
        ]
    )


def _compute_intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise set intersection sizes by multiplying incidence matrices."""
    order = np.argsort(shingles)
    set_indices = lengths_to_segment_ids(sizes)[order]
    columns = np.cumsum(is_run_start(shingles[order]))
    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    for start, stop in runs(columns // max(1, MAX_MATRIX_CELLS // len(sizes))):
        incidence = np.zeros(
            (len(sizes), columns[stop - 1] - columns[start] + 1), np.float32
        )
        incidence[set_indices[start:stop], columns[start:stop] - columns[start]] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with the lowest row index in its connected component."""
    labels = np.arange(len(adjacency), dtype=np.int32)
    while True:
        min_labels = np.minimum(
            labels, np.where(adjacency, labels, len(adjacency)).min(axis=1)
        )
        if (min_labels == labels).all():
            return labels
        labels = min_labels[min_labels]


def _build_tiles(ids: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """Group documents into tiles of bounded shingle count so that every pair shares at least one tile."""
    if sizes.sum() <= 2 * TILE_SHINGLES:
        return [ids]
    chunks = [
        ids[start:stop] for start, stop in iter_chunk_bounds(sizes, TILE_SHINGLES)
    ]
    return [np.concatenate(pair) for pair in combinations(chunks, 2)] or chunks
