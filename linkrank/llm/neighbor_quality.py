"""A k-nearest-neighbours (k-NN) classifier for document quality.

Documents are compared in a latent semantic space: hashed TF-IDF vectors, projected onto the top
singular vectors of the labelled sample. The features are words and word-shape bigrams, since
low-quality text differs from prose less in topic than in case, punctuation and repetition.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from linkrank.llm.batches import (
    Batches,
    to_code_points,
    in_repeated_window,
    mix64,
    lengths_to_offsets,
    slice_batches,
    split_words,
    hash_strings,
    window_hashes,
)
from linkrank.llm.columns import sanitize_text
from linkrank.llm.training import (
    TrainingSample,
    sample_labelled_documents,
    score_documents,
)
from linkrank.parameters import DEFAULT_SEED, check_count

WORD_TERMS, SHAPE_TERMS = 6144, 2048
NUM_TERMS = WORD_TERMS + SHAPE_TERMS
# Documents per dense block when computing projections and cosine similarities.
BLOCK_ROWS = 256
# Oversampling dimensions and power iterations for the randomized SVD.
OVERSAMPLING, POWER_STEPS = 16, 3
# Cosine similarities within this tolerance are treated as ties. It is well above rounding error.
TIE_TOLERANCE = 1e-5


class TermCounts:
    """A sparse document-term matrix of log-scaled, hashed term frequencies."""

    def __init__(self, texts: pa.Array):
        words = split_words(texts)
        word_terms = hash_strings(pc.utf8_lower(words.vocabulary)) % WORD_TERMS
        shapes = mix64(
            2 * _encode_word_shapes(words.vocabulary)[words.ids]
            + in_repeated_window(words, 3)
        )
        shape_terms = WORD_TERMS + (window_hashes(shapes, 2) >> 32) % SHAPE_TERMS
        same_document = words.owners[1:] == words.owners[:-1]
        flat_indices = [
            words.owners * NUM_TERMS + word_terms.view(np.int64)[words.ids],
            (words.owners[1:] * NUM_TERMS + shape_terms.view(np.int64))[same_document],
        ]
        self._cells, counts = np.unique(
            np.concatenate(flat_indices), return_counts=True
        )
        self._rows = len(texts)
        self._values = 1 + np.log(counts, dtype=np.float32)

    def document_counts(self) -> np.ndarray:
        return np.bincount(self._cells % NUM_TERMS, minlength=NUM_TERMS)

    def blocks(self, term_weights: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the weighted, L2-normalized rows as dense blocks."""
        for first_row in range(0, self._rows, BLOCK_ROWS):
            start, stop = np.searchsorted(
                self._cells,
                [first_row * NUM_TERMS, (first_row + BLOCK_ROWS) * NUM_TERMS],
            )
            rows, terms = np.divmod(
                self._cells[start:stop] - first_row * NUM_TERMS, NUM_TERMS
            )
            values = self._values[start:stop] * term_weights[terms]
            block = np.zeros(
                (min(BLOCK_ROWS, self._rows - first_row), NUM_TERMS), np.float32
            )
            block[rows, terms] = (
                values / np.sqrt(np.bincount(rows, values * values))[rows]
            )
            yield block


@dataclass(frozen=True)
class NeighborModel:
    """A fitted k-NN model: the latent projection and the training set's unit vectors, labels and weights."""

    term_weights: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    prior: float

    def score(self, texts: pa.Array, neighbors: int) -> np.ndarray:
        if not len(self.labels):
            return np.full(len(texts), self.prior)
        blocks = TermCounts(texts).blocks(self.term_weights)
        return np.concatenate(
            [
                self._vote(
                    _l2_normalize(block @ self.basis) @ self.vectors.T, neighbors
                )
                for block in blocks
            ]
        )

    def _vote(self, similarities: np.ndarray, neighbors: int) -> np.ndarray:
        kth = max(0, len(self.labels) - neighbors)
        cutoffs = np.maximum(
            np.partition(similarities, kth, axis=1)[:, kth] - TIE_TOLERANCE,
            TIE_TOLERANCE,
        )
        rows, neighbor_indices = np.divmod(
            np.flatnonzero(similarities >= cutoffs[:, None]), len(self.labels)
        )
        votes = similarities[rows, neighbor_indices] * self.weights[neighbor_indices]
        total_votes = np.bincount(rows, votes, len(similarities))
        positive_votes = np.bincount(
            rows, votes * self.labels[neighbor_indices], len(similarities)
        )
        return np.divide(
            positive_votes,
            total_votes,
            out=np.full(len(similarities), self.prior),
            where=total_votes > 0,
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    dimensions: int = 64,
    max_rows: int = 6_000,
    max_bytes: int = 24 << 20,
    seed: int = DEFAULT_SEED,
) -> NeighborModel:
    """Fit the classifier on ``(doc_id, label)`` rows, where 1 marks a high-quality document.

    Document frequencies are computed over all of ``docs``. The training set is a sample of at most
    ``max_rows`` labelled documents and ``max_bytes`` of text (see ``sample_labelled_documents``), so the
    model never exceeds ``max_rows + NUM_TERMS`` vectors of size ``dimensions``.
    """
    check_count("dimensions", dimensions, 1)
    return train(
        sample_labelled_documents(docs, labels, max_rows, max_bytes, seed),
        _compute_idf(docs),
        dimensions,
        seed,
    )


def score_quality(
    docs: DataFrame, model: NeighborModel, neighbors: int = 15
) -> DataFrame:
    """Return ``(doc_id, score, predicted)`` for each input row, predicting 1 for scores of at least 0.5.

    The model is broadcast, and each full text is compared with every training vector. Its score is the
    mean label of the nearest ``neighbors``, weighted by cosine similarity and including all ties at the
    cutoff. A text with no similar neighbour, such as a null or empty one, gets the prior: the smoothed
    fraction of positive labels, or 0.5 if there are no labels. Duplicate rows and null ids are preserved,
    and extra columns are ignored.
    """
    check_count("neighbors", neighbors, 1)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))
    return score_documents(
        docs,
        lambda texts: NeighborModel(**broadcast_model.value).score(texts, neighbors),
    )


def train(
    sample: TrainingSample,
    term_weights: np.ndarray,
    dimensions: int,
    seed: int = DEFAULT_SEED,
) -> NeighborModel:
    """Compute the top right singular vectors by subspace iteration and project the sample onto them."""
    term_counts = [
        TermCounts(batch["text"])
        for batch in slice_batches([pa.record_batch({"text": sample.texts})])
    ]

    def iter_blocks() -> Iterator[np.ndarray]:
        return (
            block
            for batch_counts in term_counts
            for block in batch_counts.blocks(term_weights)
        )

    basis = np.random.default_rng(seed).standard_normal(
        (NUM_TERMS, dimensions + OVERSAMPLING), np.float32
    )
    for _ in range(POWER_STEPS):
        basis = np.linalg.qr(
            sum(
                (block.T @ (block @ basis) for block in iter_blocks()),
                np.zeros_like(basis),
            )
        ).Q
    projected = np.concatenate([basis[:0], *(block @ basis for block in iter_blocks())])
    top_eigenvectors = np.linalg.eigh(projected.T @ projected).eigenvectors[
        :, -dimensions:
    ]
    vectors = _l2_normalize(projected @ top_eigenvectors)
    return NeighborModel(
        term_weights,
        basis @ top_eigenvectors,
        vectors,
        sample.labels,
        sample.weights,
        sample.prior,
    )


def _compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute smoothed inverse document frequencies. A sentinel term holds the total document count."""

    def count_document_frequencies(batches: Batches) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(NUM_TERMS + 1, np.int64)
        for batch in slice_batches(batches):
            totals += np.append(TermCounts(batch["text"]).document_counts(), len(batch))
        yield pa.record_batch(
            {"term": np.flatnonzero(totals), "documents": totals[totals > 0]}
        )

    partition_counts = docs.select(sanitize_text()).mapInArrow(
        count_document_frequencies, "term long, documents long"
    )
    frequencies = np.zeros(NUM_TERMS + 1)
    for term, doc_count in partition_counts.groupBy("term").sum("documents").collect():
        frequencies[term] = doc_count
    return (1 + np.log((1 + frequencies[-1]) / (1 + frequencies[:-1]))).astype(
        np.float32
    )


def _encode_word_shapes(words: pa.Array) -> np.ndarray:
    """Pack each word's first and last character class ("A", "a", "0" or the character itself) into an integer."""
    code_points, lengths = to_code_points(words)
    offsets = lengths_to_offsets(lengths)
    unique_points, inverse = np.unique(
        np.append(code_points, 0)[[offsets[:-1], offsets[1:] - 1]], return_inverse=True
    )
    char_classes = (
        "A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else c
        for c in map(chr, unique_points)
    )
    first, last = np.fromiter(map(ord, char_classes), np.int64)[inverse].reshape(2, -1)
    return first << 21 | last


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)
