"""A bag-of-subwords toxicity classifier.

Each text is represented by the mean embedding of its words and their character n-grams, which feeds a
softmax layer (after Joulin et al., "Bag of tricks for efficient text classification", 2017). An unseen
misspelling of an insult still shares most of its n-grams with the correct spelling.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from linkrank.llm.batches import (
    to_code_points,
    mix64,
    lengths_to_segment_ids,
    split_words,
    hash_strings,
    window_hashes,
)
from linkrank.llm.training import (
    TrainingSample,
    sample_labelled_documents,
    score_documents,
)
from linkrank.parameters import DEFAULT_SEED

NGRAM_SIZES = (3, 4, 5)
BUCKET_BITS = 18
DIMENSIONS = 8

STEPS = 150
LEARNING_RATE = 0.05
# Minimum likelihood-ratio (G-test) statistic for a subword to be trained. Other embeddings stay zero.
MIN_EVIDENCE = 15
# Adam's decay rates for the first and second moments of the gradient.
ADAM_BETAS = (0.9, 0.99)


class SubwordBags:
    """A matrix of relative subword frequencies per text, stored as sparse text-word and word-subword factors."""

    def __init__(self, texts: pa.Array):
        words = split_words(pc.utf8_lower(texts))
        self._texts = len(texts)
        self._kinds = len(words.vocabulary)
        self._holders, self._buckets = _hash_subwords(words.vocabulary)
        self.sizes = words.total(np.bincount(self._holders, minlength=self._kinds))
        flat_indices, counts = np.unique(
            words.owners * self._kinds + words.ids, return_counts=True
        )
        self._owners, self._words = np.divmod(flat_indices, max(self._kinds, 1))
        self._shares = counts / self.sizes[self._owners]

    def average(self, per_bucket: np.ndarray) -> np.ndarray:
        """Return the mean of the per-bucket values over each text's subwords."""
        per_word = np.bincount(self._holders, per_bucket[self._buckets], self._kinds)
        return np.bincount(
            self._owners, per_word[self._words] * self._shares, self._texts
        )

    def spread(self, per_text: np.ndarray) -> np.ndarray:
        """Distribute each text's value across its subwords. This is the transpose of ``average``."""
        per_word = np.bincount(
            self._words, per_text[self._owners] * self._shares, self._kinds
        )
        return np.bincount(self._buckets, per_word[self._holders], 1 << BUCKET_BITS)

    def occurrences(self, text_mask: np.ndarray) -> np.ndarray:
        """Count each subword's occurrences in the selected texts, counting a word once per text."""
        per_word = np.bincount(self._words, text_mask[self._owners], self._kinds)
        return np.bincount(self._buckets, per_word[self._holders], 1 << BUCKET_BITS)

    def narrow(self, buckets: np.ndarray) -> None:
        """Drop all columns except ``buckets`` to speed up matrix products."""
        is_selected = np.isin(self._buckets, buckets)
        self._holders, self._buckets = (
            self._holders[is_selected],
            self._buckets[is_selected],
        )
        is_used = np.isin(self._words, self._holders)
        self._owners, self._words, self._shares = (
            self._owners[is_used],
            self._words[is_used],
            self._shares[is_used],
        )


@dataclass(frozen=True)
class SubwordModel:
    """Hashed subword embeddings and a softmax layer that maps their mean to labels 0 and 1."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    prior: float

    def probabilities(self, bags: SubwordBags) -> np.ndarray:
        """Return the probability of label 1. It depends only on the logit difference, which is linear."""
        log_odds = (
            bags.average(self.embeddings @ (self.output[1] - self.output[0]))
            + self.bias[1]
            - self.bias[0]
        )
        return (1 + np.tanh(log_odds / 2)) / 2

    def score(self, texts: pa.Array) -> np.ndarray:
        bags = SubwordBags(texts)
        return np.where(bags.sizes > 0, self.probabilities(bags), self.prior)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 12_000,
    max_bytes: int = 16 << 20,
    seed: int = DEFAULT_SEED,
) -> SubwordModel:
    """Train a classifier from ``(doc_id, label)`` rows, where 1 marks a toxic document.

    Training runs on the driver, on a sample of at most ``max_rows`` documents and ``max_bytes`` of
    text; see ``sample_labelled_documents``. Unless both labels occur, every text scores the smoothed
    prior of label 1, which is 0.5 when there are no labels.
    """
    return train(
        sample_labelled_documents(docs, labels, max_rows, max_bytes, seed), seed
    )


def score_toxicity(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """Return ``(doc_id, score, predicted)`` for each input row, predicting 1 for scores of at least 0.5.

    The score is computed from the full text only. A null text or one without words scores the prior
    of the toxic label. Duplicate rows and null ids pass through; extra columns are ignored.
    """
    return score_documents(docs, model.score)


def train(sample: TrainingSample, seed: int = DEFAULT_SEED) -> SubwordModel:
    """Jointly fit the embeddings and softmax layer with full-batch Adam on the cross-entropy loss."""
    embeddings = np.zeros((1 << BUCKET_BITS, DIMENSIONS), np.float32)
    output = np.random.default_rng(seed).normal(size=(2, DIMENSIONS)).astype(np.float32)
    model = SubwordModel(
        embeddings, output, np.log([1 - sample.prior, sample.prior]), sample.prior
    )
    if len(set(sample.labels)) < 2:
        return model

    bags = SubwordBags(sample.texts)
    signs = np.array([-1, 1])
    selected_buckets, log_ratios = _select_discriminative_subwords(bags, sample.labels)
    bags.narrow(selected_buckets)
    learning_rates = (
        LEARNING_RATE * log_ratios[:, None] ** 2,
        LEARNING_RATE,
        LEARNING_RATE,
    )
    embedding_optimizer, output_optimizer, bias_optimizer = map(_Adam, learning_rates)
    for _ in range(STEPS):
        errors = (
            (model.probabilities(bags) - sample.labels)
            * sample.weights
            / len(sample.labels)
        )
        bucket_gradients = bags.spread(errors)[selected_buckets]
        selected_embeddings = embeddings[selected_buckets]
        embeddings[selected_buckets] -= embedding_optimizer.step(
            np.outer(bucket_gradients, output[1] - output[0])
        )
        output -= output_optimizer.step(
            np.outer(signs, bucket_gradients @ selected_embeddings)
        )
        model.bias[:] -= bias_optimizer.step(signs * errors.sum())
    return model


def _select_discriminative_subwords(
    bags: SubwordBags, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets whose frequency depends on the label, and their absolute log frequency ratios.

    A few insults contribute little to a long text's mean. A higher learning rate for high-ratio buckets
    lets the model pick them up before it overfits the sample on the many common subwords.
    """
    counts = np.array([bags.occurrences(labels == label) for label in (0, 1)])
    class_fractions = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    pmi = np.log(
        (counts + class_fractions) / (class_fractions * (counts.sum(axis=0) + 1))
    )
    selected_buckets = np.flatnonzero(2 * (counts * pmi).sum(axis=0) >= MIN_EVIDENCE)
    return selected_buckets, np.abs(pmi[1] - pmi[0])[selected_buckets]


class _Adam:
    def __init__(self, rate: float | np.ndarray):
        self._rate = rate
        self._steps = 0
        self._mean = 0.0
        self._square = 0.0

    def step(self, gradient: np.ndarray) -> np.ndarray:
        """Update the moment estimates and return the amount to subtract from the parameters."""
        self._steps += 1
        self._mean += (1 - ADAM_BETAS[0]) * (gradient - self._mean)
        self._square += (1 - ADAM_BETAS[1]) * (gradient * gradient - self._square)
        scale = np.sqrt(self._square / (1 - ADAM_BETAS[1] ** self._steps)) + 1e-10
        return self._rate * self._mean / (1 - ADAM_BETAS[0] ** self._steps) / scale


def _hash_subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash bucket of each word and of each n-gram of the space-padded word."""
    space = pa.scalar(" ", words.type)
    separator = pa.scalar("", words.type)
    code_points, lengths = to_code_points(
        pc.binary_join_element_wise(space, words, space, separator)
    )
    char_word_ids = lengths_to_segment_ids(lengths)
    char_hashes = mix64(code_points)
    word_ids = [np.arange(len(words))]
    hashes = [hash_strings(words)]
    for size in NGRAM_SIZES:
        ngram_starts = np.flatnonzero(
            char_word_ids[: 1 - size] == char_word_ids[size - 1 :]
        )
        word_ids.append(char_word_ids[ngram_starts])
        hashes.append(window_hashes(char_hashes, size)[ngram_starts])
    return np.concatenate(word_ids), (
        np.concatenate(hashes) >> (64 - BUCKET_BITS)
    ).view(np.int64)
