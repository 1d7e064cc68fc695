"""Shared helpers for the text classifiers: bounded training samples and batch scoring."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.columns import aliased_columns
from linkrank.llm.batches import Batches, slice_batches
from linkrank.llm.columns import doc_id, select_id_and_text
from linkrank.llm.staging import StagingWorkspace
from linkrank.parameters import check_count
from linkrank.session import local_table


@dataclass(frozen=True)
class TrainingSample:
    """Full texts labelled 0 or 1. The weights average 1 and restore the original class proportions."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray

    @property
    def prior(self) -> float:
        """The Laplace-smoothed proportion of label 1, which is 0.5 for an empty sample."""
        return float((self.weights @ self.labels + 1) / (len(self.labels) + 2))


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int, seed: int
) -> TrainingSample:
    """Sample up to ``max_rows`` labelled documents and ``max_bytes`` of text, with half of each limit per label.

    ``labels`` is ``(doc_id, label)``. Rows with a null id or a label other than 0 or 1 are ignored,
    as are documents with conflicting labels. Documents are sampled by a hash of their id, and any that
    exceeds the remaining byte budget is skipped, never truncated.
    """
    check_count("max_rows", max_rows, 2)
    check_count("max_bytes", max_bytes, 2)
    valid_labels = (
        labels.select(doc_id(), F.col("label").cast("int").alias("label"))
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(*aliased_columns(label="min(label)", highest="max(label)"))
        .filter("label = highest")
        .join(docs.select(doc_id()), "doc_id", "left_semi")
        .select("doc_id", "label", *aliased_columns(draw=f"xxhash64({seed}L, doc_id)"))
    )
    with StagingWorkspace(docs.sparkSession) as work:
        saved_labels = work.save(valid_labels, positive="count_if(label = 1)")
        negative, positive = (
            saved_labels.frame.filter(f"label = {n}")
            .orderBy("draw")
            .limit(max_rows // 2)
            for n in (0, 1)
        )
        texts = select_id_and_text(docs).join(
            F.broadcast(negative.union(positive)), "doc_id"
        )
        candidates = work.save(
            texts.groupBy("draw", "label").agg(*aliased_columns(text="min(text)"))
        ).frame

        remaining_bytes = [max_bytes // 2] * 2
        selected_keys = []
        for sample_key, label, size in sorted(
            candidates.select("draw", "label", F.octet_length("text")).collect()
        ):
            if size <= remaining_bytes[label]:
                remaining_bytes[label] -= size
                selected_keys.append([sample_key])
        selected_keys_df = F.broadcast(
            local_table(docs.sparkSession, selected_keys, "draw long")
        )
        table = candidates.join(selected_keys_df, "draw").toArrow().sort_by("draw")

    sample_labels = table["label"].to_numpy()
    class_counts = np.array(
        [
            saved_labels.rows - saved_labels.metrics["positive"],
            saved_labels.metrics["positive"],
        ]
    )
    weights = (
        class_counts[sample_labels]
        / np.bincount(sample_labels, minlength=2)[sample_labels]
    )
    return TrainingSample(
        table["text"].combine_chunks(),
        sample_labels,
        weights * len(sample_labels) / max(weights.sum(), 1),
    )


def score_documents(
    docs: DataFrame, score_fn: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Return ``(doc_id, score, predicted)`` for every row. Only the text is passed to ``score_fn``."""

    def score_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": score_fn(batch["text"]).astype(np.float64),
                }
            )

    scored = select_id_and_text(docs).mapInArrow(
        score_batches, "doc_id long, score double"
    )
    return scored.select("*", *aliased_columns(predicted="int(score >= 0.5)"))
