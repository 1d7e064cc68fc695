import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pytest import approx

from linkrank.llm import queries
from linkrank.llm.neighbor_quality import TermCounts, fit_quality, score_quality
from linkrank.llm.toxicity import fit_toxicity, score_toxicity
from linkrank.llm.training import sample_labelled_documents
from linkrank.session import local_table
from tests.llm.support import (
    collect_by_id,
    documents,
    generate_text,
    read_sample_column,
)

CLASSIFIERS = [(fit_toxicity, score_toxicity), (fit_quality, score_quality)]
QUERIES = [
    (queries.subword_toxicity, "toxic", 5, 0),
    (queries.neighbor_quality, "quality", 3, 1),
]


def label_table(spark, rows):
    return local_table(spark, list(rows), "doc_id long, label int")


@pytest.mark.parametrize("query, label, folds, fold", QUERIES)
def test_holdout_accuracy(spark, data_dir, query, label, folds, fold):
    sample_dir = data_dir / "sf0.1"
    actual = collect_by_id(
        query(spark, str(sample_dir)), "held_out", "score", "predicted"
    )
    assert actual.keys() == read_sample_column(sample_dir).keys()
    for doc_id, (held_out, score, predicted) in actual.items():
        assert held_out == (zlib.crc32(str(doc_id).encode()) % folds == fold)
        assert 0 <= score <= 1 and predicted == (score >= 0.5)
    holdout_pairs = [
        (true_label, actual[doc_id][2])
        for doc_id, true_label in read_sample_column(
            sample_dir, "labels", label
        ).items()
        if actual[doc_id][0]
    ]
    for target_class in (0, 1):
        assert (
            np.mean(
                [
                    predicted == target_class
                    for true_label, predicted in holdout_pairs
                    if true_label == target_class
                ]
            )
            > 0.9
        )


@pytest.mark.parametrize("query, label, folds, fold", QUERIES)
def test_holdout_labels_do_not_leak_into_scores(
    spark, data_dir, tmp_path, query, label, folds, fold
):
    sample_dir = data_dir / "sf0.001"
    labels = read_sample_column(sample_dir, "labels", label)
    flipped_labels = [
        value ^ (zlib.crc32(str(doc_id).encode()) % folds == fold)
        for doc_id, value in labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(labels), label: flipped_labels}),
        tmp_path / "labels.parquet",
    )
    texts_only = pq.read_table(
        sample_dir / "documents.parquet", columns=["doc_id", "text"]
    )
    pq.write_table(texts_only, tmp_path / "documents.parquet")
    assert collect_by_id(query(spark, str(tmp_path)), "score") == approx(
        collect_by_id(query(spark, str(sample_dir)), "score")
    )


def test_toxicity_model_detects_unseen_misspellings_via_subwords(spark):
    # The insult is made up for this test.
    texts = [
        f"{generate_text(n, 20)} {'blargflumph' * (n % 2)} {generate_text(-n, 20)}"
        for n in range(200)
    ]
    model = fit_toxicity(
        documents(spark, texts), label_table(spark, ((n, n % 2) for n in range(200)))
    )
    test_texts = [
        f"{generate_text('new', 30)} {word}"
        for word in ("blargflumph", "BLARGFLUMF!", "blaargflumph", "pleasant")
    ]
    assert collect_by_id(
        score_toxicity(documents(spark, test_texts), model), "predicted"
    ) == {0: 1, 1: 1, 2: 1, 3: 0}


def test_quality_scores_match_brute_force_knn(spark):
    rng = random.Random(1)
    docs = documents(spark, [generate_text(n, 30) for n in range(600)])
    model = fit_quality(
        docs,
        label_table(spark, ((n, rng.randrange(2)) for n in range(100))),
        dimensions=16,
    )
    blocks = TermCounts(pa.array([generate_text(n, 30) for n in range(600)])).blocks(
        model.term_weights
    )
    expected = {}
    for doc_id, vector in enumerate(
        np.concatenate(list(blocks)).astype(float) @ model.basis
    ):
        similarities = model.vectors @ vector / np.linalg.norm(vector)
        nearest = np.argsort(-similarities)
        if similarities[nearest[4]] - similarities[nearest[5]] > 1e-4:
            expected[doc_id] = np.average(
                model.labels[nearest[:5]], weights=similarities[nearest[:5]]
            )
    actual = collect_by_id(score_quality(docs.coalesce(1), model, neighbors=5), "score")
    assert len(expected) > 500 and {
        doc_id: actual[doc_id] for doc_id in expected
    } == approx(expected, abs=1e-5)


def test_knn_includes_all_tied_neighbors(spark):
    docs = documents(spark, [generate_text(1)] * 4)
    model = fit_quality(docs, label_table(spark, enumerate([1, 0, 0, 0])))
    assert collect_by_id(score_quality(docs, model, neighbors=1), "score") == approx(
        dict.fromkeys(range(4), 0.25)
    )


@pytest.mark.parametrize("fit, score", CLASSIFIERS)
@pytest.mark.parametrize(
    "labels, prior", [([], 1 / 2), ([(3, 1)], 2 / 3), ([(0, 0), (1, 1), (2, 0)], 2 / 5)]
)
def test_null_and_blank_texts_fall_back_to_prior(spark, fit, score, labels, prior):
    docs = documents(
        spark, [None, "", " \n", generate_text(1), generate_text(2, 100_000)]
    )
    actual = collect_by_id(score(docs, fit(docs, label_table(spark, labels))), "score")
    assert [actual[doc_id] for doc_id in range(3)] == approx(
        [prior] * 3
    ) and 0 <= actual[4] <= 1


def test_training_sample_respects_limits_and_ignores_invalid_labels(spark):
    docs = documents(
        spark,
        [(n, "x" * 5000 if n == 7 else f"{n:010}") for n in [*range(100), 5]]
        + [(None, "y")],
    )
    labels = [(n, int(n < 10)) for n in range(100)] + [
        (None, 1),
        (3, None),
        (4, 0),
        (5, 1),
        (6, 9),
        (500, 1),
    ]
    sample = sample_labelled_documents(
        docs, label_table(spark, labels), max_rows=60, max_bytes=400, seed=1
    )
    assert sorted(map(int, sample.texts.filter(sample.labels == 1).to_pylist())) == [
        0,
        1,
        2,
        3,
        5,
        6,
        8,
        9,
    ]
    assert sum(sample.labels == 0) == 20
    assert np.average(sample.labels, weights=sample.weights) == approx(9 / 99)
