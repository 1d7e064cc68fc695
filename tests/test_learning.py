"""Tests for the ML models, evaluated on held-out pages and links."""

import random

import numpy as np
import pytest
from pytest import approx

from linkrank.jobs import models
from linkrank.learning import links as link_model
from linkrank.learning.labels import get_latest_labels, compute_log_traffic
from linkrank.sources.archive import Archive
from linkrank.sources.vector_files import read_report
from tests import brute_force
from tests.support import collect_as_dict, edge_table, rows, vector


@pytest.fixture(scope="module")
def crawl(spark, data_dir):
    return Archive(spark, str(data_dir / "sf0.01"))


def held_out(predictions: dict, labels) -> tuple[np.ndarray, np.ndarray]:
    pairs = [
        (predictions[id], label)
        for id, label in rows(labels)
        if id % 5 == 0 and id in predictions
    ]
    assert len(pairs) >= 200
    return tuple(np.array(values) for values in zip(*pairs))


def quality(spark, output_dir) -> dict:
    return collect_as_dict(
        read_report(spark, str(output_dir / "quality")), "value", "metric"
    )


def test_spam_model_meets_holdout_auc_threshold_and_can_be_reloaded(
    spark, crawl, tmp_path
):
    links = crawl.table("web_links")
    reviews = crawl.table("page_reviews")
    scores = collect_as_dict(models.train_spam(links, reviews, str(tmp_path)), "score")
    y_score, is_spam = held_out(scores, get_latest_labels(reviews, "is_spam"))
    auc = np.mean(np.sign(y_score[is_spam][:, None] - y_score[~is_spam]) + 1) / 2
    assert auc >= 0.8
    assert quality(spark, tmp_path)["Area Under ROC"] == approx(auc)
    rescored = models.score_spam(
        links, reviews, str(tmp_path / "model"), str(tmp_path / "later")
    )
    assert collect_as_dict(rescored, "score") == approx(scores)


def test_traffic_model_beats_mean_baseline_and_can_be_reloaded(spark, crawl, tmp_path):
    links = crawl.table("web_links")
    visits = crawl.table("vector_entries").filter("vector_name = 'visits'")
    predictions = collect_as_dict(
        models.train_traffic(links, visits, str(tmp_path)), "log_visits"
    )
    y_pred, y_true = held_out(predictions, compute_log_traffic(visits))
    mse = np.mean((y_pred - y_true) ** 2)
    assert mse <= 0.8 * y_true.var()
    assert quality(spark, tmp_path)["Mean Squared Error"] == approx(mse)
    rescored = models.score_traffic(
        links, str(tmp_path / "model"), str(tmp_path / "later")
    )
    assert collect_as_dict(rescored, "log_visits") == approx(predictions)


def test_topic_model_meets_holdout_accuracy_threshold(spark, crawl, tmp_path):
    reviews = crawl.table("page_reviews")
    topics = collect_as_dict(
        models.train_topics(crawl.table("web_links"), reviews, str(tmp_path)), "topic"
    )
    y_pred, y_true = held_out(topics, get_latest_labels(reviews, "topic"))
    assert np.mean(y_pred == y_true) >= 0.7
    assert quality(spark, tmp_path)["Accuracy"] == approx(np.mean(y_pred == y_true))


@pytest.mark.parametrize(
    "train, table, label, altered, prediction",
    [
        (models.train_spam, "page_reviews", "is_spam", "NOT is_spam", "score"),
        (models.train_topics, "page_reviews", "topic", "'other'", "topic"),
        (models.train_traffic, "vector_entries", "value", "value + 1000", "log_visits"),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, data_dir, tmp_path, train, table, label, altered, prediction
):
    archive = Archive(spark, str(data_dir / "sf0.001"))
    original_df = archive.table(table)
    other_columns = [name for name in original_df.columns if name != label]
    altered_df = original_df.selectExpr(
        *other_columns, f"if(id % 5 = 0, {altered}, {label}) AS {label}"
    )
    baseline = collect_as_dict(
        train(archive.table("web_links"), original_df, str(tmp_path / "a")), prediction
    )
    assert collect_as_dict(
        train(archive.table("web_links"), altered_df, str(tmp_path / "b")), prediction
    ) == approx(baseline)


def test_link_suggestions_meet_recall_threshold_on_future_links(crawl):
    edges = rows(crawl.edges().select("src", "dst"))
    successors = dict(brute_force.successors(edges))
    pages = set(brute_force.endpoints(edges))
    added = rows(
        crawl.table("link_changes")
        .filter("op = 'add' AND src <> dst")
        .select("src", "dst")
    )
    eligible = {
        (src, dst)
        for src, dst in added
        if src in successors and dst in pages and dst not in successors[src]
    }
    suggested = set(rows(link_model.suggest_links(crawl.edges()).select("src", "dst")))
    assert len(eligible) >= 1000
    assert len(eligible & suggested) >= 0.1 * len(eligible)


def test_top_k_suggestions_match_exhaustive_scoring(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(40), int(50 * rng.random() ** 2)) for _ in range(150)]
    edges = edge_table(spark, edges + [(0, page) for page in range(45)])
    all_suggestions = rows(link_model.suggest_links(edges, count=50))
    assert rows(link_model.suggest_links(edges, count=2)) == [
        row for row in all_suggestions if row[1] <= 2
    ]


def test_candidate_expansion_stops_once_top_k_is_final(crawl, monkeypatch):
    row_counts = []
    salted_join = link_model.salted_join
    monkeypatch.setattr(
        link_model,
        "salted_join",
        lambda df, *args: row_counts.append(df.count()) or salted_join(df, *args),
    )
    link_model.suggest_links(crawl.edges())
    assert sum(row_counts) < 3.5 * crawl.edges().select("src", "dst").distinct().count()


def test_constant_labels_produce_a_constant_model(spark, tmp_path):
    links = edge_table(spark, [(1, 2), (2, 3), (1, 3)])
    visits = vector(spark, {1: 7, 2: 7})
    (label,) = set(collect_as_dict(compute_log_traffic(visits), "label").values())
    assert set(
        collect_as_dict(
            models.train_traffic(links, visits, str(tmp_path)), "log_visits"
        ).values()
    ) == {label}
    rescored = models.score_traffic(
        links, str(tmp_path / "model"), str(tmp_path / "later")
    )
    assert set(collect_as_dict(rescored, "log_visits").values()) == {label}
