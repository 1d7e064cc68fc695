import random

import numpy as np
import pyarrow as pa
import pytest

from linkrank.llm import chosen_path, queries
from linkrank.llm import near_duplicates as operator
from linkrank.llm.chosen_path import ChosenPath
from tests.llm import brute_force
from tests.llm.support import (
    collect_by_id,
    documents,
    replace_words,
    generate_text,
    collect_records,
    read_sample_column,
)

RESULT_COLUMNS = ["n_shingles", "component_id", "kept"]


def assert_matches_brute_force(spark, texts):
    actual = collect_by_id(
        operator.near_duplicates(documents(spark, texts)), *RESULT_COLUMNS
    )
    assert actual == brute_force.near_duplicates(dict(enumerate(texts)))
    return actual


def make_near_duplicates(seed: int, count: int, max_edits: int) -> list[str]:
    rng = random.Random(seed)
    original = generate_text(seed, 120)
    return [
        replace_words(
            original, rng.sample(range(120), rng.randint(1, max_edits)), f"x{n}_"
        )
        for n in range(count)
    ]


def test_sample_corpus_matches_brute_force(spark, data_dir):
    sample_dir = data_dir / "sf0.01"
    expected = brute_force.near_duplicates(read_sample_column(sample_dir))
    assert (
        collect_by_id(
            queries.chosen_path_dedup(spark, str(sample_dir)), *RESULT_COLUMNS
        )
        == expected
    )


def test_handles_threshold_boundary_transitive_matches_and_edge_cases(spark):
    def make_word_sequence(prefix, start, stop):
        return " ".join(f"{prefix}w{n}" for n in range(start, stop))

    texts = [
        make_word_sequence(n, 0, size) for n in range(200) for size in (44, 34 - n % 2)
    ]
    texts += [
        make_word_sequence("chain", start, start + 60) for start in range(0, 100, 5)
    ]
    texts += [
        None,
        "",
        "",
        " \t",
        "One two",
        "one\nTWO ",
        "É",
        "é",
        generate_text(1, 200_000),
        generate_text(1, 190_000),
    ]
    actual = assert_matches_brute_force(spark, texts)
    assert [actual[2 * n + 1][2] for n in range(4)] == [False, True, False, True]
    assert actual[419][1] == 400


@pytest.mark.parametrize(
    "leaf_size, max_depth", [(8, chosen_path.STRIDE), (2, chosen_path.MAX_DEPTH)]
)
def test_clusters_exceeding_leaf_size_match_brute_force(
    spark, monkeypatch, salted, leaf_size, max_depth
):
    calls, original_children = [], operator._children
    monkeypatch.setattr(
        operator, "_children", lambda *args: calls.append(1) or original_children(*args)
    )
    monkeypatch.setattr(operator, "LEAF_SIZE", leaf_size)
    monkeypatch.setattr(operator, "MAX_DEPTH", max_depth)
    monkeypatch.setattr(chosen_path, "TILE_SHINGLES", 400)
    shared_prefix_texts = [
        f"{generate_text('passage', 30)} {generate_text(n // 2, 40)} {n}"
        for n in range(80)
    ]
    assert_matches_brute_force(
        spark,
        make_near_duplicates(1, 200, 7)
        + make_near_duplicates(2, 30, 2)
        + shared_prefix_texts
        + [generate_text(3)] * 40,
    )
    assert bool(calls) == (max_depth > chosen_path.STRIDE)


def test_link_count_is_linear_in_cluster_size(spark, monkeypatch):
    link_counts = []
    original_weak_components = operator.weak_components
    monkeypatch.setattr(operator, "LEAF_SIZE", 8)
    monkeypatch.setattr(
        operator,
        "weak_components",
        lambda links: link_counts.append(links.count())
        or original_weak_components(links),
    )
    actual = collect_by_id(
        operator.near_duplicates(documents(spark, make_near_duplicates(1, 1500, 1))),
        "component_id",
    )
    assert set(actual.values()) == {0} and link_counts[0] < 6 * 1500


def test_handles_null_and_duplicate_ids(spark):
    rows = [
        (None, generate_text(1)),
        (5, generate_text(1)),
        (5, generate_text(1)),
        (7, generate_text(1)),
        (7, generate_text(2)),
        (9, generate_text(2)),
    ]
    actual = collect_records(
        operator.near_duplicates(documents(spark, rows)).orderBy("doc_id")
    )
    assert [(row["component_id"], row["kept"]) for row in actual] == [(None, True)] + [
        (5, True)
    ] * 2 + [(5, False)] * 3


def test_tree_count_grows_with_recall_and_invalid_recall_is_rejected():
    assert ChosenPath(0.75, 5, 0.9, 0).trees < ChosenPath(0.75, 5, 0.9999, 0).trees
    assert ChosenPath(1, 5, 0.9999, 0).trees == 1
    with pytest.raises(ValueError, match="recall"):
        ChosenPath(0.75, 5, 1, 0)


def test_per_level_collision_probability_equals_jaccard_similarity():
    texts = [
        " ".join(f"{n}w{i}" for i in range(size))
        for n in range(2000)
        for size in (44, 34)
    ]
    batch = pa.record_batch(
        {"doc_id": range(4000), "text_hash": range(4000), "text": texts}
    )
    nodes = np.array(
        pa.Table.from_batches(ChosenPath(0.75, 5, 0.9999, 0).summarize([batch]))[
            "nodes"
        ].to_pylist()
    )
    assert (nodes[::2] == nodes[1::2]).mean() == pytest.approx(
        0.75**chosen_path.STRIDE, abs=0.01
    )
