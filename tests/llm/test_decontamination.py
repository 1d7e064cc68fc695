import random
from itertools import combinations

import pytest

from linkrank.llm import decontamination, queries
from linkrank.llm.decontamination import SpacedSeeds, find_contamination
from linkrank.session import local_table
from tests.llm import brute_force
from tests.llm.support import (
    collect_by_id,
    documents,
    replace_words,
    generate_text,
    collect_records,
    read_sample_column,
)


def benchmark_table(spark, items):
    return local_table(spark, list(items), "item_id long, text string")


@pytest.fixture(
    params=[decontamination.CROWD_CONTEXTS, 0], ids=["direct", "all_crowded"]
)
def crowd_limit(request, monkeypatch):
    monkeypatch.setattr(decontamination, "CROWD_CONTEXTS", request.param)


def test_sample_corpus_flags_exactly_the_contaminated_documents(spark, data_dir):
    sample_dir = data_dir / "sf0.01"
    items = read_sample_column(sample_dir, "benchmark")
    exact_matches = {
        doc_id: {item_id for item_id, item in items.items() if item in text}
        for doc_id, text in read_sample_column(sample_dir).items()
    }
    actual = collect_by_id(
        queries.spaced_seed_decontamination(spark, str(sample_dir)), "item_ids"
    )
    assert any(exact_matches.values()) and all(
        exact_matches[doc_id] <= set(actual[doc_id]) for doc_id in exact_matches
    )
    fuzzy_match_texts = {
        doc_id: text
        for doc_id, text in read_sample_column(sample_dir).items()
        if set(actual[doc_id]) != exact_matches[doc_id]
    }
    assert {doc_id: actual[doc_id] for doc_id in fuzzy_match_texts} == {
        doc_id: item_ids
        for doc_id, (item_ids, _) in brute_force.find_benchmark_overlaps(
            fuzzy_match_texts, items
        ).items()
    }


def test_matches_with_at_most_two_substitutions(spark, crowd_limit):
    item = " ".join(f"word{n}" for n in range(13))
    substitutions = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    docs = documents(
        spark,
        [
            f"before {replace_words(item, positions)} after"
            for positions in substitutions
        ],
    )
    actual = collect_by_id(
        find_contamination(docs, benchmark_table(spark, [(1, item)])), "contaminated"
    )
    assert actual == {
        doc_id: len(positions) <= 2 for doc_id, positions in enumerate(substitutions)
    }


def test_random_excerpts_match_brute_force(spark, salted, crowd_limit):
    rng = random.Random(3)
    items = dict(
        enumerate(
            [*(generate_text(size, size) for size in (5, 8, 12, 13, 20, 40)), None, ""]
        )
    )
    texts = [None, "", "?!", items[0], items[1], items[2].upper().replace(" ", ",\n")]
    for n in range(80):
        excerpt = replace_words(
            items[rng.randrange(6)], rng.sample(range(40), rng.randrange(9))
        ).split()
        texts.append(
            " ".join(
                [
                    generate_text(n, n % 4),
                    *excerpt[rng.choice([0, 0, 3]) :],
                    generate_text(-n, n % 3),
                ]
            )
        )
    actual = collect_by_id(
        find_contamination(
            documents(spark, texts), benchmark_table(spark, items.items())
        ),
        "item_ids",
        "spans",
    )
    assert actual == brute_force.find_benchmark_overlaps(dict(enumerate(texts)), items)


def test_reports_all_items_matching_a_window(spark, crowd_limit):
    item = " ".join(f"word{n}" for n in range(13))
    items = [
        (1, replace_words(item, [0, 1, 2])),
        (2, replace_words(item, [11, 12])),
        (3, item),
    ]
    docs = documents(spark, [item, replace_words(item, [0]), replace_words(item, [5])])
    assert collect_by_id(
        find_contamination(docs, benchmark_table(spark, items)), "item_ids"
    ) == {0: [2, 3], 1: [1, 3], 2: [3]}


def test_duplicate_similar_and_nested_items_match_brute_force(
    spark, salted, crowd_limit
):
    item = generate_text("item", 30)
    null_id_item = generate_text("unnamed", 20)
    excerpts = [
        " ".join(item.split()[start:stop])
        for start, stop in [(5, 20), (2, 11), (2, 11)]
    ]
    items = dict(
        enumerate(
            [
                item,
                item,
                replace_words(item, [3, 9, 20]),
                replace_words(item, range(12)),
                *excerpts,
            ]
        )
    )
    texts = dict(
        enumerate(
            [*items.values(), replace_words(item, [4, 10, 21]), generate_text("clean")]
        )
    )
    docs = documents(spark, [*texts.items(), (99, null_id_item)])
    actual = collect_by_id(
        find_contamination(
            docs, benchmark_table(spark, [*items.items(), (None, null_id_item)])
        ),
        "item_ids",
        "spans",
    )
    assert actual == brute_force.find_benchmark_overlaps(texts, items) | {
        99: ([], [{"start": 0, "stop": 20}])
    }
    assert actual[0][0] == list(items)


def test_omitting_item_ids_leaves_other_columns_unchanged(spark):
    docs = documents(spark, [generate_text(1), generate_text(2)])
    items = benchmark_table(
        spark, [(1, generate_text(1, 20)), (2, generate_text(1, 30))]
    )
    expected_df = find_contamination(docs, items).drop("item_ids")
    actual_df = find_contamination(docs, items, with_items=False)
    assert actual_df.columns == expected_df.columns and collect_by_id(
        actual_df, *actual_df.columns
    ) == collect_by_id(expected_df, *expected_df.columns)


def test_shared_preamble_does_not_generate_quadratic_candidate_pairs(
    spark, monkeypatch
):
    pair_counts = []
    original_verify = decontamination._verify

    def verify_spy(pairs, seeds):
        pair_counts.append(pairs.count())
        return original_verify(pairs, seeds)

    def make_text_with_preamble(name: str) -> str:
        return " ".join(
            [*(f"preamble{i}" for i in range(15)), *(f"{name}w{i}" for i in range(15))]
        )

    monkeypatch.setattr(decontamination, "_verify", verify_spy)
    size = 300
    docs = documents(
        spark,
        [
            *(make_text_with_preamble(f"doc{n}") for n in range(size)),
            make_text_with_preamble("item77"),
        ],
    )
    actual_df = find_contamination(
        docs,
        benchmark_table(
            spark, [(n, make_text_with_preamble(f"item{n}")) for n in range(size)]
        ),
    )
    all_item_ids = list(range(size))
    # The two words after the preamble count as allowed substitutions.
    expected = dict.fromkeys(range(size), (all_item_ids, 17)) | {
        size: (all_item_ids, 30)
    }
    assert sum(pair_counts) < 50 * size
    assert collect_by_id(actual_df, "item_ids", "n_overlap_words") == expected


def test_handles_match_at_end_of_long_text_null_ids_and_duplicate_items(spark):
    item = generate_text("item", 20)
    rows = [(1, f"{'filler ' * 300_000}{item}"), (None, item), (None, "clean")]
    actual = collect_records(
        find_contamination(
            documents(spark, rows),
            benchmark_table(spark, [(None, item), (4, item), (9, item)]),
        )
    )
    summary = [
        (
            row["n_overlap_words"],
            [span["start"] for span in row["spans"]],
            row["item_ids"],
        )
        for row in actual
    ]
    assert sorted(summary) == [(0, [], []), (20, [0], [4, 9]), (20, [300_000], [4, 9])]


def test_empty_benchmark_flags_no_documents(spark):
    assert collect_by_id(
        find_contamination(
            documents(spark, [generate_text(1)]), benchmark_table(spark, [])
        ),
        "contaminated",
    ) == {0: False}


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        SpacedSeeds(masks=["11111111"])
