import hashlib
import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from linkrank.llm import queries, repeats, stretches
from linkrank.llm.batches import flatten_bytes
from linkrank.llm.run_index import RunLengthIndex, mark_first_occurrences
from linkrank.llm.suffixes import build_suffix_array
from tests.llm import brute_force
from tests.llm.support import (
    collect_by_id,
    documents,
    replace_words,
    generate_text,
    collect_records,
    read_sample_column,
)

RESULT_COLUMNS = ["n_bytes", "n_removed", "spans", "kept"]


def assert_matches_brute_force(spark, texts, width=100):
    shuffled = random.Random(0).sample(list(enumerate(texts, -3)), len(texts))
    actual = collect_by_id(
        repeats.remove_repeats(documents(spark, shuffled), width), *RESULT_COLUMNS
    )
    assert actual == brute_force.remove_repeated_spans(dict(shuffled), width)


@settings(deadline=None)
@given(st.lists(st.sampled_from([0, 1, 70_000]), max_size=60))
def test_suffix_array_is_sorted(symbols):
    suffix_array, _ = build_suffix_array(np.array(symbols, np.int64))
    assert suffix_array.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("\x00\x01é", min_size=1, max_size=40), min_size=1, max_size=6),
    st.integers(1, 12),
)
def test_marks_first_occurrence_of_each_window(strings, width):
    seen, expected = set(), []
    for data in map(str.encode, strings):
        for window in (data[start : start + width] for start in range(len(data))):
            expected.append(len(window) == width and window not in seen)
            seen.add(window)
    assert (
        mark_first_occurrences(*flatten_bytes(pa.array(strings)), width).tolist()
        == expected
    )


def test_duplicate_texts_add_at_most_two_index_runs():
    single_copy_runs, duplicated_runs = (
        RunLengthIndex(*flatten_bytes(pa.array([generate_text(1)] * copies)), 100).runs
        for copies in (1, 100)
    )
    assert duplicated_runs <= single_copy_runs + 2


def test_sample_corpus_matches_brute_force(spark, data_dir):
    sample_dir = data_dir / "sf0.01"
    expected = {
        doc_id: (
            n_bytes,
            n_removed,
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (
            n_bytes,
            n_removed,
            spans,
            retained_bytes,
        ) in brute_force.remove_repeated_spans(read_sample_column(sample_dir)).items()
    }
    result_df = queries.run_length_dedup(spark, str(sample_dir))
    assert (
        collect_by_id(result_df, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )


def test_handles_boundaries_periodic_text_and_edge_cases(spark):
    digits = "".join(f"{n:03}," for n in range(100))
    texts = [
        None,
        "",
        digits,
        f"<{digits[:99]}>",
        f"[{digits[:100]}]",
        digits[:50],
        digits[50:100],
        digits,
    ]
    texts += [
        digits[200:300] + digits[:100],
        "a" * 100,
        "a" * 101,
        "b" * 101,
        "ab" * 3000,
        "é" * 70 + "è",
    ]
    texts += [
        "x" * 300_000,
        generate_text(1, 40) * 30,
        generate_text(2, 60_000),
        replace_words(generate_text(2, 60_000), range(0, 60_000, 45)),
    ]
    assert_matches_brute_force(spark, texts)


def test_skewed_buckets_are_split_to_fit_size_limit(spark, monkeypatch, salted):
    monkeypatch.setattr(repeats, "HOME_BYTES", 1500)
    monkeypatch.setattr(stretches, "STRETCH_WINDOWS", 50)
    max_bucket_sizes = []
    original_grouped = repeats.grouped

    def grouped_spy(df, *keys):
        bucket_sizes_df = (
            df.selectExpr("home", "length(body) AS size").groupBy("home").sum("size")
        )
        max_bucket_sizes.append(max(size for _, size in bucket_sizes_df.collect()))
        return original_grouped(df, *keys)

    monkeypatch.setattr(repeats, "grouped", grouped_spy)
    rng = random.Random(1)
    lines = ["".join(rng.choices("abcdefgh", k=size)) for size in (70, 98, 150)]
    texts = [
        f"{generate_text(n, 15)}{lines[n % 3]}{generate_text(-n, 15)}"
        for n in range(150)
    ]
    assert_matches_brute_force(
        spark,
        texts
        + [replace_words(generate_text(0, 200), [n]) for n in range(0, 200, 7)]
        + [generate_text(5)] * 50,
    )
    assert max_bucket_sizes[0] <= 1500


def test_custom_window_width_with_small_alphabet(spark):
    rng = random.Random(2)
    assert_matches_brute_force(
        spark,
        ["".join(rng.choices("ab", [9, 1], k=rng.randrange(400))) for _ in range(60)],
        width=25,
    )


def test_handles_null_and_duplicate_ids(spark):
    text = "".join(map(str, range(80)))
    rows = [(None, text), (3, text), (3, text), (4, text)]
    actual = collect_records(
        repeats.remove_repeats(documents(spark, rows)).orderBy("doc_id")
    )
    assert [row["n_removed"] for row in actual] == [len(text), 0, 0, len(text)]
