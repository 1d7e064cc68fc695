import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from linkrank.session import local_table
from tests.llm.support import (
    collect_by_id,
    documents,
    replace_words,
    generate_text,
    collect_records,
)

BENCHMARK_ITEM = generate_text("item", 30)


@pytest.fixture
def folder(spark, tmp_path):
    local_table(
        spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder, library):
    footer = generate_text("footer", 60)
    texts = {
        0: "too short",
        1: f"{generate_text(1)}\n{footer}",
        # A near-duplicate of document 1, but only after the footer is removed.
        2: replace_words(generate_text(1), [0]),
        3: f"{footer}\n{generate_text(3)}",
        4: f"{generate_text(4)} {replace_words(BENCHMARK_ITEM, [5, 15, 25])}\n{footer}",
        5: generate_text(5, 50_000),
        6: None,
    }
    docs = documents(spark, [*texts.items(), (5, texts[5])]).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    expected = {
        1: library.encode(generate_text(1)),
        3: library.encode(generate_text(3)),
        5: library.encode(texts[5]),
    }
    assert collect_by_id(corpus_pipeline.run(spark, folder), "ids") == expected
    assert collect_by_id(
        corpus_pipeline.drop_repeated_lines(spark, docs, folder).filter("doc_id = 1"),
        "n_chars",
    ) == {1: len(generate_text(1))}


def test_keeps_one_copy_of_article_duplicated_within_host(spark, folder, library):
    footer = generate_text("footer", 20)
    article = f"{generate_text('first')}\n\n{generate_text('second')}\n{footer}"
    documents(spark, [*[article] * 4, f"{generate_text(4)}\n{footer}"]).write.parquet(
        f"{folder}/documents.parquet"
    )
    assert collect_by_id(corpus_pipeline.run(spark, folder), "ids") == {
        0: library.encode(article),
        4: library.encode(generate_text(4)),
    }


def test_empty_corpus_returns_no_rows(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert collect_records(corpus_pipeline.run(spark, folder)) == []


@pytest.mark.parametrize(
    "stage, survivors", list(zip(dict(corpus_pipeline.STAGES), [4, 6, 5, 6, 6]))
)
def test_each_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, folder, stage, survivors
):
    rows = [
        (None, generate_text(1), None),
        (None, generate_text(2), "a"),
        (1, generate_text(3), "b"),
        (1, generate_text(3), "b"),
    ]
    extra_columns = dict.fromkeys(
        ["row", "key", "kept", "count", "contaminated", "text_hash", "ids", "a.b"],
        F.lit("mine"),
    )
    docs = documents(spark, [*rows, (2, None, "c"), (3, "", "d")]).withColumns(
        extra_columns
    )
    result_df = dict(corpus_pipeline.STAGES)[stage](spark, docs, folder)
    actual = collect_records(result_df)
    assert len(actual) == survivors
    if stage != "sentencepiece":
        assert result_df.dtypes == docs.dtypes and all(
            row in collect_records(docs) for row in actual
        )
