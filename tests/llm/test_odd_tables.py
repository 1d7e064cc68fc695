"""Every operator must return one row per input row, including for edge-case inputs."""

from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linkrank.llm import staging
from linkrank.llm.batches import rebatch_by_key
from linkrank.llm.decontamination import find_contamination
from linkrank.llm.host_rules import judge_by_host
from linkrank.llm.html_extraction import extract_main_text
from linkrank.llm.licenses import scan_licenses
from linkrank.llm.line_dedup import drop_boilerplate_lines
from linkrank.llm.near_duplicates import near_duplicates
from linkrank.llm.neighbor_quality import fit_quality, score_quality
from linkrank.llm.pieces import encode_texts
from linkrank.llm.queries import load_production_tokenizer
from linkrank.llm.repeats import remove_repeats
from linkrank.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.support import documents, generate_text, collect_records

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key row host lines dropped position seed words node size label score kept start body text_hash a.b".split()


def labels(docs):
    return docs.withColumn("label", F.col("doc_id") % 2)


def as_pages(docs):
    return docs.withColumns(
        {"page_id": F.col("doc_id"), "url": F.col("source"), "html": F.col("text")}
    )


OPERATORS = {
    "line_dedup": lambda docs: drop_boilerplate_lines(docs).selectExpr(
        "doc_id", "binary(text)"
    ),
    "host_rules": judge_by_host,
    "toxicity": lambda docs: score_toxicity(docs, fit_toxicity(docs, labels(docs))),
    "near_duplicates": near_duplicates,
    "html": lambda docs: extract_main_text(as_pages(docs)).withColumnRenamed(
        "page_id", "doc_id"
    ),
    "licenses": scan_licenses,
    "decontamination": lambda docs: find_contamination(
        docs, docs.withColumn("item_id", F.col("doc_id"))
    ),
    "repeats": remove_repeats,
    "quality": lambda docs: score_quality(docs, fit_quality(docs, labels(docs))),
    "pieces": lambda docs: encode_texts(
        docs, load_production_tokenizer(), with_decoded=True
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(spark, name):
    assert collect_records(OPERATORS[name](documents(spark, []))) == []


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_edge_case_rows_and_ignores_extra_columns(spark, name):
    rows = [
        (None, None, None),
        (None, generate_text(1), "a"),
        (1, generate_text(1), "a"),
        (1, generate_text(1), "a"),
        (2, "", "a"),
    ]
    rows += [
        (2, generate_text(2), None),
        (2**63 - 1, "\n", ""),
        (-(2**63), generate_text(2), "b"),
    ]
    # Add a synthetic row containing invalid UTF-8.
    docs = documents(spark, rows).union(spark.sql("SELECT 8L, string(X'61FF62'), 'b'"))
    baseline = collect_records(OPERATORS[name](docs))
    assert Counter(row["doc_id"] for row in baseline) == Counter(
        [8, *(row[0] for row in rows)]
    )
    with_extra_columns = collect_records(
        OPERATORS[name](
            docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("other")))
        )
    )
    assert sorted(with_extra_columns, key=str) == sorted(baseline, key=str)


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_non_string_null_columns(spark, name):
    docs = spark.range(1).selectExpr(
        "id AS doc_id", "int(NULL) AS text", "int(NULL) AS source"
    )
    assert len(collect_records(OPERATORS[name](docs))) == 1


@pytest.mark.parametrize("name", ["line_dedup", "decontamination"])
def test_plans_have_no_python_udfs_or_cross_joins(spark, monkeypatch, name):
    captured_dfs = []
    original_save = staging.StagingWorkspace.save

    def save_spy(workspace, df, **metrics):
        captured_dfs.append(df)
        return original_save(workspace, df, **metrics)

    monkeypatch.setattr(staging.StagingWorkspace, "save", save_spy)
    captured_dfs.append(OPERATORS[name](documents(spark, [generate_text(1)] * 3)))
    plans = " ".join(
        df._jdf.queryExecution().executedPlan().toString() for df in captured_dfs
    )
    assert not any(
        node in plans
        for node in ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop")
    )


@given(st.lists(st.integers(-3, 3)).map(sorted), st.integers(1, 4))
def test_groups_are_never_split_between_batches(keys, batch_size):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_size)
    rebatched = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert sum(rebatched, []) == keys and all(rebatched)
    assert sum(len(set(batch)) for batch in rebatched) == len(set(keys))
