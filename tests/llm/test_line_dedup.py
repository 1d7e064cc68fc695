import duckdb
import pytest

from linkrank.llm import queries
from linkrank.llm.line_dedup import drop_boilerplate_lines
from tests.llm.support import collect_by_id, documents, collect_records


def test_sample_corpus_matches_reference_sql(spark, data_dir):
    sample_dir = data_dir / "sf0.01"
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS SELECT * FROM '{sample_dir}/documents.parquet'"
    )
    expected = {
        row[0]: row[1:]
        for row in connection.execute(queries.SITE_LINE_DEDUP_SQL).fetchall()
    }
    assert (
        collect_by_id(
            queries.site_line_dedup(spark, str(sample_dir)), "text", "n_dropped_lines"
        )
        == expected
    )
    assert any(n_dropped for _, n_dropped in expected.values())


def test_line_frequency_is_computed_per_site(spark, salted):
    small_site = [
        (n, f"Menu\nsmall {n}\n\n Menu\r", f"https://WWW.small.example/{n}")
        for n in range(4)
    ]
    large_site = [
        (10 + n, f"Menu\nlarge {n}" if n < 5 else f"large {n}", "large.example")
        for n in range(10)
    ]
    cleaned = collect_by_id(
        drop_boilerplate_lines(
            documents(spark, small_site + large_site), max_ratio=0.5
        ),
        "text",
    )
    assert cleaned == {n: f"small {n}\n" for n in range(4)} | {
        doc_id: text for doc_id, text, _ in large_site
    }


def test_repeated_line_counts_once_per_page(spark):
    texts = ["again\n" * 9, "again\nother", "third"]
    assert collect_by_id(
        drop_boilerplate_lines(documents(spark, texts)), "text"
    ) == dict(enumerate(texts))


def test_handles_nulls_empty_text_and_duplicate_ids(spark):
    rows = [
        (None, "ad\nx", "a"),
        (None, "y\nad", "a"),
        (1, "ad", "a"),
        (1, "ad", "a"),
        (2, None, "a"),
        (3, "", "a"),
    ]
    rows += [(n, "ad", None) for n in (4, 5, 6)]
    cleaned = [
        (row["doc_id"], row["text"])
        for row in collect_records(drop_boilerplate_lines(documents(spark, rows)))
    ]
    expected = [
        (None, "x"),
        (None, "y"),
        (1, ""),
        (1, ""),
        (2, None),
        (3, ""),
        (4, "ad"),
        (5, "ad"),
        (6, "ad"),
    ]
    assert sorted(cleaned, key=str) == sorted(expected, key=str)


def test_handles_documents_with_many_lines(spark):
    boilerplate = "\n".join(f"line {n}" for n in range(100_000))
    cleaned = drop_boilerplate_lines(
        documents(spark, [f"{boilerplate}\nend {n}" for n in range(3)])
    )
    assert collect_by_id(cleaned, "text") == {n: f"end {n}" for n in range(3)}


def test_rejects_invalid_max_ratio(spark):
    with pytest.raises(ValueError, match="max_ratio"):
        drop_boilerplate_lines(documents(spark, []), max_ratio=2)
