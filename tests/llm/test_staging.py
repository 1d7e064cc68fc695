"""Tests for filtering by key tables that are too large to broadcast."""

import pytest

from linkrank.llm import staging
from linkrank.llm.columns import text_hash
from linkrank.session import clone_session
from tests.llm.support import documents, collect_records


def count_shuffled_rows(df, column: str) -> int:
    """Count rows written by shuffles that include `column` in the DataFrame's last execution."""
    stack = [df._jdf.queryExecution().executedPlan()]
    total = 0
    while stack:
        node = stack.pop()
        if (
            node.getClass().getSimpleName() == "ShuffleExchangeExec"
            and column in node.schema().fieldNames()
        ):
            total += node.metrics().apply("shuffleRecordsWritten").value()
        stack += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return total


@pytest.mark.parametrize(
    "choose, listed", [(staging.only_listed, True), (staging.not_listed, False)]
)
def test_prefilter_avoids_shuffling_definite_non_matches(
    spark, monkeypatch, choose, listed
):
    monkeypatch.setattr(staging, "BROADCAST_ROWS", 0)
    conf_overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    session = clone_session(spark, conf_overrides)
    with staging.StagingWorkspace(session) as workspace:
        texts_df = session.range(10_000).selectExpr("id", "string(id) AS text")
        filtered_df = choose(
            workspace.save(texts_df).frame,
            workspace.save(session.range(0, 10_000, 20)),
            "id",
        )
        assert sorted(row.id for row in filtered_df.collect()) == [
            id for id in range(10_000) if (id % 20 == 0) == listed
        ]
        assert 500 <= count_shuffled_rows(filtered_df, "text") < 550


def test_saturated_prefilter_does_not_drop_or_duplicate_rows(spark, salted):
    rows = [
        *((n, f"text {n % 7}") for n in range(300)),
        (None, "text 1"),
        (None, None),
        *[(1, "text 1"), (2, "")] * 2,
    ]
    docs = documents(spark, rows)
    keys_df = docs.filter("text = 'text 1'").select("doc_id", text_hash())

    def collect_pairs(df) -> list[tuple]:
        return sorted(
            ((row["doc_id"], row["text"]) for row in collect_records(df)), key=str
        )

    assert collect_pairs(staging.exclude_documents(docs, keys_df)) == sorted(
        (row for row in rows if row[1] != "text 1"), key=str
    )
    assert collect_pairs(staging.deduplicate_listed_documents(docs, keys_df)) == sorted(
        {row for row in rows if row[1] == "text 1"}, key=str
    )
