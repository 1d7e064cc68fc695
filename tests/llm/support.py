"""Test helpers for building small synthetic corpora and collecting results."""

import random

import pyarrow.parquet as pq

from linkrank.session import local_table

SYLLABLES = "ka lo mi ne su ra té vo shi den ür ba".split()


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(seed: object, n_words: int = 80) -> str:
    return " ".join(words(random.Random(str(seed)), n_words))


def replace_words(text: str, positions, replacement: str = "changed") -> str:
    """Replace the word at each given position with ``replacement`` followed by that position."""
    return " ".join(
        f"{replacement}{pos}" if pos in positions else word
        for pos, word in enumerate(text.split())
    )


def documents(spark, texts, source: str = "site"):
    """Build a DataFrame from ``(doc_id, text[, source])`` tuples or plain texts, which use their index as the ID."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(texts)
    ]
    return local_table(
        spark,
        [(*row, source)[:3] for row in rows],
        "doc_id long, text string, source string",
    )


def collect_records(df) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_id(df, *columns: str, key: str = "doc_id") -> dict:
    """Collect one column, or a tuple of several, into a dict by ``key``, asserting that keys are unique."""
    records = collect_records(df)
    values = {
        row[key]: (
            tuple(row[name] for name in columns) if columns[1:] else row[columns[0]]
        )
        for row in records
    }
    assert len(values) == len(records)
    return values


def read_sample_column(
    sample_dir, table: str = "documents", column: str = "text"
) -> dict:
    """Read a column of a sample table into a dict keyed by the table's first column."""
    data = pq.read_table(sample_dir / f"{table}.parquet")
    return dict(zip(data[0].to_pylist(), data[column].to_pylist()))
