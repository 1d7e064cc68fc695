"""Helpers for building small test inputs and collecting results."""

import random
from datetime import UTC, datetime, timedelta

from pytest import approx
from linkrank.plans import blocks
from linkrank.session import local_table
from linkrank.sources.archive import CHANGE_SCHEMA, LINK_SCHEMA

NO_DANGLING = [(0, 1), (0, 2), (0, 3), (1, 2), (2, 0), (3, 0), (3, 2)]
ONE_DANGLING = [(0, 1), (0, 2), (0, 3), (1, 2), (3, 0), (3, 2)]
TWO_DANGLING = [(0, 1), (0, 2), (0, 3), (1, 2), (1, 4), (3, 0), (3, 2)]
# A duplicate edge, a self-loop, non-contiguous ids, and a 64-bit id without in-edges.
IRREGULAR = [(10, 20), (10, 20), (10, 30), (20, 20), (20, 10), (5_000_000_000, 10)]
CHANGE_FEED_SCHEMA = (
    "change_id long, src long, dst long, op string, weight double, changed_at timestamp"
)


def make_skewed_graph() -> list[tuple]:
    """Generate random edges with in- and out-degree skew, duplicates, dangling vertices and min/max 64-bit ids."""
    rng = random.Random(5)
    edges = (
        [(rng.randrange(-10, 40), rng.randrange(-10, 60)) for _ in range(130)]
        + [(2, 3)] * 20
        + IRREGULAR
    )
    return (
        edges
        + [(0, page) for page in range(150)]
        + [(page, 1) for page in range(40)]
        + [(-(2**63), 2**63 - 1)]
    )


def timestamp_at(minutes: float) -> datetime:
    """Return the timestamp `minutes` after 2024-01-01 00:00 UTC (a Monday)."""
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(minutes=minutes)


def edge_table(spark, edges):
    return local_table(spark, edges, "src long, dst long")


def link_table(spark, rows):
    return local_table(spark, rows, LINK_SCHEMA)


def change_table(spark, rows):
    return local_table(spark, rows, CHANGE_SCHEMA)


def vector(spark, entries: dict):
    return local_table(
        spark,
        [(id, float(value)) for id, value in entries.items()],
        "id long, value double",
    )


def rows(df) -> list[tuple]:
    """Collect all rows as sorted tuples (nulls last), with timestamps in UTC."""
    collected_rows = [tuple(row.values()) for row in df.toArrow().to_pylist()]
    return sorted(
        collected_rows, key=lambda row: [(value is None, value) for value in row]
    )


def collect_as_dict(df, value: str = "value", key: str = "id") -> dict:
    pairs = rows(df.select(key, value))
    assert len(dict(pairs)) == len(pairs), "keys are repeated"
    return dict(pairs)


def write_files(directory, **files: str) -> str:
    directory.mkdir(exist_ok=True)
    for name, text in files.items():
        (directory / f"{name}.txt").write_bytes(text.encode())
    return str(directory)


def read_output_lines(output_dir) -> list[str]:
    """Read the lines from an output directory, which must contain exactly one part file."""
    (part_file,) = output_dir.glob("part-*")
    return part_file.read_text().splitlines()
