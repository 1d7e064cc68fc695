"""Tests for batch job outputs and their behavior on interruption or rerun."""

from datetime import date

import pytest
from pytest import approx

from linkrank.jobs import comparison, exports
from linkrank.sources.edge_files import read_edges_tsv
from linkrank.sources.vector_files import read_ranks
from tests import brute_force
from tests.support import (
    IRREGULAR,
    ONE_DANGLING,
    timestamp_at,
    collect_as_dict,
    edge_table,
    link_table,
    rows,
    read_output_lines,
    write_files,
)

MINUTES_PER_WEEK = 7 * 24 * 60
CHANGES = [
    (1, 10, 30, "remove", None, timestamp_at(1), timestamp_at(1)),
    (2, 20, 40, "add", 1.0, timestamp_at(1), timestamp_at(1)),
    (3, 20, 50, "ADD", 1.0, timestamp_at(1), timestamp_at(1)),
]
CHANGED_EDGES = [edge for edge in IRREGULAR if edge != (10, 30)] + [(20, 40)]


def test_comparison_writes_two_reports_and_never_overwrites_them(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in",
        edges="# toy\n" + "".join(f"{src} {dst}\n" for src, dst in ONE_DANGLING),
    )
    comparison.compare_methods(spark, input_dir, str(tmp_path), steps=1)
    errors = read_output_lines(tmp_path / "unknown" / "errors")
    timings = read_output_lines(tmp_path / "unknown" / "times")
    assert len(errors) == 6 and errors[0].startswith("(Infinity Error,0.24847883")
    assert [line.split(",")[0] for line in timings] == ["(Power Iteration", "(Built-in"]
    with pytest.raises(FileExistsError):
        comparison.compare_methods(spark, input_dir, str(tmp_path))
    with pytest.raises(ValueError, match="label"):
        comparison.compare_methods(
            spark, input_dir, str(tmp_path), label="../elsewhere"
        )
    assert read_output_lines(tmp_path / "unknown" / "errors") == errors


def test_comparison_optionally_saves_rank_vectors(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in", edges="".join(f"{src} {dst}\n" for src, dst in ONE_DANGLING)
    )
    errors = comparison.compare_methods(
        spark, input_dir, str(tmp_path), "run", 1, keep_vectors=True, single_file=True
    )
    power, static = (
        collect_as_dict(read_ranks(spark, str(tmp_path / "run" / name)))
        for name in comparison.VECTOR_OUTPUTS
    )
    assert power == approx(brute_force.pagerank(ONE_DANGLING, 1))
    assert collect_as_dict(errors, key="metric")["Infinity Error"] == max(
        abs(power[id] - static[id]) for id in power
    )
    assert len(read_output_lines(tmp_path / "run" / "graphOutput")) == 4


def test_comparison_can_include_random_walks(spark):
    errors, timings = comparison.benchmark_methods(
        edge_table(spark, ONE_DANGLING), steps=4, damping=0.3, walks=5000
    )
    assert [row.metric for row in timings.collect()] == [
        "Power Iteration",
        "Built-in",
        "Monte Carlo",
    ]
    assert (
        0
        < collect_as_dict(errors, key="metric")["MC Euclidean Error Relative to Matrix"]
        < 0.02
    )


def test_backfill_overwrites_only_the_requested_week(spark, tmp_path):
    links = [
        (1, 2, 1.0, timestamp_at(MINUTES_PER_WEEK - 1)),
        (2, 3, 1.0, timestamp_at(MINUTES_PER_WEEK)),
    ]
    before = rows(
        exports.backfill_history(link_table(spark, links), str(tmp_path), steps=1)
    )
    links_with_late_row = link_table(spark, [*links, (9, 1, 1.0, timestamp_at(0))])
    after = rows(
        exports.backfill_history(
            links_with_late_row, str(tmp_path), [date(2024, 1, 8)], steps=1
        )
    )
    assert after[:2] == before[:2] and [id for _, id, _ in after] == [1, 2, 1, 2, 3, 9]


def test_growth_tracking_is_incremental_and_idempotent(spark, tmp_path):
    exports.track_growth(
        link_table(spark, [(1, 2, 1.0, timestamp_at(0))]), str(tmp_path), delivery=0
    )
    for _ in range(2):
        second_batch = link_table(
            spark,
            [(1, 2, 1.0, timestamp_at(5)), (2, 3, 1.0, timestamp_at(MINUTES_PER_WEEK))],
        )
        growth = exports.track_growth(second_batch, str(tmp_path), delivery=1)
        assert rows(growth) == [
            (date(2024, 1, 1), 2, 2, 1),
            (date(2024, 1, 8), 3, 3, 2),
        ]


def test_dense_ids_map_back_to_original_ids(spark, tmp_path):
    original_ids = collect_as_dict(
        exports.store_dense_graph(edge_table(spark, IRREGULAR), str(tmp_path)),
        "id",
        "dense_id",
    )
    exported = rows(read_edges_tsv(spark, str(tmp_path / "edges")))
    assert [
        (original_ids[src], original_ids[dst]) for src, dst, _ in exported
    ] == sorted(IRREGULAR)


def test_store_graph_quarantines_edges_with_null_endpoints(spark, tmp_path):
    exports.store_graph(edge_table(spark, [(1, 2), (1, 2), (3, None)]), str(tmp_path))
    assert rows(spark.read.parquet(str(tmp_path / "edges"))) == [(1, 2), (1, 2)]
    assert rows(spark.read.parquet(str(tmp_path / "quarantine"))) == [(3, None)]
