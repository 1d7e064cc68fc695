"""Tests for late and duplicate rows, and for recovery from a failure between writing and committing a batch."""

from datetime import date
from pathlib import Path

from pytest import approx

from linkrank.session import local_table
from linkrank.streaming.changes import BurstDetector, HostActivity, LinkStateTracker
from linkrank.streaming.links import DegreeTracker, EdgeIngest, RankPublisher
from tests import brute_force
from tests.support import (
    timestamp_at,
    change_table,
    collect_as_dict,
    link_table,
    rows,
    write_files,
)


def start(job_class, spark, tmp_path, **options):
    return job_class(spark, str(tmp_path / "landing"), str(tmp_path / "job"), **options)


def deliver(job, frame):
    frame.write.parquet(job.landing, mode="append")
    return job.run()


def delete_last_batch_commit(job) -> None:
    """Delete the latest commit log entry so Spark replays that batch, simulating a failure just before the commit."""
    for commits_dir in Path(job.folder).glob("checkpoints/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def test_each_line_is_ingested_exactly_once(spark, tmp_path):
    job = start(EdgeIngest, spark, tmp_path)
    # The malformed line is synthetic.
    write_files(tmp_path / "landing", first="# header\n1 2\noops\n")
    delete_last_batch_commit(job.run())
    write_files(tmp_path / "landing", second="1 2\n3\t4\n")
    assert rows(job.run().read()) == [(1, 2), (1, 2), (3, 4)]
    assert rows(job.quarantined()) == [("first.txt", "oops")]


def test_degrees_count_late_rows_once(spark, tmp_path):
    job = deliver(
        start(DegreeTracker, spark, tmp_path),
        link_table(spark, [(1, 2, 1.0, timestamp_at(90_000))]),
    )
    assert collect_as_dict(job.read(), "dangling") == {1: False, 2: True}
    delete_last_batch_commit(job)
    deliver(
        job,
        link_table(
            spark,
            [
                (2, 2, None, timestamp_at(0)),
                (2, 3, 1.0, None),
                (None, 4, 1.0, timestamp_at(0)),
            ],
        ),
    )
    assert rows(job.read()) == [
        (1, 1, 0, False, timestamp_at(90_000)),
        (2, 2, 2, False, timestamp_at(0)),
        (3, 0, 1, True, None),
    ]


def test_out_of_order_add_does_not_restore_a_removed_link(spark, tmp_path):
    removal = (5, 1, 2, "remove", None, timestamp_at(10), timestamp_at(10))
    invalid = (6, 1, 2, None, None, timestamp_at(99), timestamp_at(99))
    job = deliver(
        start(LinkStateTracker, spark, tmp_path),
        change_table(spark, [removal, invalid]),
    )
    delete_last_batch_commit(job)
    deliver(
        job,
        change_table(
            spark,
            [
                (9, 1, 2, "add", 2.0, timestamp_at(9), timestamp_at(500)),
                (4, 1, 2, "add", 2.0, timestamp_at(10), timestamp_at(500)),
            ],
        ),
    )
    assert rows(job.read()) == [(1, 2, False, None, timestamp_at(10), 5)]
    assert rows(job.quarantined()) == [invalid]


def test_daily_host_activity_includes_late_changes_and_ignores_duplicates(
    spark, tmp_path
):
    pages = local_table(spark, [(2, "a.example")] * 2, "id long, host string")
    add_event = (1, 1, 2, "add", 1.0, timestamp_at(0), timestamp_at(60))
    job = deliver(
        start(HostActivity, spark, tmp_path, pages=pages),
        change_table(spark, [add_event]),
    )
    delete_last_batch_commit(job)
    second_batch = [
        add_event,
        (2, 1, 2, "remove", None, timestamp_at(5), timestamp_at(90_000)),
        (3, 1, 7, "add", 1.0, timestamp_at(0), timestamp_at(0)),
    ]
    day = date(2024, 1, 1)
    assert rows(deliver(job, change_table(spark, second_batch)).read()) == [
        (day, "(unknown)", 1, 0, 0),
        (day, "a.example", 1, 1, 1),
    ]


def test_burst_is_detected_across_batches_and_its_alert_is_updated(spark, tmp_path):
    def make_add_events(*events):
        return change_table(
            spark,
            [
                (src, src, 9, "add", 1.0, timestamp_at(minute), timestamp_at(minute))
                for src, minute in events
            ],
        )

    job = deliver(
        start(BurstDetector, spark, tmp_path, min_sources=2),
        make_add_events((1, 0), (1, 1), (9, 2), (2, 60)),
    )
    assert rows(job.read()) == []
    delete_last_batch_commit(deliver(job, make_add_events((3, 59), (1, 0))))
    alerts = rows(deliver(job, make_add_events((4, 14))).read())
    assert alerts == [
        (timestamp_at(minute), 9, 3 if minute == 0 else 2)
        for minute in range(-45, 60, 15)
    ]


def test_ranks_are_published_after_each_batch(spark, tmp_path):
    job = start(RankPublisher, spark, tmp_path)
    edges = []
    for batch in [(1, 2), (2, 3)], [(1, 3), (3, 4)]:
        edges += batch
        deliver(job, link_table(spark, [(*edge, 1.0, None) for edge in batch]))
        assert collect_as_dict(job.read()) == approx(
            brute_force.exact_ranks(edges), rel=0.01
        )
        delete_last_batch_commit(job)
