"""Streaming jobs for the link change feed, which contains late, duplicate and out-of-order events."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from linkrank.functions.columns import aliased_columns, utc_day
from linkrank.operators.changes import IS_CHANGE, link_states
from linkrank.operators.hosts import get_page_hosts
from linkrank.plans.workspace import Workspace
from linkrank.sources.archive import CHANGE_SCHEMA
from linkrank.sources.quarantine import get_invalid_rows
from linkrank.sources.tables import UpsertTable
from linkrank.streaming.base import StreamJob, foreach_batch_idempotent

UNKNOWN_HOST = "(unknown)"
LATE_THRESHOLD_MICROS = 3_600_000_000


class LinkStateTracker(StreamJob):
    """Maintains the feed's ``link_states``. Removed links leave tombstones, so older adds cannot restore them."""

    @cached_property
    def table(self) -> UpsertTable:
        return UpsertTable(self.spark, f"{self.folder}/links", ["src", "dst"])

    def writers(self) -> dict[str, DataStreamWriter]:
        changes = self.source(CHANGE_SCHEMA)
        quarantine_writer = get_invalid_rows(changes, IS_CHANGE).writeStream.format(
            "parquet"
        )
        return {
            "links": foreach_batch_idempotent(
                link_states(changes), self.table.log, self.table.upsert
            ),
            "quarantine": quarantine_writer.option("path", f"{self.folder}/quarantine"),
        }

    def read(self) -> DataFrame:
        return self.table.read()

    def quarantined(self) -> DataFrame:
        return self.spark.read.schema(CHANGE_SCHEMA).parquet(
            f"{self.folder}/quarantine"
        )


@dataclass
class HostActivity(StreamJob):
    """Maintains ``(day, host, adds, removes, late)``: inbound link changes per host and UTC day.

    ``late`` counts changes received over an hour after their event time. They update their event date's totals.
    """

    pages: DataFrame

    @cached_property
    def table(self) -> UpsertTable:
        return UpsertTable(self.spark, f"{self.folder}/activity", ["day", "host"])

    def writers(self) -> dict[str, DataStreamWriter]:
        changes = (
            self.source(CHANGE_SCHEMA).filter(IS_CHANGE).dropDuplicates(["change_id"])
        )
        return {
            "activity": foreach_batch_idempotent(changes, self.table.log, self._add)
        }

    def read(self) -> DataFrame:
        return self.table.read()

    def _add(self, batch_id: int, changes: DataFrame) -> None:
        """Merge a batch into the daily totals, pre-aggregating by page to avoid skew in the host join."""
        count_exprs = {
            "adds": "count_if(op = 'add')",
            "removes": "count_if(op = 'remove')",
            "late": f"count_if(unix_micros(received_at) - unix_micros(changed_at) > {LATE_THRESHOLD_MICROS})",
        }
        sum_exprs = aliased_columns(**{name: f"sum({name})" for name in count_exprs})
        keys = self.table.keys
        page_counts = changes.groupBy(
            utc_day("changed_at").alias("day"), F.expr("dst AS id")
        ).agg(*aliased_columns(**count_exprs))
        with Workspace(self.spark) as work:
            counts_with_host = work.save(page_counts).frame.join(
                get_page_hosts(self.pages), "id", "left"
            )
            totals = (
                counts_with_host.fillna({"host": UNKNOWN_HOST})
                .groupBy(*keys)
                .agg(*sum_exprs)
            )
            if self.table.log.latest():
                existing = self.table.read().join(totals, keys, "left_semi")
                totals = totals.unionByName(existing).groupBy(*keys).agg(*sum_exprs)
            self.table.upsert(batch_id, totals)


@dataclass
class BurstDetector(StreamJob):
    """Maintains ``(window_start, dst, sources)`` alerts for pages gaining links from many sources in an hour.

    Windows slide every 15 minutes. ``sources`` is an exact distinct count: deduplication keeps one state
    row per window, target and source, so a popular page's sources are distributed across all tasks.
    """

    min_sources: int = 20

    @cached_property
    def table(self) -> UpsertTable:
        return UpsertTable(self.spark, f"{self.folder}/alerts", ["window_start", "dst"])

    def writers(self) -> dict[str, DataStreamWriter]:
        window_start = F.window("changed_at", "1 hour", "15 minutes").start.alias(
            "window_start"
        )
        alerts = (
            self.source(CHANGE_SCHEMA)
            .filter("op = 'add' AND src <> dst")
            .select(window_start, "dst", "src")
            .dropDuplicates()
            .groupBy("window_start", "dst")
            .agg(*aliased_columns(sources="count(*)"))
            .filter(f"sources >= {self.min_sources}")
        )
        return {
            "alerts": foreach_batch_idempotent(
                alerts, self.table.log, self.table.upsert
            )
        }

    def read(self) -> DataFrame:
        return self.table.read()
