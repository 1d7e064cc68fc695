"""An append-only log of versioned Parquet tables, each committed atomically.

Data is written to a uniquely named subdirectory and then committed with a small marker file. Partial
writes from an interrupted run have no marker and are never read. Nothing is overwritten or deleted, so
concurrent reads are safe; cleaning up superseded data is left to the owner of the directory.
"""

import json
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from linkrank.plans.workspace import observe
from linkrank.sources import files


@dataclass(frozen=True)
class Commit:
    number: int
    path: str
    schema: StructType
    note: dict[str, Any]


class CommitLog:
    """A commit log stored in one directory. Supports a single writer and any number of readers."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def add(
        self,
        commit_number: int,
        df: DataFrame,
        metadata: Mapping[str, Any] | None = None,
        metrics: Mapping[str, str] | None = None,
        partition_by: Sequence[str] = (),
    ) -> Commit:
        """Commit ``df``, storing ``metadata`` and ``metrics`` (SQL aggregates over its rows) in ``Commit.note``."""
        data_dir = f"data-{commit_number:08d}-{uuid.uuid4().hex[:12]}"
        observed, get_metrics = observe(df, dict(metrics or {}))
        observed.write.partitionBy(*partition_by).parquet(f"{self.folder}/{data_dir}")
        marker = {
            "data": data_dir,
            "schema": df.schema.jsonValue(),
            "note": {**(metadata or {}), **get_metrics()},
        }
        files.write_text(self.spark, self._marker(commit_number), json.dumps(marker))
        return self._commit(commit_number, marker)

    def has(self, commit_number: int) -> bool:
        return files.exists(self.spark, self._marker(commit_number))

    def newest_first(self) -> Iterator[Commit]:
        file_names = files.children(self.spark, f"{self.folder}/commits")
        commit_numbers = [
            int(match[1])
            for name in file_names
            if (match := re.fullmatch(r"(\d+)\.json", name))
        ]
        for commit_number in sorted(commit_numbers, reverse=True):
            yield self._commit(
                commit_number,
                json.loads(files.read_text(self.spark, self._marker(commit_number))),
            )

    def commits(self) -> list[Commit]:
        return list(self.newest_first())[::-1]

    def latest(self) -> Commit | None:
        return next(self.newest_first(), None)

    def next_number(self) -> int:
        latest = self.latest()
        return latest.number + 1 if latest else 0

    def read(
        self, commits: Sequence[Commit], session: SparkSession | None = None
    ) -> DataFrame:
        """Read the given commits into a single DataFrame."""
        if not commits:
            raise FileNotFoundError(f"nothing has been committed to {self.folder}")
        reader = (session or self.spark).read.schema(commits[0].schema)
        return reader.parquet(*[commit.path for commit in commits])

    def _marker(self, commit_number: int) -> str:
        return f"{self.folder}/commits/{commit_number:08d}.json"

    def _commit(self, commit_number: int, marker: dict[str, Any]) -> Commit:
        path = f"{self.folder}/{marker['data']}"
        return Commit(
            commit_number, path, StructType.fromJson(marker["schema"]), marker["note"]
        )
