"""Shared infrastructure for streaming jobs: the file source, checkpoints and exactly-once batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import KW_ONLY, dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from linkrank.session import clone_session
from linkrank.sources.commits import CommitLog

# Without a watermark, state grows with the graph, so it is kept on disk instead of on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass
class StreamJob(ABC):
    """Base class for jobs that stream files from ``landing``, up to ``batch_bytes`` per micro-batch.

    Spark fixes the number of state ``partitions`` on the first run, so size it for the expected
    state growth. It defaults to the session's shuffle partitions.
    """

    spark: SparkSession
    landing: str
    folder: str
    _: KW_ONLY
    batch_bytes: int = 64 * 2**30
    partitions: int | None = None

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result as of the last completed batch."""

    @abstractmethod
    def writers(self) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    def start(self, interval: str | None = None) -> list[StreamingQuery]:
        """Start the queries with a trigger ``interval`` such as ``"1 minute"``, or ``availableNow`` if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return [
            writer.trigger(**trigger).start(
                checkpointLocation=f"{self.folder}/checkpoints/{name}"
            )
            for name, writer in self.writers().items()
        ]

    def run(self, interval: str | None = None) -> Self:
        """Start the job and block until all of its queries terminate or one fails."""
        queries = self.start(interval)
        try:
            while not all([query.awaitTermination(1) for query in queries]):
                pass
        finally:
            for query in queries:
                query.stop()
        return self

    def source(self, schema: str, format: str = "parquet") -> DataFrame:
        session_conf = self.spark.conf.getAll
        settings = {
            key: session_conf.get(key, value) for key, value in STATE_SETTINGS.items()
        }
        if self.partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.partitions)
        session = clone_session(self.spark, settings)
        return session.readStream.load(
            self.landing, format, schema, maxBytesPerTrigger=self.batch_bytes
        )


def foreach_batch_idempotent(
    stream: DataFrame, log: CommitLog, write_batch: Callable[[int, DataFrame], None]
) -> DataStreamWriter:
    """Pass each batch's updated rows to ``write_batch``, which must finish by committing the batch id to ``log``.

    Spark may replay the last batch after a restart. An already committed batch goes to the noop sink:
    it must still be evaluated to update the state store, but is not written again.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if log.has(batch_id):
            batch.write.format("noop").mode("append").save()
        else:
            write_batch(batch_id, batch)

    return stream.writeStream.outputMode("update").foreachBatch(process_batch)
