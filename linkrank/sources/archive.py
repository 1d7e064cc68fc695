"""Read a crawl archived as Parquet tables and replay it in its original file formats."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.graph import valid_edges
from linkrank.operators.hosts import get_page_hosts
from linkrank.operators.vectors import clean_matrix, clean_vectors
from linkrank.plans.ordering import with_prefix_sum
from linkrank.plans.workspace import new_checkpoint_path, observe
from linkrank.session import clone_session

LINK_SCHEMA = "src long, dst long, weight double, seen_at timestamp"
CHANGE_SCHEMA = "change_id long, src long, dst long, op string, weight double, changed_at timestamp, received_at timestamp"
LINE_SCHEMA = "line_id long, file_name string, value string"
SCHEMAS = {
    "web_links": LINK_SCHEMA,
    "web_nodes": "id long, url string, host string",
    "edge_lines": LINE_SCHEMA,
    "label_lines": LINE_SCHEMA,
    "link_changes": CHANGE_SCHEMA,
    "vector_entries": "vector_name string, id long, value double",
    "matrix_entries": "src long, dst long, weight double",
    "walker_counts": "id long, walkers long",
    "page_reviews": "review_id long, id long, is_spam boolean, topic string",
    "topic_pages": "topic string, id long, weight double",
    "archive_links": "src long, dst long",
    "orders": "o_orderkey long, o_custkey long",
    "lineitem": "l_orderkey long, l_partkey long",
}
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# With concurrent writers, a task sorts its rows by file name only if it exceeds the open writer limit.
UNPACK_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": "200",
    "spark.sql.files.maxPartitionBytes": "16m",
}


class Archive:
    """Reader for the tables in ``SCHEMAS``, each stored as ``<folder>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def edges(self) -> DataFrame:
        return valid_edges(self.table("web_links"))

    def hosts(self) -> DataFrame:
        return get_page_hosts(self.table("web_nodes"))

    def vectors(self) -> DataFrame:
        return clean_vectors(self.table("vector_entries"), by=["vector_name"])

    def vector(self, name: str) -> DataFrame:
        return clean_vectors(
            self.table("vector_entries").filter(F.col("vector_name") == name)
        )

    def matrix(self) -> DataFrame:
        return clean_matrix(self.table("matrix_entries"))

    def unpack(self, name: str) -> str:
        """Export a table of lines as text partitioned by file name, and return the output directory.

        The few lines that start with a byte order mark (BOM) go to separate part files; see ``write_lines``.
        """
        folder = new_checkpoint_path(self.spark, name)
        has_bom = f"startswith(value, '{BYTE_ORDER_MARK}')"
        table = Archive(clone_session(self.spark, UNPACK_SETTINGS), self.folder).table(
            name
        )
        lines, get_metrics = observe(table, {"marked": f"count_if({has_bom})"})
        lines.filter(f"NOT {has_bom}").select("file_name", "value").write.partitionBy(
            "file_name"
        ).text(folder)
        if get_metrics()["marked"]:
            is_first_line = (
                "row_number() OVER (PARTITION BY file_name ORDER BY line_id) = 1"
            )
            escaped_value = (
                f"concat(if({is_first_line}, '{BYTE_ORDER_MARK}', ''), value) AS value"
            )
            bom_lines = (
                self.table(name).filter(has_bom).selectExpr("file_name", escaped_value)
            )
            bom_lines.write.partitionBy("file_name").mode("append").text(folder)
        return folder

    def replay(self, name: str, landing: str, num_batches: int) -> Iterator[int]:
        """Copy a table to a landing directory in random batches, yielding the batch id after each write."""
        for batch_id, batch in enumerate(
            self.table(name).randomSplit([1.0] * num_batches, seed=0)
        ):
            if SCHEMAS[name] == LINE_SCHEMA:
                write_lines(batch, landing)
            else:
                batch.write.parquet(landing, mode="append")
            yield batch_id

    def file_deliveries(self, name: str, num_batches: int) -> Iterator[DataFrame]:
        """Yield all lines of a table in batches of complete files, ordered by file name."""
        lines = self.table(name)
        file_names = with_prefix_sum(
            lines.select("file_name").distinct(), "place", ["file_name"]
        )
        batch_id = F.expr(f"place * {num_batches} div {max(file_names.count(), 1)}")
        file_ranges = (
            file_names.groupBy(batch_id)
            .agg(F.min("file_name"), F.max("file_name"))
            .collect()
        )
        for _, first_file, last_file in sorted(file_ranges) or [(0, "", "")]:
            yield lines.filter(F.col("file_name").between(first_file, last_file))


def write_lines(lines: DataFrame, folder: str) -> None:
    """Append text files to a directory so that every ``value`` round-trips unchanged.

    Readers strip a BOM at the start of a file, so an extra one is prepended if the first line has one.
    """
    is_first_in_partition = F.monotonically_increasing_id() == F.shiftleft(
        F.spark_partition_id().cast("long"), 33
    )
    bom_prefix = F.when(
        is_first_in_partition & F.col("value").startswith(BYTE_ORDER_MARK),
        BYTE_ORDER_MARK,
    )
    lines.select(F.concat_ws("", bom_prefix, "value")).write.mode("append").text(folder)
