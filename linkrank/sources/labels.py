"""Read edges between string labels, such as URLs, and map the labels to integer ids.

Labels are matched exactly: case, whitespace and Unicode normalization form are all significant.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions import lines as syntax
from linkrank.functions.columns import multiset_digest, aliased_columns
from linkrank.operators.graph import Graph
from linkrank.plans.ordering import with_prefix_sum
from linkrank.plans.skew import select_hot_keys, lookup_endpoints, salted_join
from linkrank.plans.workspace import Workspace, materialize
from linkrank.sources.edge_files import BAD, EDGE, extract_valid_edges, read_lines
from linkrank.sources.tables import UpsertTable

# SQL templates for a label's hash id and for an independent fallback hash used on collision.
LABEL_ID = "xxhash64({})"
SPARE_ID = "xxhash64(sha2({}, 256))"


class LabelCollisionError(RuntimeError):
    """Raised when distinct labels would be assigned the same id."""


def parse_labeled(lines: DataFrame) -> DataFrame:
    """Add ``src_label``, ``dst_label`` and ``status``. A line without two non-empty fields is malformed."""
    status = F.expr(f"if(src_label IS NULL OR dst_label IS NULL, '{BAD}', '{EDGE}')")
    return lines.select("*", syntax.parse_edge_labels()).withColumn("status", status)


def read_labeled_edges(
    spark: SparkSession, path: str, quarantine: str | None = None
) -> Graph:
    """Read TSV files via ``build_labeled_graph``. Malformed lines fail the load or go to ``quarantine``."""
    parsed = parse_labeled(read_lines(spark, path))
    return build_labeled_graph(
        extract_valid_edges(parsed, quarantine, ["src_label", "dst_label"])
    )


def build_labeled_graph(pairs: DataFrame) -> Graph:
    """Build vertices ``(id, label)`` and edges ``(src_label, dst_label, src, dst)`` from label pairs.

    Ids are label hashes, which avoids a join on the edges. A few collisions are expected among billions
    of labels; only the colliding labels use a fallback hash, and the load fails if that also collides.
    """
    pairs = pairs.select("src_label", "dst_label")
    labels = pairs.selectExpr("stack(2, src_label, dst_label) AS label").distinct()
    vertices = materialize(
        labels.selectExpr(f"{LABEL_ID.format('label')} AS id", "label")
    )
    edges = pairs.select(
        "*",
        *aliased_columns(
            src=LABEL_ID.format("src_label"), dst=LABEL_ID.format("dst_label")
        ),
    )
    collisions = _find_id_collisions(vertices)
    if collisions.isEmpty():
        return Graph(vertices, edges)

    collisions = materialize(collisions)
    vertices = vertices.join(collisions, "id", "left")
    vertices = vertices.selectExpr(
        f"if(shared, {SPARE_ID.format('label')}, id) AS id", "label"
    )
    if unresolved_collision := _find_id_collisions(vertices).first():
        raise LabelCollisionError(
            f"several labels have the id {unresolved_collision.id}"
        )
    id_exprs = {
        col: f"if({col}_shared, {SPARE_ID.format(f'{col}_label')}, {col})"
        for col in ("src", "dst")
    }
    return Graph(
        vertices,
        lookup_endpoints(edges, collisions, "left").select(
            *pairs.columns, *aliased_columns(**id_exprs)
        ),
    )


def _find_id_collisions(vertices: DataFrame) -> DataFrame:
    return (
        vertices.groupBy("id")
        .agg(*aliased_columns(shared="count(*) > 1"))
        .filter("shared")
    )


class LabelDictionary:
    """A persistent mapping from labels to stable, sequential ids starting at 0.

    Files are identified by name and content digest, so a known name with different content is a new
    file. Ingested files are tracked in the same table as the labels, so both are updated in one commit
    and a redelivered file is never counted twice, even after a restart.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = UpsertTable(spark, f"{folder}/entries", ["is_file", "name"])
        self.quarantine = UpsertTable(
            spark, f"{folder}/quarantine", ["file_name", "digest", "value"]
        )

    def read(self) -> DataFrame:
        """Return ``(label, id, first_file, last_file, mentions)``. A self-loop counts as two mentions."""
        labels = self._table.read().filter("NOT is_file")
        return labels.selectExpr(
            "name AS label", "id", "first_file", "last_file", "mentions"
        )

    def add(self, lines: DataFrame) -> None:
        """Ingest a batch of complete files, given as ``(file_name, value)`` lines.

        If file names can repeat within the batch, a ``file`` column must uniquely identify each file.
        """
        commit_number = self._table.log.next_number()
        lines = lines.selectExpr(
            "file_name",
            "value",
            "file" if "file" in lines.columns else "file_name AS file",
        )
        incoming_files = (
            lines.groupBy("file", "file_name")
            .agg(*aliased_columns(digest=multiset_digest("value"), size="count(*)"))
            .groupBy(
                "digest",
                "size",
                *aliased_columns(name="concat(file_name, '/', digest)", is_file="true"),
            )
            .agg(*aliased_columns(file="min(file)"))
        )
        if commit_number:
            incoming_files = incoming_files.join(
                self._table.read().filter("is_file"), "name", "left_anti"
            )
        with Workspace(lines.sparkSession) as work:
            new_files = work.save(incoming_files)
            if commit_number and not new_files.rows:
                return
            hot_keys = select_hot_keys(new_files.frame, ["file"], "size")
            parsed = parse_labeled(
                salted_join(
                    lines, new_files.frame.select("file", "digest"), ["file"], hot_keys
                )
            )
            bad_lines = (
                parsed.filter(f"status = '{BAD}'")
                .groupBy(*self.quarantine.keys)
                .agg(*aliased_columns(lines="count(*)"))
            )
            self.quarantine.upsert(self.quarantine.log.next_number(), bad_lines)
            label_mentions = work.save(
                _aggregate_label_mentions(parsed.filter(f"status = '{EDGE}'"))
            ).frame
            file_entries = new_files.frame.select("is_file", "name")
            self._table.upsert(
                commit_number,
                self._entries(work, label_mentions, commit_number).unionByName(
                    file_entries, allowMissingColumns=True
                ),
            )

    def _entries(
        self, work: Workspace, seen: DataFrame, commit_number: int
    ) -> DataFrame:
        """Merge the labels in ``seen`` with their stored entries and assign the next ids to new labels."""
        existing = (
            self.read() if commit_number else seen.limit(0).selectExpr("*", "0L AS id")
        )
        combined = seen.unionByName(
            existing.join(seen, "label", "left_semi"), allowMissingColumns=True
        )
        agg_exprs = aliased_columns(
            id="max(id)",
            first_file="min(first_file)",
            last_file="max(last_file)",
            mentions="sum(mentions)",
        )
        merged = work.save(combined.groupBy("label").agg(*agg_exprs)).frame
        new_labels = with_prefix_sum(
            merged.filter("id IS NULL").drop("id"), "id", ["label"], work=work
        )
        entries = merged.filter("id IS NOT NULL").unionByName(
            new_labels.withColumn("id", F.col("id") + existing.count())
        )
        return entries.withColumnRenamed("label", "name").withColumn(
            "is_file", F.lit(False)
        )


def _aggregate_label_mentions(edges: DataFrame) -> DataFrame:
    endpoints = edges.selectExpr("stack(2, src_label, dst_label) AS label", "file_name")
    return endpoints.groupBy("label").agg(
        *aliased_columns(
            first_file="min(file_name)", last_file="max(file_name)", mentions="count(*)"
        )
    )
