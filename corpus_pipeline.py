"""Pipeline that cleans and tokenizes crawled documents for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes
the full output of the previous stage. All stages except the last preserve the input columns. Null and
empty texts fail the quality rules; later stages pass them through. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.columns import aliased_columns
from linkrank.llm.decontamination import find_contamination
from linkrank.llm.host_rules import judge_by_host
from linkrank.llm.line_dedup import drop_boilerplate_lines
from linkrank.llm.near_duplicates import near_duplicates
from linkrank.llm.pieces import encode_texts
from linkrank.llm.queries import TOKEN_DIGESTS, load_production_tokenizer, read_table
from linkrank.llm.staging import (
    StagingWorkspace,
    deduplicate_listed_documents,
    exclude_documents,
)
from linkrank.plans.workspace import Workspace


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a base rule, and all documents from hosts whose documents mostly fail."""
    return exclude_documents(docs, judge_by_host(docs).filter("NOT kept"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop each site's boilerplate lines and recompute ``n_chars`` if present.

    A page that would lose all its lines is left unchanged, so the next stage can keep one copy of it.
    """
    cleaned = drop_boilerplate_lines(docs, spare_whole_pages=True)
    return (
        cleaned.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else cleaned
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, deduplicating repeated rows."""
    dedup_results = near_duplicates(docs).groupBy("doc_id", "text_hash", "kept").count()
    unique_docs = exclude_documents(docs, dedup_results.filter("NOT kept OR count > 1"))
    duplicate_keys = dedup_results.filter("kept AND count > 1")
    return (
        unique_docs
        if duplicate_keys.isEmpty()
        else unique_docs.union(deduplicate_listed_documents(docs, duplicate_keys))
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the ``benchmark`` table."""
    contamination = find_contamination(
        docs, read_table(spark, sf_dir, "benchmark"), with_items=False
    )
    return exclude_documents(docs, contamination.filter("contaminated"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Materialize each document's token ``ids``, with digests of the ids and the decoded text."""
    encoded = encode_texts(docs, load_production_tokenizer(), with_decoded=True)
    with StagingWorkspace(spark) as workspace:
        return workspace.keep(
            encoded.select("doc_id", *aliased_columns(**TOKEN_DIGESTS), "ids")
        ).frame


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    *filter_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    previous_output = None
    with Workspace(spark) as workspace:
        for _, stage in filter_stages:
            stage_output = workspace.save(stage(spark, docs, sf_dir))
            if previous_output:
                workspace.discard(previous_output)
            docs, previous_output = stage_output.frame, stage_output
        return final_stage(spark, docs, sf_dir)
