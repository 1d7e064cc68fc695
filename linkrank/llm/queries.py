"""Queries that run the text operators with production parameters on a directory of Parquet tables.

The directory contains ``documents (doc_id, text, source)``, ``pages (page_id, url, html)``,
``benchmark (item_id, text)`` and ``labels (doc_id, quality, toxic)``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.columns import aliased_columns
from linkrank.llm import host_rules, line_dedup
from linkrank.llm.columns import HOST_PATTERN
from linkrank.llm.decontamination import find_contamination
from linkrank.llm.html_extraction import extract_main_text
from linkrank.llm.licenses import scan_licenses
from linkrank.llm.near_duplicates import near_duplicates
from linkrank.llm.neighbor_quality import fit_quality, score_quality
from linkrank.llm.pieces import PieceModel, encode_texts, load_model
from linkrank.llm.repeats import remove_repeats
from linkrank.llm.toxicity import fit_toxicity, score_toxicity

PIECE_MODEL_FILE = "piece_bpe_32k.model"

# Token count and checksums of the ids and decoded text, so that results are cheap to compare.
TOKEN_DIGESTS = {
    "n_tokens": "bigint(size(ids))",
    "ids_sha256": "sha2(array_join(CAST(ids AS array<string>), ','), 256)",
    "decoded_sha256": "sha2(decoded, 256)",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_production_tokenizer(tokenizer_dir: str | None = None) -> PieceModel:
    """Load the production tokenizer. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"set TOKENIZER_DIR to the folder that holds {PIECE_MODEL_FILE}"
        )
    return load_model(os.path.join(tokenizer_dir, PIECE_MODEL_FILE))


def site_line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove each host's boilerplate lines from its documents."""
    cleaned = line_dedup.drop_boilerplate_lines(
        read_table(spark, sf_dir, "documents"), count_column="n_dropped_lines"
    )
    return cleaned.select("doc_id", "text", "n_dropped_lines")


SITE_LINE_DEDUP_SQL = rf"""
WITH pages AS (
    SELECT doc_id, text, nullif(regexp_extract(lower(trim(source)), '{HOST_PATTERN}', 1), '') AS host FROM documents
), lines AS (
    SELECT doc_id, host, line, position, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS core
    FROM (
        SELECT doc_id, host, unnest(parts) AS line, unnest(range(len(parts))) AS position
        FROM (SELECT doc_id, host, string_split(text, chr(10)) AS parts FROM pages)
    )
), boilerplate AS (
    SELECT host, core, true AS dropped
    FROM lines JOIN (SELECT host, count(*) AS total FROM pages GROUP BY host) USING (host)
    WHERE core <> '' GROUP BY host, core, total
    HAVING count(DISTINCT doc_id) >= {line_dedup.MIN_PAGES}
       AND count(DISTINCT doc_id) / total > {line_dedup.MAX_RATIO}::DOUBLE
), cleaned AS (
    SELECT doc_id, count(dropped) AS n_dropped_lines,
           coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (dropped IS NULL), '') AS text
    FROM lines LEFT JOIN boilerplate USING (host, core) GROUP BY doc_id
)
SELECT doc_id, cleaned.text, coalesce(n_dropped_lines, 0) AS n_dropped_lines FROM pages LEFT JOIN cleaned USING (doc_id)
"""


def host_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it and its host pass the rules."""
    evaluated = host_rules.judge_by_host(read_table(spark, sf_dir, "documents"))
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return evaluated.select(
        *columns,
        *aliased_columns(failed_rules="array_join(failed_rules, ',')"),
        "host",
        "host_failure_rate",
    )


def subword_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity, with one of five label folds ``held_out`` from training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(0, of=5)
    labels = (
        read_table(spark, sf_dir, "labels")
        .filter(~held_out)
        .selectExpr("doc_id", "toxic AS label")
    )
    return score_toxicity(docs, fit_toxicity(docs, labels)).select(
        "doc_id", held_out, "score", "predicted"
    )


def chosen_path_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the retained representative."""
    return near_duplicates(read_table(spark, sf_dir, "documents")).drop("text_hash")


def html_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's main text, excluding the site template."""
    return extract_main_text(read_table(spark, sf_dir, "pages"))


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect the licenses in each document, with their positions and wording differences."""
    return scan_licenses(read_table(spark, sf_dir, "documents"))


def spaced_seed_decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each document's overlaps with the benchmark."""
    docs = read_table(spark, sf_dir, "documents")
    benchmark = read_table(spark, sf_dir, "benchmark")
    return find_contamination(docs, benchmark).drop("text_hash")


def run_length_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return how much of each document duplicates earlier text, and a digest of the remaining text."""
    digests = aliased_columns(
        n_spans="bigint(size(spans))", kept_sha256="sha2(kept, 256)"
    )
    return remove_repeats(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", *digests
    )


def neighbor_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality, with one of three label folds ``held_out`` from training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(1, of=3)
    labels = (
        read_table(spark, sf_dir, "labels")
        .filter(~held_out)
        .selectExpr("doc_id", "quality AS label")
    )
    return score_quality(docs, fit_quality(docs, labels)).select(
        "doc_id", held_out, "score", "predicted"
    )


def sentencepiece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return digests of each document's token ids and of the text decoded from them."""
    encoded = encode_texts(
        read_table(spark, sf_dir, "documents"),
        load_production_tokenizer(),
        with_decoded=True,
    )
    return encoded.select("doc_id", *aliased_columns(**TOKEN_DIGESTS))


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of == fold).alias("held_out")
