"""Column expressions shared by the text operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"

# Captures a URL's host, excluding any scheme, user info, "www." prefix, port or path.
HOST_PATTERN = (
    r"^(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:]*)"
)


def extract_host(column: str) -> Column:
    """Extract the lowercase host from a URL or bare hostname, or return null if there is none."""
    return F.nullif(
        F.regexp_extract(F.lower(F.trim(column)), HOST_PATTERN, 1), F.lit("")
    )


def text_or_empty(column: str = "text") -> Column:
    """Replace null text with an empty string. The cast handles all-null columns stored without a type."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def sanitize_text(column: str = "text") -> Column:
    """Prepare text for tasks by replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(text_or_empty(column)).alias(column)


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text_hash() -> Column:
    """Hash the text to distinguish rows whose ``doc_id`` is null or duplicated."""
    return F.xxhash64(text_or_empty()).alias("text_hash")


def row_key() -> Column:
    """Build a document row's composite join key. Using a struct keeps joins null-safe when the ID is null."""
    return F.struct(doc_id(), text_hash())


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(doc_id(), sanitize_text())
