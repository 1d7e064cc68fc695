"""Expressions for parsing and formatting text lines in the ``value`` column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An id is an optional sign followed by ASCII digits. Only ASCII spaces and tabs pad or separate fields,
# and anything after the second field is ignored.
_ID_PATTERN = r"[+-]?[0-9]++"
TAB_EDGE_PATTERN = rf"^ *+{_ID_PATTERN} *+\t *+{_ID_PATTERN} *+(?:\t|\z)"
SPACE_EDGE_PATTERN = rf"^[ \t]*+{_ID_PATTERN}[ \t]++{_ID_PATTERN}(?:[ \t]|\z)"
BLANK_LINE_PATTERN = r"^[ \t]*+\z"
COMMENT_PATTERN = r"^[ \t]*+#"


def with_edge_ids(lines: DataFrame, pattern: str) -> DataFrame:
    """Add ``src`` and ``dst`` columns, which are null if the line does not match or the id overflows 64 bits.

    Shared subexpressions go in temporary columns, because a generator would recompute them on each use.
    """
    parsed = lines.withColumn("_spaced", F.expr(r"ltrim(replace(value, '\t', ' '))"))
    parsed = parsed.withColumn("_first", F.expr("substring_index(_spaced, ' ', 1)"))
    second_field = "substring_index(ltrim(substr(_spaced, length(_first) + 1)), ' ', 1)"
    ids = F.expr(
        f"struct(try_cast(_first AS long) AS src, try_cast({second_field} AS long) AS dst)"
    )
    return parsed.select(
        "*", _unpack_struct(F.when(F.col("value").rlike(pattern), ids))
    ).drop("_spaced", "_first")


def parse_edge_labels() -> Column:
    """Extract the first two fields verbatim as ``src_label`` and ``dst_label``; null if missing or empty."""
    first_field, second_field = (
        rf"nullif(split_part(value, '\t', {position}), '')" for position in (1, 2)
    )
    return _unpack_struct(
        F.expr(f"struct({first_field} AS src_label, {second_field} AS dst_label)")
    )


def _unpack_struct(struct: Column) -> Column:
    """Expand a struct with a generator, which blocks predicate pushdown so filters do not reparse the line."""
    return F.inline(F.array(struct))


def format_tuple_line(key: str) -> Column:
    """Format a ``(key,value)`` line. Doubles are printed with enough digits to round-trip exactly."""
    return F.expr(
        f"concat('(', {key}, ',', coalesce(string(value), 'null'), ')') AS value"
    )


def parse_tuple_line() -> tuple[Column, Column]:
    """Parse a ``(key,value)`` line into a string key and a double value."""
    key, value = (
        F.regexp_extract("value", r"^\((.*),([^,]*)\)$", group) for group in (1, 2)
    )
    return key, F.nullif(value, F.lit("null")).cast("double")
