"""General-purpose column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def aliased_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns aliased by keyword name, for ``select`` and ``agg``."""
    return [F.expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def double_literal(value: float) -> str:
    """Return an exact SQL double literal. A bare ``0.85`` would be parsed as a decimal."""
    return f"({float(value)!r}D)"


def is_finite(column: str) -> Column:
    """Test for finite values: false for infinities and NaN (which Spark orders above infinity), null for null."""
    return F.expr(f"abs({column}) < double('Infinity')")


def zero_below(column: str, threshold: float) -> Column:
    """Set values with magnitude below ``threshold`` to 0 to remove floating-point noise."""
    return F.expr(f"if(abs({column}) < {double_literal(threshold)}, 0D, {column})")


def l2(expression: str) -> str:
    """Build a SQL aggregate for the Euclidean norm, which is 0 for empty input.

    To avoid underflow and overflow when squaring, very small and very large values are scaled by a power of
    two and summed separately (Blue, "A portable Fortran program to find the Euclidean norm of a vector", 1978).
    """
    magnitude = f"abs({expression})"
    low = double_literal(2.0**-480)
    high = double_literal(2.0**480)

    def build_scaled_norm(condition: str, scale: float) -> str:
        scaled = f"(if({condition}, {magnitude}, 0D) * {double_literal(scale)})"
        return f"sqrt(sum({scaled} * {scaled})) / {double_literal(scale)}"

    small_norm = build_scaled_norm(f"{magnitude} < {low}", 2.0**600)
    large_norm = build_scaled_norm(f"{magnitude} > {high}", 2.0**-600)
    medium_norm = build_scaled_norm(
        f"{magnitude} >= {low} AND {magnitude} <= {high}", 1
    )
    return f"coalesce(hypot(hypot({large_norm}, {medium_norm}), {small_norm}), 0D)"


def linf(expression: str) -> str:
    """Build a SQL aggregate for the L-infinity norm (maximum absolute value), which is 0 for empty input."""
    return f"coalesce(max(abs({expression})), 0D)"


def multiset_digest(columns: str) -> str:
    """Build a SQL aggregate for an order-independent checksum string of all rows, including duplicates."""
    return f"concat(count(*), ':', coalesce(sum(CAST(xxhash64({columns}) AS decimal(28, 0))), 0))"


def utc_day(timestamp: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = f"unix_micros({timestamp})"
    midnight = f"{micros} - pmod({micros}, {MICROS_PER_DAY})"
    return F.expr(f"date_from_unix_date(int(({midnight}) div {MICROS_PER_DAY}))")


def utc_week_start(timestamp: str) -> Column:
    """Return the Monday of a timestamp's UTC week."""
    return F.trunc(utc_day(timestamp), "week")
