"""Quarantine invalid rows so that they are never silently dropped."""

from pyspark.sql import DataFrame


class MalformedInputError(ValueError):
    """Raised when a strict load encounters a malformed row."""


def get_invalid_rows(df: DataFrame, valid_condition: str) -> DataFrame:
    """Return the rows for which the SQL predicate ``valid_condition`` is false or null."""
    return df.filter(f"({valid_condition}) IS NOT TRUE")


def quarantine_or_fail(bad_rows: DataFrame, quarantine: str | None) -> None:
    """Write ``bad_rows`` to a new table at ``quarantine``. Without a path, raise if there are any."""
    if quarantine is not None:
        bad_rows.write.parquet(quarantine)
    elif first_row := bad_rows.first():
        row_preview = ", ".join(
            f"{name}={value!r:.300}" for name, value in first_row.asDict().items()
        )
        raise MalformedInputError(f"malformed input: {row_preview}")
