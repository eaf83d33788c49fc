"""Helpers for missing string values: null, empty or whitespace-only."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def has_text(value: ColumnOrName) -> Column:
    """Return true if the value contains anything besides Unicode whitespace; false for null."""
    return F.coalesce(F.regexp_like(value, F.lit(r"\P{IsWhite_Space}")), F.lit(False))


def blank_to_null(col_name: str) -> Column:
    """Replace blank values with null. Other values are not trimmed."""
    return F.when(has_text(col_name), F.col(col_name))


def null_to_blank(value: ColumnOrName) -> Column:
    """Replace null with the empty string, which is how the stages store missing values."""
    return F.coalesce(value, F.lit(""))
