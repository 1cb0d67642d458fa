"""Reading numbers written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# Outer white space, as trimmed before a text is read as a number.
OUTER_SPACE_PATTERN = r"^\s+|\s+$"


def strip_outer(col: Column) -> Column:
    return F.regexp_replace(col, OUTER_SPACE_PATTERN, "")


def decimal_or_null(col: Column) -> Column:
    """The text with outer white space removed, read as a DOUBLE when it is a decimal number, else null."""
    stripped = strip_outer(col)
    return F.when(stripped.rlike(DECIMAL_PATTERN), stripped.try_cast("double"))


def is_decimal_text(col: Column) -> Column:
    return strip_outer(col).rlike(DECIMAL_PATTERN)
