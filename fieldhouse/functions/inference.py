"""Column type inference from all values of text columns.

A column takes the first candidate type that every non-null value fits; a column with no value, or
with any white-space-only value or value with outer spaces, stays STRING. The counts come from one
aggregation over the whole table, so the answer does not depend on row order or partitioning.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Text shapes accepted by each candidate type; \z is the very end, where $ would allow a line break.
BOOLEAN_PATTERN = r"(?i)^(true|false)\z"
BIGINT_PATTERN = r"^-?(0|[1-9][0-9]*)\z"
# A decimal number without leading zeros, so codes such as 02035 stay text.
DOUBLE_PATTERN = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
US_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
ISO_DATE_FORMAT = "yyyy-MM-dd"
US_DATE_FORMAT = "M/d/yyyy"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _iso_date(c: Column) -> Column:
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, ISO_DATE_FORMAT))


def _us_date(c: Column) -> Column:
    return F.when(c.rlike(US_DATE_PATTERN), F.try_to_date(c, US_DATE_FORMAT))


def _timestamp(c: Column) -> Column:
    return F.when(c.rlike(TIMESTAMP_PATTERN), F.try_to_timestamp(c, F.lit(TIMESTAMP_FORMAT)))


def _fits(type_name: str, c: Column) -> Column:
    size = F.octet_length(c)  # costs far less than a pattern, and rules most of them out
    if type_name == "BOOLEAN":
        return size.between(4, 5) & c.rlike(BOOLEAN_PATTERN)
    if type_name == "BIGINT":
        return size.between(1, 20) & c.rlike(BIGINT_PATTERN) & c.try_cast("bigint").isNotNull()
    if type_name == "DOUBLE":
        return c.rlike(DOUBLE_PATTERN) & c.try_cast("double").isNotNull()
    if type_name == "DATE":
        return size.between(8, 10) & F.coalesce(_iso_date(c), _us_date(c)).isNotNull()
    if type_name == "TIMESTAMP":
        return (size == 19) & _timestamp(c).isNotNull()
    raise ValueError(type_name)


def convert(type_name: str, c: Column) -> Column:
    """The text column converted to the type; only called for columns whose values all fit."""
    if type_name == "BOOLEAN":
        return F.lower(c) == F.lit("true")
    if type_name == "BIGINT":
        return c.try_cast("bigint")
    if type_name == "DOUBLE":
        return c.try_cast("double")
    if type_name == "DATE":
        return F.coalesce(_iso_date(c), _us_date(c))
    if type_name == "TIMESTAMP":
        return _timestamp(c)
    return c


CSV_CANDIDATES = ("BOOLEAN", "BIGINT", "DOUBLE", "DATE", "TIMESTAMP")
WORKBOOK_CANDIDATES = ("BOOLEAN", "BIGINT", "DOUBLE", "DATE")
#: So many rows are looked at for values that rule types out before all are tested.
FIRST_ROWS = 1000


def type_counts(df: DataFrame, columns: list[str], candidates=CSV_CANDIDATES) -> DataFrame:
    """One row per column: column_name, non_null and a count of values fitting each candidate type.

    The text columns are unpivoted into (column_name, value) entries and counted per column, so
    the aggregation has one small set of counters whatever the table's width, combined map-side.
    """
    return _entry_counts(_column_entries(df, columns), candidates)


def _column_entries(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(F.inline(F.arrays_zip(
        F.array(*[F.lit(name) for name in columns]), F.array(*[F.col(f"`{name}`").cast("string") for name in columns])))).toDF("column_name", "v")


def _entry_counts(entries: DataFrame, candidates, ruled_out: dict[str, list[str]] | None = None) -> DataFrame:
    """Counts by column; a type isn't tested for the columns it is ruled out for, where it counts as fitting no value."""
    def fits(type_name: str) -> Column:
        columns = (ruled_out or {}).get(type_name)
        test = _fits(type_name, F.col("v"))
        return ~F.col("column_name").isin(columns) & test if columns else test

    return entries.groupBy("column_name").agg(F.count("v").alias("non_null"), *[F.count_if(fits(t)).alias(t) for t in candidates])


def pick_type(counts: DataFrame, candidates=CSV_CANDIDATES) -> DataFrame:
    """column_name, inferred_type, non_null from type_counts rows."""
    choice = F.lit("STRING")
    for t in reversed(candidates):
        choice = F.when((F.col("non_null") > 0) & (F.col(t) == F.col("non_null")), F.lit(t)).otherwise(choice)
    return counts.select("column_name", choice.alias("inferred_type"), "non_null")


def _picked_types(df: DataFrame, entries: Callable[[DataFrame], DataFrame], candidates) -> dict[str, str]:
    """Inferred type per column of the entries that a function makes of df.

    One value that doesn't fit rules a type out for good, so the types that a few rows rule out are not tested on the
    others. What they leave open is settled by all values.
    """
    first = df.sparkSession.createDataFrame(df.take(FIRST_ROWS), df.schema)
    seen = _entry_counts(entries(first), candidates).collect()
    ruled_out = {t: [r.column_name for r in seen if r[t] < r.non_null] for t in candidates}
    text = [r.column_name for r in seen if all(r.column_name in columns for columns in ruled_out.values())]
    rest = entries(df).where(~F.col("column_name").isin(text)) if text else entries(df)
    picked = pick_type(_entry_counts(rest, candidates, ruled_out), candidates).collect()
    return dict.fromkeys(text, "STRING") | {r.column_name: r.inferred_type for r in picked}


def infer_types(df: DataFrame, columns: list[str], candidates=CSV_CANDIDATES) -> dict[str, str]:
    """Inferred type per column; only a few rows, and one row per column, reach the driver."""
    if not columns:
        return {}
    return _picked_types(df.select(*[F.col(f"`{c}`") for c in columns]), lambda rows: _column_entries(rows, columns), candidates)


def infer_named_types(named_rows: DataFrame, candidates=CSV_CANDIDATES) -> dict[str, str]:
    """Inferred type per column of rows that carry their document's `names` and their `cells`.

    The values are counted under their names as they stand, without looking up every column in every row first.
    """
    return _picked_types(named_rows.select("names", "cells"), lambda rows: rows.select(
        F.inline(F.arrays_zip("names", "cells"))).toDF("column_name", "v"), candidates)


def apply_types(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Convert each named text column to its inferred type, keeping column order."""
    out = []
    for name in df.columns:
        t = types.get(name)
        c = F.col(f"`{name}`")
        out.append(convert(t, c).alias(name) if t and t != "STRING" else c)
    return df.select(*out)
