"""Exact duplicate handling over whole rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once; rows are equal only when every column is equal, nulls equal to nulls."""
    return df.dropDuplicates()


def repeated_rows(df: DataFrame, count_name: str = "copies") -> DataFrame:
    """Each row that occurs more than once, with its number of occurrences.

    The grouping key is the whole row, so even a venue holding a large share of rows spreads over
    many groups; the count is combined map-side before the shuffle.
    """
    cols = df.columns
    return (
        df.groupBy(*[F.col(c) for c in cols])
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )
