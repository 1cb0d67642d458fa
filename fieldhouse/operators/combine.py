"""Combining batches whose columns drift: by-name alignment and type widening."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegralType, NullType, StringType


def wider_type(a: DataType, b: DataType) -> DataType:
    """Integers with doubles widen to DOUBLE, integers to the wider integer; any other conflict is STRING."""
    if a == b or isinstance(b, NullType):
        return a
    if isinstance(a, NullType):
        return b
    if isinstance(a, IntegralType) and isinstance(b, IntegralType):
        return a if a.defaultSize >= b.defaultSize else b
    numeric = (IntegralType, DoubleType)
    if isinstance(a, numeric) and isinstance(b, numeric):
        return DoubleType()
    return StringType()


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """Stack frames by column name: columns in order of first appearance, missing ones null,
    conflicting types widened first, duplicate rows kept."""
    order: list[str] = []
    types: dict[str, DataType] = {}
    for df in frames:
        for field in df.schema.fields:
            if field.name not in types:
                order.append(field.name)
                types[field.name] = field.dataType
            else:
                types[field.name] = wider_type(types[field.name], field.dataType)
    aligned = []
    for df in frames:
        present = set(df.columns)
        aligned.append(df.select(*[
            (F.col(f"`{n}`").cast(types[n]) if n in present else F.lit(None).cast(types[n])).alias(n) for n in order
        ]))
    return reduce(lambda x, y: x.unionByName(y), aligned)
