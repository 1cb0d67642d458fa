"""Projection of loosely shaped text tables onto a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType


def stage_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Declared columns only, in declared order, cast to declared types; a missing column is null.

    A value that cannot be cast fails the job with an error naming the column and the value.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    present = set(df.columns)
    out = []
    for field in schema.fields:
        if field.name not in present:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, StringType):
            out.append(c.cast("string").alias(field.name))
            continue
        cast = c.try_cast(field.dataType)
        failure = F.raise_error(F.concat(
            F.lit(f"cannot cast column {field.name} to {field.dataType.simpleString()}: value '"),
            c.cast("string"), F.lit("'")))
        out.append(F.when(c.isNotNull() & cast.isNull(), failure).otherwise(cast).alias(field.name))
    return df.select(*out)
