"""Left enrichment of a fact table with a dimension on one exact key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def enrich_left(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str) -> DataFrame:
    """Every fact row with the attributes of each dimension row whose key equals its key.

    Keys compare exactly (no trimming or case folding) and null matches nothing, so unmatched and
    null-keyed facts keep one row with null dimension columns, while a key held by n dimension rows
    yields n rows. Both key columns stay in the output: fact columns first, then dimension columns.

    No join strategy is forced: Spark broadcasts the dimension when its measured size is under the
    broadcast threshold and otherwise shuffles both sides, with adaptive execution splitting skewed
    partitions such as a venue that hosts a large share of all games.
    """
    overlap = set(fact.columns) & set(dim.columns)
    if overlap:
        raise ValueError(f"fact and dimension share column names {sorted(overlap)}; rename one side first")
    joined = fact.join(dim, fact[fact_key] == dim[dim_key], "left")
    return joined.select(*[fact[c] for c in fact.columns], *[dim[c] for c in dim.columns])


def key_matched(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, flag: str = "matched") -> DataFrame:
    """Fact rows, each once, with a boolean saying whether any dimension row holds its key.

    The dimension is reduced to its distinct keys first, so a key listed twice still counts once.
    """
    keys = dim.where(F.col(dim_key).isNotNull()).select(F.col(dim_key).alias("__key")).distinct()
    keys = keys.withColumn("__hit", F.lit(True))
    out = fact.join(keys, fact[fact_key] == keys["__key"], "left")
    return out.select(*[fact[c] for c in fact.columns], F.coalesce(F.col("__hit"), F.lit(False)).alias(flag))
