"""Stable integer ids for composite keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_stable_id(keys: DataFrame, key_cols: list[str], id_col: str = "id", max_rounds: int = 8,
                   first_hash=None) -> DataFrame:
    """Add a BIGINT id computed from the key values alone, so reruns give every key the same id.

    keys must hold each key once. The id is a 64-bit hash of the key; in the rare case that two keys
    share a hash, those keys are re-hashed with a round number mixed in, and the check repeats until
    every id is distinct. The check is one aggregation over the keys per round. first_hash replaces
    the first round's hash, which lets tests force clashes.
    """
    first = first_hash if first_hash is not None else F.xxhash64(*[F.col(c) for c in key_cols])
    out = keys.withColumn(id_col, first)
    for round_no in range(1, max_rounds + 1):
        clashes = out.groupBy(id_col).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1)
        if clashes.isEmpty():
            return out
        clashing = clashes.select(F.col(id_col).alias("__clash"), F.lit(True).alias("__hit"))
        marked = out.join(clashing, out[id_col] == clashing["__clash"], "left")
        rehash = F.xxhash64(F.lit(round_no), *[F.col(c) for c in key_cols])
        out = marked.select(
            *[F.col(c) for c in keys.columns],
            F.when(F.col("__hit"), rehash).otherwise(F.col(id_col)).alias(id_col),
        )
    raise RuntimeError("could not give every key a distinct id")
