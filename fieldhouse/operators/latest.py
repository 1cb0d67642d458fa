"""Latest-version-per-key operators, used for stores that keep the newest record of every key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key_cols: list[str], order_cols: list[str]) -> DataFrame:
    """One row per key: the row with the greatest (order_cols) tuple, all columns unchanged.

    A grouped max_by combines map-side, so a key with very many versions is reduced inside each task
    before the shuffle. Rows tied on the order columns must be identical for the result to be exact.
    """
    value_cols = [c for c in df.columns if c not in key_cols]
    picked = df.groupBy(*[F.col(f"`{k}`") for k in key_cols]).agg(
        F.max_by(F.struct(*[F.col(f"`{c}`") for c in value_cols]),
                 F.struct(*[F.col(f"`{c}`") for c in order_cols])).alias("__latest"))
    return picked.select(*[F.col(f"`{k}`") for k in key_cols],
                         *[F.col("__latest")[c].alias(c) for c in value_cols]).select(*df.columns)


def upsert_latest(store: DataFrame | None, batch: DataFrame, key_cols: list[str], order_cols: list[str]) -> DataFrame:
    """The store after applying a batch: a newer version replaces the stored one, an older one is
    ignored, a new key is inserted. Applying the same batch twice gives the same store."""
    combined = batch if store is None else store.unionByName(batch)
    return latest_per_key(combined, key_cols, order_cols)
