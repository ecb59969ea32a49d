"""Skew-resistant join against a lookup table with one row per join key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.storage import materialize

MAX_BROADCAST_ROWS = 200_000


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left or inner join ``df`` to ``lookup``, which is counted and so should be materialized.

    A lookup table within ``max_broadcast_rows`` is broadcast in full. Otherwise only its hot keys
    are broadcast. No remaining key holds a large share of the rows, so the rest shuffle evenly.
    """
    keys = list(keys)
    if lookup.count() <= max_broadcast_rows:
        return df.join(F.broadcast(lookup), keys, how)

    key_counts = materialize(df.groupBy(*keys).count(), "key-counts")
    hot_key_threshold = key_counts.agg(F.sum("count") / max_broadcast_rows).scalar()
    hot_keys = F.broadcast(
        key_counts.filter(F.col("count") > hot_key_threshold).select(*keys)
    )
    hot_joined = df.join(hot_keys, keys, "semi").join(
        F.broadcast(lookup.join(hot_keys, keys, "semi")), keys, how
    )
    return hot_joined.unionByName(
        df.join(hot_keys, keys, "anti").join(lookup, keys, how)
    )
