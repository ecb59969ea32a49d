"""DataFrame transformations shared by several operators. All avoid sending a large group to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.columns import document_key, uniform
from tickloom.storage import unique_name

# Each key is two longs, so the hash table takes about 100 MB at this limit.
MAX_BROADCAST_KEYS = 1_000_000


def filter_documents(
    docs: DataFrame,
    keys: DataFrame,
    how: str,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Filter ``docs`` with a ``semi`` or ``anti`` join against ``keys.key``.

    ``keys`` holds :func:`document_key` values and should be materialized, because it is counted first.
    Up to ``max_broadcast_keys`` rows, it is broadcast and no text is shuffled. Above that, a shuffle
    hash join shuffles the texts once without sorting them.
    """
    key_col = f"key_{unique_name()}"
    strategy = "broadcast" if keys.count() <= max_broadcast_keys else "shuffle_hash"
    return docs.join(
        keys.select(F.col("key").alias(key_col)).hint(strategy),
        document_key() == F.col(key_col),
        how,
    )


def sample_labels(
    labels: DataFrame, label_col: str, max_rows: int, seed: int
) -> DataFrame:
    """Return ``doc_id`` and ``label_col`` for a deterministic sample of at most ``max_rows`` documents.

    Rows with a null in either column are dropped. If an id has multiple labels, the minimum is used.
    """
    deduplicated = (
        labels.select("doc_id", label_col)
        .dropna()
        .groupBy("doc_id")
        .agg(F.min(label_col).alias(label_col))
    )
    return deduplicated.orderBy(uniform(seed, "doc_id"), "doc_id").limit(max_rows)


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but compute-heavy rows with an explicit partition count so AQE does not coalesce them."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def aggregate_for_join(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate to one row per ``key``, allowing skew join optimization when the result is joined back.

    Adaptive query execution (AQE) only splits a skewed join if both sides come directly from a shuffle.
    Wrapping the grouping key in a struct forces a separate shuffle on the small, aggregated side.
    """
    aggregated = df.groupBy(F.struct(key).alias(key)).agg(*aggregates)
    return aggregated.withColumn(key, F.col(key)[key])


def with_cumulative_offset(
    df: DataFrame,
    group_col: str,
    bucket: Column,
    order_cols: Sequence[str],
    size_col: str,
) -> DataFrame:
    """Add an ``offset`` column with the sum of ``size_col`` over the preceding rows in each group.

    Rows are ordered by ``bucket``, then by ``order_cols``. Each bucket is summed separately, so a task
    processes either one bucket of a group or the per-bucket totals, never the whole group.
    """

    def sum_preceding(partition_by: Sequence[str], order_by: Sequence[str]) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return F.sum(size_col).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col(size_col)

    keys = [group_col, "stretch"]
    df = df.withColumn("stretch", bucket)
    totals = df.groupBy(*keys).agg(F.sum(size_col).alias(size_col))
    starts = totals.select(
        *keys, sum_preceding([group_col], ["stretch"]).alias("offset")
    )
    return (
        df.join(starts, keys)
        .withColumn("offset", F.col("offset") + sum_preceding(keys, order_cols))
        .drop("stretch")
    )
