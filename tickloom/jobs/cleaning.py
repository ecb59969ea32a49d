"""Build a clean tick table by removing bad prints that would distort backtests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.bad_prints import KEPT, NEIGHBOURS, classify_prints
from tickloom.operators.ticks import filter_invalid_ticks, filter_valid_ticks
from tickloom.session import run_concurrently
from tickloom.settings import DEFAULT_THRESHOLDS
from tickloom.sinks.append import append_once
from tickloom.storage import SharedPath, materialize

# Reject reason for ticks with a missing symbol or timestamp, or a missing or negative price or volume.
UNUSABLE = "unusable"


def clean_ticks(
    ticks: DataFrame,
    folder: str,
    delivery_id: int | str,
    neighbours: int = NEIGHBOURS,
    price_move_threshold: float = DEFAULT_THRESHOLDS.price_move,
) -> DataFrame:
    """Append accepted ticks unmodified to ``folder/clean``, partitioned by trade date.

    All other rows go to ``folder/quarantine``, partitioned by ``reject_reason``. Ticks are only compared
    within a delivery, so each delivery should contain complete dates. Writes are idempotent per
    ``delivery_id``. Returns the valid ticks with their ``verdict`` column.
    """
    root = SharedPath(ticks.sparkSession, folder)
    classified_df = materialize(
        classify_prints(filter_valid_ticks(ticks), neighbours, price_move_threshold),
        "verdicts",
    )
    is_clean = F.col("verdict") == KEPT
    clean_df = (
        classified_df.filter(is_clean)
        .select(*ticks.columns, "trade_date")
        .hint("rebalance", "trade_date")
    )
    rejected_df = (
        classified_df.filter(~is_clean)
        .select(*ticks.columns, F.col("verdict").alias("reject_reason"))
        .union(filter_invalid_ticks(ticks).withColumn("reject_reason", F.lit(UNUSABLE)))
    )
    run_concurrently(
        root.spark,
        lambda: append_once(
            clean_df.write.format("parquet").partitionBy("trade_date"),
            root / "clean",
            delivery_id,
        ),
        lambda: append_once(
            rejected_df.write.format("parquet").partitionBy("reject_reason"),
            root / "quarantine",
            delivery_id,
        ),
    )
    return classified_df
