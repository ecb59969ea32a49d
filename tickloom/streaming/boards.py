"""Streaming upserts into keyed tables: last prices, the daily board and the run ledger.

Each table stores the metadata needed to merge by event time, so results do not depend on input
order or batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.operators import runs
from tickloom.operators.candles import (
    merge_first_last_aggs,
    merge_total_aggs,
    ohlc_prices,
)
from tickloom.operators.daily import DAY_KEY, compute_daily_totals, session_return
from tickloom.operators.prices import (
    to_snapshot_rows,
    newest_snapshot_rows,
    snapshot_schema,
)
from tickloom.operators.sectors import with_sector
from tickloom.operators.ticks import filter_valid_ticks
from tickloom.settings import EVENT_ORDER
from tickloom.sinks.folding import MergeOnReadTable
from tickloom.sinks.snapshot import INITIAL_LOAD, SnapshotTable
from tickloom.storage import SharedPath
from tickloom.streaming.runner import (
    pin_parameters,
    read_pinned_parameters,
    start_foreach_batch,
)

LEDGER_BUCKETS = 16

_BOARD_SCHEMA = (
    "trade_date date, symbol string, sector string, turnover decimal(38,4), high decimal(18,4), "
    "low decimal(18,4), total_volume bigint, tick_count bigint, first_position decimal(38,0), "
    "first_price decimal(18,4), last_position decimal(38,0), last_price decimal(18,4)"
)
_LEDGER_ATTRIBUTES = {
    "run_state": "string",
    "tick_count": "bigint",
    "total_ticks": "bigint",
    "started_at": "string",
    "completed_at": "string",
    "etl_run_id": "string",
    "error_text": "string",
    "stopped_services": "array<string>",
}


def start_price_upsert(
    ticks: DataFrame,
    folder: str,
    initial: DataFrame | None = None,
    interval_seconds: float | None = None,
) -> StreamingQuery:
    """Upsert the latest price per symbol. The ``initial`` snapshot is loaded only on the first start."""
    root = SharedPath(ticks.sparkSession, folder)
    pin_parameters(root, price_type=dict(ticks.dtypes)["price"])
    table = _price_table(root)
    if initial is not None and not table.has_batch(INITIAL_LOAD):
        table.replace(INITIAL_LOAD, initial.withColumn("last_tick_id", F.lit(None)), ())

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch_id, batch, newest_snapshot_rows)

    return start_foreach_batch(
        to_snapshot_rows(filter_valid_ticks(ticks)),
        root,
        process_batch,
        interval_seconds,
    )


def read_prices(spark: SparkSession, folder: str) -> DataFrame:
    return _price_table(SharedPath(spark, folder)).read()


def start_daily_board(
    ticks: DataFrame,
    folder: str,
    listed: DataFrame,
    interval_seconds: float | None = None,
) -> StreamingQuery:
    """Maintain one row per date and symbol. A late tick updates only its own trade date."""
    root = SharedPath(ticks.sparkSession, folder)
    table = _board_table(root)

    def merge_daily_totals(totals: DataFrame) -> DataFrame:
        return with_sector(
            totals.groupBy(*DAY_KEY).agg(*merge_total_aggs(), *merge_first_last_aggs()),
            listed,
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(
            batch_id,
            compute_daily_totals(batch).withColumn("sector", F.lit(None)),
            merge_daily_totals,
        )

    trades = filter_valid_ticks(ticks).select("symbol", *EVENT_ORDER, "price", "volume")
    return start_foreach_batch(trades, root, process_batch, interval_seconds)


def read_daily_board(spark: SparkSession, folder: str) -> DataFrame:
    totals = _board_table(SharedPath(spark, folder)).read()
    return_col = session_return().alias("session_return")
    return totals.select(
        *DAY_KEY, "sector", *ohlc_prices(), "total_volume", "tick_count", return_col
    )


def start_run_ledger(
    updates: DataFrame,
    folder: str,
    buckets: int = LEDGER_BUCKETS,
    interval_seconds: float | None = None,
) -> StreamingQuery:
    """Merge partial updates into one row per run, keeping the latest value of each attribute.

    Runs are hashed into ``buckets`` partitions. Each batch appends one row per updated run.
    """
    root = SharedPath(updates.sparkSession, folder)
    pin_parameters(root, buckets=buckets)
    table = _ledger_table(root, buckets)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        table.add(
            batch_id,
            _merge_latest_attributes(
                runs.version_attributes(batch, _LEDGER_ATTRIBUTES)
            ),
        )

    return start_foreach_batch(
        updates.drop("last_prices"), root, process_batch, interval_seconds
    )


def read_run_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return runs.unwrap_versions(
        _ledger_table(SharedPath(spark, folder)).current(), _LEDGER_ATTRIBUTES
    )


def _price_table(root: SharedPath) -> SnapshotTable:
    return SnapshotTable(
        root / "prices", snapshot_schema(**read_pinned_parameters(root))
    )


def _board_table(root: SharedPath) -> SnapshotTable:
    return SnapshotTable(root / "board", _BOARD_SCHEMA, F.col("trade_date"))


def _merge_latest_attributes(stamped: DataFrame) -> DataFrame:
    return runs.get_latest_versions(
        stamped, _LEDGER_ATTRIBUTES, F.max("updated_at").alias("updated_at")
    )


def _ledger_table(root: SharedPath, buckets: int = LEDGER_BUCKETS) -> MergeOnReadTable:
    versioned_fields = ", ".join(
        f"{name} struct<updated_at timestamp, update_id bigint, value {data_type}>"
        for name, data_type in _LEDGER_ATTRIBUTES.items()
    )
    schema = (
        f"deployment_id bigint, run_id string, {versioned_fields}, updated_at timestamp"
    )
    return MergeOnReadTable(
        root / "ledger",
        schema,
        F.pmod(F.xxhash64(*runs.RUN_KEY), F.lit(buckets)),
        _merge_latest_attributes,
    )
