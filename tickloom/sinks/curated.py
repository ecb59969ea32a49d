"""The five tables of the dimensional model, stored as partitioned Parquet under one root directory."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.functions.folder_names import (
    full_value_column,
    restore_partition_values_sql,
    with_safe_partition_values,
)
from tickloom.session import limit_listing_tasks, get_task_slots
from tickloom.sinks.append import append_once
from tickloom.storage import SharedPath, read_parquet

# Below this row count, creating the partition directories takes longer than writing the data.
_SMALL_TABLE_ROWS = 500_000


@dataclass(frozen=True)
class CuratedTable:
    """A table's directory name, schema and partition columns. The first partition column is a date."""

    name: str
    schema: str
    partition_by: tuple[str, ...] = ()

    def fields(self) -> StructType:
        return StructType.fromDDL(self.schema)

    @property
    def is_split_by_symbol(self) -> bool:
        return "symbol" in self.partition_by

    def stored_fields(self) -> StructType:
        """Return the storage schema, with an extra column for path-unsafe symbols if partitioned by symbol."""
        return (
            self.fields().add(full_value_column("symbol"), "string")
            if self.is_split_by_symbol
            else self.fields()
        )


DIM_SYMBOLS = CuratedTable(
    "dim_symbols",
    "symbol string, company_name string, sector string, exchange string, currency string",
)
FACT_TICK_EVENTS = CuratedTable(
    "fact_tick_events",
    "symbol string, event_timestamp timestamp, trade_date date, trade_hour int, trade_minute int, "
    "price_usd double, volume bigint, bid double, ask double, mid_price_usd double, spread double, "
    "spread_bps double, source string",
    ("trade_date", "symbol"),
)
FACT_VWAP = CuratedTable(
    "fact_vwap",
    "symbol string, trade_date date, window_start_ts timestamp, window_end_ts timestamp, "
    "vwap_usd double, high_usd double, low_usd double, total_volume bigint, tick_count bigint, "
    "processed_at timestamp",
    ("trade_date", "symbol"),
)
AGG_DAILY_SUMMARY = CuratedTable(
    "agg_daily_summary",
    "trade_date date, symbol string, open_price double, high_price double, low_price double, "
    "close_price double, total_volume bigint, avg_price double, avg_spread_bps double, "
    "tick_count bigint, price_range double, price_range_pct double, session_return double, "
    "processed_at timestamp",
    ("trade_date",),
)
AGG_ALERTS = CuratedTable(
    "agg_alerts",
    "trade_date date, alert_timestamp timestamp, symbol string, alert_type string, "
    "severity string, threshold double, prev_price double, curr_price double, pct_change double, "
    "curr_volume bigint, avg_volume double, volume_ratio double, processed_at timestamp",
    ("trade_date",),
)
CURATED_TABLES = (
    DIM_SYMBOLS,
    FACT_TICK_EVENTS,
    FACT_VWAP,
    AGG_DAILY_SUMMARY,
    AGG_ALERTS,
)


def quarantine_table(topic: str) -> CuratedTable:
    """Return the table for a topic's invalid records. Its leading underscore hides it from catalog discovery."""
    schema = "landing_date date, reject_reason string, payload string"
    return CuratedTable(f"_quarantine/{topic}", schema, ("landing_date",))


class CuratedStore:
    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = SharedPath(spark, root)
        limit_listing_tasks(spark)

    def folder(self, table: CuratedTable) -> SharedPath:
        return self.root / table.name

    @contextmanager
    def building(self) -> Iterator[CuratedStore]:
        """Yield the store a build writes to. In this implementation, each write is visible once it commits."""
        yield self

    def read(self, table: CuratedTable) -> DataFrame:
        """Read the table with its declared schema, so numeric symbols keep their leading zeros."""
        stored_df = self._stored_rows(table)
        if not table.is_split_by_symbol:
            return stored_df
        return self.spark.sql(
            restore_partition_values_sql("{stored}", stored_df.columns, "symbol"),
            stored=stored_df,
        )

    def overwrite(self, table: CuratedTable, df: DataFrame) -> None:
        """Overwrite an unpartitioned table."""
        self._laid_out(table, df).write.mode("overwrite").parquet(
            str(self.folder(table))
        )

    def replace_dates(
        self,
        table: CuratedTable,
        df: DataFrame,
        dates: Collection[dt.date] = (),
        row_count: int | None = None,
    ) -> None:
        """Overwrite the date partitions present in ``df``, and keep all others.

        Existing rows remain until all new rows are written. Dynamic overwrite only replaces leaf
        partitions that receive rows, so stale symbol partitions in ``dates`` are truncated afterwards.
        """
        output_df = self._laid_out(table, df, row_count)
        stale_partitions = (
            self._symbol_folders_without(df, table, dates)
            if table.is_split_by_symbol
            else []
        )
        writer = output_df.write.partitionBy(*table.partition_by).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(str(self.folder(table)), mode="overwrite")
        for partition_path in stale_partitions:
            output_df.drop(*table.partition_by).limit(0).write.parquet(
                partition_path, mode="overwrite"
            )

    def append(
        self,
        table: CuratedTable,
        df: DataFrame,
        delivery: int | str,
        row_count: int | None = None,
    ) -> None:
        """Append rows exactly once, even if the delivery is retried."""
        writer = self._laid_out(table, df, row_count).write.format("parquet")
        append_once(
            writer.partitionBy(*table.partition_by), self.folder(table), delivery
        )

    def _stored_rows(self, table: CuratedTable) -> DataFrame:
        return read_parquet(self.folder(table), table.stored_fields().toDDL())

    def _symbol_folders_without(
        self, df: DataFrame, table: CuratedTable, dates: Collection[dt.date]
    ) -> list[str]:
        """Return the paths of non-empty symbol partitions in ``dates`` that have no matching rows in ``df``."""
        date_partitions = self.folder(table).partitions("trade_date")
        target_paths = [
            str(date_partitions[day])
            for day in map(str, dates)
            if day in date_partitions
        ]
        if not target_paths:
            return []
        partition_cols = list(table.partition_by)
        existing_df = (
            self.spark.read.schema(table.schema)
            .option("basePath", str(self.folder(table)))
            .parquet(*target_paths)
        )
        files_df = existing_df.select(*partition_cols, "_metadata.file_path").distinct()
        stale_files_df = files_df.join(
            with_safe_partition_values(df.select(partition_cols).distinct(), "symbol"),
            partition_cols,
            "anti",
        )
        return sorted(
            {
                unquote(row.file_path.rpartition("/")[0])
                for row in stale_files_df.collect()
            }
        )

    def _laid_out(
        self, table: CuratedTable, df: DataFrame, row_count: int | None = None
    ) -> DataFrame:
        """Select the stored columns and repartition by partition key. Rebalancing splits large partitions."""
        df = (
            with_safe_partition_values(df, "symbol") if table.is_split_by_symbol else df
        )
        output_df = df.withColumn("processed_at", F.current_timestamp()).select(
            table.stored_fields().names
        )
        if row_count is not None and row_count < _SMALL_TABLE_ROWS:
            return output_df.repartition(
                get_task_slots(self.spark), *table.partition_by
            )
        return output_df.hint("rebalance", *table.partition_by)
