"""Input tables, each stored at ``<data_dir>/<name>.parquet`` as a single file or a folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class InputTable:
    """A table's name, fixed schema and, for event logs, the columns that define arrival order."""

    name: str
    schema: str
    arrival_order: tuple[str, ...] = ()

    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def location(self, data_dir: str) -> str:
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.location(data_dir))


RAW_TICKS = InputTable(
    "raw_ticks",
    "tick_id bigint, symbol string, event_ts timestamp, price decimal(18,4), volume bigint, "
    "bid decimal(18,4), ask decimal(18,4), spread decimal(18,4), source string, "
    "received_at timestamp",
    ("received_at", "tick_id"),
)
TICK_MESSAGES = InputTable(
    "tick_messages",
    "message_id bigint, message_key string, payload string, received_at timestamp",
    ("received_at", "message_id"),
)
PROCESSED_MESSAGES = InputTable(
    "processed_messages",
    "record_id bigint, topic string, payload string, received_at timestamp",
    ("received_at", "record_id"),
)
LISTED_SYMBOLS = InputTable(
    "listed_symbols",
    "symbol string, company_name string, sector string, exchange string, currency string, "
    "base_price decimal(18,4)",
)
PRICE_STATE = InputTable(
    "price_state", "symbol string, last_price decimal(18,4), updated_at timestamp"
)
RUN_UPDATES = InputTable(
    "run_updates",
    "update_id bigint, deployment_id bigint, run_id string, updated_at timestamp, "
    "run_state string, tick_count bigint, total_ticks bigint, started_at string, "
    "completed_at string, etl_run_id string, error_text string, "
    "last_prices array<struct<symbol string, price string>>, stopped_services array<string>",
    ("updated_at", "update_id"),
)
RUN_REQUESTS = InputTable(
    "run_requests",
    "request_id bigint, deployment_id bigint, requested_at timestamp, request_kind string, "
    "payload string",
    ("requested_at", "request_id"),
)

INPUT_TABLES = (
    RAW_TICKS,
    TICK_MESSAGES,
    PROCESSED_MESSAGES,
    LISTED_SYMBOLS,
    PRICE_STATE,
    RUN_UPDATES,
    RUN_REQUESTS,
)
