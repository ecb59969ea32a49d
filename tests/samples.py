"""Helpers for building small test inputs. All symbols, prices and messages are synthetic."""

from __future__ import annotations

import datetime as dt
import itertools
import json
from collections.abc import Iterable, Mapping
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.sources.tables import (
    LISTED_SYMBOLS,
    PROCESSED_MESSAGES,
    RAW_TICKS,
    TICK_MESSAGES,
    InputTable,
)

DAY = 86_400
MARKET_OPEN = dt.datetime(2025, 3, 3, 14, 30, tzinfo=dt.timezone.utc)
TRADE_DATE = MARKET_OPEN.date()

Fields = Mapping[str, object]


def after_open(seconds: float) -> dt.datetime:
    """Return the timestamp the given number of seconds after market open."""
    return MARKET_OPEN + dt.timedelta(seconds=seconds)


def day(offset: int) -> dt.date:
    return TRADE_DATE + dt.timedelta(offset)


def make_tick(
    second: float = 0,
    price: object = 100,
    volume: int | None = 100,
    **overrides: object,
) -> dict:
    return {
        "symbol": "AAA",
        "event_ts": after_open(second),
        "price": price,
        "volume": volume,
        **overrides,
    }


def payload(second: float = 0, **fields: object) -> str:
    """Return a JSON tick payload. Pass ``...`` as a field's value to omit it."""
    defaults = {
        "symbol": "AAA",
        "timestamp": after_open(second).isoformat(),
        "price": 100.0,
        "volume": 100,
    }
    return json.dumps(
        {
            name: value
            for name, value in {**defaults, **fields}.items()
            if value is not ...
        }
    )


def make_arrow_table(schema: str, rows: Iterable[Fields]) -> pa.Table:
    """Build an Arrow table from a DDL schema. Missing fields are null, and decimal columns accept any number."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    decimal_columns = {
        field.name for field in arrow_schema if pa.types.is_decimal(field.type)
    }

    def coerce_value(name: str, value: object) -> object:
        return (
            Decimal(str(value))
            if name in decimal_columns and value is not None
            else value
        )

    return pa.Table.from_pylist(
        [{name: coerce_value(name, row[name]) for name in row} for row in rows],
        arrow_schema,
    )


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Fields | tuple]
) -> DataFrame:
    column_names = StructType.fromDDL(schema).names
    records = (
        dict(zip(column_names, row)) if isinstance(row, tuple) else row for row in rows
    )
    return spark.createDataFrame(make_arrow_table(schema, records))


def with_arrival_defaults(
    table: InputTable, rows: Iterable[Fields], first_id: int = 1
) -> list[Fields]:
    """Add sequential IDs and increasing arrival times to rows that do not already specify them."""
    time_column, id_column = table.arrival_order
    return [
        {id_column: row_id, time_column: after_open(row_id), **row}
        for row_id, row in zip(itertools.count(first_id), rows)
    ]


def ticks(spark: SparkSession, *rows: Fields) -> DataFrame:
    return make_df(spark, RAW_TICKS.schema, with_arrival_defaults(RAW_TICKS, rows))


def make_tick_messages(
    spark: SparkSession, *payloads: str | None, first_id: int = 1
) -> DataFrame:
    rows = with_arrival_defaults(
        TICK_MESSAGES, ({"payload": text} for text in payloads), first_id
    )
    return make_df(spark, TICK_MESSAGES.schema, rows)


def make_processed_messages(
    spark: SparkSession, *topics_and_payloads: tuple[str, str | None]
) -> DataFrame:
    rows = ({"topic": topic, "payload": text} for topic, text in topics_and_payloads)
    return make_df(
        spark,
        PROCESSED_MESSAGES.schema,
        with_arrival_defaults(PROCESSED_MESSAGES, rows),
    )


def make_listed_symbols(spark: SparkSession) -> DataFrame:
    return make_df(
        spark,
        LISTED_SYMBOLS.schema,
        [("AAA", "Aaa Works", "Energy", "XTST", "USD", 100)],
    )


def write_table(data_dir: Path, table: InputTable, rows: Iterable[Fields]) -> str:
    pq.write_table(make_arrow_table(table.schema, rows), table.location(str(data_dir)))
    return str(data_dir)


class ManualStream:
    """A file-based streaming source that lets tests add one batch at a time."""

    def __init__(self, spark: SparkSession, folder: Path, table: InputTable) -> None:
        folder.mkdir()
        self.stream = spark.readStream.schema(table.schema).parquet(str(folder))
        self._folder = folder
        self._table = table
        self._next_id = 1

    def add(self, *rows: Fields) -> DataFrame:
        """Append the rows as a new batch and return the streaming DataFrame."""
        batch = make_arrow_table(
            self._table.schema, with_arrival_defaults(self._table, rows, self._next_id)
        )
        # Spark ignores hidden files, so writing to one and renaming it prevents partial reads by a running stream.
        pq.write_table(batch, self._folder / ".draft")
        (self._folder / ".draft").rename(self._folder / f"{self._next_id}.parquet")
        self._next_id += len(rows)
        return self.stream
