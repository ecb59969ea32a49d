"""Helpers for order-insensitive row comparison and running reference SQL in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable, Sequence
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

RELATIVE_TOLERANCE = 1e-9
ABSOLUTE_TOLERANCE = 1e-11

Rows = DataFrame | Iterable[Sequence]


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, with UTC timestamps and decimals as floats."""
    return _arrow_to_rows((df.select(*columns) if columns else df).toArrow())


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that the rows match in any order, counting duplicates and comparing floats with a tolerance."""
    left = _sorted_rows(actual)
    right = _sorted_rows(expected)
    mismatches = [(a, b) for a, b in zip(left, right) if a != b and not _is_close(a, b)]
    assert len(left) == len(
        right
    ), f"{len(left)} rows instead of {len(right)}; first: {mismatches[:1]}"
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(left)} rows differ; first: {mismatches[:2]}"


def assert_matches_sql(
    df: DataFrame, query: str, data_dir: str, min_rows: int = 0
) -> None:
    """Assert that ``df`` has the same columns and rows as a DuckDB query over the tables in ``data_dir``."""
    expected = run_sql(query, data_dir)
    assert expected.num_rows >= min_rows, "the tables give too little to compare"
    assert df.columns == expected.column_names
    assert_same_rows(df, _arrow_to_rows(expected))


def fetch_sql_rows(query: str, data_dir: str) -> list[tuple]:
    return _arrow_to_rows(run_sql(query, data_dir))


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            conn.read_parquet(str(files)).create_view(table_path.stem)
        return pa.table(conn.sql(query))


def _arrow_to_rows(table: pa.Table) -> list[tuple]:
    return list(
        zip(*(map(_normalize_value, column.to_pylist()) for column in table.columns))
    )


def _normalize_value(value: object) -> object:
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, dt.datetime) and value.tzinfo is None:
        return value.replace(tzinfo=dt.timezone.utc)
    return tuple(value) if isinstance(value, list) else value


def _sorted_rows(rows: Rows) -> list[tuple]:
    """Sort rows by exact-valued columns first, so that floating-point error cannot reorder them."""
    normalized = (
        collect_rows(rows)
        if isinstance(rows, DataFrame)
        else [tuple(map(_normalize_value, row)) for row in rows]
    )
    has_floats = [
        any(isinstance(x, float) and x % 1 > 0 for x in column)
        for column in zip(*normalized)
    ]
    column_order = sorted(range(len(has_floats)), key=has_floats.__getitem__)
    return sorted(
        normalized, key=lambda row: [(row[i] is not None, row[i]) for i in column_order]
    )


def _is_close(left: tuple, right: tuple) -> bool:
    def values_match(a: object, b: object) -> bool:
        if a is None or b is None or not (isinstance(a, float) or isinstance(b, float)):
            return a == b
        return math.isclose(
            a, b, rel_tol=RELATIVE_TOLERANCE, abs_tol=ABSOLUTE_TOLERANCE
        )

    return len(left) == len(right) and all(map(values_match, left, right))
