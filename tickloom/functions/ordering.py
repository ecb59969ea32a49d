"""Aggregates that select a value by sort order. Map-side partial aggregation makes them robust to skew."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_BIGINT_CARDINALITY = Decimal(2**64)


def sort_key(*columns: Column) -> Column:
    """Combine bigint columns into a single key that sorts in the same order as their tuple.

    Two columns are packed into a decimal. Unlike a struct, a decimal is fixed-width, so Spark can
    use hash aggregation instead of sorting the input first.
    """
    if len(columns) == 2:
        return columns[0] * _BIGINT_CARDINALITY + columns[1]
    return columns[0] if len(columns) == 1 else F.struct(*columns)


def event_sort_key(order_by: Sequence[str]) -> Column:
    """Build a :func:`sort_key` from the ``(timestamp, id)`` columns in ``order_by``."""
    timestamp_col, tie_breaker_col = order_by
    return sort_key(F.unix_micros(timestamp_col), F.col(tie_breaker_col))


def last_by(value: Column | str, order_by: Sequence[str]) -> Column:
    """Return ``value`` from the group's last row, ordered by the ``(timestamp, id)`` columns."""
    return F.max_by(value, event_sort_key(order_by))
