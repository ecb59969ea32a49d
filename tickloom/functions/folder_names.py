"""Helpers for partitioning by string values that may not be valid directory names.

A value that is too long, or that Spark would read back as null, is replaced with its SHA-256 digest.
The original value is stored in a companion column, which is null for values that were not hashed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_DIGEST_PREFIX = "sha256-"
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Escaping can triple a value's length, and directory names are limited to 255 bytes.
_MAX_UNHASHED_BYTES = 80


def full_value_column(column: str) -> str:
    return f"full_{column}"


def with_safe_partition_values(df: DataFrame, column: str) -> DataFrame:
    value = F.col(column)
    is_reserved = (value == _HIVE_DEFAULT_PARTITION) | value.startswith(_DIGEST_PREFIX)
    is_unsafe = (
        is_reserved
        | (F.octet_length(value) > _MAX_UNHASHED_BYTES)
        | value.contains("\0")
    )
    safe_value = F.when(
        is_unsafe, F.concat(F.lit(_DIGEST_PREFIX), F.sha2(value, 256))
    ).otherwise(value)
    return df.withColumns(
        {column: safe_value, full_value_column(column): F.when(is_unsafe, value)}
    )


def restore_partition_values_sql(
    table: str, columns: Sequence[str], column: str
) -> str:
    """Build a query that selects ``columns`` from ``table`` and restores the original values of ``column``.

    Uses a union instead of ``CASE`` so that filters on the column still get partition pruning.
    """

    def build_select(source_column: str) -> str:
        output_columns = (name for name in columns if name != full_value_column(column))
        select_exprs = (
            f"{quoted(source_column if name == column else name)} AS {quoted(name)}"
            for name in output_columns
        )
        return f"SELECT {', '.join(select_exprs)} FROM {table}"

    is_digest = f"startswith({quoted(column)}, '{_DIGEST_PREFIX}')"
    return f"{build_select(column)} WHERE NOT {is_digest} UNION ALL {build_select(full_value_column(column))} WHERE {is_digest}"


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
