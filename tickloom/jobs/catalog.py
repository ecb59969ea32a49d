"""Register Parquet directories as external tables in the Spark catalog."""

from __future__ import annotations

import datetime as dt
import logging
import re
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import DateType, StringType, StructField, StructType

from tickloom.functions.folder_names import (
    full_value_column,
    quoted,
    restore_partition_values_sql,
)
from tickloom.session import limit_listing_tasks, run_concurrently
from tickloom.sinks.curated import CURATED_TABLES, CuratedStore, CuratedTable
from tickloom.storage import SharedPath, map_concurrently

log = logging.getLogger(__name__)

CREATED = "created"
CHANGED = "changed"
UNCHANGED = "unchanged"
VANISHED = "vanished"

_STORED_SUFFIX = "_stored"
# Table properties with this prefix store each top-level directory's summary from the last discovery run.
_SEEN_PREFIX = "tickloom.seen."
_PARTITIONS_PER_STATEMENT = 500


@dataclass(frozen=True)
class Database:
    """A database in the session catalog. Operations are metadata-only and never modify data files.

    For tables with hashed partition values, ``NAME`` is a view that restores the original values
    from the external table ``NAME_stored``.
    """

    spark: SparkSession
    name: str

    @classmethod
    def ensure(cls, name: str, root: SharedPath) -> Database:
        """Return the named database, creating it at ``root`` if it does not exist."""
        root.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(name)} LOCATION {_sql_string_literal(root.absolute())}"
        )
        return cls(root.spark, name)

    def table(self, name: str) -> str:
        """Return the table's qualified name, quoted for use in SQL."""
        return f"{quoted(self.name)}.{quoted(name)}"

    def table_names(self) -> list[str]:
        rows = self.spark.sql(f"SHOW TABLES IN {quoted(self.name)}").collect()
        names = {row.tableName for row in rows if not row.isTemporary}
        return sorted(names - {name + _STORED_SUFFIX for name in names})

    def stored_table(self, name: str) -> str | None:
        """Return the qualified name of the underlying external table, or ``None`` if it is not registered."""
        return next(
            filter(
                self.spark.catalog.tableExists,
                map(self.table, (name + _STORED_SUFFIX, name)),
            ),
            None,
        )

    def define(
        self,
        name: str,
        folder: SharedPath,
        schema: StructType,
        partition_by: Sequence[str],
    ) -> str:
        """Create or update a table definition without syncing partitions. Return the schema change status."""
        hashed_columns = [
            column
            for column in partition_by
            if full_value_column(column) in schema.names
        ]
        table = self.table(name + _STORED_SUFFIX if hashed_columns else name)
        existing_table = self.stored_table(name)
        existing_types = (
            dict(self.spark.table(existing_table).dtypes) if existing_table else {}
        )
        target_types = {field.name: field.dataType.simpleString() for field in schema}
        if (
            existing_table != table
            or not existing_types.items() <= target_types.items()
        ):
            # Spark cannot drop a column or change its type in a Parquet table, so recreate the catalog entry.
            self._forget(existing_table)
            self._create(table, folder, schema, partition_by)
        elif target_types != existing_types:
            added_fields = StructType(
                [field for field in schema if field.name not in existing_types]
            )
            self.spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({added_fields.toDDL()})")
        if hashed_columns:
            query = restore_partition_values_sql(table, schema.names, hashed_columns[0])
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.table(name)} AS {query}")
        return (
            UNCHANGED
            if target_types == existing_types
            else CHANGED if existing_types else CREATED
        )

    def register(
        self,
        folder: SharedPath,
        schema: StructType,
        partition_by: Sequence[str],
        changed_dirs: Iterable[str] | None = None,
    ) -> str:
        """Call :meth:`define` for the table named after ``folder``, then sync its partitions.

        ``changed_dirs`` lists the top-level directories, such as ``trade_date=2025-03-03``, with added
        or removed content. If given, only those are scanned, unless the schema is new or has changed.
        """
        status = self.define(folder.name, folder, schema, partition_by)
        table = self.stored_table(folder.name)
        if partition_by and (changed_dirs is None or status != UNCHANGED):
            self.spark.sql(f"MSCK REPAIR TABLE {table} SYNC PARTITIONS")
        elif partition_by:
            for dir_name in changed_dirs:
                partition_paths = _list_partition_paths(
                    folder / dir_name, len(partition_by)
                )
                for partition in self.set_partitions(
                    folder.name, partition_paths, within=dir_name
                ):
                    log.warning(
                        "the folder of partition %s has gone from table %s",
                        partition,
                        folder.name,
                    )
        self.spark.catalog.refreshTable(table)
        return status

    def set_partitions(
        self, name: str, partition_paths: Collection[str], within: str | None = None
    ) -> list[str]:
        """Sync the table's partitions to ``partition_paths`` and return the dropped ones.

        ``within`` limits the sync to one top-level partition.
        """
        table = self.stored_table(name)
        partitions_df = self.spark.sql(
            f"SHOW PARTITIONS {table} {_partition_spec(within) if within else ''}"
        )
        existing = {row.partition for row in partitions_df.collect()}
        to_add = sorted(set(partition_paths) - existing)
        to_drop = sorted(existing - set(partition_paths))
        for action, separator, paths in (
            ("ADD IF NOT EXISTS", " ", to_add),
            ("DROP IF EXISTS", ", ", to_drop),
        ):
            for start in range(0, len(paths), _PARTITIONS_PER_STATEMENT):
                specs = map(
                    _partition_spec, paths[start : start + _PARTITIONS_PER_STATEMENT]
                )
                self.spark.sql(
                    f"ALTER TABLE {self._external(table)} {action} {separator.join(specs)}"
                )
        return to_drop

    def _create(
        self,
        table: str,
        folder: SharedPath,
        schema: StructType,
        partition_by: Sequence[str],
    ) -> None:
        folder.make_folder()
        partition_clause = (
            f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})"
            if partition_by
            else ""
        )
        location = _sql_string_literal(folder.absolute())
        self.spark.sql(
            f"CREATE TABLE {table} ({schema.toDDL()}) USING parquet {partition_clause} LOCATION {location}"
        )

    def _forget(self, table: str | None) -> None:
        if table:
            self.spark.sql(f"DROP TABLE {self._external(table)}")

    def _external(self, table: str) -> str:
        """Return ``table`` after checking that it is external, since a drop would otherwise delete data files."""
        if self.spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(f"{table} is no external table, and is left as it is")
        return table


def register_curated(
    store: CuratedStore,
    database: str,
    tables: Sequence[CuratedTable] = CURATED_TABLES,
    dates: Iterable[dt.date] | None = None,
) -> Database:
    """Register curated tables with their declared schemas. Tables not yet written are registered as empty.

    If ``dates`` is given, only those partitions are synced for tables that are already registered.
    """
    catalog = Database.ensure(database, store.root)
    changed_dirs = None if dates is None else [f"trade_date={day}" for day in dates]
    steps = (
        partial(
            catalog.register,
            store.folder(table),
            table.stored_fields(),
            table.partition_by,
            changed_dirs,
        )
        for table in tables
    )
    run_concurrently(store.spark, *steps)
    return catalog


def discover_tables(spark: SparkSession, root: str, database: str) -> dict[str, str]:
    """Register each directory under ``root`` as a table, inferring its schema and partitions from its files.

    Only top-level partitions, such as dates, whose file count or size changed since the last call are
    read. Returns the status of each table. Missing directories are logged, but their tables are kept.
    """
    limit_listing_tasks(spark)
    root_path = SharedPath(spark, root)
    catalog = Database.ensure(database, root_path)
    folders = [
        child
        for child in root_path.children()
        if re.fullmatch(r"\w+", child.name, re.ASCII) and child.is_folder()
    ]
    results = run_concurrently(
        spark, *(partial(_sync_table, catalog, folder) for folder in folders)
    )
    statuses = {
        folder.name: result for folder, result in zip(folders, results) if result
    }
    folder_names = {folder.name.lower() for folder in folders}
    for name in set(catalog.table_names()) - folder_names:
        log.warning(
            "the folder of table %s has gone from %s; the table is kept", name, root
        )
        statuses[name] = VANISHED
    return statuses


def _sync_table(catalog: Database, folder: SharedPath) -> str | None:
    spark = catalog.spark
    table = catalog.stored_table(folder.name)
    children = folder.children()
    current = {
        child.name: summary
        for child, summary in zip(
            children, map_concurrently(SharedPath.summary, children)
        )
    }
    properties = spark.sql(f"SHOW TBLPROPERTIES {table}").collect() if table else []
    previous = {
        key.removeprefix(_SEEN_PREFIX): value
        for key, value in properties
        if key.startswith(_SEEN_PREFIX)
    }
    changed = sorted(
        name
        for name in current.keys() | previous.keys()
        if current.get(name, "") != previous.get(name, "")
    )
    if table and not changed:
        return UNCHANGED
    partition_fields = _infer_partition_fields(folder)
    if partition_fields is None:
        return None

    partition_by = [field.name for field in partition_fields]
    fields = list(spark.table(table).schema) if current.keys() - changed else []
    if changed_paths := [str(folder / name) for name in changed if current.get(name)]:
        fields += (
            spark.read.options(mergeSchema=True, recursiveFileLookup=True)
            .parquet(*changed_paths)
            .schema
        )
    data_fields = {
        field.name: field for field in fields if field.name not in partition_by
    }
    status = catalog.register(
        folder,
        StructType([*data_fields.values(), *partition_fields]),
        partition_by,
        changed,
    )
    if partition_fields and status != UNCHANGED:
        for name in sorted(set(changed) - current.keys()):
            log.warning(
                "the folder of partition %s has gone from table %s", name, folder.name
            )
    summaries = ", ".join(
        f"{_sql_string_literal(_SEEN_PREFIX + name)} = {_sql_string_literal(current.get(name, ''))}"
        for name in changed
    )
    spark.sql(
        f"ALTER TABLE {catalog.stored_table(folder.name)} SET TBLPROPERTIES ({summaries})"
    )
    return status


def _list_partition_paths(folder: SharedPath, depth: int) -> list[str]:
    """List the partition paths at or under ``folder``, relative to its parent."""
    if depth == 1:
        return [folder.name] if folder.exists() else []
    children = [child for child in folder.children() if "=" in child.name]
    child_paths = [
        [child.name] if depth == 2 else _list_partition_paths(child, depth - 1)
        for child in children
    ]
    return [f"{folder.name}/{path}" for paths in child_paths for path in paths]


def _partition_spec(path: str) -> str:
    segments = (segment.partition("=") for segment in path.split("/"))
    return f"PARTITION ({', '.join(f'{quoted(column)} = {_sql_string_literal(unquote(value))}' for column, _, value in segments)})"


def _infer_partition_fields(folder: SharedPath) -> list[StructField] | None:
    """Infer partition columns from the path to the first Parquet file, or return ``None`` if there is none.

    A column is typed as a date if all its values are dates, and as a string otherwise. Numeric types
    are never inferred, because that would strip leading zeros from symbols.
    """
    children = folder.children() if folder.is_folder() else []
    if any(child.name.endswith(".parquet") for child in children):
        return []
    partition_dirs = [child for child in children if "=" in child.name]
    is_date_column = all(
        re.fullmatch(r".*=\d{4}-\d\d-\d\d", child.name) for child in partition_dirs
    )
    for child in partition_dirs:
        child_fields = _infer_partition_fields(child)
        if child_fields is not None:
            column = child.name.partition("=")[0]
            return [
                StructField(column, DateType() if is_date_column else StringType()),
                *child_fields,
            ]
    return None


def _sql_string_literal(text: str) -> str:
    """Quote text as a SQL string literal, also escaping ``$`` to prevent Spark's ``${...}`` substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )
