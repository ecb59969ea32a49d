"""Exactly-once appends to plain directories."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from tickloom.functions.clock import MICROS_PER_SECOND, hour_label, plus_seconds
from tickloom.storage import SharedPath, map_concurrently, read_parquet, unique_name

_Move = tuple[SharedPath, SharedPath]


def append_once(
    writer: DataFrameWriter,
    folder: SharedPath,
    delivery: int | str,
    rename: Callable[[str], str] | None = None,
    prepare: Callable[[SharedPath], None] | None = None,
) -> bool:
    """Append the writer's output to ``folder`` exactly once, even if the delivery is retried.

    Output is written to a staging directory and committed by a small receipt file naming it, so only
    single files need to be created atomically, never directories. The staged files are then moved
    into place; a retry after an interruption moves the remaining ones. ``rename`` maps each file or
    directory name to its final name, where an empty name flattens a directory into its parent.
    ``prepare`` is called with the fully written staging directory before the commit.

    Returns whether this call wrote the data.
    """
    receipt_path = get_receipt_path(folder, delivery)
    is_new = not receipt_path.exists()
    if is_new:
        staging_dir = receipt_path.parent / f"draft-{unique_name()}"
        writer.save(str(staging_dir))
        if prepare:
            prepare(staging_dir)
        receipt_path.create_text(staging_dir.name)
    _move_contents(receipt_path.parent / receipt_path.read_text(), folder, rename)
    return is_new


def get_receipt_path(folder: SharedPath, delivery: int | str) -> SharedPath:
    """Return the path of the commit marker, which exists once a delivery is staged, even if not yet moved."""
    return folder / "_deliveries" / str(delivery)


def _move_contents(
    staging_dir: SharedPath, folder: SharedPath, rename: Callable[[str], str] | None
) -> None:
    """Merge ``staging_dir`` into ``folder`` breadth-first. Without ``rename``, new partitions move whole."""

    def list_child_moves(source: SharedPath, target: SharedPath) -> list[_Move]:
        return [
            (child, target / (rename(child.name) if rename else child.name))
            for child in source.children()
        ]

    def execute_move(move: _Move) -> list[_Move]:
        source, target = move
        if "=" in source.name and (rename or target.exists()):
            return list_child_moves(source, target)
        # On stores that move by copy and delete, an interruption can leave the file in both places.
        if not target.exists():
            source.move_to(target)
        return []

    pending_moves = list_child_moves(staging_dir, folder)
    while pending_moves:
        pending_moves = [
            move
            for child_moves in map_concurrently(execute_move, pending_moves)
            for move in child_moves
        ]


class TimePartitionedLog:
    """An append-only Parquet table, partitioned by hour, for time-range lookups on earlier batches."""

    def __init__(self, folder: SharedPath, schema: str, time_column: str) -> None:
        self._folder = folder
        self._schema = schema
        self._time = time_column

    def append(self, batch_id: int, df: DataFrame) -> None:
        # Also store the time as an integer, so Parquet keeps statistics regardless of session config.
        log_df = df.withColumns(
            {
                "logged_us": F.unix_micros(self._time),
                "batch_id": F.lit(batch_id).cast("bigint"),
                "hour": hour_label(self._time),
            }
        )
        writer = (
            log_df.hint("rebalance", "hour").write.format("parquet").partitionBy("hour")
        )
        append_once(writer, self._folder, batch_id)

    def read(self) -> DataFrame:
        return read_parquet(self._folder, self._schema)

    def near(
        self, df: DataFrame, batch_id: int, seconds_back: int = 0
    ) -> DataFrame | None:
        """Return rows from earlier batches at, or up to ``seconds_back`` before, the times in ``df``.

        The result may include extra rows. Only the relevant hour partitions are listed, and only the
        relevant time ranges are read. Returns ``None`` if no stored partition matches.
        """
        partitions = self._folder.partitions("hour")
        if not partitions:
            return None
        lookback_bounds = F.array(
            plus_seconds(self._time, -seconds_back), F.col(self._time)
        )
        hourly_ranges_df = (
            df.select(F.explode(lookback_bounds).alias("at"))
            .groupBy(hour_label("at").alias("hour"))
            .agg(
                F.min(F.unix_micros("at")).alias("first"),
                F.max(F.unix_micros("at")).alias("last"),
            )
        )
        time_ranges = [
            time_range
            for time_range in hourly_ranges_df.collect()
            if time_range.hour in partitions
        ]
        if not time_ranges:
            return None
        margin_us = seconds_back * MICROS_PER_SECOND
        range_predicate = " OR ".join(
            f"(logged_us >= {time_range.first - margin_us} AND logged_us <= {time_range.last + margin_us})"
            for time_range in time_ranges
        )
        return (
            self._folder.spark.read.schema(
                f"{self._schema}, logged_us bigint, batch_id bigint"
            )
            .parquet(*(str(partitions[time_range.hour]) for time_range in time_ranges))
            .filter(range_predicate)
            .filter(F.col("batch_id") < batch_id)
            .drop("logged_us", "batch_id")
        )
