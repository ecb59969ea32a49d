"""Archive every message unmodified in the raw zone, subject to a retention period."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickloom.functions.clock import utc_date
from tickloom.jobs.catalog import Database
from tickloom.session import create_empty_dataframe
from tickloom.sinks.append import append_once
from tickloom.sources.tables import TICK_MESSAGES
from tickloom.storage import SharedPath
from tickloom.streaming.runner import start_foreach_batch

log = logging.getLogger(__name__)

RETENTION_DAYS = 30
ARCHIVE_TABLE = "raw_messages"

_SCHEMA = f"{TICK_MESSAGES.schema}, arrival_date date"
_EXPIRY_MARKER = "_EXPIRED"


class RawArchive:
    """An archive of raw messages, partitioned by arrival date.

    Expiring a partition writes a marker file that excludes it from reads. If ``database`` is given,
    the archive is also registered there as ``ARCHIVE_TABLE``, with only the unexpired partitions.
    This library never deletes stored data, so cleaning up expired files is up to the storage owner.
    """

    def __init__(
        self, spark: SparkSession, root: str, database: str | None = None
    ) -> None:
        self._root = SharedPath(spark, root)
        self._catalog = (
            Database.ensure(database, self._root / "_database") if database else None
        )

    def append(self, messages: DataFrame, delivery_id: int | str) -> None:
        """Append messages unmodified, including invalid ones, exactly once per ``delivery_id``."""
        dated_df = messages.withColumn("arrival_date", utc_date("received_at"))
        writer = dated_df.hint("rebalance", "arrival_date").write.format("parquet")
        append_once(writer.partitionBy("arrival_date"), self._root, delivery_id)
        self._update_table()

    def read(self) -> DataFrame:
        """Read the messages from all unexpired partitions."""
        spark = self._root.spark
        folders = list(map(str, self._live_folders().values()))
        if not folders:
            return create_empty_dataframe(spark, _SCHEMA)
        return (
            spark.read.schema(_SCHEMA)
            .option("basePath", str(self._root))
            .parquet(*folders)
        )

    def expire(
        self, retention_days: int = RETENTION_DAYS, today: dt.date = dt.date.max
    ) -> list[dt.date]:
        """Expire partitions more than ``retention_days`` older than the latest one.

        ``today`` caps the reference date, so a future-dated message cannot expire everything else.
        Returns the dates expired by this call. No other partition is read or written.
        """
        if retention_days < 0:
            raise ValueError("the retention period cannot be negative")
        live_partitions = self._live_folders()
        as_of = min(max(live_partitions, default=today), today)
        expired_dates = [
            day for day in live_partitions if (as_of - day).days > retention_days
        ]
        for day in expired_dates:
            (live_partitions[day] / _EXPIRY_MARKER).create_text(
                f"older than {retention_days} days on {as_of}\n"
            )
            log.info("expired %s", live_partitions[day])
        self._update_table()
        return expired_dates

    def _update_table(self) -> None:
        if self._catalog:
            self._catalog.define(
                ARCHIVE_TABLE, self._root, StructType.fromDDL(_SCHEMA), ["arrival_date"]
            )
            self._catalog.set_partitions(
                ARCHIVE_TABLE, [folder.name for folder in self._live_folders().values()]
            )
            self._root.spark.catalog.refreshTable(self._catalog.table(ARCHIVE_TABLE))

    def _live_folders(self) -> dict[dt.date, SharedPath]:
        return {
            dt.date.fromisoformat(day): folder
            for day, folder in self._root.partitions("arrival_date").items()
            if not (folder / _EXPIRY_MARKER).exists()
        }


def start_archiving(
    messages: DataFrame,
    root: str,
    retention_days: int = RETENTION_DAYS,
    interval_seconds: float | None = None,
    database: str | None = None,
) -> StreamingQuery:
    """Archive a stream of raw messages, expiring old partitions after each micro-batch."""
    archive = RawArchive(messages.sparkSession, root, database)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        archive.append(batch_df, batch_id)
        archive.expire(retention_days, dt.datetime.now(dt.timezone.utc).date())

    return start_foreach_batch(
        messages,
        SharedPath(messages.sparkSession, root),
        process_batch,
        interval_seconds,
    )
