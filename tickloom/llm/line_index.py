"""An LSM-style index of line hashes, stored as levels of sorted runs.

A run is a Parquet table, bucketed and sorted by hash. Each new batch is partitioned and sorted the
same way, then checked against each run with a sort-merge anti join, so a lookup scans the existing
runs without shuffling them. The remaining hashes are written as a level 0 run. A full level is
compacted into one run at the next level, keeping the run count logarithmic in the number of batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.session import apply_default_settings
from tickloom.sinks.versions import VersionedDocument
from tickloom.storage import TemporaryFolder, SharedPath, unique_name

_ENTRY_SCHEMA = "hash binary, owner bigint"
# Lets the planner use the sort order of each bucket file instead of sorting it again.
_SORTED_BUCKET_SCAN_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


class LineIndex:
    """A persistent index from a line's ``hash`` to its ``owner``, the document it was first seen in.

    ``buckets`` is fixed by the first batch and defaults to the session's shuffle partitions; size
    it for the whole corpus. A run is committed only once the manifest lists it, so a failed batch
    leaves the index unchanged. Only one job may write to an index at a time.
    """

    def __init__(
        self, folder: SharedPath, runs_per_level: int = 4, buckets: int | None = None
    ) -> None:
        if runs_per_level < 2:
            raise ValueError("a level must hold at least two runs")
        self._folder = folder
        self._spark = folder.spark
        self._runs_per_level = runs_per_level
        self._manifest = VersionedDocument(folder / "_versions")
        self._written: dict[str, TemporaryFolder] = {}
        manifest = self._manifest.latest() or {"buckets": buckets, "levels": []}
        self.buckets: int = manifest["buckets"] or int(
            self._spark.conf.get("spark.sql.shuffle.partitions")
        )
        self.levels: list[list[str]] = manifest["levels"]
        apply_default_settings(self._spark, _SORTED_BUCKET_SCAN_CONF)

    def unseen(self, lines: DataFrame) -> DataFrame:
        """Return each ``hash`` in ``lines`` that no other document owns, with its smallest ``doc_id``.

        An existing entry with the same owner is not a duplicate, so replaying a batch is idempotent.
        """
        new_entries = lines.groupBy("hash").agg(F.min("doc_id").alias("owner"))
        for name in (name for level in self.levels for name in level):
            run = self._read(name).toDF("seen_hash", "seen_owner").hint("merge")
            has_other_owner = (F.col("hash") == F.col("seen_hash")) & (
                F.col("owner") != F.col("seen_owner")
            )
            new_entries = new_entries.join(run, has_other_owner, "anti")
        return new_entries

    def add(self, lines: DataFrame) -> DataFrame:
        """Write and return a run of the :meth:`unseen` entries, readable until the next :meth:`compact`."""
        name = self._write(self.unseen(lines))
        level_zero, *higher_levels = self.levels or [[]]
        self._publish([[*level_zero, name], *higher_levels])
        return self._read(name)

    def compact(self) -> None:
        """Merge each full level into a single run at the next level.

        Compacted runs are deleted only if this instance wrote them. Runs from earlier jobs are left
        in place and can be garbage-collected once the manifest no longer references them.
        """
        while full_levels := [
            level
            for level, runs in enumerate(self.levels)
            if len(runs) >= self._runs_per_level
        ]:
            level = full_levels[0]
            input_runs, next_level, *higher_levels = [*self.levels[level:], []]
            paths = (str(self._folder / name) for name in input_runs)
            merged_run = self._write(
                self._spark.read.schema(_ENTRY_SCHEMA).parquet(*paths)
            )
            self._publish(
                [
                    *self.levels[:level],
                    [],
                    [*next_level, merged_run],
                    *higher_levels[:-1],
                ]
            )
            for name in self._written.keys() & set(input_runs):
                self._written.pop(name).remove()

    def _publish(self, levels: list[list[str]]) -> None:
        self._manifest.publish({"buckets": self.buckets, "levels": levels})
        self.levels = levels

    def _write(self, entries: DataFrame) -> str:
        run = TemporaryFolder(self._folder, "run")
        writer = (
            entries.repartition(self.buckets, "hash").distinct().write.format("parquet")
        )
        with _temp_external_table(self._spark) as table:
            writer.bucketBy(self.buckets, "hash").sortBy("hash").saveAsTable(
                table, path=run.absolute()
            )
        self._written[run.name] = run
        return run.name

    def _read(self, name: str) -> DataFrame:
        location = (
            (self._folder / name).absolute().replace("\\", "\\\\").replace("'", "\\'")
        )
        with _temp_external_table(self._spark) as table:
            self._spark.sql(
                f"CREATE TABLE {table} ({_ENTRY_SCHEMA}) USING parquet "
                f"CLUSTERED BY (hash) SORTED BY (hash) INTO {self.buckets} BUCKETS LOCATION '{location}'"
            )
            return self._spark.table(table)


@contextmanager
def _temp_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table, and drop the table on exit, keeping its files.

    A table is needed because Spark stores bucketing metadata only in its catalog.
    """
    name = f"line_run_{unique_name()}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
