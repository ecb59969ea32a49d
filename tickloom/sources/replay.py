"""Replay a stored table through a streaming job, in micro-batches split by arrival order."""

from __future__ import annotations

import datetime as dt
import itertools
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.operators.timeline import Timeline
from tickloom.sources.tables import InputTable
from tickloom.storage import FILE_STREAM_OPTIONS, SharedPath, new_workspace
from tickloom.streaming.runner import await_termination

BATCHES_SETTING = "spark.tickloom.replayBatches"

StartJob = Callable[[DataFrame], StreamingQuery]


def build_arrival_filters(bounds: Sequence[dt.datetime]) -> list[Column]:
    """Build a ``received_at`` filter for each interval before, between and after the bounds."""
    if any(bound.tzinfo is None for bound in bounds) or list(bounds) != sorted(bounds):
        raise ValueError("bounds must have a time zone, and be in ascending order")
    at_or_after_bounds = [
        F.lit(True),
        *(F.col("received_at") >= F.lit(bound) for bound in bounds),
        F.lit(False),
    ]
    return [
        at_or_after_start & ~at_or_after_end
        for at_or_after_start, at_or_after_end in itertools.pairwise(at_or_after_bounds)
    ]


class Backlog:
    """Rows staged in the shared folder, batched by their zero-based ``piece`` column.

    The rows are written in one pass without a shuffle. A file stream does not guarantee file order,
    so batches are released one at a time. Empty batches are replayed too.
    """

    def __init__(self, batched_df: DataFrame, batches: int) -> None:
        spark = batched_df.sparkSession
        empty_df = batched_df.drop("piece").limit(0)
        folder = SharedPath(spark, new_workspace(spark, "backlog"))
        self._schema = empty_df.schema
        self._released = folder / "released"
        self._waiting = [
            folder / "waiting" / f"piece={batch_index}"
            for batch_index in range(batches)
        ]
        batched_df.write.partitionBy("piece").parquet(str(folder / "waiting"))
        for missing_folder in itertools.filterfalse(SharedPath.exists, self._waiting):
            empty_df.write.parquet(str(missing_folder))

    @classmethod
    def cut_at(cls, df: DataFrame, bounds: Sequence[dt.datetime]) -> Backlog:
        """Create a backlog with one batch per interval from :func:`build_arrival_filters`."""
        arrival_filters = build_arrival_filters(bounds)
        batch_column = F.coalesce(
            *(
                F.when(condition, batch_index)
                for batch_index, condition in enumerate(arrival_filters)
            )
        )
        return cls(df.withColumn("piece", batch_column), len(arrival_filters))

    def play(self, start: StartJob) -> None:
        """Run the job for each pending batch, first resuming any batch an earlier call left unfinished."""

        def process_released_batches() -> None:
            reader = self._released.spark.readStream.schema(self._schema).options(
                **FILE_STREAM_OPTIONS
            )
            await_termination(start(reader.parquet(str(self._released))))

        if self._released.exists():
            process_released_batches()
        for batch_index, batch_folder in enumerate(self._waiting):
            if batch_folder.exists():
                batch_folder.move_to(self._released / str(batch_index))
                process_released_batches()


def replay(
    spark: SparkSession,
    data_dir: str,
    table: InputTable,
    start: StartJob,
    batches: int | None = None,
) -> None:
    """Stream the table to a job in arrival order, in approximately ``batches`` micro-batches.

    ``batches`` defaults to the session's ``BATCHES_SETTING``, or 1 if unset. Batch boundaries depend
    only on that count and the data, never on file sizes or cluster size.

    ``start`` must start a query that stops after processing all available data. A single batch is
    streamed in place. Multiple batches are staged in a :class:`Backlog`, and the job resumes from its
    checkpoint for each one.
    """
    table_path = SharedPath(spark, table.location(data_dir))
    batches = batches or int(spark.conf.get(BATCHES_SETTING, "1"))
    reader = spark.readStream.schema(table.schema)
    if batches <= 1:
        # A file stream requires a folder or a glob; the braces turn a single file path into a glob.
        await_termination(
            start(reader.parquet(f"{table_path.parent}/{{{table_path.name}}}"))
        )
        return

    df = table.read(spark, data_dir)
    timeline = Timeline.fit(df, [], table.arrival_order, slices=batches)
    Backlog(timeline.locate(df, "piece"), len(set(timeline.cuts)) + 1).play(start)
