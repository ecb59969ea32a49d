"""Helpers for starting streaming jobs with a checkpoint and trigger, and publishing their batches."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickloom.session import apply_default_settings
from tickloom.sources.topics import Topic
from tickloom.storage import SharedPath, unique_name

# Callback that publishes a batch, given its messages and batch ID.
Publish = Callable[[DataFrame, int], object]

_PARAMETERS_FILE = "_parameters.json"

# Micro-batch caches are short-lived and often small, so they are not worth compressing. Let Spark
# coalesce their shuffle partitions, each of which would otherwise write a small file.
_BATCH_SETTINGS = {
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def start_query(
    writer: DataStreamWriter, folder: SharedPath, interval_seconds: float | None
) -> StreamingQuery:
    """Start the query with its checkpoint in ``folder``, next to the output that relies on its batch IDs."""
    if interval_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{interval_seconds} seconds")
    return writer.option("checkpointLocation", str(folder / "_checkpoint")).start()


def start_foreach_batch(
    stream: DataFrame,
    folder: SharedPath,
    batch_handler: Callable[[DataFrame, int], None],
    interval_seconds: float | None,
) -> StreamingQuery:
    """Call ``batch_handler`` for each micro-batch. The last batch may be replayed after a restart."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Batches use the query's cloned session, so the caller's session is not modified.
        apply_default_settings(batch.sparkSession, _BATCH_SETTINGS)
        batch_handler(batch, batch_id)

    return start_query(
        stream.writeStream.foreachBatch(process_batch), folder, interval_seconds
    )


def pin_parameters(folder: SharedPath, **parameters: int | str) -> None:
    """Persist the parameters that the job's state depends on, and raise if they differ on restart."""
    requested = json.dumps(parameters, sort_keys=True)
    pinned = _read_or_create_file(folder / _PARAMETERS_FILE, requested)
    if requested != pinned:
        raise ValueError(
            f"the state in {folder} was built with {pinned}, and cannot go on with {requested}"
        )


def read_pinned_parameters(folder: SharedPath) -> dict[str, int | str]:
    """Return the parameters pinned by the job in ``folder``, or an empty dict if it has never started."""
    file = folder / _PARAMETERS_FILE
    return json.loads(file.read_text()) if file.exists() else {}


def create_publisher(topic: Topic, folder: SharedPath) -> Publish:
    """Return a callback that publishes batches to ``topic`` for the job in ``folder``.

    Batch IDs start at 0 for every job, and topics ignore delivery IDs they have already seen. To
    avoid collisions, each delivery ID includes a unique job name that persists across restarts.
    """
    job_name = _read_or_create_file(folder / "_job_name", unique_name())
    return lambda messages, batch_id: topic.publish(
        messages, f"job-{job_name}-{batch_id:012d}"
    )


def await_termination(query: StreamingQuery) -> StreamingQuery:
    """Block until the query terminates. If the wait is interrupted, stop the query."""
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return query


def _read_or_create_file(file: SharedPath, default_text: str) -> str:
    if not file.exists():
        file.create_text(default_text)
    return file.read_text()
