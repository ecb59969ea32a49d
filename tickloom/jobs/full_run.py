"""End-to-end pipeline run: process raw ticks, land the results and build the curated tables."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.exact import PERCENT
from tickloom.jobs.curate import build_curated
from tickloom.operators.runs import (
    ACTIVE_STATES,
    BUILD_SKIPPED,
    COMPLETED,
    FAILED,
    IDLE,
    RUNNING,
    STARTING,
    STOPPED,
)
from tickloom.session import create_empty_dataframe
from tickloom.settings import DEFAULT_THRESHOLDS, Thresholds
from tickloom.sinks.published import open_store
from tickloom.sinks.versions import VersionedDocument
from tickloom.sources.landing import LandingZone
from tickloom.sources.replay import StartJob
from tickloom.sources.tables import RUN_UPDATES
from tickloom.storage import SharedPath, unique_name
from tickloom.streaming.landing import start_landing, union_topic_streams
from tickloom.streaming.processor import ResultTopics, read_last_prices, start_processor
from tickloom.streaming.runner import await_termination

log = logging.getLogger(__name__)

RunRecord = dict[str, Any]


class RunAlreadyActive(RuntimeError):
    """Raised when another run on the same root is starting or running."""


class RunStopped(RuntimeError):
    """Raised to terminate the streaming job of a run that is no longer active."""


class RunJournal:
    """Stores the current run's record under a root path. Each update is a conditional write."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._folder = SharedPath(spark, root) / "runs"
        self._document = VersionedDocument(self._folder)

    def current(self) -> RunRecord:
        return self._document.latest() or {"run_id": None, "run_state": IDLE}

    def updates(self, deployment_id: int = 0) -> DataFrame:
        """Return the update history as rows of the ``run_updates`` table, for run reports."""
        spark = self._folder.spark
        if not self._folder.exists():
            return create_empty_dataframe(spark, RUN_UPDATES.schema)
        version = F.substring_index("_metadata.file_name", ".", 1)
        id_columns = {
            "update_id": version.cast("bigint"),
            "deployment_id": F.lit(deployment_id).cast("bigint"),
        }
        return (
            spark.read.schema(RUN_UPDATES.schema)
            .json(str(self._folder))
            .withColumns(id_columns)
        )

    def begin(self, **details: Any) -> str:
        """Start a new run and return its id. Raises :class:`RunAlreadyActive` if one is active."""
        current = self.current()
        if current["run_state"] in ACTIVE_STATES:
            raise RunAlreadyActive(f"run {current['run_id']} is {current['run_state']}")
        run_id, now = unique_name()[:8], _utc_now_iso()
        record = {
            "run_id": run_id,
            "run_state": STARTING,
            "tick_count": 0,
            "started_at": now,
            "updated_at": now,
        }
        try:
            self._document.publish({**record, **details})
        except FileExistsError as write_conflict:
            raise RunAlreadyActive("another run has just started") from write_conflict
        return run_id

    @contextmanager
    def run(self, **details: Any) -> Iterator[str]:
        """Start a run with :meth:`begin` and yield its id. Mark it STOPPED on interrupt and FAILED on error."""
        run_id = self.begin(**details)
        try:
            yield run_id
        except KeyboardInterrupt:
            self.advance(run_id, STOPPED, etl_run_id=BUILD_SKIPPED)
            raise
        except Exception as error:
            self.advance(
                run_id, FAILED, (*ACTIVE_STATES, COMPLETED), error_text=str(error)
            )
            raise

    def note_progress(self, run_id: str, **details: Any) -> None:
        """Record completed work, even if a stop was requested while it was in progress."""
        self.advance(run_id, None, (*ACTIVE_STATES, STOPPED), **details)

    def advance(
        self,
        run_id: str,
        state: str | None,
        from_states: tuple[str, ...] = ACTIVE_STATES,
        **details: Any,
    ) -> bool:
        """Record ``details`` and transition to ``state``, if given, retrying on write conflicts.

        Returns False without writing if the run is not the current one or its state is not in ``from_states``.
        """
        while True:
            current = self.current()
            if current["run_id"] != run_id or current["run_state"] not in from_states:
                return False
            now = _utc_now_iso()
            completion = (
                {} if state in (None, *ACTIVE_STATES) else {"completed_at": now}
            )
            try:
                self._document.publish(
                    {
                        **current,
                        **details,
                        **completion,
                        "run_state": state or current["run_state"],
                        "updated_at": now,
                    }
                )
            except FileExistsError:
                continue
            return True

    def stop(self) -> bool:
        """Manually stop the active run and skip its build. This also clears a crashed run."""
        return self.advance(self.current()["run_id"], STOPPED, etl_run_id=BUILD_SKIPPED)


class _RunSupervisor:
    """Lands each micro-batch, records progress and prevents new batches once the run is stopped."""

    def __init__(
        self,
        state_store: RunJournal,
        run_id: str,
        on_batch: Callable[[int], object],
        land: Callable[[], None],
    ) -> None:
        self._journal, self._run_id = state_store, run_id
        self._on_batch, self._land = on_batch, land
        self._last_batch, self._ticks = None, 0
        self.has_ended_the_job = False

    def before_batch(self, batch_id: int) -> None:
        current = self._journal.current()
        if (
            current["run_id"] != self._run_id
            or current["run_state"] not in ACTIVE_STATES
        ):
            self.has_ended_the_job = True
            raise RunStopped(self._run_id)
        self._on_batch(batch_id)

    def after_batch(self, batch_id: int, ticks: int) -> None:
        self._land()
        if batch_id != self._last_batch:
            self._last_batch, self._ticks = batch_id, self._ticks + ticks
        self._journal.note_progress(self._run_id, tick_count=self._ticks)


def get_run_progress(spark: SparkSession, root: str) -> tuple[RunRecord, DataFrame]:
    """Return the current run's record with ``elapsed_seconds``, and the latest ``price`` per symbol.

    Both are read from persisted state only, so another process can poll while the run is in progress.
    If the run has a planned ``total_ticks``, the record also includes ``progress_pct``.
    """
    record = RunJournal(spark, root).current()
    if "started_at" in record:
        start, end = map(
            dt.datetime.fromisoformat,
            (record["started_at"], record.get("completed_at", _utc_now_iso())),
        )
        record["elapsed_seconds"] = round((end - start).total_seconds(), 1)
    if record.get("total_ticks"):
        record["progress_pct"] = record["tick_count"] * PERCENT / record["total_ticks"]
    if "prices_folder" in record:
        prices_df = spark.read.parquet(f"{root}/{record['prices_folder']}")
        return record, prices_df.select("symbol", F.col("last_price").alias("price"))
    return record, read_last_prices(spark, f"{root}/processor")


def run_to_curated(
    spark: SparkSession,
    feed: Callable[[StartJob], object],
    listed: DataFrame,
    root: str,
    database: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    on_batch: Callable[[int], object] = lambda batch_id: None,
    atomic: bool = False,
) -> RunRecord:
    """Process and land the data from ``feed`` and, on completion, curate the dates with new data.

    ``feed`` receives a function that starts the streaming job on a stream of raw messages, and returns
    once the job has caught up. After a stop, the in-flight batch still lands and the rest stay pending.
    A later run on the same root resumes where this one left off, however it ended. ``on_batch`` is
    called with the batch id at the start of each batch. Returns the run's final record.

    ``atomic`` is passed to :func:`build_curated`. A root that does not support it is rejected before the run starts.
    """
    state_store = RunJournal(spark, root)
    topics = ResultTopics.below(spark, f"{root}/topics")
    landing_root = f"{root}/landing"
    curated_root = f"{root}/curated"
    open_store(spark, curated_root, atomic)

    def land_results() -> None:
        records_df = union_topic_streams(topics.by_name())
        await_termination(
            start_landing(
                records_df, landing_root, interval_seconds=None, drop_copies=False
            )
        )

    def process_feed(supervisor: _RunSupervisor) -> None:
        try:
            feed(
                lambda raw_df: start_processor(
                    raw_df,
                    f"{root}/processor",
                    topics,
                    thresholds,
                    supervisor=supervisor,
                )
            )
        except StreamingQueryException:
            if not supervisor.has_ended_the_job:
                raise

    with state_store.run() as run_id:
        if state_store.advance(run_id, RUNNING):
            process_feed(_RunSupervisor(state_store, run_id, on_batch, land_results))
        if state_store.advance(run_id, COMPLETED, etl_run_id=f"build-{run_id}"):
            _curate_changed_dates(
                spark, landing_root, curated_root, listed, database, atomic
            )
        else:
            log.warning("run %s was stopped; the curated build is skipped", run_id)
    return state_store.current()


def _curate_changed_dates(
    spark: SparkSession,
    landing_root: str,
    curated_root: str,
    listed: DataFrame,
    database: str,
    atomic: bool,
) -> None:
    """Rebuild the dates whose landed size has changed since the last build.

    The landing zone is append-only, so a date with an unchanged size is up to date.
    """
    last_build = VersionedDocument(
        SharedPath(spark, curated_root) / "_state" / "built_sizes"
    )
    built_sizes = last_build.latest() or {}
    current_sizes = LandingZone(spark, landing_root).sizes()
    changed_dates = [
        day for day, size in current_sizes.items() if built_sizes.get(str(day)) != size
    ]
    build_curated(
        spark,
        landing_root,
        curated_root,
        listed,
        changed_dates,
        database,
        atomic=atomic,
    )
    last_build.publish({str(day): size for day, size in current_sizes.items()})


def _utc_now_iso() -> str:
    return dt.datetime.now(dt.timezone.utc).isoformat()
