"""Reconstruct feed run state from a journal of partial updates, and evaluate run requests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import (
    MICROS_PER_SECOND,
    format_iso,
    micros_between,
    parse_iso,
    utc_date,
)
from tickloom.functions.exact import PERCENT, ratio, rounded_ratio
from tickloom.operators.json_records import TEXT, parse_payloads
from tickloom.operators.timeline import Timeline, nearest_non_null

# Run states.
IDLE = "IDLE"
STARTING = "STARTING"
RUNNING = "RUNNING"
COMPLETED = "COMPLETED"
STOPPED = "STOPPED"
FAILED = "FAILED"
ACTIVE_STATES = (STARTING, RUNNING)

# Sentinel values for ``etl_run_id`` when no curated build ran.
BUILD_SKIPPED = "SKIPPED"
BUILD_NOT_STARTED = "FAILED_TO_START"

DEFAULT_TOTAL_TICKS = 60
UNKNOWN_RUN = "unknown"
RUN_KEY = ("deployment_id", "run_id")

# Terminal state for each request type that ends a run.
_TERMINAL_STATE_BY_ACTION = {"STOP": STOPPED, "COMPLETE": COMPLETED, "FAIL": FAILED}
_START_ACTION = "START"
_PLAIN_NUMBER = r"\A-?\d+(\.\d+)?\z"


def version_attributes(updates: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Wrap each non-null attribute in an ``(updated_at, update_id, value)`` version struct.

    The maximum version holds the attribute's current value, even if updates are duplicated or
    arrive out of order.
    """

    def to_version_struct(name: str) -> Column:
        version = F.struct("updated_at", "update_id", F.col(name).alias("value"))
        return F.when(F.col(name).isNotNull(), version)

    return updates.withColumns({name: to_version_struct(name) for name in attributes})


def get_latest_versions(
    versioned: DataFrame, attributes: Sequence[str], *aggs: Column
) -> DataFrame:
    """Return the latest version of each attribute per run, plus any extra ``aggs``."""
    return versioned.groupBy(*RUN_KEY).agg(
        *(F.max(name).alias(name) for name in attributes), *aggs
    )


def unwrap_versions(runs: DataFrame, attributes: Sequence[str]) -> DataFrame:
    return runs.withColumns({name: F.col(name).value for name in attributes})


def build_run_records(
    updates: DataFrame, attributes: Sequence[str], *aggs: Column
) -> DataFrame:
    """Return the latest non-null value of each attribute per run, plus any extra ``aggs``."""
    return unwrap_versions(
        get_latest_versions(version_attributes(updates, attributes), attributes, *aggs),
        attributes,
    )


def build_status_report(updates: DataFrame) -> DataFrame:
    """Report each run's state, progress and elapsed time as of the latest journal update."""
    attributes = (
        "run_state",
        "tick_count",
        "total_ticks",
        "started_at",
        "etl_run_id",
        "error_text",
    )
    current_runs = updates.groupBy("deployment_id").agg(
        F.max(F.struct("updated_at", "update_id", "run_id")).run_id.alias("run_id"),
        F.lit(True).alias("is_current"),
    )
    report_time = updates.agg(F.max("updated_at")).scalar()
    tick_count = F.col("tick_count")
    total_ticks = F.col("total_ticks")
    progress = F.when(
        total_ticks > 0, rounded_ratio(tick_count, total_ticks, per=PERCENT, places=1)
    )
    return (
        build_run_records(updates, attributes)
        .fillna(
            {"run_state": IDLE, "tick_count": 0, "total_ticks": DEFAULT_TOTAL_TICKS}
        )
        .join(current_runs, list(RUN_KEY), "left")
        .withColumn(
            "elapsed", micros_between(parse_iso(F.col("started_at")), report_time)
        )
        .select(
            *RUN_KEY,
            "run_state",
            tick_count,
            total_ticks,
            progress.otherwise(0.0).alias("progress_pct"),
            rounded_ratio(F.col("elapsed"), F.lit(MICROS_PER_SECOND), places=1).alias(
                "elapsed_seconds"
            ),
            "etl_run_id",
            "error_text",
            F.col("is_current").isNotNull().alias("is_current"),
        )
    )


def summarize_outcomes(updates: DataFrame) -> DataFrame:
    """Aggregate runs, deployments, ticks, failed builds and startup time by date and final state."""

    def first_time_in_state(state: str) -> Column:
        return F.min(F.when(F.col("run_state").value == state, F.col("updated_at")))

    startup_us = micros_between(
        first_time_in_state(STARTING), first_time_in_state(RUNNING)
    ).alias("startup_us")
    avg_startup_us = ratio(
        F.sum(F.col("startup_us").cast("decimal(20,0)")), F.count("startup_us")
    )
    return (
        build_run_records(
            updates, ("run_state", "tick_count", "etl_run_id"), _run_date(), startup_us
        )
        .fillna({"run_state": IDLE, "tick_count": 0})
        .groupBy("run_date", "run_state")
        .agg(
            F.count("*").alias("run_count"),
            F.count_distinct("deployment_id").alias("deployment_count"),
            F.sum("tick_count").alias("ticks_sent"),
            F.count_if(F.col("etl_run_id") == BUILD_NOT_STARTED).alias("failed_builds"),
            (avg_startup_us / MICROS_PER_SECOND).alias("avg_startup_seconds"),
        )
    )


def get_saved_prices(updates: DataFrame) -> DataFrame:
    """Explode each run's latest saved price list into typed rows, keeping the last entry per symbol."""
    price_lists = get_latest_versions(
        version_attributes(
            updates.filter(F.col("last_prices").isNotNull()), ["last_prices"]
        ),
        ["last_prices"],
    )
    price_text = F.col("entry.price")
    price = F.when(price_text.rlike(_PLAIN_NUMBER), price_text.try_cast("double"))
    return (
        price_lists.select(
            *RUN_KEY,
            F.col("last_prices.updated_at").alias("saved_at"),
            F.posexplode("last_prices.value").alias("place", "entry"),
        )
        .filter(F.col("entry.symbol").isNotNull())
        .groupBy(*RUN_KEY, F.col("entry.symbol").alias("symbol"))
        .agg(
            F.max_by(price, "place").alias("last_price"),
            F.max("saved_at").alias("saved_at"),
        )
    )


def get_deployment_status(updates: DataFrame) -> DataFrame:
    """Return each deployment's current run: one row per saved price, or one row if it has none."""
    current_runs = build_status_report(updates).filter("is_current")
    return current_runs.join(get_saved_prices(updates), list(RUN_KEY), "left").select(
        *RUN_KEY,
        "run_state",
        F.col("run_state").isin(*ACTIVE_STATES).alias("is_active"),
        "progress_pct",
        "elapsed_seconds",
        "symbol",
        "last_price",
    )


def find_startable_dates(raw_ticks: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the dates that have ticks but no active run, with their tick and run counts."""
    candidate_dates = (
        raw_ticks.filter(F.col("event_ts").isNotNull())
        .groupBy(utc_date("event_ts").alias("trade_date"))
        .agg(F.count("*").alias("tick_count"))
    )
    run_counts = (
        build_run_records(updates, ["run_state"], _run_date())
        .groupBy(F.col("run_date").alias("trade_date"))
        .agg(
            F.count("*").alias("run_count"),
            F.count_if(F.col("run_state").isin(*ACTIVE_STATES)).alias("active_runs"),
        )
    )
    return (
        candidate_dates.join(run_counts, "trade_date", "left")
        .fillna(0, ["run_count", "active_runs"])
        .filter(F.col("active_runs") == 0)
        .drop("active_runs")
    )


def evaluate_start_requests(requests: DataFrame) -> DataFrame:
    """Mark each start request as accepted or rejected, with the active run that blocked it, if any."""
    return (
        _replay_requests(requests)
        .filter(F.col("request_kind") == _START_ACTION)
        .select(
            "request_id",
            "deployment_id",
            "requested_at",
            F.coalesce("own_run_id", F.lit(UNKNOWN_RUN)).alias("run_id"),
            "accepted",
            F.when(~F.col("accepted"), F.col("latest_run_id")).alias("blocking_run_id"),
        )
    )


def build_start_records(
    decisions: DataFrame, total_ticks: int = DEFAULT_TOTAL_TICKS
) -> DataFrame:
    """Build the initial journal entry for each accepted run."""
    return decisions.filter("accepted").select(
        *_journal_entry_columns(),
        F.lit(STARTING).alias("run_state"),
        F.lit(0).cast("bigint").alias("tick_count"),
        F.lit(total_ticks).cast("bigint").alias("total_ticks"),
        format_iso("requested_at").alias("started_at"),
    )


def find_teardowns(requests: DataFrame) -> DataFrame:
    """Return each stop or completion request with the run it ends. Only completions trigger a build."""
    is_completion = F.col("request_kind") == "COMPLETE"
    return (
        _replay_requests(requests)
        .filter(is_completion | (F.col("request_kind") == "STOP"))
        .select(
            "request_id",
            "deployment_id",
            "requested_at",
            F.coalesce("own_run_id", "latest_run_id", F.lit(UNKNOWN_RUN)).alias(
                "run_id"
            ),
            F.when(is_completion, COMPLETED).otherwise(STOPPED).alias("final_state"),
            utc_date("requested_at").alias("processing_date"),
            is_completion.alias("build_triggered"),
        )
    )


def build_final_records(teardowns: DataFrame) -> DataFrame:
    """Build the final journal entry for each run returned by :func:`find_teardowns`."""
    return teardowns.select(
        *_journal_entry_columns(),
        F.col("final_state").alias("run_state"),
        format_iso("requested_at").alias("completed_at"),
        F.when(~F.col("build_triggered"), BUILD_SKIPPED).alias("etl_run_id"),
    )


def find_pending_builds(teardowns: DataFrame) -> DataFrame:
    """Return the deployments and dates from :func:`find_teardowns` that need a curated build."""
    return (
        teardowns.filter("build_triggered")
        .select("deployment_id", "processing_date")
        .distinct()
    )


def _replay_requests(requests: DataFrame) -> DataFrame:
    """Add ``own_run_id``, ``accepted`` and ``latest_run_id``, the run of the last accepted start.

    A run is active after any start request, whether accepted or rejected. A start is therefore
    accepted if and only if the previous request is not a start, so no state machine is needed.
    """
    order_cols = ("requested_at", "request_id")
    lifecycle_requests = requests.filter(
        F.col("request_kind").isin(_START_ACTION, *_TERMINAL_STATE_BY_ACTION)
    )
    timeline = Timeline.fit(lifecycle_requests, ["deployment_id"], order_cols)
    parsed = (
        parse_payloads(lifecycle_requests, {"run_id": TEXT})
        .select(
            "deployment_id",
            *order_cols,
            "request_kind",
            F.nullif("run_id", F.lit("")).alias("own_run_id"),
        )
        .distinct()
    )
    is_start = F.col("request_kind") == _START_ACTION
    decisions = timeline.before(
        parsed, is_active=nearest_non_null(is_start)
    ).withColumn("accepted", is_start & ~F.col("is_active").eqNullSafe(True))
    started_run_id = F.when(
        F.col("accepted"), F.coalesce("own_run_id", F.lit(UNKNOWN_RUN))
    )
    return timeline.before(decisions, latest_run_id=nearest_non_null(started_run_id))


def _journal_entry_columns() -> list[Column | str]:
    return [
        F.col("request_id").alias("update_id"),
        *RUN_KEY,
        F.col("requested_at").alias("updated_at"),
    ]


def _run_date() -> Column:
    return utc_date(F.min("updated_at")).alias("run_date")
