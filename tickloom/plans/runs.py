"""Queries on the runs of each deployment."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.jobs.feed import run_feed
from tickloom.jobs.full_run import get_run_progress
from tickloom.jobs.requests import close_runs, open_runs
from tickloom.operators import runs
from tickloom.operators.uptime import SERVICES, uptime_by_service
from tickloom.settings import RAW_TOPIC
from tickloom.sources.tables import PRICE_STATE, RAW_TICKS, RUN_REQUESTS, RUN_UPDATES
from tickloom.sources.topics import open_topic
from tickloom.storage import new_workspace

# Default boundaries between the publishing rounds of a feed run: three consecutive Mondays.
ROUND_BOUNDS = tuple(
    dt.datetime(2025, 3, day, tzinfo=dt.timezone.utc) for day in (10, 17, 24)
)


def run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state, progress, elapsed time and error of every run, with current runs flagged."""
    return runs.build_status_report(RUN_UPDATES.read(spark, data_dir))


def deployment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deployment's current run and that run's saved prices, for use in a dashboard."""
    return runs.get_deployment_status(RUN_UPDATES.read(spark, data_dir))


def run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily run outcomes, startup latency and the number of builds that failed to start."""
    return runs.summarize_outcomes(RUN_UPDATES.read(spark, data_dir))


def run_price_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's latest saved prices, one row per symbol."""
    return runs.get_saved_prices(RUN_UPDATES.read(spark, data_dir))


def startable_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tick dates that have no active run and can therefore be processed."""
    return runs.find_startable_dates(
        RAW_TICKS.read(spark, data_dir), RUN_UPDATES.read(spark, data_dir)
    )


def run_start_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject each start request, and write a STARTING record for each accepted one."""
    return open_runs(RUN_REQUESTS.read(spark, data_dir), new_workspace(spark, "starts"))


def run_teardown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finalize runs from stop and completion requests, and write their records and pending builds."""
    closed_runs_df = close_runs(
        RUN_REQUESTS.read(spark, data_dir), new_workspace(spark, "teardowns")
    )
    return closed_runs_df.drop("requested_at")


def service_uptime(
    spark: SparkSession, data_dir: str, services: Sequence[str] = SERVICES
) -> DataFrame:
    """Return uptime and idle time per deployment and service, flagging services left running."""
    return uptime_by_service(RUN_UPDATES.read(spark, data_dir), services)


def live_run_progress(
    spark: SparkSession, data_dir: str, bounds: Sequence[dt.datetime] = ROUND_BOUNDS
) -> DataFrame:
    """Publish the ticks in rounds, and return the status and price snapshots polled during the run."""
    root, snapshots = new_workspace(spark, "feed"), []

    def poll_progress() -> None:
        run_record, prices_df = get_run_progress(spark, root)
        status_df = prices_df.select(
            F.lit(len(snapshots)).alias("poll"),
            "symbol",
            F.lit(run_record["run_state"]).alias("run_state"),
            F.lit(run_record["tick_count"]).cast("bigint").alias("tick_count"),
            F.lit(run_record["progress_pct"]).alias("progress_pct"),
            F.lit(run_record["published_count"])
            .cast("bigint")
            .alias("published_count"),
            F.col("price").alias("last_price"),
        )
        snapshots.append(status_df)

    topic = open_topic(spark, f"{root}/{RAW_TOPIC}")
    run_feed(
        RAW_TICKS.read(spark, data_dir),
        PRICE_STATE.read(spark, data_dir),
        topic,
        root,
        bounds,
        poll_progress,
    )
    return reduce(DataFrame.union, snapshots)
