"""Process requests to start and end runs, writing the resulting run records and pending builds.

Both jobs take a deployment's full request history, since each decision depends on the earlier
ones. The output folder must not already exist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickloom.operators import runs
from tickloom.storage import write_and_read


def open_runs(
    requests_df: DataFrame, folder: str, total_ticks: int = runs.DEFAULT_TOTAL_TICKS
) -> DataFrame:
    """Return a decision per start request, and write a STARTING record to ``run_records`` for each accepted one."""
    decisions_df = write_and_read(
        runs.evaluate_start_requests(requests_df), f"{folder}/decisions"
    )
    runs.build_start_records(decisions_df, total_ticks).write.parquet(
        f"{folder}/run_records"
    )
    return decisions_df


def close_runs(requests_df: DataFrame, folder: str) -> DataFrame:
    """Return all stops and completions, writing final records to ``run_records`` and builds to ``builds_due``."""
    teardowns_df = write_and_read(
        runs.find_teardowns(requests_df), f"{folder}/teardowns"
    )
    runs.build_final_records(teardowns_df).write.parquet(f"{folder}/run_records")
    runs.find_pending_builds(teardowns_df).write.parquet(f"{folder}/builds_due")
    return teardowns_df
