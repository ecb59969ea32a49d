"""Queries that write topics to the landing zone, inspect its partitions, and archive raw messages."""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.jobs.archive import ARCHIVE_TABLE, RETENTION_DAYS, RawArchive
from tickloom.jobs.catalog import Database
from tickloom.jobs.curate import date_range
from tickloom.operators.json_records import INSTANT, parse_payloads
from tickloom.plans.inputs import build_landing_zone
from tickloom.sources.landing import LandingZone
from tickloom.sources.replay import replay
from tickloom.sources.tables import PROCESSED_MESSAGES, TICK_MESSAGES
from tickloom.storage import materialize, new_workspace, unique_name
from tickloom.streaming.landing import (
    start_landing,
    start_strict_landing,
    read_strict_landing_status,
)

# Default date range for scans and backfills.
FIRST_DATE = dt.date(2024, 12, 26)
LAST_DATE = dt.date(2025, 1, 6)


def stream_topic_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the output topics to JSON files partitioned by event date, and summarise each partition."""
    root = new_workspace(spark, "landing")
    replay(
        spark,
        data_dir,
        PROCESSED_MESSAGES,
        partial(start_landing, root=root, interval_seconds=None),
    )
    return (
        parse_payloads(LandingZone(spark, root).read_all(), {"timestamp": INSTANT})
        .groupBy("topic", "landing_date")
        .agg(
            F.count("*").alias("record_count"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
        )
    )


def landing_strict_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each topic up to its first malformed record, and report its status."""
    root = new_workspace(spark, "strict-landing")
    start_query = partial(start_strict_landing, root=root, interval_seconds=None)
    replay(spark, data_dir, PROCESSED_MESSAGES, start_query)
    return read_strict_landing_status(spark, root)


def landing_date_scan(
    spark: SparkSession,
    data_dir: str,
    first: dt.date = FIRST_DATE,
    last: dt.date = LAST_DATE,
) -> DataFrame:
    """Land the output topics, and count records per topic and date, including missing partitions."""
    return build_landing_zone(spark, data_dir).census(date_range(first, last))


def raw_zone_retention(
    spark: SparkSession, data_dir: str, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Archive the raw messages, apply the retention policy, and compare per-date counts before and after."""
    database = Database(spark, f"tickloom_{unique_name()}")
    archive = RawArchive(spark, new_workspace(spark, "raw-archive"), database.name)
    archive.append(TICK_MESSAGES.read(spark, data_dir), "stored")
    size_metrics = (
        F.count("*").alias("message_count"),
        F.zeroifnull(F.sum(F.octet_length("payload"))).alias("payload_bytes"),
    )
    before_df = materialize(
        archive.read().groupBy("arrival_date").agg(*size_metrics), "archive-sizes"
    )
    expired_dates = archive.expire(retention_days)
    after_df = (
        spark.table(database.table(ARCHIVE_TABLE)).groupBy("arrival_date").count()
    )
    return before_df.join(after_df, "arrival_date", "left").select(
        *before_df.columns,
        F.col("arrival_date").isin(expired_dates).alias("expired"),
        F.zeroifnull("count").alias("stored_count"),
    )
