"""Merging the small files that landing leaves into a compacted copy of the landing zone."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.session import limit_listing_tasks, run_concurrently
from tickloom.settings import RESULT_TOPICS
from tickloom.sinks.append import append_once
from tickloom.sinks.deliveries import DeliverySnapshot
from tickloom.sources.landing import LandingZone, landed_name
from tickloom.storage import SharedPath, map_concurrently, unique_name

TARGET_FILE_BYTES = 128 * 2**20

# Written to each compacted partition to list the source files it was built from.
_SOURCES_MANIFEST = "_sources.json"


class CompactionError(RuntimeError):
    """Raised when the compacted output does not match the source data."""


@dataclass(frozen=True)
class _CompactionTask:
    """The inputs for one compacted partition: its published copy, if any, plus newly landed files."""

    topic: str
    day: dt.date
    inputs: list[SharedPath]
    sources: list[str]


def compact(
    spark: SparkSession,
    landing_root: str,
    compacted_root: str,
    dates: Sequence[dt.date] | None = None,
    file_bytes: int = TARGET_FILE_BYTES,
) -> LandingZone:
    """Compact the partitions for ``dates`` (all by default) into files of about ``file_bytes``.

    The output is written as a new generation, validated, and then published to readers of
    ``compacted_root`` with one atomic manifest update, so an interrupted run does not affect them.
    Recompacting a date merges newly landed files with its published copy, so source files can be
    deleted once compacted. This job never modifies or deletes them.
    """
    source = LandingZone(spark, landing_root)
    target = LandingZone(spark, compacted_root)
    if (
        source.root.absolute() == target.root.absolute()
        or source.manifest.latest() is not None
    ):
        raise ValueError(
            "compaction reads an original landing zone, and needs a root of its own for the copy"
        )
    # Use a separate manifest instance for optimistic concurrency: publishing fails if another job published first.
    manifest = LandingZone(spark, compacted_root).manifest
    published = manifest.latest() or {}
    delivery_snapshot = source.deliveries.current()
    tasks = [
        task
        for topic in RESULT_TOPICS
        for task in _plan_compaction(source, delivery_snapshot, target, topic, dates)
    ]
    if not tasks:
        return target
    limit_listing_tasks(spark)
    generation = LandingZone(spark, str(target.root / f"generation-{unique_name()}"))
    topic_dfs = (
        source.read_paths(
            topic,
            (path for task in tasks if task.topic == topic for path in task.inputs),
        )
        for topic in RESULT_TOPICS
    )
    lines = reduce(DataFrame.union, topic_dfs)

    target_file_counts = {
        f"{task.topic}/{task.day}": max(
            1,
            math.ceil(sum(map_concurrently(SharedPath.size, task.inputs)) / file_bytes),
        )
        for task in tasks
    }
    file_count_lookup = F.from_json(
        F.lit(json.dumps(target_file_counts)), "map<string,bigint>"
    )
    file_count = F.try_element_at(
        file_count_lookup, F.concat_ws("/", "topic", "landing_date")
    )
    file_index = F.pmod(F.xxhash64("source_block", "payload"), file_count)
    writer = (
        lines.repartition(
            max(1, sum(target_file_counts.values())),
            "topic",
            "landing_date",
            file_index,
        )
        .select("topic", F.col("landing_date").alias("date"), "payload")
        .write.format("text")
        .partitionBy("topic", "date")
    )
    append_once(writer, generation.root, "compaction", landed_name)

    input_checksums, output_checksums = run_concurrently(
        spark,
        lambda: _compute_checksums(lines),
        lambda: _compute_checksums(generation.read_all()),
    )
    if input_checksums != output_checksums:
        raise CompactionError(
            f"folders differ after compaction: {sorted(input_checksums ^ output_checksums)}"
        )

    sources = {(task.topic, task.day): task.sources for task in tasks}
    for topic, day, _, _ in output_checksums:
        (generation.root / topic / f"date={day}" / _SOURCES_MANIFEST).create_text(
            json.dumps(sources[topic, day])
        )
        published.setdefault(topic, {})[str(day)] = generation.root.name
    manifest.publish(published)
    return target


def _plan_compaction(
    source: LandingZone,
    delivery_snapshot: DeliverySnapshot,
    target: LandingZone,
    topic: str,
    dates: Sequence[dt.date] | None,
) -> list[_CompactionTask]:
    """Return a task for each of the topic's dates that has uncompacted files from completed deliveries."""
    compacted_dirs = target.folders(topic, dates)
    tasks = []
    for day, folder in source.folders(topic, dates).items():
        existing_dirs = [compacted_dirs[day]] if day in compacted_dirs else []
        processed = {
            name
            for path in existing_dirs
            for name in json.loads((path / _SOURCES_MANIFEST).read_text())
        }
        if new_files := [
            file
            for file in folder.children()
            if file.name not in processed and delivery_snapshot.shows(file.name)
        ]:
            tasks.append(
                _CompactionTask(
                    topic,
                    day,
                    existing_dirs + new_files,
                    sorted(processed | {file.name for file in new_files}),
                )
            )
    return tasks


def _compute_checksums(lines: DataFrame) -> set[tuple]:
    """Return the row count and an order-independent checksum for each partition."""
    checksum = F.sum(F.xxhash64("payload").cast("decimal(38,0)"))
    checksums_df = lines.groupBy("topic", "landing_date").agg(F.count("*"), checksum)
    return set(map(tuple, checksums_df.collect()))
