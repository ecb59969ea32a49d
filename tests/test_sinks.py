"""Test shared storage and idempotent sinks."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.harness import CrashInjector, InjectedCrash
from tests.samples import after_open, make_df
from tickloom.sinks.append import TimePartitionedLog, append_once
from tickloom.sinks.folding import COMPACTION_THRESHOLD, MergeOnReadTable
from tickloom.sinks.snapshot import SnapshotTable
from tickloom.sinks.versions import VersionedDocument
from tickloom.storage import (
    SHARED_FOLDER_SETTING,
    SharedPath,
    materialize,
    scratch_folder,
    get_shared_folder,
)

SCHEMA = "key string, amount bigint"


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("amount").alias("amount"))


def mock_session_without_shared_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf={}, sparkContext=context)


def test_materialize_writes_to_configured_shared_folder(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get(SHARED_FOLDER_SETTING) in file for file in files
    )


def test_shared_folder_is_required_outside_local_mode():
    assert get_shared_folder(mock_session_without_shared_dir("local[2]")).startswith(
        "file://"
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
            get_shared_folder(mock_session_without_shared_dir(master))


def test_scratch_folder_is_deleted_after_failure(spark):
    with pytest.raises(InjectedCrash), scratch_folder(spark, "trial") as scratch:
        assert materialize(spark.range(3), "numbers", scratch).count() == 3
        raise InjectedCrash
    assert scratch.parent.exists() and not scratch.exists()


def test_version_conflict_rejects_second_writer(folder):
    first_writer = VersionedDocument(folder)
    second_writer = VersionedDocument(folder)
    for version in range(11):
        previous = {"n": version - 1} if version else None
        assert second_writer.latest() == VersionedDocument(folder).latest() == previous
        first_writer.publish({"n": version})
        with pytest.raises(FileExistsError):
            second_writer.publish({"n": "lost"})


@pytest.mark.parametrize("nth", [1, 2])
def test_interrupted_append_completes_exactly_once(spark, folder, monkeypatch, nth):
    df = make_df(spark, SCHEMA, [("a", 1), ("b", 2), ("c", 3)])
    writer = df.write.format("parquet").partitionBy("key")
    append_once(writer, folder, "first")
    with monkeypatch.context() as patch, pytest.raises(InjectedCrash):
        CrashInjector(patch, nth)
        append_once(writer, folder, "second")
    assert [
        append_once(writer, folder, name) for name in ("second", "second", "first")
    ] == [False] * 3
    assert_same_rows(spark.read.parquet(str(folder)).select(df.columns), df.union(df))


def test_append_recovers_from_partial_folder_move(spark, folder, monkeypatch):
    df = spark.range(0, 12, 1, 3).select("id", F.lit("a").alias("key"))
    writer = df.write.format("parquet").partitionBy("key")
    original_move_to = SharedPath.move_to

    def copy_one_file_then_crash(source, target):
        """Simulate an interrupted, non-atomic folder move on an object store."""
        if not source.is_folder():
            return original_move_to(source, target)
        Path(str(target)).mkdir()
        shutil.copy(str(source.children()[0]), str(target))
        raise InjectedCrash

    with monkeypatch.context() as patch, pytest.raises(InjectedCrash):
        patch.setattr(SharedPath, "move_to", copy_one_file_then_crash)
        append_once(writer, folder, "only")
    append_once(writer, folder, "only")
    assert_same_rows(spark.read.parquet(str(folder)), df)


def test_compaction_merges_small_deltas_without_rewriting_large_files(spark, folder):
    table = MergeOnReadTable(folder, SCHEMA, F.lit("one"), add_up)
    table.add(
        0,
        spark.range(50_000).select(F.col("id").alias("key"), F.lit(1).alias("amount")),
    )
    base_files = table.parts()["one"]
    for batch_id in (*range(1, COMPACTION_THRESHOLD + 2), 3):
        table.add(batch_id, make_df(spark, SCHEMA, [("7", 1)]))

    assert (
        len(table.parts()["one"]) == 2
        and table.parts()["one"].items() > base_files.items()
    )
    assert_same_rows(
        table.current().filter("amount > 1"), [("7", COMPACTION_THRESHOLD + 2)]
    )


def test_snapshot_merge_is_idempotent_and_rewrites_only_affected_partitions(
    spark, folder
):
    table = SnapshotTable(folder, SCHEMA, F.col("key"))
    table.merge(0, make_df(spark, SCHEMA, [("a", 1), ("b", 2)]), add_up)
    old_partitions = table.parts()
    old_snapshot_df = table.read()
    for _ in range(2):
        SnapshotTable(folder, SCHEMA, F.col("key")).merge(
            1, make_df(spark, SCHEMA, [("b", 5)]), add_up
        )

    assert_same_rows(table.read(), [("a", 1), ("b", 7)])
    assert_same_rows(old_snapshot_df, [("a", 1), ("b", 2)])
    assert (
        table.parts()["a"] == old_partitions["a"]
        and table.parts()["b"] != old_partitions["b"]
    )


def test_failed_batch_leaves_snapshot_unchanged(spark, folder):
    table = SnapshotTable(folder, SCHEMA)
    table.merge(0, make_df(spark, SCHEMA, [("a", 1)]), add_up)
    with pytest.raises(Exception, match="no room"):
        table.replace(
            1,
            table.read().withColumn("amount", F.raise_error("no room")),
            table.parts(),
        )
    assert not table.has_batch(1)
    assert_same_rows(table.read(), [("a", 1)])


def test_job_deletes_only_its_own_superseded_writes_after_grace_period(spark, folder):
    SnapshotTable(folder, SCHEMA, F.col("key")).merge(
        0, make_df(spark, SCHEMA, [("a", 1)]), add_up
    )
    table = SnapshotTable(folder, SCHEMA, F.col("key"), grace_batches=1)
    for batch_id, key in enumerate("baaaa", start=1):
        table.merge(batch_id, make_df(spark, SCHEMA, [(key, 1)]), add_up)

    assert [batch_dir.name[:6] for batch_dir in folder.children()] == [
        "batch0",
        "batch1",
        "batch4",
        "batch5",
    ]
    assert [Path(batch_dir).name[:6] for batch_dir in table.superseded_folders()] == [
        "batch0",
        "batch4",
    ]
    assert_same_rows(table.read(), [("a", 5), ("b", 1)])


def test_log_lookup_returns_nearby_rows_from_earlier_batches_only(spark, folder):
    def make_events(*seconds):
        return make_df(
            spark, "at timestamp", [(after_open(second),) for second in seconds]
        )

    log = TimePartitionedLog(folder, "at timestamp", "at")
    log.append(0, make_events(0, 1_795, 1_801, 9_000))
    log.append(1, make_events(1_802))
    assert_same_rows(
        log.near(make_events(1_802), batch_id=1, seconds_back=10),
        make_events(1_795, 1_801),
    )
    assert log.near(make_events(90_000), batch_id=2) is None
