"""Tests for landing zone scans, compaction and raw archive retention."""

import pytest

from tests.comparing import assert_same_rows, collect_rows
from tests.samples import (
    DAY,
    after_open,
    day,
    make_df,
    payload,
    make_processed_messages,
)
from tickloom.jobs import compaction
from tickloom.jobs.archive import ARCHIVE_TABLE, RawArchive
from tickloom.jobs.curate import curate_new_ticks
from tickloom.settings import ALERT_TOPIC, VWAP_TOPIC
from tickloom.sources.landing import LandingZone
from tickloom.sources.tables import TICK_MESSAGES
from tickloom.streaming.landing import land_records


@pytest.fixture
def zone(spark, folder):
    """Return a landing zone with two date partitions of twenty single-record files each."""
    zone = LandingZone(spark, str(folder / "landing"))
    messages = [
        (VWAP_TOPIC, payload(start + second // 2))
        for start in (0, DAY)
        for second in range(20)
    ]
    land_records(
        make_processed_messages(spark, *messages), zone, "first", records_per_file=1
    )
    return zone


def read_landed_lines(zone):
    return zone.read_all().select("topic", "landing_date", "payload")


def count_files_per_partition(zone):
    return [len(folder.children()) for folder in zone.folders(VWAP_TOPIC).values()]


def test_scan_reads_only_requested_date_partitions(zone):
    df = zone.read(VWAP_TOPIC, [day(1), day(7)])
    assert df.count() == 20 and all(
        "date=2025-03-04" in file for file in df.inputFiles()
    )


def test_missing_partition_is_empty_but_corrupt_file_raises(zone):
    missing_df = zone.read(ALERT_TOPIC, [day(0)])
    assert missing_df.isEmpty() and missing_df.dtypes == zone.read(VWAP_TOPIC).dtypes
    # Simulate a corrupt gzip file.
    (zone.folders(VWAP_TOPIC)[day(0)] / "damaged.json.gz").create_text(
        "not compressed at all"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        zone.census([day(0)]).collect()


def test_compaction_preserves_all_records_and_includes_new_ones(spark, zone, folder):
    compacted = compaction.compact(spark, str(zone.root), str(folder / "compacted"))
    assert count_files_per_partition(zone) == [20, 20] and count_files_per_partition(
        compacted
    ) == [1, 1]
    assert_same_rows(read_landed_lines(compacted), read_landed_lines(zone))

    land_records(
        make_processed_messages(spark, (VWAP_TOPIC, payload(30))), zone, "second"
    )
    compaction.compact(
        spark, str(zone.root), str(compacted.root), [day(0)], file_bytes=500
    )
    assert (
        1 < count_files_per_partition(compacted)[0] <= 5
        and count_files_per_partition(compacted)[1] == 1
    )
    assert_same_rows(read_landed_lines(compacted), read_landed_lines(zone))


def test_failed_compaction_is_not_published(spark, zone, folder, monkeypatch):
    compacted = compaction.compact(spark, str(zone.root), str(folder / "compacted"))
    published_rows = collect_rows(read_landed_lines(zone))
    land_records(
        make_processed_messages(spark, (VWAP_TOPIC, payload(30))), zone, "second"
    )
    monkeypatch.setattr(compaction, "append_once", lambda *args: None)
    with pytest.raises(compaction.CompactionError):
        compaction.compact(spark, str(zone.root), str(compacted.root))
    assert_same_rows(read_landed_lines(compacted), published_rows)


def test_compacting_late_record_preserves_records_from_deleted_source_files(
    spark, zone, folder
):
    compacted = compaction.compact(spark, str(zone.root), str(folder / "compacted"))
    purged_zone = LandingZone(spark, str(folder / "reclaimed"))
    land_records(
        make_processed_messages(spark, (VWAP_TOPIC, payload(30))), purged_zone, "late"
    )
    for _ in range(2):
        compaction.compact(spark, str(purged_zone.root), str(compacted.root))
        assert compacted.read(VWAP_TOPIC, [day(0)]).count() == 21
    with pytest.raises(ValueError, match="compacted copy"):
        curate_new_ticks(spark, str(compacted.root), str(folder / "curated"))


def test_compaction_rejects_source_path_as_target(spark, zone):
    with pytest.raises(ValueError):
        compaction.compact(spark, str(zone.root), f"file://{zone.root}/")


def test_retention_drops_only_expired_partitions(spark, tmp_path):
    rows = [
        (days, None, text, after_open(days * DAY))
        for days, text in ((0, "old"), (1, " é\r\n"), (31, None))
    ]
    archive = RawArchive(spark, str(tmp_path), "archived")
    assert archive.expire() == [] and archive.read().isEmpty()
    archive.append(make_df(spark, TICK_MESSAGES.schema, rows), "all")
    original_mtimes = {
        file: file.stat().st_mtime_ns for file in tmp_path.rglob("*.parquet")
    }

    assert archive.expire(30, today=day(30)) == []
    assert archive.expire(30) == [day(0)]
    assert archive.expire(30) == []
    assert sorted(collect_rows(archive.read().drop("arrival_date"))) == rows[1:]
    assert_same_rows(
        spark.sql(f"SELECT * FROM archived.{ARCHIVE_TABLE}"), archive.read()
    )
    assert {
        file: file.stat().st_mtime_ns for file in tmp_path.rglob("*.parquet")
    } == original_mtimes
