"""Tests for converting ARC to WARC and reading it back. All captures and corruption are synthetic."""

import datetime as dt
import gzip
import hashlib
import io
import zlib

import pytest

from tickloom.llm.arc import ArcRecord, CorruptSegment, read_arc
from tickloom.llm.arc_conversion import convert_arc_to_warc
from tickloom.llm.archive_files import compress_record, open_decompressed
from tickloom.llm.warc import parse_warc, read_warc, serialize_record, with_originals

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nServer: old\r\n\r\n"
# Contains every byte value, plus lines that look like ARC and WARC record headers.
PAYLOAD = (
    bytes(range(256))
    + b"\nhttp://fake.test/ 0.0.0.0 19990101000000 text/html 3\r\n\r\nWARC/1.1\r\n"
)


def make_arc_record(
    version, url, block, date="19990304050607", content_type="text/html"
):
    v2_fields = " 200 - - 0 old.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.7 {date} {content_type}{v2_fields} {len(block)}\n".encode()
        + block
        + b"\n"
    )


def make_arc_file(version, *captures):
    version_block = make_arc_record(
        version, "filedesc://old.arc", f"{version} 0 crawler\nURL ...\n".encode()
    )
    return [
        version_block,
        *(make_arc_record(version, *capture) for capture in captures),
    ]


def test_converts_both_arc_versions_and_writes_duplicate_payloads_as_revisits(
    spark, tmp_path
):
    source = tmp_path / "arc"
    target = tmp_path / "warc"
    source.mkdir()
    v1_records = make_arc_file(
        1,
        ("http://a.test/with space", HTTP_HEADERS + PAYLOAD, "20010101000000"),
        ("http://a.test/small", HTTP_HEADERS + b"x" * 99),
        ("dns:a.test", b"a.test. 60 IN A 192.0.2.7", "199903040506", "text/dns"),
        ("http://a.test/empty", HTTP_HEADERS, "19991399000000"),
    )
    v2_records = make_arc_file(
        2,
        (
            "http://b.test/earliest",
            HTTP_HEADERS + PAYLOAD,
            "19970101000000",
            "text/html; charset=latin1",
        ),
        ("http://b.test/tied", HTTP_HEADERS + PAYLOAD, "19970101000000"),
        ("http://b.test/small", HTTP_HEADERS + b"x" * 99),
        ("http://b.test/huge", HTTP_HEADERS + b"y" * 17_000_000),
    )
    (source / "one.arc").write_bytes(
        b"".join(v1_records) + b"stray bytes\n" + v1_records[1][:-20]
    )
    (source / "two.arc.gz").write_bytes(
        b"".join(gzip.compress(record, 1) for record in v2_records)
    )

    convert_arc_to_warc(spark, str(source), str(target))
    records = with_originals(read_warc(spark, str(target))).toArrow().to_pylist()
    assert len({record["record_id"] for record in records}) == len(records) == 12
    complete_by_uri = {
        record["target_uri"]: record for record in records if not record["truncated"]
    }

    original = complete_by_uri["http://b.test/earliest"]
    assert (original["record_type"], original["payload"], original["ip_address"]) == (
        "response",
        PAYLOAD,
        "192.0.2.7",
    )
    assert original["date"] == dt.datetime(1997, 1, 1, tzinfo=dt.timezone.utc)
    for revisit in (
        complete_by_uri["http://a.test/with%20space"],
        complete_by_uri["http://b.test/tied"],
    ):
        assert (revisit["record_type"], revisit["payload"]) == ("revisit", b"")
        assert revisit["original"]["target_uri"] == original["target_uri"]
        assert revisit["payload_sha256"] == hashlib.sha256(PAYLOAD).hexdigest()
        assert dict(revisit["http_headers"]) == {"server": "old"}
    assert (
        complete_by_uri["http://a.test/small"]["record_type"]
        == complete_by_uri["http://b.test/small"]["record_type"]
        == "response"
    )
    assert (
        complete_by_uri["dns:a.test"]["record_type"],
        complete_by_uri["dns:a.test"]["content_type"],
    ) == ("resource", "text/dns")
    assert (
        complete_by_uri["http://a.test/empty"]["payload"],
        complete_by_uri["http://b.test/huge"]["payload_bytes"],
    ) == (b"", 17_000_000)
    assert (
        complete_by_uri["http://a.test/empty"]["date"]
        == complete_by_uri["dns:a.test"]["date"]
    )
    assert [
        record["payload"] for record in records if record["record_type"] == "metadata"
    ] == [b"stray bytes\n"]
    assert [record["payload"] for record in records if record["truncated"]] == [
        PAYLOAD[:-19]
    ]

    for archive in target.glob("*.warc.gz"):
        first_member = zlib.decompressobj(31).decompress(archive.read_bytes())
        assert [
            fields["warc-type"] for fields, _ in parse_warc(io.BytesIO(first_member))
        ] == ["warcinfo"]
    assert not list(target.glob("*.txt"))


def test_empty_input_produces_empty_archive(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    convert_arc_to_warc(spark, str(tmp_path / "arc"), str(tmp_path / "warc"))
    assert read_warc(spark, str(tmp_path / "warc")).isEmpty()


def test_keeps_records_before_truncated_gzip_member():
    members = [
        gzip.compress(record)
        for record in make_arc_file(
            1, ("http://a.test/", HTTP_HEADERS), ("http://b.test/", PAYLOAD)
        )
    ]
    entries = list(read_arc(open_decompressed(b"".join(members[:2]) + members[2][:15])))
    assert [type(entry) for entry in entries] == [ArcRecord, ArcRecord, CorruptSegment]
    assert (entries[1].block, entries[2].problem) == (
        HTTP_HEADERS,
        "broken compression",
    )


def test_reads_concatenated_arc_files_with_different_versions():
    concatenated = b"".join(
        [
            *make_arc_file(2, ("http://a.test/", b"1")),
            *make_arc_file(1, ("http://b.test/", b"2")),
        ]
    )
    captures = [
        entry
        for entry in read_arc(io.BytesIO(concatenated))
        if not entry.is_version_block
    ]
    assert [(entry.content_type, entry.block) for entry in captures] == [
        ("text/html", b"1"),
        ("text/html", b"2"),
    ]
    assert all(concatenated[entry.offset :].startswith(entry.url) for entry in captures)


@pytest.mark.parametrize(
    "old, new",
    [(b"content", b"CONTENT"), (b"Length: 7", b"Length: 5"), (b"WARC/", b"WORK/")],
)
def test_rejects_corrupt_warc_record(old, new):
    corrupt_record = serialize_record({"WARC-Type": "resource"}, b"content").replace(
        old, new
    )
    with pytest.raises(ValueError):
        list(parse_warc(open_decompressed(compress_record(corrupt_record, 1))))
