"""Convert legacy ARC collections to WARC, deduplicating repeated payloads.

The first pass computes the digest of every payload, and Spark finds the original capture for each.
The second pass rewrites each file in record order, replacing duplicates with revisit records. Only
digests are grouped, so even a payload shared by a third of all captures costs a few bytes per capture.

ARC has no record ids, types or digests, so they are synthesised. The id is a deterministic UUID of
the file path and the record offset. A version block becomes ``warcinfo``, an HTTP response becomes
``response`` or ``revisit``, and any other capture becomes ``resource``.
"""

from __future__ import annotations

import datetime as dt
import functools
import hashlib
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import warc
from tickloom.llm.arc import ArcRecord, CorruptSegment, read_arc
from tickloom.llm.archive_files import (
    read_archive_files,
    parse_header_fields,
    http_header_length,
    map_archives,
    compress_record,
    write_archives,
)
from tickloom.llm.frames import aggregate_for_join
from tickloom.storage import materialize, scratch_folder

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_RESPONSE = "application/http; msgtype=response"
_URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]~"
_EPOCH = dt.datetime(1970, 1, 1)
_CAPTURE_FIELDS = (
    "digest binary, rank long, date string, path string, offset long, uri string"
)


@dataclass(frozen=True)
class ConversionSettings:
    """Deduplication and compression settings for the conversion.

    Responses with identical payloads of at least ``min_revisit_bytes`` become revisits of one original:
    the earliest capture, with ties broken by path and offset. If captures have an integer in the HTTP
    header named by ``rank_header``, the lowest value takes precedence over that order.
    """

    min_revisit_bytes: int = 100
    rank_header: str | None = None
    gzip_level: int = 1


def convert_arc_to_warc(
    spark: SparkSession,
    source: str,
    target: str,
    settings: ConversionSettings = ConversionSettings(),
) -> None:
    """Convert the plain or gzipped ARC files under ``source`` to ``.warc.gz`` in the new folder ``target``.

    All readable data is preserved. Corrupt segments become ``metadata`` records that describe the
    problem. Incomplete blocks are marked as truncated and excluded from deduplication. An invalid
    date is forward-filled from the previous record. Empty payloads and duplicate captures are
    converted like any other, and an input with no records produces an empty archive.
    """
    files_df = read_archive_files(spark, source)
    with scratch_folder(spark, "arc-conversion") as scratch:
        captures = map_archives(
            files_df, functools.partial(_extract_captures, settings), _CAPTURE_FIELDS
        )
        revisits = materialize(
            _find_revisits_per_file(materialize(captures, "captures", scratch)),
            "revisits",
            scratch,
        )
        files_with_revisits_df = files_df.join(revisits, "path", "left")
        records_df = map_archives(
            files_with_revisits_df,
            functools.partial(_convert_file, settings),
            "record binary",
        )
        write_archives(records_df, target, ".warc.gz")


def _find_revisits_per_file(captures: DataFrame) -> DataFrame:
    """Return the ``revisits`` for each ``path``: every duplicate's ``offset`` and the ``original`` it refers to."""
    sort_key = F.struct(F.col("rank").isNull(), "rank", "date", "path", "offset", "uri")
    originals = aggregate_for_join(
        captures,
        "digest",
        F.min(sort_key).alias("original"),
        F.count("*").alias("copies"),
    )
    is_original = (F.col("original.path") == F.col("path")) & (
        F.col("original.offset") == F.col("offset")
    )
    revisits = captures.join(originals.filter(F.col("copies") > 1), "digest").filter(
        ~is_original
    )
    return revisits.groupBy("path").agg(
        F.collect_list(F.struct("offset", "original")).alias("revisits")
    )


def _read_timestamped_entries(
    content: BinaryIO,
) -> Iterator[tuple[ArcRecord | CorruptSegment, str]]:
    """Yield each entry in a file with its WARC timestamp, forward-filling missing dates."""
    date = _EPOCH
    for entry in read_arc(content):
        if isinstance(entry, ArcRecord):
            date = entry.date or date
        yield entry, f"{date.isoformat()}Z"


def _extract_captures(
    settings: ConversionSettings, path: str, content: BinaryIO
) -> Iterator[tuple]:
    """Yield a row for each HTTP response that is eligible for deduplication."""
    for record, date in _read_timestamped_entries(content):
        if isinstance(record, CorruptSegment) or record.truncated:
            continue
        headers, payload = _split_http_response(record)
        if headers and len(payload) >= settings.min_revisit_bytes:
            value = (
                parse_header_fields(headers).get(settings.rank_header.lower(), "")
                if settings.rank_header
                else ""
            )
            rank = (
                int(value)
                if re.fullmatch(r"-?[0-9]{1,19}", value)
                and -(2**63) <= int(value) < 2**63
                else None
            )
            yield hashlib.sha256(
                payload
            ).digest(), rank, date, path, record.offset, _encode_uri(record)


def _convert_file(
    settings: ConversionSettings,
    path: str,
    content: BinaryIO,
    revisits: list[dict] | None,
) -> Iterator[tuple[bytes]]:
    originals_by_offset = {
        revisit["offset"]: revisit["original"] for revisit in revisits or ()
    }
    warcinfo_id = None
    for entry, date in _read_timestamped_entries(content):
        record_id = _make_record_id(path, entry.offset)
        if isinstance(entry, CorruptSegment):
            record_type, fields, block = _build_corrupt_segment_record(entry)
        elif entry.is_version_block:
            record_type, fields, block = _build_warcinfo_record(entry)
            warcinfo_id = record_id
        else:
            record_type, fields, block = _build_capture_record(
                entry, originals_by_offset.get(entry.offset)
            )
        common_fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
        }
        if warcinfo_id != record_id:
            common_fields["WARC-Warcinfo-ID"] = warcinfo_id
        yield (
            compress_record(
                warc.serialize_record(common_fields | fields, block),
                settings.gzip_level,
            ),
        )


def _build_corrupt_segment_record(segment: CorruptSegment) -> tuple[str, dict, bytes]:
    return (
        "metadata",
        {"ARC-Damage": segment.problem, "Content-Type": "application/octet-stream"},
        segment.block,
    )


def _build_warcinfo_record(record: ArcRecord) -> tuple[str, dict, bytes]:
    lines = [
        b"software: tickloom",
        b"format: WARC File Format 1.1",
        b"converted-from: " + record.url,
    ]
    lines += [b"arc-header: " + line for line in record.block.splitlines() if line]
    return (
        "warcinfo",
        {"Content-Type": "application/warc-fields"},
        b"".join(line + b"\r\n" for line in lines),
    )


def _build_capture_record(
    record: ArcRecord, original: dict | None
) -> tuple[str, dict, bytes]:
    headers, payload = _split_http_response(record)
    fields = {
        "WARC-Target-URI": _encode_uri(record),
        "WARC-IP-Address": record.ip if record.ip not in ("-", "0.0.0.0") else None,
        "WARC-Payload-Digest": warc.digest(payload),
        "WARC-Truncated": "unspecified" if record.truncated else None,
        "Content-Type": _HTTP_RESPONSE if headers else _get_media_type(record),
    }
    if original is None:
        return "response" if headers else "resource", fields, record.block
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(original["path"], original["offset"]),
        "WARC-Refers-To-Target-URI": original["uri"],
        "WARC-Refers-To-Date": original["date"],
    }
    return "revisit", fields | revisit_fields, headers


def _split_http_response(record: ArcRecord) -> tuple[bytes, bytes]:
    """Split a record's block into HTTP headers and payload. The headers are empty for non-HTTP captures."""
    header_length = (
        http_header_length(record.block) if record.url[:4].lower() == b"http" else 0
    )
    return record.block[:header_length], record.block[header_length:]


def _make_record_id(path: str, offset: int) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{offset}').urn}>"


def _encode_uri(record: ArcRecord) -> str:
    return quote(record.url, _URI_PUNCTUATION)


def _get_media_type(record: ArcRecord) -> str:
    is_valid = "/" in record.content_type and record.content_type.isprintable()
    return record.content_type if is_valid else "application/octet-stream"
