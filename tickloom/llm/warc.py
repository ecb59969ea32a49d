"""Serialize and parse WARC 1.1 records (ISO 28500), and read archives into DataFrames."""

from __future__ import annotations

import base64
import functools
import hashlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.archive_files import (
    read_archive_files,
    parse_header_fields,
    http_header_length,
    map_archives,
)

# Output columns copied directly from WARC header fields.
_HEADER_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "date": "warc-date",
    "target_uri": "warc-target-uri",
    "ip_address": "warc-ip-address",
    "content_type": "content-type",
    "refers_to": "warc-refers-to",
    "truncated": "warc-truncated",
}
_END_OF_RECORD = b"\r\n\r\n"
_DIGEST_LABEL = "sha256:"


def digest(content: bytes) -> str:
    """Return the SHA-256 digest of ``content`` in WARC header format."""
    return _DIGEST_LABEL + base64.b32encode(hashlib.sha256(content).digest()).decode()


def serialize_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a record, omitting empty fields and adding the block's digest and length."""
    all_fields = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": str(len(block)),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in all_fields.items() if value
    )
    return b"WARC/1.1\r\n" + header.encode() + b"\r\n" + block + _END_OF_RECORD


def parse_warc(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields and block of each record. Raise ``ValueError`` on a corrupt record."""
    while first_line := stream.readline():
        header_lines = [first_line]
        while header_lines[-1].strip():
            header_lines.append(stream.readline())
        fields = parse_header_fields(b"".join(header_lines))
        if (
            not first_line.startswith(b"WARC/")
            or not fields.get("content-length", "").isdigit()
        ):
            raise ValueError(f"not the start of a WARC record: {first_line[:40]!r}")
        block = stream.read(int(fields["content-length"]))
        checksum = fields.get("warc-block-digest", "")
        if stream.read(len(_END_OF_RECORD)) != _END_OF_RECORD:
            raise ValueError(
                f"record {fields.get('warc-record-id')} does not have its stated length"
            )
        if (
            checksum.startswith(_DIGEST_LABEL)
            and _parse_sha256_digest(checksum) != hashlib.sha256(block).hexdigest()
        ):
            raise ValueError(
                f"record {fields.get('warc-record-id')} does not have its stated digest"
            )
        yield fields, block


def read_warc(spark: SparkSession, location: str, payloads: bool = True) -> DataFrame:
    """Read the plain or gzipped archives at ``location``, one row per record. An empty folder yields no rows.

    Returns ``path``, the WARC header columns, ``http_headers`` keyed by lowercase name, and the
    ``payload`` that follows them, with its ``payload_bytes`` and hex-encoded ``payload_sha256``.
    Revisit records have no payload but carry the original's digest. If ``payloads`` is false,
    ``payload`` is null and the bytes never leave the reader. A corrupt record fails the read.
    """
    schema = ", ".join(f"{name} string" for name in ("path", *_HEADER_COLUMNS))
    schema += ", http_headers map<string, string>, payload_bytes long, payload_sha256 string, payload binary"
    records = map_archives(
        read_archive_files(spark, location),
        functools.partial(_parse_archive_rows, payloads),
        schema,
    )
    return records.withColumn("date", F.col("date").try_cast("timestamp"))


def with_originals(records: DataFrame) -> DataFrame:
    """Add ``original`` to stored records: a struct of the record referenced by ``refers_to``, or null.

    Records without a reference bypass the join to avoid skew on the null join key.
    """
    has_ref = F.col("refers_to").isNotNull()
    originals = records.filter(~has_ref).select(
        F.col("record_id").alias("refers_to"), F.struct("*").alias("original")
    )
    resolved = records.filter(has_ref).join(originals, "refers_to", "left")
    return records.filter(~has_ref).unionByName(resolved, allowMissingColumns=True)


def _parse_archive_rows(
    payloads: bool, path: str, content: BinaryIO
) -> Iterator[tuple]:
    for fields, block in parse_warc(content):
        offset = (
            http_header_length(block)
            if fields.get("content-type", "").startswith("application/http")
            else 0
        )
        payload = block[offset:]
        if fields.get("warc-type") == "revisit":
            sha256 = _parse_sha256_digest(fields.get("warc-payload-digest", ""))
        else:
            sha256 = hashlib.sha256(payload).hexdigest()
        header_values = map(fields.get, _HEADER_COLUMNS.values())
        yield path, *header_values, parse_header_fields(block[:offset]), len(
            payload
        ), sha256, (payload if payloads else None)


def _parse_sha256_digest(labelled_digest: str) -> str | None:
    """Convert a labelled digest to hex, or ``None`` if it is not SHA-256. Writers use either Base32 or Base16."""
    if not labelled_digest.startswith(_DIGEST_LABEL):
        return None
    value = labelled_digest.removeprefix(_DIGEST_LABEL)
    return (
        value.lower()
        if len(value) == 64
        else base64.b32decode(value.ljust(56, "="), casefold=True).hex()
    )
