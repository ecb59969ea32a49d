"""Read and write web archives on any file system using Spark's built-in file sources."""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tickloom.storage import SharedPath, map_concurrently

_GZIP_MAGIC = b"\x1f\x8b"
# Below 16 MB, the length field in a gzip member's trailer ends in a zero byte, which write_archives relies on.
_MAX_MEMBER_BYTES = (1 << 24) - 1
_BATCH_BYTES, _BATCH_ROWS = 1 << 22, 4096
_END_OF_HEADERS = re.compile(rb"\r?\n\r?\n")


def read_archive_files(spark: SparkSession, location: str) -> DataFrame:
    """Recursively read the ``path`` and ``content`` of each file in ``location``. A task holds one file at a time."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(location)
    )
    return files_df.select("path", "content")


def map_archives(
    files_df: DataFrame, process_file: Callable[..., Iterable[tuple]], schema_ddl: str
) -> DataFrame:
    """Flat-map ``process_file`` over the files, emitting its rows in Arrow batches of a few megabytes.

    It receives the file's columns as keyword arguments; ``content`` is a stream that decompresses gzip on read.
    """
    schema = StructType.fromDDL(schema_ddl)
    row_type = to_arrow_type(schema)

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for row_index in range(batch.num_rows):
                file_row = batch.slice(row_index, 1).to_pylist()[0]
                yield from process_file(
                    **file_row | {"content": open_decompressed(file_row["content"])}
                )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for row in iter_rows(batches):
            rows.append(row)
            buffered_bytes += sum(
                len(value) for value in row if isinstance(value, bytes)
            )
            if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    return files_df.mapInArrow(process_partition, schema)


def open_decompressed(content: bytes) -> BinaryIO:
    stream = io.BytesIO(content)
    return gzip.GzipFile(fileobj=stream) if content.startswith(_GZIP_MAGIC) else stream


def compress_record(record: bytes, level: int) -> bytes:
    """Compress a record as its own gzip member so readers can seek to it. Oversized records span several members."""
    chunks = (
        record[start : start + _MAX_MEMBER_BYTES]
        for start in range(0, len(record), _MAX_MEMBER_BYTES)
    )
    return b"".join(gzip.compress(chunk, level, mtime=0) for chunk in chunks)


def write_archives(records_df: DataFrame, location: str, suffix: str) -> None:
    """Write a column of :func:`compress_record` output to a new folder, one file per task.

    The text sink passes bytes through and commits each task once, regardless of retries. It appends
    a line separator to every row, so each record's last byte, always zero, is stripped and used as the separator.
    """
    record = F.col(records_df.columns[0])
    trimmed_df = records_df.select(
        F.substring(record, 1, F.length(record) - 1).cast("string")
    )
    trimmed_df.write.option("lineSep", "\0").option("compression", "none").text(
        location
    )

    def rename_part_file(part_file: SharedPath) -> None:
        part_file.move_to(
            part_file.parent / (part_file.name.removesuffix(".txt") + suffix)
        )

    map_concurrently(
        rename_part_file, SharedPath(records_df.sparkSession, location).children()
    )


def http_header_length(block: bytes) -> int:
    """Return the byte length of the HTTP status line and headers, or 0 if the block is not an HTTP response."""
    if not block.startswith(b"HTTP/"):
        return 0
    terminator = _END_OF_HEADERS.search(block)
    return terminator.end() if terminator else len(block)


def parse_header_fields(headers: bytes) -> dict[str, str]:
    """The ``Name: value`` lines after the first line of a head, by lower-case name."""
    lines = (
        line.partition(":") for line in headers.decode(errors="replace").split("\n")[1:]
    )
    return {
        name.strip().lower(): value.strip() for name, colon, value in lines if colon
    }
