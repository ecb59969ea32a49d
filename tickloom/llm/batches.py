"""Run vectorized kernels over the ``text`` column in cache-sized chunks of whole texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tickloom.llm.columns import text_or_empty
from tickloom.session import apply_default_settings

CHUNK_BYTES = 1 << 18

# Limit Arrow batch size: the JVM and Python both hold several copies of a batch, up to 64 MB each by default.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

# Takes UTF-8 texts and returns one sequence per output field, with one value per text.
Kernel = Callable[[list[bytes]], Sequence]


def text_bytes() -> Column:
    """Return ``text`` as binary UDF input, and set a small Arrow batch size unless the session configures one."""
    apply_default_settings(SparkSession.active(), _SMALL_BATCH_CONF)
    return text_or_empty().cast("binary")


def chunk_texts(texts: pa.Array) -> Iterator[list[bytes]]:
    """Yield consecutive texts in chunks of at most ``CHUNK_BYTES``. A longer text gets its own chunk."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            np.searchsorted(offsets, offsets[start] + CHUNK_BYTES, "right") - 1,
        )
        yield texts[start:stop].to_pylist()
        start = stop


def apply_text_kernel(kernel: Kernel, schema_ddl: str) -> Column:
    """Apply ``kernel`` to the ``text`` column as an Arrow UDF, returning a struct that matches ``schema_ddl``.

    Task memory scales with the longest text, not with the partition size.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def process_chunk(chunk: list[bytes]) -> pa.Array:
        columns = [
            pa.array(values, field.type)
            for values, field in zip(kernel(chunk), arrow_fields)
        ]
        return pa.StructArray.from_arrays(columns, fields=arrow_fields)

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([process_chunk(chunk) for chunk in chunk_texts(texts)])

    # Mark the UDF nondeterministic so the optimizer does not evaluate it for both a filter and the projection.
    return F.arrow_udf(process_batch, schema).asNondeterministic()(text_bytes())


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Return the start offsets of contiguous segments with these lengths, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def build_list_array(
    values: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> pa.Array:
    """Group ``values`` into one list per text by ``text_indices``, which must be sorted ascending."""
    return pa.ListArray.from_arrays(
        np.searchsorted(text_indices, np.arange(n_texts + 1)), values
    )
