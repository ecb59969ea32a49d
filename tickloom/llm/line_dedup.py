"""Incremental cross-document line deduplication, backed by a :class:`LineIndex`.

Texts are split on line feeds. A line's deduplication key is the line with ASCII whitespace trimmed
and A to Z lowercased; keys are compared by 128 bits of their SHA-256. A key of at least
``min_chars`` code points is owned by the smallest ``doc_id`` in the first batch that contains it.
The owner keeps all its lines with that key, and they are dropped from every other document.

The output has ``doc_id``, the deduplicated ``text``, the original line count ``n_lines``,
``n_dropped``, and all other input columns; existing ``n_lines`` and ``n_dropped`` columns are
overwritten. A null or empty text counts as one empty line and is unchanged. A text becomes empty
if all its lines are dropped. Duplicate rows are all returned, with identical results. Rows with a
null id are excluded from deduplication and keep their text. Empty input produces empty output.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.columns import WHITESPACE, ascii_lower, document_key, text_or_empty
from tickloom.llm.line_index import LineIndex
from tickloom.storage import materialize, scratch_folder, unique_name

MIN_CHARS = 10

_HASH_DIGITS = 32


def dedup_batch(
    docs: DataFrame, index: LineIndex, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Deduplicate a batch against ``index`` and add the batch's new lines to the index.

    This is idempotent: replaying a batch, for example after a crash, gives the same result.
    """
    with scratch_folder(docs.sparkSession, "lines") as scratch:
        lines = materialize(_hash_lines(docs, min_chars), "hashes", scratch)
        duplicates = materialize(
            _index_and_find_duplicates(lines, index), "dropped-lines"
        )
    index.compact()
    return _remove_lines(docs, duplicates)


def dedup_lines(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    batches: int = 3,
    runs_per_level: int = 2,
) -> DataFrame:
    """Deduplicate a whole corpus, keeping each line in the smallest ``doc_id`` that contains it.

    The corpus is hashed once and added to a new index in ``batches`` ascending id ranges. The
    number of batches bounds the size of each shuffle and does not affect the result.
    """
    if batches < 1:
        raise ValueError("there must be at least one batch")
    with scratch_folder(docs.sparkSession, "lines") as scratch:
        hashed, hashes_path = _hash_lines(docs, min_chars), str(scratch / "hashes")
        hashed = hashed.withColumn("batch", _batch_number(docs, batches))
        hashed.write.partitionBy("batch").parquet(hashes_path)
        lines = docs.sparkSession.read.schema(hashed.schema).parquet(hashes_path)

        index = LineIndex(scratch / "index", runs_per_level)
        duplicate_dfs = []
        for batch in range(batches):
            index.compact()
            duplicate_dfs.append(
                materialize(
                    _index_and_find_duplicates(
                        lines.filter(F.col("batch") == batch), index
                    ),
                    "dropped-lines",
                )
            )
    return _remove_lines(docs, functools.reduce(DataFrame.union, duplicate_dfs))


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``line_no`` and ``hash`` for lines that meet ``min_chars``."""
    keyed = docs.filter(F.col("doc_id").isNotNull()).select(
        document_key().alias("key"), "text"
    )
    lines = keyed.select("key.*", "text").select(
        "*", F.posexplode(_split_lines()).alias("line_no", "line")
    )
    trimmed = F.btrim("line", F.lit(WHITESPACE))
    digest = F.unhex(F.substring(F.sha2(ascii_lower(trimmed), 256), 1, _HASH_DIGITS))
    meets_min_length = F.length(F.substring(trimmed, 1, min_chars)) >= min_chars
    return lines.filter(meets_min_length).select(
        "doc_id", "text_hash", "line_no", digest.alias("hash")
    )


def _batch_number(docs: DataFrame, batches: int) -> Column:
    """Assign batch numbers by splitting ``doc_id`` into ranges with roughly equal document counts."""
    probabilities = [batch / batches for batch in range(1, batches)]
    boundaries = (
        docs.select("doc_id").approxQuantile("doc_id", probabilities, 0.1 / batches)
        if probabilities
        else []
    )
    return sum(
        ((F.col("doc_id") > boundary).cast("int") for boundary in boundaries), F.lit(0)
    )


def _index_and_find_duplicates(lines: DataFrame, index: LineIndex) -> DataFrame:
    """Index a batch and return the ``key`` and duplicate line numbers of each affected document.

    The join key combines the hash and the document id to avoid skew from frequent lines.
    """
    owned_lines = index.add(lines).select(
        F.struct("hash", F.col("owner").alias("doc_id")).alias("claim")
    )
    duplicates = lines.withColumn("claim", F.struct("hash", "doc_id")).join(
        owned_lines, "claim", "anti"
    )
    return duplicates.groupBy(F.struct("doc_id", "text_hash").alias("key")).agg(
        F.collect_set("line_no").alias("lost")
    )


def _remove_lines(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    key_col, dropped_col, lines_col = (
        f"{name}_{unique_name()}" for name in ("key", "lost", "lines")
    )
    joined = docs.join(
        duplicates.toDF(key_col, dropped_col).hint("shuffle_hash"),
        document_key() == F.col(key_col),
        "left",
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), dropped_col
    )
    deduped_text = F.array_join(
        F.transform(retained_indices, lambda line_no: F.col(lines_col)[line_no]), "\n"
    )
    output_columns = {
        "text": F.when(F.col(dropped_col).isNull(), F.col("text")).otherwise(
            deduped_text
        ),
        "n_lines": F.size(lines_col).cast("long"),
        "n_dropped": F.coalesce(F.array_size(dropped_col), F.lit(0)).cast("long"),
    }
    return (
        joined.withColumn(lines_col, _split_lines())
        .withColumns(output_columns)
        .drop(key_col, dropped_col, lines_col)
    )
