"""Column expressions for text and ids, shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def words() -> Column:
    """Tokenize the ``text`` column on ASCII whitespace."""
    return F.regexp_extract_all(text_or_empty(), F.lit(WORD), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z only. ASCII-only text uses ``lower``, which is equivalent and much faster than ``translate``."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def document_key() -> Column:
    """Build a join key from ``doc_id`` and a hash of ``text``, so joins also work for null or duplicate ids."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def uniform(seed: int, *keys: Column | str) -> Column:
    """Hash ``seed`` and ``keys`` to a pseudorandom value in (0, 1) that is deterministic across task retries."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 12) + 0.5) / float(
        1 << 52
    )


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division without casting to double."""
    return F.call_function("div", dividend, F.lit(divisor))
