"""Fuzzy matching keys based on the perfect binary (23, 12) Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one of the 4,096 codewords. Two words at
distance 2 or less are both within distance 1 of some intermediate word, and therefore within distance
4 of its codeword. Each word has either one or six codewords within distance 4. Their 12-bit indices
serve as its keys, so words at distance 2 or less always share a key.
"""

from __future__ import annotations

import functools
import itertools
import operator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_BITS = 23
INDEX_BITS = 12

_CHECK_BITS = WORD_BITS - INDEX_BITS
_MAX_HAMMING_DISTANCE = 4
# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101


def decode_nearby(df: DataFrame, word: str) -> DataFrame:
    """Emit one row per codeword within Hamming distance 4 of ``word``, replacing that column with its index."""
    corrections = F.broadcast(df.sparkSession.createDataFrame(_build_syndrome_table()))
    codeword_index = F.shiftright(word, _CHECK_BITS).bitwiseXOR(F.col("correction"))
    decoded = df.withColumn("syndrome", _syndrome_column(F.col(word))).join(
        corrections, "syndrome"
    )
    return decoded.withColumn(word, codeword_index).select(df.columns)


def _syndrome(word: int) -> int:
    """Return ``word`` modulo the generator polynomial, which is zero for codewords."""
    for shift in reversed(range(INDEX_BITS)):
        if word >> (shift + _CHECK_BITS) & 1:
            word ^= _GENERATOR_POLYNOMIAL << shift
    return word


def _syndrome_column(word: Column) -> Column:
    """Build the syndrome expression. By linearity, each bit is the parity of a subset of the word's bits."""

    def compute_parity_bit(position: int) -> Column:
        mask = sum(
            1 << bit for bit in range(WORD_BITS) if _syndrome(1 << bit) >> position & 1
        )
        return F.shiftleft(F.bit_count(word.bitwiseAND(mask)).bitwiseAND(1), position)

    return functools.reduce(operator.add, map(compute_parity_bit, range(_CHECK_BITS)))


def bit_patterns(width: int, max_set_bits: int) -> list[int]:
    """Return all ``width``-bit integers with at most ``max_set_bits`` bits set."""
    bits = [1 << bit for bit in range(width)]
    return [
        sum(subset)
        for n_set in range(max_set_bits + 1)
        for subset in itertools.combinations(bits, n_set)
    ]


@functools.cache
def _build_syndrome_table() -> pa.Table:
    """Build a lookup table of syndromes and data-bit corrections for the 10,903 errors of up to 4 bits."""
    errors = bit_patterns(WORD_BITS, _MAX_HAMMING_DISTANCE)
    return pa.table(
        {
            "syndrome": pa.array(map(_syndrome, errors), pa.int32()),
            "correction": pa.array(error >> _CHECK_BITS for error in errors),
        }
    )
