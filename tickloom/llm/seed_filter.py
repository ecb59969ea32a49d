"""A Bloom filter for 64-bit hashes, built with Spark and queried with NumPy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Clamp the filter size to between 128 KB and 64 MB, regardless of the number of hashes.
_MIN_ADDRESS_BITS, _MAX_ADDRESS_BITS = 20, 29
_BITS_PER_SEED = 64
# The hashes are uniformly distributed, so each rotation yields a bit index without rehashing.
_ROTATIONS = (8, 24, 40, 56)


@dataclass(frozen=True)
class SeedBloomFilter:
    words: np.ndarray
    address_bits: int

    def passing(self, seeds: np.ndarray) -> np.ndarray:
        """Return the indices of all ``seeds`` present in the filter, plus rare false positives."""
        indices = np.arange(len(seeds))
        for rotation in _ROTATIONS:
            bit_indices = (seeds << rotation | seeds >> (64 - rotation)) >> (
                64 - self.address_bits
            )
            is_set = (
                self.words[(bit_indices >> 6).view(np.int64)] >> (bit_indices & 63) & 1
            ).astype(bool)
            indices, seeds = indices[is_set], seeds[is_set]
        return indices


def build_seed_filter(seeds: DataFrame) -> SeedBloomFilter:
    """Build a Bloom filter from a materialized ``seed`` column, collecting only the bitset to the driver."""
    address_bits = min(
        max((seeds.count() * _BITS_PER_SEED).bit_length(), _MIN_ADDRESS_BITS),
        _MAX_ADDRESS_BITS,
    )
    rotated = [
        F.shiftleft("seed", rotation).bitwiseOR(
            F.shiftrightunsigned("seed", 64 - rotation)
        )
        for rotation in _ROTATIONS
    ]
    bit_indices = F.explode(
        F.array(*(F.shiftrightunsigned(seed, 64 - address_bits) for seed in rotated))
    )
    nonzero_words = (
        seeds.select(bit_indices.alias("address"))
        .groupBy(F.shiftright("address", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(address & 63))")).alias("bits"))
        .toArrow()
    )
    words = np.zeros(1 << (address_bits - 6), np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return SeedBloomFilter(words.view(np.uint64), address_bits)
