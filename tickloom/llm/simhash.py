"""Near-duplicate detection using 64-bit SimHash fingerprints and Golay-code bucket keys.

Fingerprints are deduplicated before the search, then split into three segments. By the pigeonhole
principle, a Hamming distance of up to 2 leaves one segment equal, and up to 4 leaves two segments
with at most 2 bit errors each. Each bucket key therefore combines a segment, exact or decoded, with
the decoded next segment. Fingerprints that share a key are joined, and their distance is verified.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm import golay
from tickloom.llm.batches import apply_text_kernel
from tickloom.llm.columns import document_key
from tickloom.llm.components import connected_components
from tickloom.llm.frames import aggregate_for_join, filter_documents
from tickloom.operators.lookup import join_lookup
from tickloom.storage import SharedPath, materialize, scratch_folder

HASH_SEED = 42
MAX_DISTANCE = 4

# The bit offset and width of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
# Matches up to 64 KB of text, extended to the next whitespace so words are not split.
_CHUNK_PATTERN = re.compile(rb".{1,65536}\S*", re.DOTALL)


def fingerprint(shingle_words: int = 3) -> Column:
    """Compute the SimHash of the ``text`` column as a signed long.

    A to Z are lowercased, and words are split on ASCII whitespace. A bit is set if it is set in
    the XXH64 of more than half of the space-joined shingles, including duplicates. A text with fewer
    than ``shingle_words`` words is a single shingle. Null texts and texts without words hash to zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return apply_text_kernel(
        functools.partial(_compute_fingerprints, shingle_words), "bits long"
    ).bits


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket_size: int = 32,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and the document ``key`` for each row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. ``component_id``
    is the smallest ``doc_id`` in the connected component. Null and empty texts are matched like any
    other, and duplicate rows are preserved. Rows with a null id are still grouped; ``component_id``
    is null only if all ids in the group are null. Other columns are ignored, and empty input produces
    empty output. ``max_bucket_size`` does not affect the result.
    """
    fingerprints = docs.select(
        document_key().alias("key"), fingerprint(shingle_words).alias("fingerprint")
    )
    fingerprints = materialize(fingerprints, "fingerprints").withColumn(
        "doc_id", F.col("key.doc_id")
    )
    grouped = group_fingerprints(fingerprints, max_distance, max_bucket_size)
    return grouped.select("doc_id", "fingerprint", "component_id", "key")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row per group from :func:`find_near_duplicate_groups`, preserving all columns.

    The row with the smallest ``doc_id`` is kept, with nulls last. Exact duplicates are also removed.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id"))
    key_stats = groups.groupBy("key").agg(
        F.bool_and(is_canonical).alias("leads"), F.count("*").alias("rows")
    )
    duplicate_keys = materialize(
        key_stats.filter(~F.col("leads") | (F.col("rows") > 1)), "near-duplicates"
    )
    unique_docs = filter_documents(docs, duplicate_keys, "anti")
    repeated_canonical_keys = duplicate_keys.filter("leads")
    if repeated_canonical_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        filter_documents(docs, repeated_canonical_keys, "semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = 2, max_bucket_size: int = 32
) -> DataFrame:
    """Add ``component_id`` to a materialized DataFrame of ``doc_id`` and ``fingerprint``."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}")
    with scratch_folder(fingerprints.sparkSession, "simhash") as scratch:
        distinct = fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first"), F.count("*").alias("rows")
        )
        distinct = materialize(distinct, "distinct", scratch)
        edges = _find_similar_pairs(
            distinct.select("fingerprint"), max_distance, max_bucket_size, scratch
        )
        components = connected_components(edges, scratch).withColumnRenamed(
            "node", "fingerprint"
        )
        members = distinct.join(components, "fingerprint", "left").withColumn(
            "component", F.coalesce("component", "fingerprint")
        )
        groups = aggregate_for_join(
            members,
            "component",
            F.min("first").alias("component_id"),
            F.sum("rows").alias("size"),
        )
        component_lookup = members.join(groups.filter(F.col("size") > 1), "component")
        component_lookup = materialize(
            component_lookup.select("fingerprint", "component_id"), "fingerprint-groups"
        )
    return join_lookup(fingerprints, component_lookup, ["fingerprint"]).withColumn(
        "component_id", F.coalesce("component_id", "doc_id")
    )


def _compute_fingerprints(shingle_words: int, texts: list[bytes]) -> list[np.ndarray]:
    digest = xxhash.xxh64_digest
    fingerprint_bits = np.zeros((len(texts), 64), bool)
    for doc_bits, text in zip(fingerprint_bits, texts):
        bit_counts = np.zeros(64, np.uint32)
        n_shingles = 0
        for shingles in _iter_shingle_chunks(text, shingle_words):
            hashes = b"".join([digest(shingle, HASH_SEED) for shingle in shingles])
            bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
            bit_counts = bit_counts + bits.sum(axis=0, dtype=np.uint32)
            n_shingles = n_shingles + len(bits)
        doc_bits[:] = bit_counts > n_shingles // 2
    return [np.packbits(fingerprint_bits).view(">i8").astype(np.int64)]


def _iter_shingle_chunks(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    """Yield shingles in chunks to limit memory, as per-word objects take many times the text's size."""
    words: list[bytes] = []
    is_short = True
    for chunk in _CHUNK_PATTERN.finditer(text):
        words += chunk[0].lower().split()
        if len(words) >= shingle_words:
            yield map(
                b" ".join, zip(*(words[start:] for start in range(shingle_words)))
            )
            words, is_short = words[len(words) - shingle_words + 1 :], False
    if is_short and words:
        yield iter([b" ".join(words)])


def _find_similar_pairs(
    fingerprints: DataFrame,
    max_distance: int,
    max_bucket_size: int,
    scratch: SharedPath,
) -> DataFrame:
    """Return enough fingerprint pairs within ``max_distance`` to preserve all connected components."""
    keyed = _with_bucket_keys(fingerprints, max_distance)
    bucket_sizes = aggregate_for_join(
        keyed, "bucket", F.count("*").alias("size")
    ).filter(F.col("size") > 1)
    members = materialize(
        keyed.join(bucket_sizes.hint("shuffle_hash"), "bucket"), "buckets", scratch
    )

    small_buckets = members.filter(F.col("size") <= max_bucket_size).drop("size")
    pairs = small_buckets.join(
        small_buckets.withColumnRenamed("fingerprint", "other"), "bucket"
    )
    pairs = pairs.filter(F.col("fingerprint") > F.col("other")).select(
        "fingerprint", "other"
    )
    large_bucket_members = (
        members.filter(F.col("size") > max_bucket_size).select("fingerprint").distinct()
    )
    candidates = pairs.union(
        _find_midpoint_candidates(large_bucket_members, max_distance)
    )
    return candidates.filter(
        F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= max_distance
    )


def _with_bucket_keys(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Explode each ``fingerprint`` into about 16 ``bucket`` keys, or 85 if ``max_distance`` exceeds 2."""
    segments = [
        F.shiftrightunsigned("fingerprint", offset).bitwiseAND(2**width - 1)
        for offset, width in _SEGMENTS
    ]
    segment_pairs = [
        F.struct(
            F.lit(position).cast("long").alias("place"),
            segment.alias("segment"),
            next_segment.alias("after"),
        )
        for position, (segment, next_segment) in enumerate(
            zip(segments, segments[1:] + segments[:1])
        )
    ]
    decoded = golay.decode_nearby(
        fingerprints.select("fingerprint", F.inline(F.array(*segment_pairs))), "after"
    )
    if max_distance >= len(_SEGMENTS):
        decoded = golay.decode_nearby(decoded, "segment")
    key_prefix = F.shiftleft("place", golay.WORD_BITS) + F.col("segment")
    return decoded.select(
        "fingerprint",
        (F.shiftleft(key_prefix, golay.INDEX_BITS) + F.col("after")).alias("bucket"),
    )


def _find_midpoint_candidates(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Generate candidate pairs for oversized buckets, at a cost linear in the number of fingerprints.

    Each fingerprint is expanded to all points within a Hamming radius of ``ceil(max_distance / 2)``.
    Two matching fingerprints share a midpoint, and both also match the fingerprint nearest to it.
    Pairing every fingerprint at a point with the nearest one preserves the connected components. The
    number of fingerprints per point is bounded by the number of points per fingerprint.
    """
    xor_masks = np.array(
        golay.bit_patterns(64, (max_distance + 1) // 2), np.uint64
    ).view(np.int64)
    probes = fingerprints.select(
        "fingerprint", F.explode(F.lit(xor_masks)).alias("step")
    )
    midpoint_window = Window.partitionBy(F.col("fingerprint").bitwiseXOR(F.col("step")))
    nearest = F.first("fingerprint").over(
        midpoint_window.orderBy(F.bit_count("step"), "fingerprint")
    )
    return probes.select("fingerprint", nearest.alias("other"))
