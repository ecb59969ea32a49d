"""Detect benchmark items in training documents, even when their passages are reordered.

Tokens are lowercased runs of letters and digits, compared by 64-bit hash. A seed is an n-gram of
``min_match`` tokens, so every tile consists of seeds shared by the document and the item.

1. Scan the corpus once, keeping the spans whose seeds pass a Bloom filter built from the benchmark.
   No text is shuffled, and false positives add work without affecting the result.
2. Join these seeds with the benchmark's, keeping the pairs that could reach the coverage threshold.
3. Run greedy string tiling to get the actual fraction of the item's tokens that the document covers.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.batches import build_list_array, apply_text_kernel
from tickloom.llm.columns import document_key
from tickloom.llm.frames import repartition_for_compute, filter_documents
from tickloom.llm.seed_filter import SeedBloomFilter, build_seed_filter
from tickloom.llm.tiling import find_greedy_tiles
from tickloom.llm.tokens import tokenize
from tickloom.operators.lookup import join_lookup
from tickloom.storage import SharedPath, materialize, scratch_folder

_TILE_FIELDS = ("item_start", "doc_start", "length")


@dataclass(frozen=True)
class TilingSettings:
    """Match thresholds. Tiles have at least ``min_match`` tokens and must cover ``min_coverage`` of an item.

    Tiles totalling at least ``long_passage`` tokens are unlikely to match by chance, so they only need
    to cover ``long_passage_coverage``. This detects items even after other steps remove some of their lines.

    Seeds shared by more than ``common_seed_items`` items, such as a question template, are excluded
    from the join when no match can depend on them alone. This optimization never changes the result.
    """

    min_match: int = 5
    min_coverage: float = 0.5
    long_passage: int = 13
    long_passage_coverage: float = 0.2
    common_seed_items: int = 8

    def __post_init__(self) -> None:
        if self.min_match < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(
                "min_match must be positive, and min_coverage above 0 and at most 1"
            )

    def is_enough(self, n_covered: Column, item_size: Column) -> Column:
        """Return whether covering ``n_covered`` of an item's ``item_size`` tokens counts as a leak."""
        is_long_passage = (n_covered >= self.long_passage) & (
            n_covered / item_size >= self.long_passage_coverage
        )
        return (n_covered / item_size >= self.min_coverage) | is_long_passage


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: TilingSettings = TilingSettings()
) -> DataFrame:
    """Find the pairs of document and benchmark item (``item_id``, ``text``) that meet the coverage threshold.

    The result is materialized, with one row per pair: the document's ``key``, ``item_id``, ``coverage``
    and ``tiles`` (in token positions). Null or empty texts and items shorter than ``min_match`` tokens
    never match. Null ids are treated as regular ids, and duplicate rows in either input count once.
    Other columns are ignored.
    """
    with scratch_folder(docs.sparkSession, "decontamination") as scratch_dir:
        return materialize(
            _search_for_leaks(docs, benchmark, settings, scratch_dir)[1], "leaks"
        )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: TilingSettings = TilingSettings()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and ``n_items`` (the :func:`find_leaks` count) per row of ``docs``.

    ``item_id`` and ``coverage`` describe the item with the highest coverage, with ties broken by the
    smallest id, and are null for clean documents. An empty benchmark flags nothing, and empty ``docs``
    produce an empty result.
    """
    with scratch_folder(docs.sparkSession, "decontamination") as scratch_dir:
        keys, leaks = _search_for_leaks(docs, benchmark, settings, scratch_dir)
        best_match = F.min(F.struct(-F.col("coverage"), "item_id", "coverage")).alias(
            "best"
        )
        flags = keys.join(
            leaks.groupBy("key").agg(F.count("*").alias("n_items"), best_match),
            "key",
            "left",
        ).select(
            "key.doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            "best.item_id",
            "best.coverage",
        )
        return materialize(flags, "contamination")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: TilingSettings = TilingSettings()
) -> DataFrame:
    """Drop the rows of ``docs`` that :func:`find_leaks` matches, preserving all columns."""
    return filter_documents(docs, find_leaks(docs, benchmark, settings), "anti")


def _search_for_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: TilingSettings,
    scratch_dir: SharedPath,
) -> tuple[DataFrame, DataFrame]:
    """Return all document keys and the detected leaks. Both DataFrames read from ``scratch_dir``."""
    items = materialize(
        _tokenize_items(benchmark, settings.min_match), "items", scratch_dir
    )
    seeds = items.select(
        "item",
        F.size("pattern").alias("size"),
        F.posexplode("seeds").alias("place", "seed"),
    )
    probes = materialize(_select_probe_seeds(seeds, settings), "probes", scratch_dir)

    kernel = functools.partial(
        _extract_candidate_spans, build_seed_filter(seeds), settings.min_match
    )
    spans = apply_text_kernel(
        kernel, "seeds array<long>, tokens array<long>, places array<int>"
    )
    scanned = docs.select(document_key().alias("key"), spans.alias("found")).select(
        "key", "found.*"
    )
    scanned = materialize(scanned, "stretches", scratch_dir)
    candidate_spans = scanned.filter(F.size("seeds") > 0)

    pairs = _find_candidate_pairs(candidate_spans, probes, settings).join(
        items.drop("seeds"), "item"
    )
    pairs = pairs.join(candidate_spans.drop("seeds").distinct(), "key")
    n_covered = F.aggregate("tiles", F.lit(0), lambda acc, tile: acc + tile["length"])
    tiled = repartition_for_compute(pairs, "key", "item").withColumn(
        "tiles", _compute_tiles(settings.min_match)
    )
    leaks = tiled.filter(settings.is_enough(n_covered, F.size("pattern")))
    coverage = (n_covered / F.size("pattern")).alias("coverage")
    return scanned.select("key"), leaks.select("key", "item.item_id", coverage, "tiles")


def _tokenize_items(benchmark: DataFrame, min_match: int) -> DataFrame:
    item = F.struct("item_id", F.xxhash64("text").alias("text_hash")).alias("item")
    parts = apply_text_kernel(
        functools.partial(_extract_tokens_and_seeds, min_match),
        "pattern array<long>, seeds array<long>",
    )
    return (
        benchmark.select("item_id", "text")
        .distinct()
        .select(item, parts.alias("parts"))
        .select("item", "parts.*")
    )


def _select_probe_seeds(seeds: DataFrame, settings: TilingSettings) -> DataFrame:
    """Select the seeds to join on, with a per-item upper bound on the tokens that skipped seeds cover.

    An item's most frequent seeds are skipped as long as their combined coverage is too low for a match.
    """
    item_counts = seeds.groupBy("seed").agg(F.count_distinct("item").alias("holders"))
    frequency_window = Window.partitionBy("item").orderBy(F.desc("holders"), "place")
    position_delta = F.abs(F.col("place") - F.lag("place").over(frequency_window))
    ranked = seeds.join(item_counts, "seed").withColumn(
        "gain", F.least(position_delta, F.lit(settings.min_match))
    )
    ranked = ranked.withColumn("reach", F.sum("gain").over(frequency_window))

    is_below_threshold = ~settings.is_enough(F.col("reach"), F.col("size"))
    is_skipped = (F.col("holders") > settings.common_seed_items) & is_below_threshold
    max_skipped_tokens = F.max(F.when(is_skipped, F.col("reach")).otherwise(0)).over(
        Window.partitionBy("item")
    )
    probes = ranked.withColumn("unprobed", max_skipped_tokens).filter(~is_skipped)
    return probes.groupBy("seed", "item", "size", "unprobed").agg(
        F.count("*").alias("occurrences")
    )


def _find_candidate_pairs(
    candidate_spans: DataFrame, probes: DataFrame, settings: TilingSettings
) -> DataFrame:
    """Return the (``key``, ``item``) pairs that could meet the coverage threshold if no shared seeds overlap."""
    seeds = candidate_spans.select(
        "key", F.explode(F.array_distinct("seeds")).alias("seed")
    )
    matches = join_lookup(seeds, probes, ["seed"], "inner")
    max_covered = F.max("unprobed") + settings.min_match * F.sum("occurrences")
    pairs = matches.groupBy("key", "item").agg(
        settings.is_enough(max_covered, F.max("size")).alias("is_possible")
    )
    return pairs.filter("is_possible").select("key", "item")


def _compute_tiles(min_match: int) -> Column:
    def tile_pair(
        pattern: list[int], tokens: np.ndarray, positions: np.ndarray
    ) -> list[tuple[int, int, int]]:
        in_pattern = np.isin(tokens, pattern)
        tokens, positions = tokens[in_pattern], positions[in_pattern]
        gaps = np.flatnonzero(np.diff(positions) > 1) + 1
        text, positions = np.insert(tokens.astype(object), gaps, None), np.insert(
            positions, gaps, -1
        )
        return [
            (start, positions[idx], length)
            for start, idx, length in find_greedy_tiles(pattern, text, min_match)
        ]

    def tile_pairs(
        patterns: pa.Array, tokens: pa.Array, positions: pa.Array
    ) -> pa.Array:
        tiles = [
            tile_pair(
                pattern.as_py(),
                doc_tokens.values.to_numpy(),
                doc_positions.values.to_numpy(),
            )
            for pattern, doc_tokens, doc_positions in zip(patterns, tokens, positions)
        ]
        return pa.array(
            tiles, pa.list_(pa.struct(dict.fromkeys(_TILE_FIELDS, pa.int32())))
        )

    schema = f"array<struct<{', '.join(f'{name} int' for name in _TILE_FIELDS)}>>"
    return F.arrow_udf(tile_pairs, schema).asNondeterministic()(
        "pattern", "tokens", "places"
    )


def _extract_tokens_and_seeds(
    min_match: int, texts: list[bytes]
) -> tuple[pa.Array, pa.Array]:
    tokens = tokenize(texts, punctuation=False)
    starts, seeds = tokens.windows(min_match)
    return (
        build_list_array(tokens.hashes.view(np.int64), tokens.owners, len(texts)),
        build_list_array(seeds.view(np.int64), tokens.owners[starts], len(texts)),
    )


def _extract_candidate_spans(
    known: SeedBloomFilter, min_match: int, texts: list[bytes]
) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Return each text's seeds that pass the Bloom filter, the tokens they cover, and the token positions."""
    tokens = tokenize(texts, punctuation=False)
    starts, seeds = tokens.windows(min_match)
    hits = known.passing(seeds)
    token_indices = np.unique(starts[hits, None] + np.arange(min_match))
    text_indices = tokens.owners[token_indices]
    return (
        build_list_array(
            seeds[hits].view(np.int64), tokens.owners[starts[hits]], len(texts)
        ),
        build_list_array(
            tokens.hashes[token_indices].view(np.int64), text_indices, len(texts)
        ),
        build_list_array(
            token_indices - np.searchsorted(tokens.owners, text_indices),
            text_indices,
            len(texts),
        ),
    )
