"""Mix sources by target weight into shards of fixed-length word blocks.

Each source's documents are concatenated in pseudorandom order and split into blocks. Each shard
samples its block count per source from a multinomial distribution. A source's draws are numbered
across shards and mapped to its blocks by a different permutation per epoch, so blocks are sampled
without replacement within an epoch. Planning uses only ids and word counts; the text itself is not
shuffled until :meth:`Mixture.blocks` assembles the output.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.columns import document_key, integer_divide, uniform, words
from tickloom.llm.frames import repartition_for_compute, with_cumulative_offset
from tickloom.operators.lookup import join_lookup
from tickloom.storage import materialize, scratch_folder

_SHUFFLE_ROUNDS = 24


@dataclass(frozen=True)
class MixSettings:
    """Settings for planning a mixture.

    ``budget`` is the mixture size as a multiple of the corpus word count. ``max_epochs`` caps each
    source's contribution as a multiple of its own word count.
    """

    budget: float = 1.5
    max_epochs: float = 2.0
    block_words: int = 256
    shard_blocks: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.budget, self.max_epochs, self.block_words, self.shard_blocks) <= 0:
            raise ValueError(
                "budget, max_epochs, block_words and shard_blocks must be positive"
            )


@dataclass(frozen=True)
class Mixture:
    """A mixture plan. In all three tables, ``pool`` wraps the source in a struct for null-safe joins.

    ``sources`` holds each pool's ``source_size`` and ``target`` in words. ``layout`` holds each
    document's ``key``, ``size`` and ``offset`` within its pool. ``slots`` maps each ``shard`` and
    ``slot`` to a pool, ``block`` and ``epoch``.
    """

    sources: DataFrame
    layout: DataFrame
    slots: DataFrame
    block_words: int

    def spans(self) -> DataFrame:
        """Return the document spans in each slot's block, as ``first_word`` and ``n_words``."""
        return self._cut(self.layout).join(self.slots, ["pool", "block"])

    def usage(self) -> DataFrame:
        """Return each document's size, its source's size and target, and its words sampled (``taken``)."""
        sampled_counts = (
            self.spans().groupBy("pool", "key").agg(F.sum("n_words").alias("taken"))
        )
        return join_lookup(
            self.layout.join(sampled_counts, ["pool", "key"], "left"),
            self.sources,
            ["pool"],
        ).select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
            "pool.source",
        )

    def blocks(self, docs: DataFrame) -> DataFrame:
        """Assemble the mixture, one row per slot, from the documents used to plan it.

        ``text`` holds the block's words, joined by spaces within a document and by line feeds between
        documents. ``doc_ids`` lists the documents in order. Only a source's last block can be partial.
        """
        texts = docs.select(_pool_key(), document_key().alias("key"), "text")
        docs_with_offsets = texts.join(
            self.layout.hint("shuffle_hash"), ["pool", "key"]
        ).withColumn("words", words())
        span_text = F.array_join(
            F.slice("words", F.col("first_word") + 1, F.col("n_words")), " "
        )
        span = F.struct("offset", "key.doc_id", "n_words", span_text.alias("text"))
        spans = self._cut(docs_with_offsets).select(
            "pool", "block", span.alias("piece")
        )
        # Repartition first to avoid a map-side aggregation, which would sort all text without reducing it.
        packed = spans.repartition("pool", "block").groupBy("pool", "block")
        packed = packed.agg(F.sort_array(F.collect_set("piece")).alias("pieces"))
        return packed.join(self.slots.hint("shuffle_hash"), ["pool", "block"]).select(
            "shard",
            "slot",
            "pool.source",
            "epoch",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.aggregate(
                "pieces.n_words", F.lit(0), lambda total, count: total + count
            ).alias("n_words"),
            F.array_join("pieces.text", "\n").alias("text"),
        )

    def _cut(self, layout: DataFrame) -> DataFrame:
        """Explode each document into one row per block it overlaps."""
        start = F.col("offset")
        end = F.col("offset") + F.col("size")
        block_size = self.block_words
        block_ids = F.sequence(
            integer_divide(start, block_size), integer_divide(end - 1, block_size)
        )
        span_start = F.greatest(start, F.col("block") * block_size)
        span_end = F.least(end, (F.col("block") + 1) * block_size)
        return (
            layout.filter(F.col("size") > 0)
            .withColumn("block", F.explode(block_ids))
            .withColumns(
                {
                    "first_word": (span_start - start).cast("int"),
                    "n_words": (span_end - span_start).cast("int"),
                }
            )
        )


def fixed_weights(weights: Mapping[str | None, float]) -> Column:
    """Assign weights by source name. Unlisted sources are excluded from the mixture."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return F.coalesce(*cases, F.lit(0.0))


def round_robin_weights(*weights: float) -> Column:
    """Assign weights round-robin to sources sorted by code point, with nulls last."""
    source_index = (
        F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    )
    return F.lit([float(weight) for weight in weights])[source_index % len(weights)]


def plan_mixture(
    docs: DataFrame, weight: Column, settings: MixSettings = MixSettings()
) -> Mixture:
    """Plan a mixture of ``docs`` (``doc_id``, ``text``, ``source``); other columns are ignored.

    ``weight`` is evaluated on a table with one row of ``source`` and ``source_size`` per source.
    The budget is allocated by weight. Each source is capped at ``max_epochs``, and any excess is
    redistributed to the others. Each source's sampled word count is within two blocks of its target.

    Null sources and ids are treated as regular values. Null and empty texts have size 0 and are never
    sampled. Long texts span multiple blocks. Duplicate rows count once, and empty input produces an
    empty mixture. The plan is deterministic for a given seed, regardless of row order or partitioning.
    """
    sizes = docs.select(
        _pool_key(),
        document_key().alias("key"),
        F.size(words()).cast("long").alias("size"),
    )
    with scratch_folder(docs.sparkSession, "mixing") as scratch:
        sizes = materialize(sizes.distinct(), "sizes", scratch)
        sources = materialize(
            _with_quotas(_compute_source_targets(sizes, weight, settings), settings),
            "mix-sources",
        )
        n_sources, n_docs, n_slots = sources.agg(
            F.count("*"), F.sum("documents"), F.sum("quota")
        ).first()
        shuffled = sizes.withColumn("place", uniform(settings.seed, "key"))
        range_bucket = F.floor(F.col("place") * math.isqrt(n_docs or 0))
        layout = with_cumulative_offset(
            shuffled, "pool", range_bucket, ["place", "key"], "size"
        ).drop("place")
        layout = materialize(layout, "mix-layout")
    draws = _allocate_shard_draws(sources, n_sources, n_slots or 0, settings)
    return Mixture(
        sources, layout, _assign_slots(draws, settings.seed), settings.block_words
    )


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of ``0 .. size - 1`` determined by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012). Each round pairs up the indices
    and swaps each pair based on a pseudorandom bit, so the mapping is a bijection for any size.
    """

    def swap_or_not(current: Column, round_number: Column) -> Column:
        round_key = F.xxhash64(key, round_number)
        partner = F.pmod(F.shiftrightunsigned(round_key, 1) - current, size)
        return F.when(
            F.xxhash64(round_key, F.greatest(current, partner)) < 0, partner
        ).otherwise(current)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS)), index.cast("long"), swap_or_not
    )


def _pool_key() -> Column:
    return F.struct(F.col("source").cast("string").alias("source")).alias("pool")


def _compute_source_targets(
    sizes: DataFrame, weight: Column, settings: MixSettings
) -> DataFrame:
    """Compute each source's ``target`` word count using closed-form water-filling.

    Sources reach their caps in order of cap / weight. Assuming that all preceding sources are capped
    gives a candidate level, in words per unit weight, for the rest. The highest one is the solution.
    """
    sources = sizes.groupBy("pool").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    sources = sources.withColumn("source", F.col("pool.source"))
    sources = sources.withColumn(
        "weight", F.greatest(weight.cast("double"), F.lit(0.0))
    ).drop("source")

    cap = F.col("source_size") * float(settings.max_epochs)
    global_window = Window.partitionBy()
    saturation_window = Window.orderBy(
        F.try_divide(cap, F.col("weight")).asc_nulls_last(), "pool"
    )
    allocated_words = F.sum(cap).over(saturation_window) - cap
    remaining_weight = (
        F.sum("weight").over(global_window)
        - F.sum("weight").over(saturation_window)
        + F.col("weight")
    )
    remaining_words = (
        F.sum("source_size").over(global_window) * settings.budget - allocated_words
    )
    levels = sources.withColumn(
        "level",
        F.when(F.col("weight") > 0, F.try_divide(remaining_words, remaining_weight)),
    )
    uncapped_target = F.coalesce(
        F.max("level").over(global_window) * F.col("weight"), F.lit(0.0)
    )
    return levels.withColumn("target", F.least(cap, uncapped_target)).drop("level")


def _with_quotas(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Add each source's block count, its quota of blocks to sample, and the cumulative quota."""
    n_blocks = integer_divide(
        F.col("source_size") + (settings.block_words - 1), settings.block_words
    )
    epochs = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    sources = sources.withColumns(
        {"n_blocks": n_blocks, "quota": F.round(epochs * n_blocks).cast("long")}
    )
    return sources.withColumn("quota_end", F.sum("quota").over(Window.orderBy("pool")))


def _multinomial_counts(
    sources: DataFrame, n_sources: int, n_slots: int, settings: MixSettings
) -> DataFrame:
    """Sample a block ``count`` per ``shard`` and ``pool``, with probabilities proportional to quota.

    Each slot draws a random integer that falls in one source's cumulative quota range. The values
    are binned, with as many bins as there are sources, to turn the range lookup into an equi-join.
    """
    sample_value = F.col("ticket")
    quota_start = F.col("quota_end") - F.col("quota")
    bin_width = n_slots // max(n_sources, 1) + 1
    bins = F.sequence(
        integer_divide(quota_start, bin_width),
        integer_divide(F.col("quota_end") - 1, bin_width),
    )
    source_bins = sources.filter(F.col("quota") > 0).withColumn("cell", F.explode(bins))
    samples = sources.sparkSession.range(n_slots).select(
        integer_divide(F.col("id"), settings.shard_blocks).alias("shard"),
        F.floor(uniform(settings.seed, "id") * n_slots).alias("ticket"),
    )
    samples = join_lookup(
        samples.withColumn("cell", integer_divide(sample_value, bin_width)),
        source_bins,
        ["cell"],
        "inner",
    )
    return (
        samples.filter(
            (sample_value >= quota_start) & (sample_value < F.col("quota_end"))
        )
        .groupBy("shard", "pool")
        .count()
    )


def _allocate_shard_draws(
    sources: DataFrame, n_sources: int, n_slots: int, settings: MixSettings
) -> DataFrame:
    """Return one row per block that a shard samples from a source, numbered per source as ``draw``.

    Sampling variance would make the totals deviate from their targets, so each source is capped at
    its quota and any shortfall is assigned to an extra final shard.
    """
    final_shard = -(-n_slots // settings.shard_blocks)
    counts = _multinomial_counts(sources, n_sources, n_slots, settings).unionByName(
        sources.select(
            F.lit(final_shard).alias("shard"), "pool", F.col("quota").alias("count")
        )
    )
    range_bucket = integer_divide(F.col("shard"), math.isqrt(final_shard) + 1)
    counts = join_lookup(
        with_cumulative_offset(counts, "pool", range_bucket, ["shard"], "count"),
        sources,
        ["pool"],
        "inner",
    )
    start = F.col("offset")
    end = F.least(F.col("offset") + F.col("count"), F.col("quota"))
    draw = F.explode(F.sequence(start, end - 1)).alias("draw")
    return repartition_for_compute(counts.filter(start < end), "shard").select(
        "shard", "pool", "n_blocks", draw
    )


def _assign_slots(draws: DataFrame, seed: int) -> DataFrame:
    draw, n_blocks = F.col("draw"), F.col("n_blocks")
    draws = draws.withColumn("epoch", integer_divide(draw, n_blocks))
    block = permute_index(
        draw % n_blocks, n_blocks, F.xxhash64(F.lit(seed), "pool", "epoch")
    )
    shard_window = Window.partitionBy("shard").orderBy(
        uniform(seed, "pool", "draw"), "pool", "draw"
    )
    slot = F.row_number().over(shard_window) - 1
    return draws.select(
        "shard", slot.alias("slot"), "pool", "epoch", block.alias("block")
    )
