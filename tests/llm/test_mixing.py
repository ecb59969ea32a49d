"""Tests for data mixing: per-source targets, sampling and block generation."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import make_documents, get_executed_plan
from tickloom.llm.mixing import (
    MixSettings,
    fixed_weights,
    permute_index,
    plan_mixture,
    round_robin_weights,
)

SMALL_BLOCKS = MixSettings(block_words=8, shard_blocks=200)
# Sources sort by code point as Z, a, é, null, so their round-robin weights are 3, 1, 2 and 3.
DOC_SIZES_BY_SOURCE = {
    "Z": [60, 43],
    "a": [50] * 400,
    "é": [100_000],
    None: [2000] * 15,
}


def make_numbered_rows():
    doc_sizes = [
        (source, size)
        for source, sizes in DOC_SIZES_BY_SOURCE.items()
        for size in sizes
    ]
    return [
        (
            doc_id,
            " \t".join(f"{doc_id}.{word_index}" for word_index in range(size)),
            None,
            source,
        )
        for doc_id, (source, size) in enumerate(doc_sizes)
    ]


@pytest.fixture(scope="module")
def docs(spark):
    rows = make_numbered_rows()
    return make_documents(
        spark,
        [
            (None, *rows[0][1:]),
            *rows[1:],
            rows[1],
            (-1, None, None, "a"),
            (-2, " \n", None, "Z"),
        ],
    )


@pytest.fixture(scope="module")
def mixture(docs):
    return plan_mixture(docs, round_robin_weights(3, 1, 2), SMALL_BLOCKS)


def test_redistributes_excess_until_no_source_exceeds_its_cap(mixture):
    # With a budget of 1.5 * 150,103 words, Z and null hit their caps immediately.
    # Splitting the remainder 1:2 would also exceed the cap for source a.
    expected = {"Z": 206, None: 60_000, "a": 40_000, "é": 225_154.5 - 100_206}
    usage = mixture.usage().collect()
    assert {row.source: row.target for row in usage} == pytest.approx(expected)
    assert len(usage) == len(make_numbered_rows()) + 2
    assert all(row.taken <= 2 * row["size"] for row in usage)
    for source, target in expected.items():
        assert (
            abs(sum(row.taken for row in usage if row.source == source) - target)
            <= 2 * SMALL_BLOCKS.block_words
        )


def test_block_contents_match_reported_usage(docs, mixture):
    blocks_df = mixture.blocks(docs)
    blocks = blocks_df.toArrow().to_pylist()
    assert "Python" not in get_executed_plan(blocks_df)
    assert len({(block["shard"], block["slot"]) for block in blocks}) == len(blocks)
    assert all(len(block["text"].split()) == block["n_words"] for block in blocks)
    assert sorted(block["n_words"] for block in blocks if block["n_words"] != 8) == [
        7,
        7,
    ]

    word_counts = Counter(word for block in blocks for word in block["text"].split())
    assert set(word_counts.values()) == {1, 2} and len(word_counts) == 150_103
    words_per_doc = Counter(
        int(word.split(".")[0]) or None for word in word_counts.elements()
    )
    assert words_per_doc == dict(
        collect_rows(mixture.usage().filter("taken > 0"), "doc_id", "taken")
    )

    # In a 200-slot shard, the block count of a source with a 0.178 share has mean 35.5 and variance 29.
    blocks_per_shard = Counter(
        block["shard"]
        for block in blocks
        if block["source"] == "a" and block["shard"] < 120
    )
    assert sum(blocks_per_shard.values()) / 120 == pytest.approx(35.5, abs=2)
    assert sum(
        (count - 35.5) ** 2 for count in blocks_per_shard.values()
    ) / 120 == pytest.approx(29, abs=12)


def test_mixture_plan_does_not_depend_on_partitioning(docs, mixture):
    repartitioned_mixture = plan_mixture(
        docs.repartition(7), round_robin_weights(3, 1, 2), SMALL_BLOCKS
    )
    columns = ("shard", "slot", "key.doc_id", "first_word", "n_words")
    assert (
        repartitioned_mixture.spans()
        .select(*columns)
        .exceptAll(mixture.spans().select(*columns))
        .isEmpty()
    )


def test_excludes_sources_without_weight_or_words(spark):
    docs = make_documents(
        spark,
        [(1, "a b c d", None, "x"), (2, "e f g h", None, "y"), (3, None, None, None)],
    )
    usage = plan_mixture(docs, fixed_weights({"x": 1, None: 5})).usage()
    assert_same_rows(
        usage.select("doc_id", "target", "taken"), [(1, 8, 8), (2, 0, 0), (3, 0, 0)]
    )


def test_permute_index_is_bijective_for_each_size_and_varies_by_key(spark):
    indices_df = spark.range(1, 70).select(
        F.col("id").alias("size"), F.explode(F.sequence(F.lit(0), F.col("id") - 1))
    )
    permuted_columns = [
        permute_index(F.col("col"), F.col("size"), F.lit(key)) for key in (1, 2)
    ]
    rows = collect_rows(indices_df.select("size", "col", *permuted_columns))
    assert sorted((size, first) for size, _, first, _ in rows) == sorted(
        row[:2] for row in rows
    )
    assert (
        sum(first in (index, second) for _, index, first, second in rows)
        < len(rows) / 10
    )
