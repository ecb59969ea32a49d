"""Tests for shared helpers: connected components, cumulative offsets, filtering and chunking."""

import itertools
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_rows
from tests.harness import settings
from tests.llm.corpus import (
    make_documents,
    get_executed_plan,
    reference_connected_components,
    table,
)
from tickloom.llm.batches import CHUNK_BYTES, chunk_texts
from tickloom.llm.columns import document_key
from tickloom.llm.components import connected_components
from tickloom.llm.frames import (
    aggregate_for_join,
    filter_documents,
    with_cumulative_offset,
)
from tickloom.llm.tokens import tokenize


def test_connected_components_handles_chains_hubs_self_loops_and_nulls(spark, folder):
    chain = random.Random(1).sample(range(200), 200)
    edges = [
        *itertools.pairwise(chain),
        *((999, leaf) for leaf in range(300, 600)),
        (700, 701),
        (701, 700),
    ]
    degenerate_edges = [(800, 800), (None, 5), (801, None)]
    actual = connected_components(
        table(spark, "a long, b long", edges + degenerate_edges), folder
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert_same_rows(actual, [pair for pair in expected.items() if pair[0] != pair[1]])
    assert len(folder.children()) == 1


def test_aggregate_for_join_allows_skew_join_optimization(spark):
    df = spark.range(0, 60_000, 1, 8).select(
        F.when(F.col("id") % 3 > 0, 0).otherwise(F.col("id")).alias("k"), "id"
    )
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with settings(spark, skew_conf):
        joined = df.join(aggregate_for_join(df, "k", F.min("id").alias("least")), "k")
        assert joined.toArrow().num_rows == 60_000
        assert "skew=true" in get_executed_plan(joined)


def test_cumulative_offsets_continue_across_buckets(spark):
    rows = [("a", 1, 5), ("a", 2, 0), ("a", 11, 7), ("a", 35, 1), ("b", 3, 2)]
    df = table(spark, "g string, n int, size long", rows)
    with_offsets = with_cumulative_offset(
        df, "g", F.floor(F.col("n") / 10), ["n"], "size"
    )
    assert dict(collect_rows(with_offsets, "n", "offset")) == {
        1: 0,
        2: 5,
        11: 5,
        35: 12,
        3: 0,
    }


@pytest.mark.parametrize(
    "limit, join", [(5, "BroadcastHashJoin"), (1, "ShuffledHashJoin")]
)
def test_broadcasts_keys_only_within_limit(spark, limit, join):
    docs = make_documents(
        spark, [(1, "a"), (1, "b"), (None, "a"), (None, "c"), (2, None)]
    )
    filtered = filter_documents(
        docs,
        docs.filter("text = 'a'").select(document_key().alias("key")),
        "anti",
        limit,
    )
    assert join in get_executed_plan(filtered)
    assert_same_rows(
        filtered.select("doc_id", "text"), [(1, "b"), (None, "c"), (2, None)]
    )


def test_chunking_does_not_split_texts():
    texts = [
        b"",
        b"a" * (CHUNK_BYTES // 2),
        b"b" * (CHUNK_BYTES // 2),
        b"c" * 3 * CHUNK_BYTES,
        b"d",
    ]
    assert list(chunk_texts(pa.array(texts))) == [
        texts[:2],
        texts[2:3],
        texts[3:4],
        texts[4:],
    ]


def test_token_hashes_ignore_case_and_position_and_windows_respect_text_boundaries():
    tokens = tokenize(
        ["Émile, ab ba".encode(), b"", b"\xff", "  émile AB".encode()],
        punctuation=False,
    )
    assert tokens.owners.tolist() == [0, 0, 0, 3, 3]
    assert (
        tokens.hashes[:2].tolist() == tokens.hashes[3:].tolist()
        and tokens.hashes[1] != tokens.hashes[2]
    )
    assert tokens.windows(2)[0].tolist() == [0, 1, 3]
    assert tokens.windows(9)[0].tolist() == []
    assert len(tokenize([b"a!! b|c"], punctuation=True).hashes) == 5
