"""Tests for importance weighting and resampling."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_rows
from tests.llm.corpus import (
    with_conflicting_columns,
    make_documents,
    generate_text,
    table,
)
from tickloom.llm.importance import (
    ResamplingSettings,
    is_in_top_k,
    count_ngrams,
    importance_resample,
    log_ratios,
    resample_by_quality,
)

LABELS_SCHEMA = "doc_id long, quality int"
FEW_BUCKETS = ResamplingSettings(bucket_bits=10)


def test_quality_resampling_generalizes_to_unlabelled_documents(spark):
    # Every fifth document is synthetic low-quality text.
    rows = [
        (
            n,
            (
                generate_text(n, 80).replace(" ", " | ")
                if n % 5 == 0
                else generate_text(n, 80)
            ),
        )
        for n in range(400)
    ]
    edge_cases = [
        (400, None),
        (401, ""),
        (402, " \n"),
        (None, generate_text(1000, 80)),
        (403, generate_text(1001, 50_000)),
        rows[1],
    ]
    labels = table(
        spark,
        LABELS_SCHEMA,
        [*((n, int(n % 5 > 0)) for n in range(200)), (1, 1), (None, 1), (300, None)],
    )
    resampled = resample_by_quality(
        make_documents(spark, rows + edge_cases),
        with_conflicting_columns(labels),
        settings=FEW_BUCKETS,
    )
    result = collect_rows(resampled, "doc_id", "kept", "log_weight")
    assert len(result) == len(rows + edge_cases)
    assert {doc_id for doc_id, _, weight in result if weight is None} == {400, 401, 402}
    dropped_ids = {doc_id for doc_id, kept, _ in result if not kept}
    assert dropped_ids >= {*range(0, 400, 5), 400, 401, 402} and len(dropped_ids) <= 84


def test_samples_documents_in_proportion_to_weights(spark):
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.lit(["a", "b"])[F.col("id") % 2].alias("text")
    )
    target = docs.filter("doc_id < 6000 AND (text = 'a' OR doc_id < 2000)")
    exact_settings = ResamplingSettings(
        bucket_bits=8, prior_ngrams=1e-6, scored_ngrams=1
    )
    sampled_rows = collect_rows(
        importance_resample(docs, target, 0.05, exact_settings).filter("kept"), "doc_id"
    )
    assert len(sampled_rows) == 1000
    assert sum(doc_id % 2 == 0 for (doc_id,) in sampled_rows) == pytest.approx(
        750, abs=50
    )


def test_empty_labels_keep_all_text_and_empty_input_returns_no_rows(spark):
    docs = make_documents(spark, [(1, "some words"), (2, None)])
    labels = table(spark, LABELS_SCHEMA, [])
    assert dict(collect_rows(resample_by_quality(docs, labels), "doc_id", "kept")) == {
        1: True,
        2: False,
    }
    assert resample_by_quality(make_documents(spark, []), labels).isEmpty()


def test_counts_unigrams_and_bigrams_and_computes_log_ratios(spark):
    counts = count_ngrams(
        make_documents(spark, [(1, "A b a b!"), (2, "b"), (3, None)]), 16
    )
    assert sorted(counts[counts > 0]) == [1, 1, 1, 2, 2, 3]
    assert np.exp(log_ratios(np.array([6, 0]), np.array([4, 4]), 1.0)) == pytest.approx(
        [1.75, 0.25]
    )


@pytest.mark.parametrize("k", [1, 777, 20_000, 29_999])
def test_top_k_threshold_equals_kth_largest_value_with_ties(spark, k):
    value_col = (
        F.when(F.col("id") % 3 == 0, -0.25).otherwise(F.sin("id")).alias("value")
    )
    df = spark.range(30_000).select(value_col)
    sorted_values = sorted((x for (x,) in collect_rows(df)), reverse=True)
    top_k = df.filter(is_in_top_k(df, "value", k, max_sorted=50))
    assert top_k.agg(F.min("value")).first()[0] == sorted_values[k - 1]
