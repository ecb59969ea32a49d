"""Tests for text statistics and the quality rules learned from them."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tests.comparing import collect_rows
from tests.llm.corpus import (
    with_conflicting_columns,
    make_documents,
    generate_text,
    table,
)
from tickloom.llm.decision_list import first_matching_rule, learn_rules
from tickloom.llm.quality_rules import classify_quality
from tickloom.llm.text_statistics import text_statistics

LABELS_SCHEMA = "doc_id long, quality int"


def test_text_statistics_match_expected_counts(spark):
    cases = [
        # text, words, word characters, symbols, duplicate lines, words in repeated n-grams, distinct words
        (None, 0, 0, 0, 0, 0, 0),
        (" \n\n \n", 0, 0, 0, 0, 0, 0),
        ("a b c x a b c", 7, 7, 0, 0, 6, 4),
        ("a b c", 3, 3, 0, 0, 0, 3),
        ("a a", 2, 2, 0, 0, 0, 1),
        ("a a a", 3, 3, 0, 0, 0, 1),
        ("a a a a", 4, 4, 0, 0, 4, 1),
        ("é😀\u00a0#\x0b<|>\nx\nx \nx\nX", 6, 11, 4, 1, 0, 4),
        ("go on " * 300_000, 600_000, 1_200_000, 0, 0, 600_000, 2),
    ]
    stats_df = text_statistics(
        make_documents(spark, [(doc_id, case[0]) for doc_id, case in enumerate(cases)])
    )
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "n_distinct_words",
    )
    assert collect_rows(stats_df.coalesce(1).orderBy("doc_id"), *columns) == [
        case[1:] for case in cases
    ]


def test_learns_conjunctions_from_noisy_labels_and_spark_predictions_match(spark):
    rng = np.random.default_rng(0)
    train_features, test_features = (
        {name: rng.random(4000) for name in ("a", "b", "c", "noise")} for _ in range(2)
    )

    def compute_true_labels(features):
        return ((features["a"] > 0.6) & (features["b"] <= 0.4)) | (features["c"] > 0.9)

    rules = learn_rules(
        train_features, compute_true_labels(train_features) ^ (rng.random(4000) < 0.03)
    )
    predictions = np.any([rule.holds(test_features) for rule in rules], axis=0)
    assert (predictions == compute_true_labels(test_features)).mean() > 0.98 and len(
        rules
    ) <= 6

    test_df = spark.createDataFrame(pa.table(test_features))
    sql_predicate = F.expr(" OR ".join(map(str, rules)))
    spark_rows = collect_rows(
        test_df.select(
            first_matching_rule(rules, {name: F.col(name) for name in test_features}),
            sql_predicate,
        )
    )
    assert (
        [rule is not None for rule, _ in spark_rows]
        == [matched for _, matched in spark_rows]
        == predictions.tolist()
    )


def test_learns_no_rules_from_random_labels_or_constant_features():
    rng = np.random.default_rng(1)
    assert learn_rules({"a": rng.random(3000)}, rng.random(3000) < 0.15) == []
    assert learn_rules({"a": np.ones(30)}, np.arange(30) < 10) == []


def test_learned_rules_reject_unlabelled_low_quality_documents(spark):
    # Simulate low-quality documents by uppercasing the text or inserting digits.
    corruptions = {0: str.upper, 1: lambda text: text.replace(" ", " 404")}
    rows = [
        (n, corruptions.get(n % 6, str)(generate_text(n, 60 + n % 40)))
        for n in range(300)
    ]
    edge_case_rows = [
        (300, None),
        (301, generate_text(1, 49)),
        (302, "again and again " * 40),
        (None, generate_text(2, 50)),
        rows[5],
    ]
    edge_case_labels = [(0, 0), (None, 0), (200, None), (999, 0)]
    labels = table(
        spark,
        LABELS_SCHEMA,
        [(n, int(n % 6 > 1)) for n in range(150)] + edge_case_labels,
    )
    results = collect_rows(
        classify_quality(
            make_documents(spark, rows + edge_case_rows),
            with_conflicting_columns(labels),
        ),
        "doc_id",
        "base_failed",
        "kept",
    )
    assert len(results) == len(rows + edge_case_rows)
    assert {doc_id for doc_id, base_failed, _ in results if base_failed} == {
        300,
        301,
        302,
    }
    assert {doc_id for doc_id, _, is_kept in results if is_kept} == {
        None,
        *(n for n in range(300) if n % 6 > 1),
    }


def test_applies_only_base_rules_without_labels(spark):
    labels = table(spark, LABELS_SCHEMA, [])
    classified_df = classify_quality(
        make_documents(spark, [(1, generate_text(1, 50))]), labels
    )
    assert collect_rows(classified_df, "kept", "failed_rule") == [(True, None)]
    assert classify_quality(make_documents(spark, []), labels).isEmpty()
