"""Tests for language identification on synthetic languages, including rejection of unidentifiable text."""

import numpy as np
import pytest

from tests.comparing import collect_rows
from tests.llm.corpus import SYLLABLES, make_documents, get_executed_plan, generate_text
from tickloom.llm.language import (
    drop_unidentified,
    identify_languages,
    train_language_model,
)
from tickloom.llm.language_model import TrainingSettings, hash_subwords
from tickloom.llm.tokens import Characters

SMALL_SAMPLE = TrainingSettings(max_documents=150, bucket_bits=12)


@pytest.fixture(scope="module")
def training_docs(spark):
    languages = ["north"] * 900 + ["south"] * 60 + ["west"] * 40
    rows = [
        (n, generate_text(n, 40, language), language)
        for n, language in enumerate(languages)
    ]
    edge_case_rows = [
        rows[0],
        (2000, None, "void"),
        (2001, "123", "void"),
        (None, "abc", "void"),
        (2002, "abc", None),
    ]
    return make_documents(spark, rows + edge_case_rows)


@pytest.fixture(scope="module")
def model(training_docs):
    return train_language_model(training_docs, SMALL_SAMPLE)


def test_identifies_unseen_texts_despite_class_imbalance(spark, model):
    languages = list(SYLLABLES) * 50
    docs = make_documents(
        spark,
        [
            (n, generate_text(5000 + n, 10, name).upper(), "wrong")
            for n, name in enumerate(languages)
        ],
    )
    predictions = sorted(collect_rows(identify_languages(docs, model)))
    assert model.languages == ("north", "south", "west")
    assert [row[1] for row in predictions] == languages
    assert all(
        0.8 < score <= 1 and not rejected for _, _, score, rejected in predictions
    )


def test_handles_edge_cases_and_rejects_unidentifiable_texts(spark, model):
    mixed_language_text = (
        generate_text(1, 2000, "west") + " " + generate_text(2, 60_000, "south")
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 \u0301"),
        (4, "совсем другой язык"),
        (5, mixed_language_text),
        (None, generate_text(3, 20)),
    ]
    docs = make_documents(spark, [*rows, rows[-1]])
    predictions = {
        row[0]: row[1:] for row in collect_rows(identify_languages(docs, model))
    }
    assert predictions[1] == predictions[2] == predictions[3] == ("und", 0.0, True)
    assert predictions[4][0] in model.languages and predictions[4][1:] == (0.0, True)
    assert (predictions[5][0], predictions[None][0]) == ("south", "north")

    identified_df = drop_unidentified(docs, model)
    assert (
        identified_df.columns == docs.columns
        and "Exchange" not in get_executed_plan(identified_df)
    )
    assert collect_rows(identified_df, "doc_id") == [(5,), (None,), (None,)]


def test_training_does_not_depend_on_partitioning(training_docs, model):
    assert np.array_equal(
        train_language_model(training_docs.repartition(5), SMALL_SAMPLE).embeddings,
        model.embeddings,
    )


def test_scores_are_calibrated_with_noisy_labels(spark):
    rows = [(n, generate_text(n, 30), "usual" if n % 4 else "rare") for n in range(800)]
    noisy_model = train_language_model(
        make_documents(spark, rows), TrainingSettings(bucket_bits=12)
    )
    languages, scores, _ = noisy_model.predict(
        [generate_text(1000 + n, 30).encode() for n in range(100)]
    )
    assert set(languages) == {"usual"} and scores.mean() == pytest.approx(
        0.75, abs=0.07
    )


def test_model_without_training_examples_predicts_undetermined(spark):
    docs = make_documents(spark, [(1, "some words"), (2, None)])
    assert collect_rows(identify_languages(docs, train_language_model(docs))) == [
        (1, "und", 0, False),
        (2, "und", 0, True),
    ]


def test_subwords_do_not_cross_word_boundaries():
    counts_by_length = [
        np.count_nonzero(buckets)
        for buckets in hash_subwords(Characters([b"abc, d"]), 1 << 20)
    ]
    assert counts_by_length == [4, 6, 4, 2]
