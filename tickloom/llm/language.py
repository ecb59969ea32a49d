"""Language identification: train on labelled documents, then classify or reject each text."""

from __future__ import annotations

import functools
import zlib

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import build_list_array, apply_text_kernel
from tickloom.llm.columns import uniform
from tickloom.llm.language_model import (
    TrainingExample,
    LanguageModel,
    TrainingSettings,
    fit,
    hash_subwords,
)
from tickloom.llm.tokens import Characters, folded

MIN_CONFIDENCE = 0.65
MAX_LANGUAGES = 1000

_EXCERPT_WORDS = 8
_BAG_SCHEMA = "buckets array<int>, counts array<int>"


def train_language_model(
    docs: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` of at most ``settings.max_documents`` documents.

    The sample is roughly balanced across languages, regardless of class imbalance in ``docs``. Each
    sampled text is used both in full and as a short excerpt, so confidence is also calibrated for
    short texts. Rows with a null ``doc_id``, ``text`` or ``lang``, or with no letters, are ignored.
    Duplicate rows count once.
    """
    labelled = docs.select("doc_id", "text", "lang").dropna(subset=["doc_id", "lang"])
    lang_counts = dict(
        labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    n_buckets = 1 << settings.bucket_bits
    sample = _balanced_sample(labelled, lang_counts, settings).select(
        "doc_id",
        "lang",
        apply_text_kernel(_extract_distinct_letters, "letters string").letters.alias(
            "letters"
        ),
        apply_text_kernel(
            functools.partial(_build_subword_bags, n_buckets), _BAG_SCHEMA
        ).alias("whole"),
        apply_text_kernel(
            functools.partial(_build_excerpt_bags, n_buckets), _BAG_SCHEMA
        ).alias("excerpt"),
    )
    table = sample.filter(F.col("letters") != "").toArrow().sort_by("doc_id")

    labels = table["lang"].to_pylist()
    languages = sorted(set(labels))
    documents = [
        [
            TrainingExample(
                languages.index(label),
                bag["buckets"].values.to_numpy(),
                bag["counts"].values.to_numpy(),
            )
            for bag in bags
            if len(bag["buckets"])
        ]
        for label, *bags in zip(labels, table["whole"], table["excerpt"])
    ]
    alphabet = frozenset(map(folded, "".join(table["letters"].to_pylist())))
    return fit(documents, languages, alphabet, settings)


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``rejected`` for each row of ``docs``.

    Predictions use the full text and no other columns. ``score`` estimates the probability that
    ``lang_pred`` is correct, and texts scoring below ``min_confidence`` are rejected. Ties are broken
    by language name. Null texts and texts with no letters are labelled ``und`` with score 0 and
    rejected. A model trained on no data labels every text ``und`` but rejects only null and letterless
    texts. Duplicate rows and null ids are preserved, and empty input produces an empty result.
    """
    predictions = docs.select("doc_id", _predict_language(model).alias("prediction"))
    is_rejected = _is_rejected(F.col("prediction"), model, min_confidence)
    return predictions.select(
        "doc_id",
        "prediction.lang_pred",
        "prediction.score",
        is_rejected.alias("rejected"),
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Drop the rows that :func:`identify_languages` rejects, without a shuffle. Other rows are unchanged."""
    predictions = docs.select(
        F.struct("*").alias("row"), _predict_language(model).alias("prediction")
    )
    return predictions.filter(
        ~_is_rejected(F.col("prediction"), model, min_confidence)
    ).select("row.*")


def _predict_language(model: LanguageModel) -> Column:
    return apply_text_kernel(
        model.predict, "lang_pred string, score double, has_letter boolean"
    )


def _is_rejected(
    prediction: Column, model: LanguageModel, min_confidence: float
) -> Column:
    return ~prediction.has_letter | (
        prediction.score < (min_confidence if model.languages else 0)
    )


def _balanced_sample(
    labelled: DataFrame, lang_counts: dict[str, int], settings: TrainingSettings
) -> DataFrame:
    """Sample evenly across languages. Ids are sampled first to avoid sorting or shuffling unselected texts."""
    count_map = F.create_map(
        *(F.lit(part) for entry in lang_counts.items() for part in entry)
    ).cast("map<string,long>")
    expected_rank = uniform(settings.seed, "doc_id") * count_map[F.col("lang")]
    ranked_ids = (
        labelled.select("doc_id", "lang")
        .distinct()
        .orderBy(expected_rank, "doc_id", "lang")
    )
    sample = labelled.join(
        F.broadcast(ranked_ids.limit(settings.max_documents)),
        ["doc_id", "lang"],
        "semi",
    )
    return (
        sample.groupBy("doc_id")
        .agg(F.min(F.struct("lang", "text")).alias("row"))
        .select("doc_id", "row.*")
    )


def _extract_distinct_letters(texts: list[bytes]) -> list[list[str]]:
    return [
        [
            "".join(filter(str.isalpha, set(text.decode(errors="replace"))))
            for text in texts
        ]
    ]


def _build_subword_bags(n_buckets: int, texts: list[bytes]) -> tuple:
    characters = Characters(texts)
    packed_keys = []
    for buckets in hash_subwords(characters, n_buckets):
        positions = np.flatnonzero(buckets)
        packed_keys.append(
            characters.owners(positions) * n_buckets + buckets[positions]
        )
    unique_keys, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
    text_indices, buckets = np.divmod(unique_keys, n_buckets)
    return build_list_array(buckets, text_indices, len(texts)), build_list_array(
        counts, text_indices, len(texts)
    )


def _build_excerpt_bags(n_buckets: int, texts: list[bytes]) -> tuple:
    def extract_excerpt(text: bytes) -> bytes:
        words = text.split()
        start, n_extra_words = divmod(zlib.crc32(text), _EXCERPT_WORDS)
        start %= len(words) or 1
        return b" ".join(words[start : start + 1 + n_extra_words])

    return _build_subword_bags(n_buckets, [extract_excerpt(text) for text in texts])
