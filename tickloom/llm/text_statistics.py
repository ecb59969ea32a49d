"""Word, line and character counts per document, and the length-normalized ratios derived from them."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import apply_text_kernel
from tickloom.llm.columns import WHITESPACE
from tickloom.llm.tokens import Characters

SYMBOLS = "#*$%&|<>"

# Predicates for the character-level counts, keyed by output column.
_CHARACTER_PREDICATES = {
    "word_chars": lambda char: char not in WHITESPACE,
    "n_symbols": lambda char: char in SYMBOLS,
    "n_letters": str.isalpha,
    "n_capitals": str.isupper,
    "n_digits": str.isdigit,
    "n_punctuation": lambda char: char in string.punctuation,
}
COUNT_COLUMNS = (
    "n_words",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_CHARACTER_PREDICATES,
)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``COUNT_COLUMNS`` for each document's full text. Null text yields all zeros.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points.
    ``n_repeat_words`` counts words covered by a trigram that occurs at least twice in the text.
    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line.
    """
    counts = apply_text_kernel(
        _compute_counts, ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    )
    return docs.select("doc_id", counts.alias("counts")).select("doc_id", "counts.*")


def ratio_columns() -> dict[str, Column]:
    """Return the ratio expressions keyed by column name. A zero denominator yields 0."""
    operands = {
        "mean_word_length": ("word_chars", "n_words"),
        "words_per_line": ("n_words", "n_lines"),
        "symbols_per_word": ("n_symbols", "n_words"),
        "distinct_word_share": ("n_distinct_words", "n_words"),
        "repeat_word_share": ("n_repeat_words", "n_words"),
        "dup_line_share": ("n_dup_lines", "n_lines"),
        "letter_share": ("n_letters", "word_chars"),
        "capital_share": ("n_capitals", "n_letters"),
        "digit_share": ("n_digits", "word_chars"),
        "punctuation_share": ("n_punctuation", "word_chars"),
    }
    return {
        name: F.coalesce(F.try_divide(num, denom), F.lit(0.0))
        for name, (num, denom) in operands.items()
    }


def _compute_counts(texts: list[bytes]) -> list:
    characters = Characters(texts)
    masks = (
        characters.map(predicate, np.uint8)
        for predicate in _CHARACTER_PREDICATES.values()
    )
    return [
        *_count_words(texts),
        *_count_lines(texts),
        *(characters.sum_per_text(mask, np.int32) for mask in masks),
    ]


def _count_lines(texts: list[bytes]) -> tuple[list[int], list[int]]:
    non_blank = [list(filter(bytes.strip, text.split(b"\n"))) for text in texts]
    return [len(lines) for lines in non_blank], [
        len(lines) - len(set(lines)) for lines in non_blank
    ]


def _count_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count total, distinct and repeated words per text. Using dense IDs, not hashes, keeps counts exact."""
    word_lists = pa.array([text.split() for text in texts], pa.list_(pa.binary()))
    text_ids = word_lists.value_parent_indices().to_numpy()
    word_ids = _factorize(_factorize(word_lists.flatten()) * len(texts) + text_ids)
    bigram_ids = _factorize(word_ids[:-1] * len(word_ids) + word_ids[1:])
    trigram_ids = _factorize(bigram_ids[:-1] * len(word_ids) + word_ids[2:])

    # Each word ID belongs to a single text, so a trigram that spans two texts is never repeated.
    repeat_starts = np.flatnonzero(np.bincount(trigram_ids)[trigram_ids] > 1)
    in_repeat = np.zeros(len(word_ids), bool)
    in_repeat[repeat_starts[:, None] + np.arange(3)] = True
    is_first = np.diff(np.maximum.accumulate(word_ids), prepend=-1) > 0
    return tuple(
        np.bincount(text_ids[mask], minlength=len(texts))
        for mask in (slice(None), is_first, in_repeat)
    )


def _factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Encode values as zero-based integer IDs, in order of first appearance."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)
