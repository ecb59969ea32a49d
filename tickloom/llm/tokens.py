"""Flat array representations of the characters and token hashes in a batch of texts."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from tickloom.llm.batches import lengths_to_offsets

# Odd base shared by all polynomial hashes here, which are computed modulo 2 ** 64.
HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(HASH_BASE, -1, 1 << 64)

_GAP, _WORD, _PUNCTUATION = range(3)


class Characters:
    """Concatenated code points of a batch of texts, with a space before each text and after the last."""

    def __init__(self, texts: list[bytes]) -> None:
        decoded = [text.decode(errors="replace") for text in texts]
        self.starts = lengths_to_offsets([len(text) + 1 for text in decoded])[:-1]
        self._codes = np.frombuffer(
            f" {' '.join(decoded)} ".encode("utf-32-le"), "<u4"
        ).astype(np.intp)
        self._present = np.flatnonzero(np.bincount(self._codes))

    def map(self, func: Callable[[str], int], dtype: type) -> np.ndarray:
        """Map every character through ``func``, calling it only once per distinct character."""
        lookup = np.zeros(self._present[-1] + 1, dtype)
        lookup[self._present] = [func(chr(code)) for code in self._present.tolist()]
        return lookup.take(self._codes)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position. ``positions`` must be sorted ascending."""
        counts = np.diff(np.searchsorted(positions, self.starts), append=len(positions))
        return np.repeat(np.arange(len(self.starts)), counts)

    def sum_per_text(self, values: np.ndarray, dtype: type) -> np.ndarray:
        return np.add.reduceat(values, self.starts, dtype=dtype)


@dataclass(frozen=True)
class Tokens:
    """The 64-bit hash of each token and the index of its source text."""

    hashes: np.ndarray
    owners: np.ndarray

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every n-gram of ``length`` tokens within a single text."""
        count = max(len(self.hashes) - length + 1, 0)
        ngram_hashes = np.zeros(count, np.uint64)
        for offset in range(length):
            ngram_hashes += self.hashes[offset : offset + count]
            ngram_hashes *= np.uint64(HASH_BASE)
        starts = np.flatnonzero(self.owners[:count] == self.owners[length - 1 :])
        return starts, ngram_hashes[starts]


def tokenize(texts: list[bytes], punctuation: bool) -> Tokens:
    """Tokenize texts into lowercased alphanumeric runs, plus punctuation runs if ``punctuation`` is set."""

    def classify(character: str) -> int:
        if unicodedata.category(character)[0] in "LMN":
            return _WORD
        return _PUNCTUATION if punctuation and not character.isspace() else _GAP

    characters = Characters(texts)
    char_classes = characters.map(classify, np.uint8)
    starts = (
        np.flatnonzero(
            (char_classes[1:] != char_classes[:-1]) & (char_classes[1:] != _GAP)
        )
        + 1
    )
    # Separators contribute zero, so a token's sum can safely extend to the start of the next token.
    terms = characters.map(
        lambda char: folded(char) + 1 if classify(char) != _GAP else 0, np.uint64
    )
    terms *= _powers(HASH_BASE, len(terms))
    raw_hashes = (
        np.add.reduceat(terms, starts) * _powers(_INVERSE_BASE, len(terms))[starts]
    )
    return Tokens(_splitmix64_finalize(raw_hashes), characters.owners(starts))


def folded(character: str) -> int:
    """Return the character's lowercase code point, for case-insensitive matching."""
    return ord(character.lower()[0])


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), count))


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
