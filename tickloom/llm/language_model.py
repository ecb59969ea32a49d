"""A linear softmax language classifier over averaged embeddings of hashed subwords.

Implements the fastText model of Joulin et al. (2017), "Bag of Tricks for Efficient Text Classification".
A subword is a character n-gram of length one to four from a lowercased word, including its boundaries.
"""

from __future__ import annotations

import itertools
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from tickloom.llm.tokens import Characters, folded

UNDETERMINED = "und"

_MAX_SUBWORD_LENGTH = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Every Nth document of each language is held out from training for calibration.
_CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters. ``max_documents`` caps the labelled sample, as training runs in one process."""

    max_documents: int = 2000
    bucket_bits: int = 17
    dimensions: int = 16
    epochs: int = 3
    learning_rate: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class TrainingExample:
    """A labelled text, represented by its distinct subword buckets and their counts."""

    language: int
    buckets: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A trained classifier. Logits are the mean embedding times ``head``, scaled by ``scale * subwords ** growth``."""

    languages: tuple[str, ...]
    alphabet: frozenset[int]
    embeddings: np.ndarray
    head: np.ndarray
    scale: float
    growth: float

    def predict(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's most likely language, its confidence, and whether the text contains a letter.

        Confidence is the calibrated probability times the fraction of letters seen in training,
        because softmax is overconfident on unseen scripts.
        """
        characters = Characters(texts)
        n_letters = characters.sum_per_text(
            characters.map(str.isalpha, np.uint8), np.int64
        )
        is_known = characters.map(
            lambda char: char.isalpha() and folded(char) in self.alphabet, np.uint8
        )
        known_fraction = characters.sum_per_text(is_known, np.int64) / np.maximum(
            n_letters, 1
        )

        vectors = np.zeros((len(is_known), self.embeddings.shape[1]), np.float32)
        subwords_per_position = np.zeros(len(is_known), np.uint8)
        for buckets in hash_subwords(characters, len(self.embeddings)):
            vectors[: len(buckets)] += self.embeddings.take(buckets, axis=0)
            subwords_per_position[: len(buckets)] += buckets > 0
        n_subwords = np.maximum(
            characters.sum_per_text(subwords_per_position, np.int64), 1
        )[:, None]
        logits = characters.sum_per_text(vectors, np.float32) / n_subwords @ self.head
        probabilities = _softmax(logits * self.scale * n_subwords**self.growth)

        labels = np.array(self.languages or (UNDETERMINED,), object)[
            probabilities.argmax(axis=1)
        ]
        return (
            np.where(n_letters > 0, labels, UNDETERMINED),
            probabilities.max(axis=1) * known_fraction,
            n_letters > 0,
        )


def hash_subwords(characters: Characters, n_buckets: int) -> Iterator[np.ndarray]:
    """For each subword length, yield the bucket of the subword starting at each position, or 0 if there is none.

    ``n_buckets`` must be a power of two.
    """
    codes = characters.map(
        lambda char: folded(char) if unicodedata.category(char)[0] in "LM" else 0,
        np.uint32,
    )
    hashes = np.zeros(len(codes) + 1, np.uint32)
    shift = 33 - n_buckets.bit_length()
    for offset in range(_MAX_SUBWORD_LENGTH):
        # Word boundaries are encoded as 0. A subword must contain a letter and may have boundaries only at its ends.
        if offset == 0:
            is_valid = codes > 0
        elif offset == 1:
            is_valid = is_valid[:-1] | is_valid[1:]
        else:
            is_valid = is_valid[:-1] & (codes[offset - 1 : -1] > 0)
        hashes = (hashes[:-1] + codes[offset:] + np.uint32(1)) * _HASH_MULTIPLIER
        yield (hashes >> shift) * is_valid


def fit(
    documents: Sequence[Sequence[TrainingExample]],
    languages: Sequence[str],
    alphabet: frozenset[int],
    settings: TrainingSettings,
) -> LanguageModel:
    """Train a model and calibrate it on a held-out split. Each document is a sequence of examples."""
    train_set = []
    calibration_set = []
    doc_counts = [0] * len(languages)
    for examples in documents:
        doc_counts[examples[0].language] += 1
        (
            train_set
            if doc_counts[examples[0].language] % _CALIBRATION_STRIDE
            else calibration_set
        ).extend(examples)
    embeddings, head = _train_sgd(train_set, max(len(languages), 1), settings)
    # With few languages, only a low-dimensional subspace affects the logits. Project the embeddings onto it.
    basis, head = np.linalg.qr(head)
    embeddings = embeddings @ basis
    return LanguageModel(
        tuple(languages),
        alphabet,
        embeddings,
        head,
        *_calibrate(calibration_set, embeddings, head),
    )


def _train_sgd(
    examples: list[TrainingExample], n_languages: int, settings: TrainingSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize cross-entropy using per-example SGD with linear learning rate decay."""
    rng = np.random.default_rng(settings.seed)
    embeddings = np.zeros((1 << settings.bucket_bits, settings.dimensions), np.float32)
    head = rng.normal(
        0, settings.dimensions**-0.5, (settings.dimensions, n_languages)
    ).astype(np.float32)
    indices = [
        idx for _ in range(settings.epochs) for idx in rng.permutation(len(examples))
    ]
    for step, idx in enumerate(indices):
        example = examples[idx]
        lr = settings.learning_rate * (1 - step / len(indices))
        weights = (example.counts / example.counts.sum()).astype(np.float32)
        vectors = embeddings.take(example.buckets, axis=0)
        mean_embedding = weights @ vectors
        logit_grad = _softmax(mean_embedding @ head)
        logit_grad[example.language] -= 1
        # Averaging shrinks the gradient for long texts, so divide by the norm to compensate.
        embeddings[example.buckets] = vectors - np.outer(
            weights / np.linalg.norm(weights), lr * (head @ logit_grad)
        )
        head -= lr * np.outer(mean_embedding, logit_grad)
    return embeddings, head


def _calibrate(
    examples: list[TrainingExample], embeddings: np.ndarray, head: np.ndarray
) -> tuple[float, float]:
    """Fit length-dependent temperature scaling, since mean pooling discards the text length.

    Targets are smoothed as in Platt scaling, so the scale stays finite on a perfectly classified sample.
    """
    if not examples:
        return 1.0, 0.0
    n_subwords = np.array([[example.counts.sum()] for example in examples])
    logits = (
        np.array([example.counts @ embeddings[example.buckets] for example in examples])
        / n_subwords
        @ head
    )
    smoothing = 1 / (len(examples) + 2)
    targets = np.eye(head.shape[1])[[example.language for example in examples]] * (
        1 - smoothing
    )
    targets += smoothing / head.shape[1]

    def loss(params: tuple[float, float]) -> float:
        scale, exponent = params
        return -np.sum(
            targets * np.log(_softmax(logits * scale * n_subwords**exponent) + 1e-300)
        )

    return min(
        itertools.product(
            np.geomspace(0.01, 10, 31).tolist(), np.linspace(0, 1, 11).tolist()
        ),
        key=loss,
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
