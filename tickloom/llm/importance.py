"""Select high-quality text by importance resampling (Xie et al., 2023).

Two bag-of-n-grams models are fitted, one on the target text and one on the raw corpus, using hashed
unigrams and bigrams of words and punctuation. A document's importance weight is its likelihood ratio
under the two models. Adding Gumbel noise to the log weights and taking the top k samples k documents
without replacement, in proportion to their weights.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import chunk_texts, apply_text_kernel, text_bytes
from tickloom.llm.columns import document_key, uniform
from tickloom.llm.frames import sample_labels
from tickloom.llm.tokens import tokenize
from tickloom.session import run_concurrently
from tickloom.storage import materialize

_QUANTILE_ERROR = 0.001


@dataclass(frozen=True)
class ResamplingSettings:
    """Importance resampling settings. Both models use ``2 ** bucket_bits`` hash buckets.

    ``prior_ngrams`` is the average pseudocount per bucket that smooths the target model towards the raw
    model, so a small target does not over-penalize unseen n-grams. Log weights are length-normalized:
    the mean log ratio over the whole text is scaled to ``scored_ngrams`` n-grams.
    """

    bucket_bits: int = 18
    prior_ngrams: float = 20.0
    scored_ngrams: int = 512
    seed: int = 0


def count_ngrams(docs: DataFrame, bucket_bits: int) -> np.ndarray:
    """Count the n-grams in each hash bucket across all texts. Each task emits one row per non-empty bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(1 << bucket_bits, np.int64)
        for texts in (
            chunk for batch in batches for chunk in chunk_texts(batch.column(0))
        ):
            np.add.at(totals, _ngram_buckets(texts, bucket_bits)[0], 1)
        nonzero_buckets = np.flatnonzero(totals)
        yield pa.record_batch(
            {"bucket": nonzero_buckets, "ngrams": totals[nonzero_buckets]}
        )

    partial_counts = docs.select(text_bytes().alias("text")).mapInArrow(
        count_partition, "bucket long, ngrams long"
    )
    aggregated = (
        partial_counts.groupBy("bucket").agg(F.sum("ngrams").alias("ngrams")).toArrow()
    )
    counts = np.zeros(1 << bucket_bits, np.int64)
    counts[aggregated["bucket"].to_numpy()] = aggregated["ngrams"].to_numpy()
    return counts


def log_ratios(
    target_counts: np.ndarray, raw_counts: np.ndarray, prior_ngrams: float
) -> np.ndarray:
    """Return the log ratio of smoothed target to raw probability for each bucket."""
    raw_probs = (raw_counts + 1) / (raw_counts + 1).sum()
    total_pseudocount = prior_ngrams * len(raw_counts)
    target_probs = (target_counts + total_pseudocount * raw_probs) / (
        target_counts.sum() + total_pseudocount
    )
    return np.log(target_probs / raw_probs)


def importance_resample(
    docs: DataFrame,
    target: DataFrame,
    share: float,
    settings: ResamplingSettings = ResamplingSettings(),
) -> DataFrame:
    """Sample a fraction (``share``) of ``docs``, weighted by similarity to the texts in ``target``.

    Returns ``doc_id``, ``log_weight``, ``priority`` (log weight plus noise) and ``kept`` for each row.
    Null or blank texts have a null weight and are neither counted nor kept. The noise is derived from
    the id (which may be null) and the text, so results are deterministic and duplicate rows are kept or
    dropped together, even if the sample then exceeds k. Sampling is uniform if there is no target text.
    Other columns are ignored, and empty input produces an empty result.
    """
    if not 0 <= share <= 1:
        raise ValueError("share must be between 0 and 1")
    count_jobs = (
        functools.partial(count_ngrams, texts, settings.bucket_bits)
        for texts in (target, docs)
    )
    ratios = log_ratios(
        *run_concurrently(docs.sparkSession, *count_jobs), settings.prior_ngrams
    )

    sums = apply_text_kernel(
        functools.partial(_sum_log_ratios, ratios, settings.bucket_bits),
        "total double, ngrams long",
    )
    scored = docs.select(
        "doc_id",
        uniform(settings.seed, document_key()).alias("chance"),
        sums.alias("sums"),
    )
    log_weight = F.try_divide("sums.total", "sums.ngrams") * settings.scored_ngrams
    priority = log_weight - F.log(-F.log("chance"))
    weights = scored.select(
        "doc_id", log_weight.alias("log_weight"), priority.alias("priority")
    )
    weights = materialize(weights, "weights")

    candidates = weights.select("priority").dropna()
    return weights.withColumn(
        "kept", is_in_top_k(candidates, "priority", round(share * candidates.count()))
    )


def resample_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = 100_000,
    settings: ResamplingSettings = ResamplingSettings(),
) -> DataFrame:
    """Run :func:`importance_resample`, targeting the documents with a ``quality`` of 1 in ``labels``.

    The target and sampling fraction come from a sample of at most ``max_labels`` labels. The fraction
    equals the positive label rate. If there are no labels, every text with a non-null weight is kept.
    """
    sample = materialize(
        sample_labels(labels, "quality", max_labels, settings.seed), "labels"
    )
    is_positive = F.col("quality") == 1
    positive_rate = sample.agg(
        F.coalesce(F.avg(is_positive.cast("double")), F.lit(1.0))
    ).first()[0]
    target = docs.select("doc_id", "text").join(
        F.broadcast(sample.filter(is_positive)), "doc_id", "semi"
    )
    return importance_resample(docs, target, positive_rate, settings)


def is_in_top_k(
    df: DataFrame, column: str, k: int, max_sorted: int = 100_000
) -> Column:
    """Build a predicate for values at least as large as the k-th largest, without a full sort.

    ``df`` should be materialized, and ``column`` must contain doubles. Approximate quantiles bound the
    k-th value, and exact counts give its rank within those bounds. Each pass retains under 1% of the
    rows, until at most ``max_sorted`` remain to be sorted.
    """
    value, n_rows = F.col(column), df.count()
    k = min(k, n_rows)
    if k <= 0:
        return F.lit(False)
    while n_rows > max_sorted:
        prob = 1 - k / n_rows
        margin = 2 * _QUANTILE_ERROR + 2 / n_rows
        low, high = df.approxQuantile(
            column, [max(prob - margin, 0.0), min(prob + margin, 1.0)], _QUANTILE_ERROR
        )
        in_range = (value > low) & (value < high)
        n_above, n_rows = df.agg(
            F.count_if(value >= high), F.count_if(in_range)
        ).first()
        if not n_above < k <= n_above + n_rows:
            return F.coalesce(value >= (high if k <= n_above else low), F.lit(False))
        df, k = df.filter(in_range), k - n_above
    return F.coalesce(
        value >= df.orderBy(value.desc()).limit(k).agg(F.min(value)).first()[0],
        F.lit(False),
    )


def _ngram_buckets(
    texts: list[bytes], bucket_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and text index of every unigram and bigram."""
    tokens = tokenize(texts, punctuation=True)
    starts, bigrams = tokens.windows(2)
    buckets = np.concatenate([tokens.hashes, bigrams]) >> (64 - bucket_bits)
    return buckets.view(np.int64), np.concatenate(
        [tokens.owners, tokens.owners[starts]]
    )


def _sum_log_ratios(
    ratios: np.ndarray, bucket_bits: int, texts: list[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    buckets, text_indices = _ngram_buckets(texts, bucket_bits)
    return np.bincount(text_indices, ratios[buckets], len(texts)), np.bincount(
        text_indices, minlength=len(texts)
    )
