"""Interpretable quality filtering: two fixed rules, then a decision list learned from labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.decision_list import (
    CoveringSettings,
    Rule,
    first_matching_rule,
    learn_rules,
)
from tickloom.llm.frames import sample_labels
from tickloom.llm.text_statistics import COUNT_COLUMNS, ratio_columns, text_statistics
from tickloom.storage import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_LABELS = 50_000


def fails_base_rules() -> Column:
    """Return whether a text is too short or consists mostly of repeated word trigrams."""
    n_words = F.col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def learn_quality_rules(
    statistics: DataFrame,
    labels: DataFrame,
    max_labels: int = MAX_LABELS,
    settings: CoveringSettings = CoveringSettings(),
) -> list[Rule]:
    """Learn rules to reject documents that have ``quality`` 0 but pass the base rules.

    Rules are fitted on a sample of at most ``max_labels`` labels. Null labels and labels for unknown
    documents are ignored. Returns no rules if there are no low-quality examples.
    """
    sample = F.broadcast(sample_labels(labels, "quality", max_labels, settings.seed))
    labelled = (
        statistics.select("doc_id", *COUNT_COLUMNS)
        .filter(~fails_base_rules())
        .join(sample, "doc_id")
    )
    example = F.struct(
        "quality", *(ratio.alias(name) for name, ratio in ratio_columns().items())
    )
    examples = (
        labelled.groupBy("doc_id")
        .agg(F.min(example).alias("example"))
        .select("doc_id", "example.*")
    )
    table = examples.toArrow().sort_by("doc_id")
    return learn_rules(
        {name: table[name].to_numpy() for name in ratio_columns()},
        table["quality"].to_numpy() == 0,
        settings,
    )


def apply_quality_rules(statistics: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``base_failed``, ``failed_rule`` (the first matching learned rule, or null) and ``kept``."""
    evaluated = statistics.withColumns(
        {
            "base_failed": fails_base_rules(),
            "failed_rule": first_matching_rule(rules, ratio_columns()),
        }
    )
    return evaluated.withColumn(
        "kept", ~F.col("base_failed") & F.col("failed_rule").isNull()
    )


def classify_quality(
    docs: DataFrame, labels: DataFrame, max_labels: int = MAX_LABELS
) -> DataFrame:
    """Compute text statistics once, learn rules from labelled documents, and classify all documents.

    Returns one row per input row, including duplicates and null ids, with the columns from
    :func:`text_statistics` and :func:`apply_quality_rules`. Null and empty texts have no words
    and fail the base rules. Other columns are ignored, and empty input produces empty output.
    """
    statistics = materialize(text_statistics(docs), "text-statistics")
    return apply_quality_rules(
        statistics, learn_quality_rules(statistics, labels, max_labels)
    )
