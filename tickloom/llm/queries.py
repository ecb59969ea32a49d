"""Predefined reports on the corpus tables. Each takes a Spark session and a data directory."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.columns import text_or_empty
from tickloom.llm.decontamination import flag_contaminated
from tickloom.llm.importance import resample_by_quality
from tickloom.llm.language import identify_languages, train_language_model
from tickloom.llm.line_dedup import dedup_lines
from tickloom.llm.mixing import plan_mixture, round_robin_weights
from tickloom.llm.personal_data import PII_KINDS, find_personal_data
from tickloom.llm.quality_rules import classify_quality
from tickloom.llm.simhash import find_near_duplicate_groups
from tickloom.llm.tables import BENCHMARK, DOCUMENTS, LABELS, PAGES
from tickloom.llm.url_filter import ALLOW, BLOCK, filter_urls, create_rule_table

SOURCE_WEIGHTS = (3, 1, 2)
URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)


def build_reference_sql(name: str) -> str:
    """Return the DuckDB query for the report columns that do not depend on a model or on sampling."""
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text()


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set for language identification."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts, and a digest of its deduplicated text."""
    deduped = dedup_lines(DOCUMENTS.read(spark, data_dir))
    return deduped.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in a mixture 1.5 times the size of the corpus."""
    return plan_mixture(
        DOCUMENTS.read(spark, data_dir), round_robin_weights(*SOURCE_WEIGHTS)
    ).usage()


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight relative to high-quality text, and whether it is sampled."""
    return resample_by_quality(
        DOCUMENTS.read(spark, data_dir), LABELS.read(spark, data_dir)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained without the holdout set."""
    docs = DOCUMENTS.read(spark, data_dir)
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed or blocked, based on the rule matching it or an alias."""
    return filter_urls(PAGES.read(spark, data_dir), create_rule_table(spark, URL_RULES))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base and learned quality rules."""
    classified = classify_quality(
        DOCUMENTS.read(spark, data_dir), LABELS.read(spark, data_dir)
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return classified.select(
        "doc_id", *count_columns, "base_failed", "kept", "failed_rule"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of unobfuscated PII per document, plus all spans, obfuscated or not."""

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(plain_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    plain_spans = F.filter("spans", lambda span: ~span.disguised)
    return find_personal_data(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, PII_KINDS),
        F.sha2(serialize_spans(plain_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size(plain_spans)).cast("long").alias("n_disguised"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        DOCUMENTS.read(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document contains a benchmark item, and the item with the highest coverage."""
    return flag_contaminated(
        DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )
