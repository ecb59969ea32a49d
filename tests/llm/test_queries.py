"""Tests for the built-in report queries over the stored tables."""

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_matches_sql, run_sql
from tickloom.llm import queries
from tickloom.llm.tables import DOCUMENTS, LABELS


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.deduplicated_lines, "deduplicated_lines"),
        (queries.url_verdicts, "url_rules"),
        (queries.quality_verdicts, "text_statistics"),
        (queries.source_mix, "source_sizes"),
        (queries.benchmark_contamination, "verbatim_leaks"),
    ],
)
def test_report_matches_reference_sql(spark, medium_dir, query, statement):
    sql = queries.build_reference_sql(statement)
    assert_matches_sql(
        query(spark, medium_dir).select(run_sql(sql, medium_dir).column_names),
        sql,
        medium_dir,
        100,
    )


def test_language_accuracy_on_held_out_documents(spark, medium_dir):
    predictions_df = queries.document_languages(spark, medium_dir).join(
        DOCUMENTS.read(spark, medium_dir), "doc_id"
    )
    is_correct = (F.col("lang_pred") == F.col("lang")) & ~F.col("rejected")
    count, accuracy = (
        predictions_df.filter("held_out")
        .agg(F.count("*"), F.avg(is_correct.cast("int")))
        .first()
    )
    assert count > 200 and accuracy > 0.98


def test_quality_sample_agrees_with_labels(spark, medium_dir):
    predictions_df = queries.quality_sample(spark, medium_dir).join(
        LABELS.read(spark, medium_dir), "doc_id"
    )
    assert (
        predictions_df.agg(
            F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))
        ).first()[0]
        > 0.97
    )


def test_serialized_spans_match_counts_and_checksum(spark, medium_dir):
    report = queries.personal_data_spans(spark, medium_dir).filter("n_disguised = 0")
    counts_match = F.regexp_count("spans", F.lit(r"[a-z]+:\d+:\d+")) == F.expr(
        "n_email + n_ip + n_card + n_phone"
    )
    is_consistent = counts_match & (F.sha2("spans", 256) == F.col("base_sha256"))
    assert report.agg(F.bool_and(is_consistent), F.sum("n_email") > 0).first() == (
        True,
        True,
    )


def test_exact_duplicates_share_fingerprint_and_component(spark, medium_dir):
    rows = (
        queries.near_duplicates(spark, medium_dir)
        .join(DOCUMENTS.read(spark, medium_dir), "doc_id")
        .collect()
    )
    assert len({(row.text, row.fingerprint, row.component_id) for row in rows}) == len(
        {row.text for row in rows}
    )
    assert all(f"{int(row.fingerprint, 16):016x}" == row.fingerprint for row in rows)
    assert any(row.component_id < row.doc_id for row in rows)
