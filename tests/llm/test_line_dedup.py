"""Tests for line-level deduplication and the persistent line index."""

from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import make_documents, get_executed_plan
from tickloom.llm.line_dedup import dedup_batch, dedup_lines
from tickloom.llm.line_index import LineIndex


def test_keeps_duplicate_lines_only_in_first_document(spark):
    lines = [f"line number {number}" for number in range(60_000)]
    cases = [
        # doc_id, input text, expected text, input line count, dropped line count
        (
            7,
            " \tSHARED long line\r\nits own line\nshared long line",
            "its own line",
            3,
            2,
        ),
        (
            -3,
            "shared long line\nshort\nshared long line",
            "shared long line\nshort\nshared long line",
            3,
            0,
        ),
        (8, "short\n123456789\n1234567890\n", "short\n123456789\n1234567890\n", 4, 0),
        (9, "123456789\n1234567890\n\n", "123456789\n\n", 4, 1),
        (10, "élan vital ici\n😀😀😀😀😀", "élan vital ici\n😀😀😀😀😀", 2, 0),
        (
            11,
            "Élan vital ici\néLAN VITAL ICI\n😀😀😀😀😀",
            "Élan vital ici\n😀😀😀😀😀",
            3,
            1,
        ),
        (12, None, None, 1, 0),
        (13, "", "", 1, 0),
        (14, "shared long line", "", 1, 1),
        (14, "shared long line", "", 1, 1),
        (14, "same id, other text", "same id, other text", 1, 0),
        (None, "shared long line", "shared long line", 1, 0),
        (15, "\n".join(lines[::2]), "\n".join(lines[::2]), 30_000, 0),
        (2**63 - 1, "\n".join(lines), "\n".join(lines[1::2]), 60_000, 30_000),
    ]
    docs = make_documents(spark, [case[:2] for case in cases]).withColumn(
        "n_lines", F.lit("stale")
    )
    deduplicated_df = dedup_lines(docs, batches=4)
    assert deduplicated_df.columns == [*docs.columns, "n_dropped"]
    actual = collect_rows(
        deduplicated_df, "doc_id", "text", "n_lines", "n_dropped", "key"
    )
    assert_same_rows(actual, [(case[0], *case[2:], "extra") for case in cases])


def test_index_persists_across_jobs_compactions_and_replayed_batches(spark, folder):
    def process_batch(doc_id, text):
        index = LineIndex(folder, runs_per_level=2, buckets=2)
        return (
            collect_rows(
                dedup_batch(make_documents(spark, [(doc_id, text)]), index), "text"
            )[0][0],
            index.levels,
        )

    assert process_batch(9, "the first line")[0] == "the first line"
    assert process_batch(1, "the first line\nthe second line")[0] == "the second line"
    replayed_text, levels = process_batch(1, "the first line\nthe second line")
    assert (replayed_text, list(map(len, levels))) == ("the second line", [1, 1])
    final_text, levels = process_batch(
        5, "the second line\nthe third line\nthe first line"
    )
    assert (final_text, list(map(len, levels))) == ("the third line", [0, 0, 1])
    assert spark.read.parquet(str(folder / levels[2][0])).count() == 3


def test_index_runs_are_joined_without_extra_shuffle_or_sort(spark, folder):
    lines = spark.range(0, 50, 1, 3).select(
        F.col("id").cast("string").cast("binary").alias("hash"), "id"
    )
    lines = lines.withColumnRenamed("id", "doc_id")
    index = LineIndex(folder)
    index.add(lines.filter("doc_id < 20"))
    index.add(lines.filter("doc_id >= 20"))
    plan = get_executed_plan(index.unseen(lines))
    assert (
        plan.count("SortMergeJoin"),
        plan.count("Exchange"),
        plan.count("Sort ["),
    ) == (2, 1, 1)
    assert not [
        table.name
        for table in spark.catalog.listTables()
        if table.name.startswith("line_run")
    ]
