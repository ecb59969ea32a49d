"""End-to-end tests for the corpus pipeline, using a corpus seeded with a test case for each stage."""

from collections import Counter

import corpus_pipeline
from tests.comparing import collect_rows
from tests.llm.corpus import (
    SYLLABLES,
    with_conflicting_columns,
    make_documents,
    generate_text,
    table,
)
from tickloom.llm.tables import BENCHMARK, DOCUMENTS
from tickloom.storage import write_and_read

FOOTER = "\n" + generate_text(900, 5)
QUESTION = generate_text(901, 30)


def write_input_tables(spark, folder, rows):
    make_documents(spark, rows).write.parquet(DOCUMENTS.location(str(folder)))
    table(spark, BENCHMARK.schema, [(1, QUESTION)]).write.parquet(
        BENCHMARK.location(str(folder))
    )


def test_each_stage_removes_expected_content(spark, folder):
    languages = list(SYLLABLES)
    sources = ("web", "books", None)
    long_text = generate_text(902, 20_000)
    clean_rows = [
        (
            n,
            generate_text(n, 60, languages[n % 3]) + FOOTER,
            languages[n % 3],
            sources[n // 30],
        )
        for n in range(90)
    ]
    injected_rows = [
        (100, None, "north", "web"),
        (101, "", None, None),
        (102, "совсем другой язык", None, "web"),
        (103, long_text, "north", "web"),
        (104, long_text + " skvor", "north", "books"),
        (105, f"{generate_text(903, 40)} {QUESTION}", "north", "web"),
        (None, generate_text(904, 60), None, "web"),
        clean_rows[7],
    ]
    write_input_tables(spark, folder, clean_rows + injected_rows)

    docs, removed_ids = DOCUMENTS.read(spark, str(folder)), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_id_counts = Counter(doc_id for (doc_id,) in collect_rows(docs, "doc_id"))
        docs = write_and_read(
            stage(spark, with_conflicting_columns(docs), str(folder)),
            str(folder / name),
        )
        assert docs.dtypes == DOCUMENTS.read(spark, str(folder)).dtypes
        removed_ids.append(
            set(
                input_id_counts
                - Counter(doc_id for (doc_id,) in collect_rows(docs, "doc_id"))
            )
        )
    assert removed_ids == [{100, 101, 102}, set(), {7, 104}, {105}]
    retained_rows = collect_rows(docs, "doc_id", "text", "n_chars")
    assert [doc_id for doc_id, text, _ in retained_rows if FOOTER in text] == [0]
    assert all(len(text) == n_chars for _, text, n_chars in retained_rows)

    blocks = collect_rows(
        corpus_pipeline.STAGES[-1][1](
            spark, with_conflicting_columns(docs), str(folder)
        ),
        "doc_ids",
        "n_words",
    )
    assert {doc_id for doc_ids, _ in blocks for doc_id in doc_ids} == {
        row[0] for row in retained_rows
    }
    assert (
        abs(
            sum(n_words for _, n_words in blocks)
            - 1.5 * sum(len(row[1].split()) for row in retained_rows)
        )
        <= 512
    )


def test_empty_corpus_produces_empty_mixture(spark, folder):
    write_input_tables(spark, folder, [])
    assert corpus_pipeline.run(spark, str(folder)).isEmpty()
