"""Tests for the corpus CLI. All texts and addresses are synthetic."""

import shlex

import pytest

from tests.comparing import collect_rows
from tests.llm.corpus import make_documents, generate_text, table
from tickloom.llm import cli
from tickloom.llm.url_filter import create_rule_table
from tickloom.llm.warc import read_warc

TEXTS = [
    generate_text(1, 60),
    generate_text(1, 60),
    generate_text(2, 60),
    "write to jo [at] example [dot] org",
]


@pytest.fixture
def run(spark, folder, monkeypatch):
    """Provide a CLI runner that expands ``@`` to the test directory and returns the output path."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    make_documents(
        spark, [(n, text, "north", "web") for n, text in enumerate(TEXTS)]
    ).write.parquet(str(folder / "docs"))

    def run_command(command, output="out"):
        cli.main(
            [
                arg.replace("@", str(folder))
                for arg in shlex.split(f"{command} --output @/{output}")
            ]
        )
        return str(folder / output)

    return run_command


def read_sorted_rows(spark, path, *columns):
    return sorted(collect_rows(spark.read.parquet(path), *columns))


def test_jobs_can_be_chained_and_do_not_overwrite_output(spark, folder, run):
    table(spark, "item_id long, text string", [(1, TEXTS[2])]).write.parquet(
        str(folder / "items")
    )
    run("dedup-documents --docs @/docs", "single")
    run("decontaminate --docs @/single --benchmark @/items", "clean")
    assert read_sorted_rows(spark, run("mask --docs @/clean"), "doc_id", "text") == [
        (0, TEXTS[0]),
        (3, "write to <EMAIL>"),
    ]
    mix_path = run(
        """mix --docs @/out --weights '{"web": 1}' --budget 1 --block-words 21""", "mix"
    )
    assert read_sorted_rows(spark, mix_path, "n_words") == [(21,)] * 3
    with pytest.raises(SystemExit):
        run("mask --docs @/docs")


def test_deduplicates_lines_across_batches(spark, folder, run):
    make_documents(spark, [(9, f"{TEXTS[2]}\nsomething new")]).write.parquet(
        str(folder / "later")
    )
    run("dedup-lines --docs @/docs --index @/lines", "first")
    assert read_sorted_rows(
        spark, run("dedup-lines --docs @/later --index @/lines"), "text"
    ) == [("something new",)]


@pytest.mark.parametrize(
    "job",
    [
        "languages --examples @/docs",
        "resample --labels @/labels",
        "judge --labels @/labels",
    ],
)
def test_model_jobs_score_every_document(spark, folder, run, job):
    table(spark, "doc_id long, quality int", [(0, 1), (3, 0)]).write.parquet(
        str(folder / "labels")
    )
    assert read_sorted_rows(spark, run(f"{job} --docs @/docs"), "doc_id") == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]


def test_url_filter_applies_stored_rules(spark, folder, run):
    pages = table(
        spark,
        "page_id long, url string, html string",
        [(1, "http://a.test/"), (2, "http://b.test/")],
    )
    pages.write.parquet(str(folder / "pages"))
    create_rule_table(spark, [("block", "a.test", "/")]).write.parquet(
        str(folder / "rules")
    )
    verdicts_path = run("judge-urls --pages @/pages --rules @/rules")
    assert read_sorted_rows(spark, verdicts_path, "page_id", "verdict") == [
        (1, "block"),
        (2, "allow"),
    ]


def test_url_filter_blocks_pages_that_redirect_to_blocked_urls(spark, folder, run):
    pages = table(
        spark,
        "page_id long, url string, html string",
        [(1, "http://b.test/"), (2, "http://c.test/")],
    )
    pages.write.parquet(str(folder / "pages"))
    create_rule_table(spark, [("block", "a.test", "/")]).write.parquet(
        str(folder / "rules")
    )
    redirects = [
        ("http://b.test/", "http://short.test/x"),
        ("http://short.test/x", "http://a.test/landing"),
    ]
    table(spark, "url string, target string", redirects).write.parquet(
        str(folder / "hops")
    )
    verdicts_path = run("judge-urls --pages @/pages --rules @/rules --redirects @/hops")
    assert read_sorted_rows(
        spark, verdicts_path, "page_id", "verdict", "blocked_by"
    ) == [(1, "block", "a.test/"), (2, "allow", None)]


def test_converts_arc_file(spark, folder, run):
    version_body = "1 0 test\nURL IP-address Archive-date Content-type Archive-length\n"
    version_block = f"filedesc://one.arc 0.0.0.0 19990101000000 text/plain {len(version_body)}\n{version_body}\n"
    (folder / "arc" / "one.arc").create_text(
        f"{version_block}http://a.test/ 192.0.2.1 19990101000000 text/plain 5\nhello\n"
    )
    assert any(
        b"hello" in row
        for row in collect_rows(read_warc(spark, run("convert-arc --archives @/arc")))
    )
