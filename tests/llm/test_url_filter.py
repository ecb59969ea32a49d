"""Tests for URL allow/block rules and block propagation through aliases. All sites are fictional."""

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import with_conflicting_columns, table
from tickloom.llm.url_filter import filter_urls, create_rule_table
from tickloom.llm.urls import (
    normalize_url,
    extract_declared_aliases,
    extract_host,
    extract_path,
    resolve_url,
)

PAGES_SCHEMA = "page_id long, url string, html string"
RULES = [
    ("block", "bad.test", "/"),
    ("allow", "bad.test", "/fine"),
    ("allow", "Good.test", None),
    ("block", "tie.test", "/"),
    ("allow", "tie.test", "/"),
    (None, "x.test", "/"),
    ("block", None, "/"),
]


def make_canonical_link(url):
    return f'<link rel="canonical" href="{url}">'


def test_applies_rules_and_propagates_blocks_to_aliases_stopping_at_allow_rules(spark):
    cases = [
        # url, html, directly matching rule, verdict
        ("http://A.B.BAD.test/x", None, "bad.test/", "block"),
        ("http://bad.test/finery", "", "bad.test/fine", "allow"),
        ("http://notbad.test/x", "", None, "allow"),
        ("http://tie.test/", "", "tie.test/", "allow"),
        (
            "http://mirror.test/1",
            "x" * 2_000_000 + make_canonical_link("https://bad.test/uncrawled"),
            None,
            "block",
        ),
        (
            "http://mirror.test/a/2",
            '<META HTTP-EQUIV=Refresh CONTENT="0; URL=../1">',
            None,
            "block",
        ),
        ("https://www.mirror.test/a/2/?utm_source=feed#top", "", None, "block"),
        ("http://short.test/s", "", None, "block"),
        (
            "http://bad.test/lure",
            make_canonical_link("http://good.test/page"),
            "bad.test/",
            "block",
        ),
        (
            "http://good.test/page",
            make_canonical_link("http://bad.test/lure"),
            "good.test",
            "allow",
        ),
        (
            "http://innocent.test/",
            make_canonical_link("//good.test/page"),
            None,
            "allow",
        ),
        (
            "http://quoted.test/",
            f"<!-- {make_canonical_link('http://bad.test/x')} -->",
            None,
            "allow",
        ),
        ("bad.test/x", make_canonical_link("http://bad.test/x"), None, "allow"),
        (None, make_canonical_link("http://bad.test/x"), None, "allow"),
    ]
    rows = [(index or None, *case) for index, case in enumerate(cases)]
    redirects = [
        ("http://short.test/s", "http://hop.test/"),
        ("http://hop.test", "http://mirror.test/1"),
        (None, "/x"),
    ]
    verdicts_df = filter_urls(
        with_conflicting_columns(table(spark, PAGES_SCHEMA, rows + rows[:2])),
        create_rule_table(spark, RULES),
        table(spark, "url string, target string", redirects),
    )
    expected = [
        (page_id, rule, verdict, "bad.test/" if verdict == "block" else None)
        for page_id, *_, rule, verdict in rows
    ]
    assert_same_rows(
        verdicts_df.select("page_id", "rule", "verdict", "blocked_by"), expected
    )


def test_handles_empty_input_and_rejects_unknown_actions(spark):
    pages = table(spark, PAGES_SCHEMA, [])
    assert filter_urls(pages, create_rule_table(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="deny"):
        filter_urls(pages, create_rule_table(spark, [("deny", "x.test", "/")]))


def test_extracts_host_and_path_and_normalizes_url(spark):
    cases = [
        (
            "HTTP://WWW.Éx.Test:80/A/index.html?b=1&utm_x=2#c",
            "www.Éx.test:80",
            "/A/index.html",
            "Éx.test/A?b=1",
        ),
        (
            "s://me@h.test.?q=http://other.test/p",
            "me@h.test.",
            "",
            "h.test?q=http://other.test/p",
        ),
        (
            "http://h.test:8080/a/./b/../c#x?y",
            "h.test:8080",
            "/a/./b/../c",
            "h.test:8080/a/c",
        ),
        ("file:///etc", "", "/etc", None),
        ("no scheme", "", "", None),
        (None, "", "", None),
    ]
    url = F.col("url")
    assert (
        collect_rows(
            table(spark, "url string", cases).select(
                url, extract_host(url), extract_path(url), normalize_url(url)
            )
        )
        == cases
    )


def test_extracts_and_resolves_declared_aliases(spark):
    html = """<link href='c?x=1&amp;y=2' rel='alternate canonical'/><link rel=stylesheet href=canonical.css>
        <script>"<link rel=canonical href=/no>"</script><link\nrel=canonical href=?p=2>
        <meta content="5;url='/moved'" http-equiv="refresh"><meta http-equiv="refresh" content="30">"""
    resolved_aliases = F.transform(
        extract_declared_aliases(F.lit(html)),
        lambda alias: resolve_url(F.lit("http://h.test/a/b?q=/"), alias),
    )
    expected = [
        "http://h.test/a/c?x=1&y=2",
        "http://h.test/a/b?p=2",
        "http://h.test/moved",
    ]
    assert spark.range(1).select(resolved_aliases).first()[0] == expected
