"""Test queries against their reference SQL, where available, on stored tables, and check results on empty tables."""

import pytest

from tests.comparing import assert_matches_sql
from tests.harness import run_checks_concurrently
from tests.samples import write_table
from tickloom.plans.index import discover_queries
from tickloom.plans.statements import load_duckdb_statements
from tickloom.sources.tables import INPUT_TABLES

QUERIES = discover_queries()
STATEMENTS = load_duckdb_statements()


@pytest.fixture(scope="module")
def comparisons(request, spark, small_dir):
    def compare_with_sql(name):
        assert_matches_sql(QUERIES[name](spark, small_dir), STATEMENTS[name], small_dir)

    return run_checks_concurrently(request, compare_with_sql)


@pytest.fixture(scope="module")
def rows_from_nothing(request, spark, tmp_path_factory):
    empty_dir = tmp_path_factory.mktemp("empty")
    for table in INPUT_TABLES:
        write_table(empty_dir, table, [])
    return run_checks_concurrently(
        request, lambda name: QUERIES[name](spark, str(empty_dir)).collect()
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(name, comparisons):
    comparisons[name].result()


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(name, rows_from_nothing):
    rows = rows_from_nothing[name].result()
    if name == "landing_date_scan":
        assert rows and all(row.is_empty for row in rows)
    else:
        assert rows == []


def test_every_query_is_documented(pytestconfig):
    query_docs = (pytestconfig.rootpath / "docs/queries.md").read_text()
    assert [
        name
        for name, query in QUERIES.items()
        if f"`{name}`: {query.__doc__}" not in query_docs
    ] == []
