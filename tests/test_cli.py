"""End-to-end tests for the command-line interface."""

import json
import shlex

import pytest

from tests.comparing import assert_same_rows
from tests.samples import (
    after_open,
    day,
    with_arrival_defaults,
    make_tick_messages,
    make_tick,
    write_table,
)
from tickloom import cli
from tickloom.cli.commands import LIVE_TABLES
from tickloom.jobs.archive import RawArchive
from tickloom.jobs.full_run import RunJournal
from tickloom.sources.tables import LISTED_SYMBOLS, PRICE_STATE, RAW_TICKS
from tickloom.sources.topics import open_topic


@pytest.fixture
def run(spark, tmp_path, monkeypatch, capsys):
    """Publish three ticks and return a CLI runner that expands ``@`` to the test's temporary directory."""
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)

    def run_command(command, status=0):
        assert (
            cli.main([arg.replace("@", str(tmp_path)) for arg in shlex.split(command)])
            == status
        )
        return capsys.readouterr().out

    ticks = [
        make_tick(0, 100),
        make_tick(1, 104),
        make_tick(30, 104),
        make_tick(price=-1),
    ]
    write_table(tmp_path, RAW_TICKS, with_arrival_defaults(RAW_TICKS, ticks))
    write_table(tmp_path, LISTED_SYMBOLS, [{"symbol": "AAA", "sector": "Energy"}])
    publish_output = run_command(
        "publish --ticks @/raw_ticks.parquet --raw-topic @/raw --rejects @/rejects --delivery a"
    )
    assert json.loads(publish_output) == {"acknowledged": 3}
    return run_command


def test_individual_commands_run_pipeline_from_raw_topic_to_sql(run, spark, tmp_path):
    run(
        "process --raw-topic @/raw --topics @/topics --topic-names e v a --state @/state"
    )
    assert "|PRICE_SPIKE" in run(
        "notify --topics @/topics --topic-names e v a --state @/notified"
    )
    run("land --topics @/topics --topic-names e v a --landing @/landing")
    run(f"compact --landing @/landing --compacted @/compacted --date {day(0)}")
    counts = run(
        "curate --landing @/compacted --curated @/curated --symbols @/listed_symbols.parquet "
        f"--date {day(0)} --until {day(2)} --database stepwise"
    )
    assert {topic: count["valid"] for topic, count in json.loads(counts).items()} == {
        "enriched-ticks": 3,
        "vwap-ticks": 2,
        "alerts": 1,
    }
    assert set(
        json.loads(run("discover --curated @/curated --database stepwise")).values()
    ) == {"unchanged"}
    statement = "SELECT sector, vwap_usd FROM fact_vwap JOIN dim_symbols USING (symbol)"
    run(f"sql '{statement}' --curated @/curated --output @/answer")
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "answer")), [("Energy", 102), ("Energy", 104)]
    )

    run(
        f"curate --atomic --landing @/landing --curated @/atomic --symbols @/listed_symbols.parquet --date {day(0)}"
    )
    assert "|102.0" in run(f"sql '{statement}' --curated @/atomic")
    run("curate-new --landing @/landing --curated @/bookmarked")
    assert "|3 " in run(
        "sql 'SELECT tick_count FROM agg_daily_summary' --curated @/bookmarked"
    )
    run("land --strict --topics @/topics --topic-names e v a --landing @/strict")
    assert (
        sum(
            len(file.read_text().splitlines())
            for file in tmp_path.glob("strict/*/date=*/*.json")
        )
        == 6
    )


def test_full_run_is_rejected_until_active_run_is_stopped(run, spark, tmp_path):
    command = "run --raw-topic @/raw --symbols @/listed_symbols.parquet --root @/run --database whole"
    RunJournal(spark, str(tmp_path / "run")).begin()
    run(command, status=1)
    assert json.loads(run("stop --root @/run")) == {"stopped": True}
    run(f"{command} --price-move 0.05")
    assert json.loads(run("status --root @/run"))["run_state"] == "COMPLETED"
    assert (
        spark.table("whole.fact_tick_events").count() == 3
        and spark.table("whole.agg_alerts").isEmpty()
    )


def test_malformed_message_fails_strict_validation_but_is_archived(
    run, spark, tmp_path
):
    open_topic(spark, str(tmp_path / "raw")).publish(
        make_tick_messages(spark, "{", first_id=9), "b"
    )
    command = "validate --raw-topic @/raw --root @/validated --delivery a"
    run(f"{command} --strict", status=1)
    assert json.loads(run(command)) == {"malformed": 1}
    run("archive --raw-topic @/raw --archive @/archive")
    assert RawArchive(spark, str(tmp_path / "archive")).read().count() == 4


@pytest.mark.parametrize("table", LIVE_TABLES)
def test_track_maintains_live_table_from_raw_topic(run, table):
    assert "|AAA" in run(f"track {table} --raw-topic @/raw --state @/state")


def test_runs_builtin_query_by_name(run):
    assert "|102.0|" in run("query vwap_10s --data @")
    with pytest.raises(SystemExit):
        run("query no_such_query --data @")


def test_status_reports_feed_progress_and_last_prices(run, tmp_path):
    write_table(tmp_path, PRICE_STATE, [])
    table_args = "--ticks @/raw_ticks.parquet --prices @/price_state.parquet"
    run(
        f"feed {table_args} --raw-topic @/fed --root @/feed --bounds {after_open(2).isoformat()}"
    )
    feed_status = json.loads(run("status --root @/feed"))
    assert (
        feed_status["progress_pct"],
        feed_status["published_count"],
        feed_status["last_prices"],
    ) == (100, 3, {"AAA": 104})


def test_clean_reports_counts_by_verdict(run):
    counts = run("clean --ticks @/raw_ticks.parquet --root @/cleaned --delivery a")
    assert json.loads(counts) == {"kept": 2, "off_market": 1}
