"""CLI option definitions and their mapping to subcommands."""

from __future__ import annotations

import argparse
import datetime as dt

from tickloom.cli import commands
from tickloom.jobs.archive import RETENTION_DAYS
from tickloom.operators.bad_prints import NEIGHBOURS
from tickloom.plans.index import discover_queries
from tickloom.settings import DEFAULT_THRESHOLDS, RESULT_TOPICS
from tickloom.sources.landing import RECORDS_PER_FILE
from tickloom.streaming.notifications import COOLDOWN_SECONDS

_REQUIRED_OPTIONS = {
    "--raw-topic": "the raw topic: a folder, or kafka://servers/name",
    "--topics": "where the result topics are: a folder, or kafka://servers",
    "--ticks": "Parquet table of typed ticks",
    "--prices": "Parquet table of the stored price of each symbol",
    "--symbols": "Parquet table of the listed symbols",
    "--data": "folder that holds the input tables",
    "--delivery": "a name for this delivery; repeating it writes nothing twice",
    "--rejects": "folder for the ticks that are not usable",
    "--state": "folder for the job's checkpoint and state; give the same one to resume",
    "--archive": "root of the raw archive",
    "--landing": "root of the landing zone",
    "--compacted": "root of the compacted landing zone",
    "--curated": "root of the curated tables",
    "--root": "folder for all that the job writes",
}
_OPTIONS = {
    **{
        name: {"required": True, "help": text}
        for name, text in _REQUIRED_OPTIONS.items()
    },
    "--topic-names": {
        "nargs": 3,
        "default": RESULT_TOPICS,
        "metavar": ("ENRICHED", "VWAP", "ALERTS"),
        "help": "other names for the result topics",
    },
    "--price-move": {
        "type": float,
        "default": DEFAULT_THRESHOLDS.price_move,
        "help": "fraction of the previous price that makes a spike (default: %(default)s)",
    },
    "--volume-multiple": {
        "type": float,
        "default": DEFAULT_THRESHOLDS.volume_multiple,
        "help": "multiple of the average volume that makes a spike (default: %(default)s)",
    },
    "--off-market": {
        "type": float,
        "default": DEFAULT_THRESHOLDS.price_move,
        "help": "fraction of the surrounding median that makes a bad print (default: %(default)s)",
    },
    "--neighbours": {
        "type": int,
        "default": NEIGHBOURS,
        "help": "ticks on each side (default: %(default)s)",
    },
    "--bounds": {
        "type": dt.datetime.fromisoformat,
        "nargs": "*",
        "default": (),
        "help": "arrival times at which a new round begins, such as 2025-03-10T00:00+00:00",
    },
    "--atomic": {
        "action": "store_true",
        "help": "publish builds through a manifest, as object stores need",
    },
    "--interval": {
        "type": float,
        "help": "seconds between batches; without it, catch up and stop",
    },
    "--records-per-file": {
        "type": int,
        "default": RECORDS_PER_FILE,
        "help": "default: %(default)s",
    },
    "--retention-days": {
        "type": int,
        "default": RETENTION_DAYS,
        "help": "default: %(default)s",
    },
    "--cooldown": {
        "type": int,
        "default": COOLDOWN_SECONDS,
        "help": "least seconds between notifications of one symbol and type (default: %(default)s)",
    },
    "--strict": {
        "action": "store_true",
        "help": "stop at invalid input, and do not set it aside",
    },
    "--date": {
        "type": dt.date.fromisoformat,
        "required": True,
        "help": "the UTC date, as YYYY-MM-DD",
    },
    "--until": {
        "type": dt.date.fromisoformat,
        "help": "the last date of a range that starts at --date",
    },
    "--database": {
        "default": "tickloom",
        "help": "where tables are registered (default: %(default)s)",
    },
    "--output": {"help": "write the whole result to this new folder, as Parquet"},
    "--show": {
        "type": int,
        "default": 20,
        "help": "rows to print without --output (default: %(default)s)",
    },
    "table": {"choices": list(commands.LIVE_TABLES)},
    "statement": {"help": "a statement that names curated tables, such as fact_vwap"},
    "name": {
        "choices": list(discover_queries()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
}

_THRESHOLD_OPTIONS = ("--price-move", "--volume-multiple")
_TOPIC_OPTIONS = ("--topics", "--topic-names")
_DATE_OPTIONS = ("--date", "--until")
_OUTPUT_OPTIONS = ("--output", "--show")
_COMMANDS = {
    commands.publish: ("--ticks", "--raw-topic", "--rejects", "--delivery"),
    commands.feed: ("--ticks", "--prices", "--raw-topic", "--root", "--bounds"),
    commands.clean: ("--ticks", "--root", "--delivery", "--neighbours", "--off-market"),
    commands.validate: ("--raw-topic", "--root", "--delivery", "--strict"),
    commands.process: (
        "--raw-topic",
        *_TOPIC_OPTIONS,
        "--state",
        *_THRESHOLD_OPTIONS,
        "--interval",
    ),
    commands.track: ("table", "--raw-topic", "--state", "--interval", *_OUTPUT_OPTIONS),
    commands.notify: (
        *_TOPIC_OPTIONS,
        "--state",
        "--cooldown",
        "--interval",
        *_OUTPUT_OPTIONS,
    ),
    commands.archive: (
        "--raw-topic",
        "--archive",
        "--retention-days",
        "--interval",
        "--database",
    ),
    commands.land: (
        *_TOPIC_OPTIONS,
        "--landing",
        "--records-per-file",
        "--interval",
        "--strict",
    ),
    commands.compact: ("--landing", "--compacted", *_DATE_OPTIONS),
    commands.curate: (
        "--landing",
        "--curated",
        "--symbols",
        *_DATE_OPTIONS,
        "--database",
        "--atomic",
    ),
    commands.curate_new: ("--landing", "--curated"),
    commands.discover: ("--curated", "--database"),
    commands.run: (
        "--raw-topic",
        "--symbols",
        "--root",
        "--database",
        *_THRESHOLD_OPTIONS,
        "--atomic",
    ),
    commands.status: ("--root", "--show"),
    commands.stop: ("--root",),
    commands.sql: ("statement", "--curated", *_OUTPUT_OPTIONS),
    commands.query: ("name", "--data", *_OUTPUT_OPTIONS),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Invoke the selected handler with ``args.command(spark, args)``."""
    parser = argparse.ArgumentParser(
        prog="tickloom", description="Market-tick jobs on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, options in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text}")
    return key, value
