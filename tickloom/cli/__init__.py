"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from tickloom.cli.arguments import build_parser
from tickloom.jobs.full_run import RunAlreadyActive
from tickloom.jobs.intake import InvalidMessages
from tickloom.session import build_session

log = logging.getLogger("tickloom")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code: 1 if messages are invalid or a run is already active."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session(args.master, dict(args.conf))
    try:
        args.command(spark, args)
    except (InvalidMessages, RunAlreadyActive) as error:
        log.error("%s", error)
        return 1
    return 0
