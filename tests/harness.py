"""Running queries under chosen settings, side by side, and with failures put in their way."""

from __future__ import annotations

import re
import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.operators.timeline import SLICE_ROWS_SETTING
from tickloom.sources.replay import StartJob
from tickloom.storage import SharedPath
from tickloom.streaming.runner import await_termination

# Cuts even a few hundred rows the way a cluster cuts billions.
SMALL_SLICE_CONF = {SLICE_ROWS_SETTING: "25"}

_MAX_CONCURRENT_QUERIES = 6


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_checks_concurrently(
    request: pytest.FixtureRequest, check: Callable[[str], object]
) -> dict[str, Future]:
    """The outcome of ``check`` for each ``name`` among the selected tests that use this fixture.

    On small tables a query mostly waits for its planning, so several at once finish far sooner.
    """
    names = {
        test.callspec.params["name"]
        for test in request.session.items
        if test.module is request.module and request.fixturename in test.fixturenames
    }
    with ThreadPoolExecutor(_MAX_CONCURRENT_QUERIES) as pool:
        return {name: pool.submit(check, name) for name in sorted(names)}


class InjectedCrash(Exception):
    """Stands for the death of the job's process."""


class CrashInjector:
    """Makes jobs die just after a rename, which is how every sink commits.

    Each sink dies once after each kind of rename, at its ``nth`` rename of that kind: when a
    delivery is staged, when a file of it is moved into place, and when a manifest is published.
    """

    def __init__(self, patch: pytest.MonkeyPatch, nth: int) -> None:
        self.count = 0
        seen = Counter()
        lock = threading.Lock()
        move = SharedPath.move_to

        def move_and_die(source: SharedPath, target: SharedPath) -> None:
            move(source, target)
            kind = re.match(
                r".*/(_deliveries/draft|_deliveries|_versions)", str(source)
            )
            if kind:
                with lock:
                    seen[kind[0]] += 1
                    if seen[kind[0]] == nth:
                        self.count += 1
                        raise InjectedCrash(kind[0])

        patch.setattr(SharedPath, "move_to", move_and_die)


def restart_on_crash(start: StartJob) -> StartJob:
    """A start function that starts the job anew after each injected crash, until it gets through."""

    def start_until_done(stream: DataFrame) -> StreamingQuery:
        while True:
            try:
                return await_termination(start(stream))
            except StreamingQueryException as failure:
                if InjectedCrash.__name__ not in str(failure):
                    raise

    return start_until_done
