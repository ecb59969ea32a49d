"""Skew-resistant running aggregates over each key's ordered rows.

``Window.partitionBy("symbol")`` sorts a symbol's whole history in a single task. A
:class:`Timeline` instead range-partitions hot keys into slices of about equal size, using sampled
boundaries (``cuts``). A running aggregate is then the window result within the row's own slice,
combined with a carry value from the preceding slices. Carries come from a map-side aggregation with
at most one carry row per boundary, so the input rows are shuffled only once.

Boundaries use the full sort key, ids included, so a burst within one second, or even at a single
timestamp, can still be split. They affect only load balance, never results, and are constants in
the query plan, so a retried task sees the same rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.ordering import sort_key
from tickloom.operators.ranges import MAX_EXACT_DOUBLE_INT, with_range_number
from tickloom.session import get_task_slots

SLICE_ROWS_SETTING = "spark.tickloom.sliceRows"

# MAX_SLICES limits the collected boundaries, the broadcast carries and (times SAMPLES_PER_SLICE) the sample size.
MAX_SLICES = 50_000
SAMPLES_PER_SLICE = 20
_SLICES_PER_SLOT = 4
_MAX_SLICE_FRACTION = 0.2
_MIN_SLICE_ROWS = 1_000
_SMALL_SLICE_ROWS = 50_000
_LARGE_SLICE_ROWS = 2_000_000


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate that can be merged from per-slice partial results.

    Attributes:
        value: the expression to aggregate; nulls are ignored.
        aggregate: the aggregate function, applied over an ordered window.
        combine: merges the result within a slice with the carry from other slices.
        by_position: whether ``aggregate`` depends on the order of its input.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    by_position: bool = False


def nearest_non_null(value: Column | str) -> RunningAggregate:
    """Build an aggregate that returns the nearest non-null value, or null if there is none."""
    return RunningAggregate(
        _to_column(value), lambda v: F.last(v, ignorenulls=True), F.coalesce, True
    )


def running_sum(value: Column | str) -> RunningAggregate:
    """Build a running sum that is 0 if there are no values."""
    return RunningAggregate(
        _to_column(value),
        F.sum,
        lambda local, carry: F.zeroifnull(local) + F.zeroifnull(carry),
    )


def running_max(value: Column | str) -> RunningAggregate:
    """Build a running maximum that is null if there are no values."""
    return RunningAggregate(_to_column(value), F.max, F.greatest)


def running_min(value: Column | str) -> RunningAggregate:
    """Build a running minimum that is null if there are no values."""
    return RunningAggregate(_to_column(value), F.min, F.least)


@dataclass(frozen=True)
class Timeline:
    """A per-key row ordering, with the range boundaries that split hot keys into slices.

    Attributes:
        keys: non-null partition columns; empty to treat all rows as one group.
        order: non-null timestamp or integer columns that order a key's rows without ties.
        instants: the order columns that are timestamps.
        slice_rows: the target number of rows per slice.
        cuts: sorted slice boundaries, each a key hash followed by as many order values as needed.
        tasks: the number of shuffle partitions; ``None`` leaves that to the session.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    instants: frozenset[str]
    slice_rows: int
    cuts: tuple[tuple[int, ...], ...] = ()
    tasks: int | None = None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        slices: int | None = None,
        task_rows: int | None = None,
    ) -> Timeline:
        """Count the rows per key in ``df`` and sample boundaries if any key exceeds one slice.

        ``slices`` is the approximate number of slices for the whole input. By default it is derived
        from the row count and the cluster size.

        ``task_rows`` caps the average number of rows per task, and also the default slice size.
        Without it, Spark sizes tasks by compressed bytes.
        """
        counts = df.groupBy(*keys).count().agg(F.sum("count"), F.max("count")).first()
        row_count, max_key_rows = (count or 0 for count in counts)
        max_slice_rows = task_rows or _LARGE_SLICE_ROWS
        target_rows = (
            row_count / slices
            if slices
            else _default_slice_rows(df, row_count, max_slice_rows)
        )
        slice_rows = math.ceil(max(target_rows, row_count / MAX_SLICES, 1))
        timestamp_columns = frozenset(
            name for name, dtype in df.dtypes if dtype == "timestamp"
        )
        timeline = cls(
            tuple(keys), tuple(order), timestamp_columns & set(order), slice_rows
        )
        if task_rows and row_count > task_rows:
            num_tasks = max(
                math.ceil(row_count / task_rows), get_task_slots(df.sparkSession)
            )
            timeline = replace(timeline, tasks=num_tasks)
        if max_key_rows <= slice_rows:
            return timeline
        return replace(timeline, cuts=timeline._sample_cuts(df))

    @property
    def slice_column(self) -> str:
        """The name of the slice id column, with a hash suffix to avoid collisions between timelines."""
        return f"_slice_{abs(hash(self)):x}"

    def before(self, df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add one column per keyword argument, aggregated over all preceding rows of the same key.

        The result keeps the :attr:`slice_column` and its partitioning, so a subsequent scan does not
        shuffle the rows again.
        """
        return self._scan(df, aggregates, backwards=False)

    def after(self, df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Like :meth:`before`, but aggregate over all following rows of the same key."""
        return self._scan(df, aggregates, backwards=True)

    def around(self, df: DataFrame, name: str, value: str, radius: int) -> DataFrame:
        """Add an array column ``name`` with the ``value`` of each row and up to ``radius`` rows on each side.

        ``value`` must be non-null. Rows near a slice boundary use a second window over only the edge
        rows: at most ``4 * radius`` per slice. Both windows reuse the same shuffle.
        """
        if radius < 1:
            raise ValueError("a neighbourhood must reach at least one row to each side")

        def collect_neighbours(window: WindowSpec) -> Column:
            offsets = range(-radius, radius + 1)
            return F.array_compact(
                F.array(*(F.lead(value, offset).over(window) for offset in offsets))
            )

        def has_neighbours(n: int) -> Column:
            return (
                F.lag(value, n).over(slice_window).isNotNull()
                & F.lead(value, n).over(slice_window).isNotNull()
            )

        df = self.sliced(df)
        slice_window = self.within_slice()
        windowed_df = df.withColumn(name, collect_neighbours(slice_window))
        if not self.cuts:
            return windowed_df
        edge_df = df.withColumns(
            {
                "_is_inner": has_neighbours(radius),
                "_is_deep": has_neighbours(2 * radius),
            }
        ).filter("NOT _is_deep")
        key_window = Window.partitionBy(
            *self.keys, F.col(self.slice_column) < 0
        ).orderBy(*self.order)
        boundary_df = edge_df.withColumn(name, collect_neighbours(key_window)).filter(
            "NOT _is_inner"
        )
        interior_df = windowed_df.withColumn(
            "_is_inner", has_neighbours(radius)
        ).filter("_is_inner")
        return interior_df.select(windowed_df.columns).union(
            boundary_df.select(windowed_df.columns)
        )

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add the slice id column unless an earlier scan already added it."""
        return (
            df
            if self.slice_column in df.columns
            else self.locate(df, self.slice_column)
        )

    def dealt(self, df: DataFrame) -> DataFrame:
        """Repartition a sliced ``df`` into :attr:`tasks` partitions. Spark skips the shuffle if it is redundant."""
        if not self.tasks:
            return df
        # Without boundaries the slice id is a constant, which Spark drops from a window's partitioning.
        slice_key = [*self.keys, self.slice_column] if self.cuts else self.keys
        return df.repartition(self.tasks, *slice_key)

    def locate(self, df: DataFrame, name: str, **order_values: Column) -> DataFrame:
        """Add the slice id for each row's key at ``order_values``, which default to the row's own."""
        if not self.cuts:
            return df.withColumn(name, F.lit(0))
        position = self._position(**order_values)[: len(self.cuts[0])]
        return with_range_number(df, name, position, self.cuts)

    def of_cut_keys(self, df: DataFrame) -> DataFrame:
        """Filter to keys that span multiple slices, the only ones that need slice summaries."""
        key_hashes = ", ".join(
            map(str, sorted({boundary[0] for boundary in self.cuts}))
        )
        return (
            df.withColumn("_key", self._position()[0])
            .filter(f"_key IN ({key_hashes})")
            .drop("_key")
        )

    def within_slice(self, backwards: bool = False) -> WindowSpec:
        """Return an ordered window partitioned by key and slice."""
        direction = F.desc if backwards else F.asc
        return Window.partitionBy(*self.keys, self.slice_column).orderBy(
            *map(direction, self.order)
        )

    def across_slices(self, backwards: bool = False) -> WindowSpec:
        """Return a per-key window ordered by slice id, for use on the small set of slice summaries."""
        slice_id = F.col(self.slice_column)
        # With no keys, partition by an always-false expression to mark the single partition as intentional.
        partition_keys = self.keys or (slice_id < 0,)
        return Window.partitionBy(*partition_keys).orderBy(
            slice_id.desc() if backwards else slice_id.asc()
        )

    def with_carries(
        self,
        df: DataFrame,
        summary_df: DataFrame,
        carries: dict[str, Column],
        backwards: bool = False,
    ) -> DataFrame:
        """Compute ``carries`` over one summary row per slice and broadcast-join them to ``df``.

        Carries are null in a key's first slice. Each boundary adds only one slice with a predecessor,
        so at most ``MAX_SLICES`` rows are broadcast.
        """
        slice_key = [*self.keys, self.slice_column]
        carry_df = (
            summary_df.select(
                *slice_key,
                *(carry.alias(name) for name, carry in carries.items()),
                F.row_number().over(self.across_slices(backwards)).alias("_place"),
            )
            .filter(F.col("_place") > 1)
            .drop("_place")
        )
        return df.join(F.broadcast(carry_df), slice_key, "left")

    def _scan(
        self, df: DataFrame, aggregates: dict[str, RunningAggregate], backwards: bool
    ) -> DataFrame:
        df = self.sliced(df)
        preceding_rows = self.within_slice(backwards).rowsBetween(
            Window.unboundedPreceding, -1
        )
        partial_df = self.dealt(df).withColumns(
            {
                name: agg.aggregate(agg.value).over(preceding_rows)
                for name, agg in aggregates.items()
            }
        )
        if not self.cuts:
            return partial_df.withColumns(
                {
                    name: agg.combine(F.col(name), F.lit(None))
                    for name, agg in aggregates.items()
                }
            )

        summary_df = (
            self.of_cut_keys(df)
            .groupBy(*self.keys, self.slice_column)
            .agg(
                *(
                    self._summary(agg, backwards).alias(name)
                    for name, agg in aggregates.items()
                )
            )
        )
        preceding_slices = self.across_slices(backwards).rowsBetween(
            Window.unboundedPreceding, -1
        )
        carries = {
            f"_carry_{name}": agg.aggregate(F.col(name)).over(preceding_slices)
            for name, agg in aggregates.items()
        }
        combined_columns = {
            name: agg.combine(F.col(name), F.col(f"_carry_{name}"))
            for name, agg in aggregates.items()
        }
        joined_df = self.with_carries(partial_df, summary_df, carries, backwards)
        return joined_df.withColumns(combined_columns).drop(*carries)

    def _summary(self, agg: RunningAggregate, backwards: bool) -> Column:
        if not agg.by_position:
            return agg.aggregate(agg.value)
        select_by = F.min_by if backwards else F.max_by
        return select_by(
            agg.value, F.when(agg.value.isNotNull(), sort_key(*self._position()[1:]))
        )

    def _position(self, **order_values: Column) -> list[Column]:
        def to_bigint(name: str) -> Column:
            value = order_values.get(name, F.col(name))
            return (
                F.unix_micros(value) if name in self.instants else value.cast("bigint")
            )

        return [
            F.xxhash64(F.lit(0), *self.keys) % MAX_EXACT_DOUBLE_INT,
            *map(to_bigint, self.order),
        ]

    def _sample_cuts(self, df: DataFrame) -> tuple[tuple[int, ...], ...]:
        """Select evenly spaced boundaries from each key's sample, collecting only the boundaries to the driver."""
        step = min(SAMPLES_PER_SLICE, self.slice_rows)
        # Sample by hash so that the boundaries do not depend on the input partitioning.
        is_sampled = (
            F.pmod(F.xxhash64(*self._position()), F.lit(self.slice_rows)) < step
        )
        sample_df = df.filter(is_sampled).select(
            F.array(*self._position()).alias("place")
        )
        key_window = Window.partitionBy(F.slice("place", 1, 1)).orderBy("place")
        ranked_df = sample_df.withColumn("passed", F.row_number().over(key_window) - 1)
        boundary_df = ranked_df.filter(
            (F.col("passed") > 0) & (F.col("passed") % step == 0)
        )
        boundaries = sorted(
            tuple(row.place) for row in boundary_df.select("place").collect()
        )
        return _drop_boundary_tiebreakers(
            [b for b in boundaries if max(map(abs, b[:-1])) < MAX_EXACT_DOUBLE_INT][
                :MAX_SLICES
            ]
        )


def _drop_boundary_tiebreakers(
    boundaries: Sequence[tuple[int, ...]],
) -> tuple[tuple[int, ...], ...]:
    """Truncate boundaries to the key hash and first order value, unless that creates duplicates."""
    prefixes = tuple(boundary[:2] for boundary in boundaries)
    return prefixes if len(set(prefixes)) == len(boundaries) else tuple(boundaries)


def _default_slice_rows(df: DataFrame, row_count: int, max_slice_rows: int) -> float:
    """Return the configured slice size, or one that gives a few slices per task slot.

    The computed size is clamped to limit task overhead and keep any one slice from dominating.
    """
    spark = df.sparkSession
    configured = spark.conf.get(SLICE_ROWS_SETTING, None)
    if configured:
        return int(configured)
    target_rows = row_count / (get_task_slots(spark) * _SLICES_PER_SLOT)
    skew_limit = max(row_count * _MAX_SLICE_FRACTION, _MIN_SLICE_ROWS)
    return min(max(target_rows, _SMALL_SLICE_ROWS), max_slice_rows, skew_limit)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
