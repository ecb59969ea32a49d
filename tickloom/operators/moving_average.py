"""Exponential moving averages (EMAs) over full histories, using only window functions.

With decay ``d = 1 - weight``, the EMA before row ``i`` is the sum of ``x[k] * d**(i-1-k)`` over
the preceding rows. Here ``x`` is ``weight * value``, or the unweighted value for the row that seeds
the EMA. This equals a running sum of ``x[k] / d**k``, rescaled by ``d**(i-1)``. To keep these
powers within the range of a double, the sum restarts in blocks of a few thousand rows. Blocks are
long enough that older contributions underflow a double, so only the previous two to four blocks
need to be included.

Each weight has its own block size, and each larger size is a multiple of the smaller ones. The
windows for all weights therefore share one sort order, and adding a weight needs no extra sort.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.operators.timeline import Timeline

# Across one block a value decays by e**-600, about 1e-261.
_BLOCK_LOG_DECAY = 600
# With its temporary columns, a row takes hundreds of bytes in a task, far more than in the shuffle.
_TASK_ROWS = 250_000


@dataclass(frozen=True)
class _EmaSpec:
    name: str
    weight: float
    block_unit: int = 1

    @property
    def decay(self) -> float:
        return 1 - self.weight

    @property
    def longest_block(self) -> int:
        return max(1, int(_BLOCK_LOG_DECAY / -math.log(self.decay)))

    @property
    def block_rows(self) -> int:
        return self.longest_block // self.block_unit * self.block_unit

    @property
    def reach(self) -> int:
        """Lookback in rows, beyond which a value no longer contributes to the EMA."""
        return 2 * self.longest_block

    @property
    def block_ends(self) -> list[str]:
        """Names of the temporary columns forming a ring buffer of block-end sums within the lookback."""
        return [
            self.part(f"end{slot}")
            for slot in range(math.ceil(self.reach / self.block_rows))
        ]

    @property
    def turn(self) -> Column:
        """Index of the :attr:`block_ends` slot that the current row's block writes to."""
        return F.col(self.part("block")) % len(self.block_ends)

    def decay_over(self, num_rows: Column) -> Column:
        return F.pow(F.lit(self.decay), num_rows)

    def part(self, role: str) -> str:
        """Return the name of a temporary column for this EMA."""
        return f"_ema_{role}_{self.name}"


def build_ema_timeline(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> Timeline:
    """Build a timeline for EMAs where task count, rather than task size, grows with the input."""
    return Timeline.fit(df, keys, order_by, task_rows=_TASK_ROWS)


def with_prior_emas(
    df: DataFrame, timeline: Timeline, value: Column, weights: Mapping[str, float]
) -> DataFrame:
    """Add a column for each ``name: weight`` with the EMA of ``value`` over the preceding rows.

    ``value`` must be non-negative. Each key's EMA is seeded with its first positive value. Up to and
    including that row, the added ``average_started`` column is false and the prior EMA is the row's
    own value. Once seeded, an EMA stays positive regardless of how many zeros follow.
    """
    specs = _build_nested_ema_specs(weights)
    df = timeline.dealt(timeline.sliced(df)).withColumn(
        "_ema_value", value.cast("double")
    )
    current_value = F.col("_ema_value")

    slice_window = timeline.within_slice()
    numbered = df.withColumns(
        {
            "_ema_row": F.row_number().over(slice_window) - 1,
            "_ema_peak": F.max(current_value).over(
                slice_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        }
    )
    is_seeded = F.coalesce(
        (F.col("_ema_peak") > 0) | F.col("_ema_started_earlier"), F.lit(False)
    )
    ema_state = _with_slice_initial_state(numbered, df, timeline, specs)
    ema_state = ema_state.withColumn("average_started", is_seeded)
    block_ids = {
        spec.part("block"): F.floor(F.col("_ema_row") / spec.block_rows)
        for spec in specs
    }
    ema_state = ema_state.withColumns(block_ids)
    for depth, spec in enumerate(specs, start=1):
        ema_state = _with_block_sums(
            ema_state, _preceding_rows_window(timeline, list(block_ids), depth), spec
        )
    ema_state = _with_block_ends(
        ema_state, _preceding_rows_window(timeline, list(block_ids), 0), specs
    )

    specs_by_name = {spec.name: spec for spec in specs}
    prior_emas = {
        name: F.when(
            F.col("average_started"),
            F.greatest(_prior_ema(specs_by_name[name]), F.lit(sys.float_info.min)),
        ).otherwise(current_value)
        for name in weights
    }
    temp_columns = [name for name in ema_state.columns if name.startswith("_ema_")]
    return ema_state.withColumns(prior_emas).drop(*temp_columns)


def next_ema(prior: Column, value: Column, weight: float) -> Column:
    """Return the EMA updated with ``value``. The result always lies between ``prior`` and ``value``."""
    return prior + (value - prior) * weight


def _build_nested_ema_specs(weights: Mapping[str, float]) -> list[_EmaSpec]:
    """Build EMA specs from slowest to fastest decay, with each block size a multiple of the next."""
    specs: list[_EmaSpec] = []
    for name in sorted(weights, key=weights.get, reverse=True):
        specs.append(
            _EmaSpec(name, weights[name], specs[-1].block_rows if specs else 1)
        )
    return specs[::-1]


def _preceding_rows_window(
    timeline: Timeline, block_columns: list[str], depth: int
) -> WindowSpec:
    """Return a window over the slice's preceding rows that share the first ``depth`` block IDs.

    Every depth uses the slice's own sort order with the same column names, so Spark sorts only once.
    """
    return (
        Window.partitionBy(
            *timeline.keys, timeline.slice_column, *block_columns[:depth]
        )
        .orderBy(*block_columns[depth:], "_ema_row")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_block_sums(
    df: DataFrame, block_window: WindowSpec, spec: _EmaSpec
) -> DataFrame:
    """Add the current block's contribution to the EMA, both before each row and at the block's end."""
    scale_col, input_col, block_sum_col = map(spec.part, ("scale", "inflow", "near"))
    offset = F.col("_ema_row") % spec.block_rows
    weight = F.when(F.col("average_started"), spec.weight).otherwise(1.0)
    scaled_sum = F.zeroifnull(
        F.sum(F.col(input_col) / F.col(scale_col)).over(block_window)
    )
    end_sum = F.when(
        offset == spec.block_rows - 1,
        F.col(block_sum_col) * spec.decay + F.col(input_col),
    )
    return (
        df.withColumns(
            {
                scale_col: spec.decay_over(offset),
                input_col: F.col("_ema_value") * weight,
            }
        )
        .withColumn(block_sum_col, scaled_sum * (F.col(scale_col) / spec.decay))
        .withColumn(spec.part("end"), end_sum)
    )


def _with_block_ends(
    df: DataFrame, slice_window: WindowSpec, specs: list[_EmaSpec]
) -> DataFrame:
    """Forward-fill the block-end sum of each preceding block within each EMA's lookback."""
    end_sums = {
        name: F.last(F.when(spec.turn == slot, F.col(spec.part("end"))), True).over(
            slice_window
        )
        for spec in specs
        for slot, name in enumerate(spec.block_ends)
    }
    return df.withColumns(end_sums)


def _prior_ema(spec: _EmaSpec) -> Column:
    """Sum the decayed contributions of the current block, preceding blocks and preceding slices."""
    end_sums = [F.zeroifnull(name) for name in spec.block_ends]
    block_decay = spec.decay**spec.block_rows

    def sum_decayed_blocks(oldest_slot: int) -> Column:
        return reduce(
            lambda acc, x: x + acc * block_decay,
            end_sums[oldest_slot:] + end_sums[:oldest_slot],
        )

    from_blocks = F.coalesce(
        *(
            F.when(spec.turn == slot, sum_decayed_blocks(slot))
            for slot in range(len(end_sums))
        )
    )
    from_slices = F.when(
        F.col("_ema_row") < spec.reach,
        F.col(spec.part("carry")) * spec.decay_over(F.col("_ema_row")),
    )
    block_sum = F.col(spec.part("near"))
    scale = F.col(spec.part("scale"))
    return block_sum + from_blocks * scale + F.zeroifnull(from_slices)


def _with_slice_initial_state(
    numbered: DataFrame, df: DataFrame, timeline: Timeline, specs: list[_EmaSpec]
) -> DataFrame:
    """Add the EMA values at the start of each row's slice, and whether they were already seeded."""
    if not timeline.cuts:
        null_carries = {
            spec.part("carry"): F.lit(None).cast("double") for spec in specs
        }
        return numbered.withColumns(
            {"_ema_started_earlier": F.lit(False), **null_carries}
        )

    summary_window = timeline.across_slices()
    already_seeded = (
        F.count("first_age").over(
            summary_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        > 0
    )
    summaries = _summarize_slices(df, timeline, specs).withColumns(
        {
            "started_earlier": already_seeded,
            "end_row": F.sum("row_count").over(summary_window),
        }
    )
    summaries = summaries.withColumns(
        {spec.name: _ema_at_slice_end(timeline, spec) for spec in specs}
    )
    carries = {
        spec.part("carry"): F.lag(spec.name).over(summary_window) for spec in specs
    }
    return timeline.with_carries(
        numbered,
        summaries,
        {"_ema_started_earlier": F.col("started_earlier"), **carries},
    )


def _summarize_slices(
    df: DataFrame, timeline: Timeline, specs: list[_EmaSpec]
) -> DataFrame:
    """Compute each slice's row count, first positive value, and sums of values decayed to its last row."""
    value = F.col("_ema_value")
    age = F.col("_ema_age")
    positive_value_age = F.when(value > 0, age)
    decayed_sums = (
        F.sum(F.when(age < spec.reach, value * spec.decay_over(age))).alias(spec.name)
        for spec in specs
    )
    return (
        timeline.of_cut_keys(df)
        .withColumn(
            "_ema_age", F.row_number().over(timeline.within_slice(backwards=True)) - 1
        )
        .groupBy(*timeline.keys, timeline.slice_column)
        .agg(
            F.count("*").alias("row_count"),
            F.max(positive_value_age).alias("first_age"),
            F.max_by(value, positive_value_age).alias("first_value"),
            *decayed_sums,
        )
    )


def _ema_at_slice_end(timeline: Timeline, spec: _EmaSpec) -> Column:
    """Compute the EMA at the end of a slice from the summaries of all slices within the lookback."""
    seed_correction = F.when(
        ~F.col("started_earlier"),
        F.col("first_value") * spec.decay_over(F.col("first_age") + 1),
    )
    contribution = F.col(spec.name) * spec.weight + F.zeroifnull(seed_correction)
    lookback_window = (
        timeline.across_slices().orderBy("end_row").rangeBetween(-spec.reach, 0)
    )
    return F.aggregate(
        F.collect_list(F.struct("end_row", contribution.alias("inflow"))).over(
            lookback_window
        ),
        F.lit(0.0),
        lambda acc, summary: acc
        + summary.inflow * spec.decay_over(F.col("end_row") - summary.end_row),
    )
