"""Baseline tick volume per symbol and day, computed by iterative outlier clipping."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.exact import ratio
from tickloom.operators.daily import DAY_KEY
from tickloom.operators.lookup import join_lookup
from tickloom.operators.ticks import with_trade_date
from tickloom.storage import materialize

# Up to this limit, Spark applies the per-group top-N filter map-side instead of shuffling all rows.
LEVELS_PER_PASS = 1_000

_WIDE_DECIMAL = "decimal(38,0)"


def compute_clipped_baseline(
    ticks: DataFrame, multiple: int = 5, levels_per_pass: int = LEVELS_PER_PASS
) -> DataFrame:
    """Remove all volumes of at least ``multiple`` times the mean, again and again.

    Clipping only ever removes from the top, and needs no more of the rest than its count and sum.
    So ticks are reduced to a histogram of volumes, and one pass plays as many clippings as a
    group's ``levels_per_pass`` highest volumes allow. Groups that are not finished by then go into
    another pass, without what they have lost, until all are.
    """
    if multiple < 2:
        raise ValueError("a multiple below 2 would remove the mean itself")
    histogram = materialize(
        with_trade_date(ticks.filter(F.col("volume") > 0))
        .groupBy(*DAY_KEY, "volume")
        .agg(F.count("*").alias("ticks"))
        .withColumns({"rounds": F.lit(0), "all_ticks": F.lit(None).cast("bigint")}),
        "volume-levels",
    )
    converged = []
    while True:
        group_states = materialize(
            _clip_top_levels(histogram, multiple, levels_per_pass), "clipping"
        )
        converged.append(group_states.filter(F.col("max_kept_volume").isNotNull()))
        unconverged = group_states.filter(F.col("max_kept_volume").isNull())
        if unconverged.isEmpty():
            break
        histogram = materialize(
            _filter_unclipped_levels(histogram, unconverged, multiple), "volume-levels"
        )

    return reduce(DataFrame.unionByName, converged).select(
        *DAY_KEY,
        "rounds",
        F.col("left_ticks").alias("kept_ticks"),
        (F.col("all_ticks") - F.col("left_ticks")).alias("removed_ticks"),
        ratio(F.col("left_volume"), F.col("left_ticks")).alias("baseline_volume"),
        "max_kept_volume",
    )


def _clip_top_levels(
    histogram: DataFrame, multiple: int, levels_per_pass: int
) -> DataFrame:
    """Return each group's clipping state after scanning its top volumes in descending order.

    ``left_*`` are the remaining totals, and ``basis_*`` are the totals at the start of the current
    round. ``max_kept_volume`` is set once a volume is not a spike against the recomputed mean.
    """
    volume_desc_window = Window.partitionBy(*DAY_KEY).orderBy(F.desc("volume"))
    top_levels = (
        histogram.withColumn("place", F.row_number().over(volume_desc_window))
        .filter(F.col("place") <= levels_per_pass)
        .groupBy(*DAY_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("volume", "ticks")), asc=False).alias(
                "top"
            )
        )
    )
    totals = histogram.groupBy(*DAY_KEY).agg(
        F.max("rounds").alias("rounds"),
        F.coalesce(F.max("all_ticks"), F.sum("ticks")).alias("all_ticks"),
        F.sum("ticks").alias("left_ticks"),
        F.sum(F.col("volume").cast(_WIDE_DECIMAL) * F.col("ticks")).alias(
            "left_volume"
        ),
    )

    def update_state(state: Column, level: Column) -> Column:
        clipped_state = state.withField(
            "left_ticks", state.left_ticks - level.ticks
        ).withField(
            "left_volume",
            state.left_volume - level.volume.cast(_WIDE_DECIMAL) * level.ticks,
        )
        next_round_state = (
            clipped_state.withField("rounds", state.rounds + 1)
            .withField("basis_ticks", state.left_ticks)
            .withField("basis_volume", state.left_volume)
        )
        return (
            F.when(state.max_kept_volume.isNotNull(), state)
            .when(
                _is_spike(
                    level.volume, state.basis_ticks, state.basis_volume, multiple
                ),
                clipped_state,
            )
            .when(
                _is_spike(level.volume, state.left_ticks, state.left_volume, multiple),
                next_round_state,
            )
            .otherwise(state.withField("max_kept_volume", level.volume))
        )

    initial_state = F.struct(
        "rounds",
        "left_ticks",
        "left_volume",
        F.lit(None).cast("bigint").alias("basis_ticks"),
        F.lit(None).cast(_WIDE_DECIMAL).alias("basis_volume"),
        F.lit(None).cast("bigint").alias("max_kept_volume"),
    )
    return (
        totals.join(top_levels, list(DAY_KEY))
        .select(
            *DAY_KEY,
            "all_ticks",
            F.aggregate("top", initial_state, update_state).alias("state"),
        )
        .select(*DAY_KEY, "all_ticks", "state.*")
    )


def _filter_unclipped_levels(
    histogram: DataFrame, unconverged: DataFrame, multiple: int
) -> DataFrame:
    """Return the volume levels of unconverged groups that are below the current round's cutoff."""
    return (
        join_lookup(
            histogram.drop("rounds", "all_ticks"), unconverged, DAY_KEY, "inner"
        )
        .filter(
            ~_is_spike(
                F.col("volume"), F.col("basis_ticks"), F.col("basis_volume"), multiple
            )
        )
        .select(*histogram.columns)
    )


def _is_spike(
    volume: Column, tick_count: Column, total_volume: Column, multiple: int
) -> Column:
    return volume.cast(_WIDE_DECIMAL) * tick_count >= total_volume * multiple
