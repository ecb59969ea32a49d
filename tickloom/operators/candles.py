"""VWAP windows and OHLC candles.

Ticks are first reduced to *totals*: exact sums and extremes that can be added up again. Coarser
candles, sliding windows and streaming corrections all merge totals; only the last step divides.
Where prices have more than four places, ``fine_turnover`` holds what those further places add.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import format_iso, plus_seconds, window_start
from tickloom.functions.exact import (
    EXACT_PRICE_TYPE,
    PRICE_PLACES,
    as_doubles,
    double_to_decimal,
    combine_for_rounding,
    round_as_written,
    rounded_ratio,
    split_product,
)
from tickloom.functions.ordering import event_sort_key
from tickloom.operators.ticks import to_topic_messages, to_json_without_nulls
from tickloom.operators.timeline import Timeline, nearest_non_null, running_sum
from tickloom.settings import ARRIVAL_ORDER, EVENT_ORDER, REVISION_FIELD, WINDOW_SECONDS


def tick_total_aggs(fine_prices: bool = False) -> list[Column]:
    """Aggregates that reduce ticks to totals."""
    price, volume = F.col("price"), F.col("volume")
    terms = split_product(price, volume) if fine_prices else [price * volume]
    return [
        *(
            F.sum(term).alias(name)
            for name, term in zip(("turnover", "fine_turnover"), terms)
        ),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.sum(F.col("volume").cast("bigint")).alias("total_volume"),
        F.count("*").alias("tick_count"),
    ]


def merge_total_aggs() -> list[Column]:
    """Aggregates that add totals up."""
    return [
        F.sum("turnover").alias("turnover"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.sum("total_volume").alias("total_volume"),
        F.sum("tick_count").alias("tick_count"),
    ]


def tick_first_last_aggs() -> list[Column]:
    """Aggregates for a group's ``first_price`` and ``last_price``, and the positions of those ticks."""
    return _first_last_aggs(
        event_sort_key(EVENT_ORDER), "price", event_sort_key(EVENT_ORDER), "price"
    )


def merge_first_last_aggs() -> list[Column]:
    return _first_last_aggs(
        F.col("first_position"), "first_price", F.col("last_position"), "last_price"
    )


def _first_last_aggs(
    first: Column, first_price: str, last: Column, last_price: str
) -> list[Column]:
    """All four are of fixed width, so they are aggregated in a hash table and no tick is sorted."""
    return [
        F.min(first).alias("first_position"),
        F.min_by(first_price, first).alias("first_price"),
        F.max(last).alias("last_position"),
        F.max_by(last_price, last).alias("last_price"),
    ]


def finalize_turnover(totals: DataFrame) -> DataFrame:
    """Totals that are ready for :func:`vwap`, and no longer for adding up."""
    if "fine_turnover" not in totals.columns:
        return totals
    whole = combine_for_rounding(F.col("turnover"), F.col("fine_turnover"))
    return totals.withColumn("turnover", whole).drop("fine_turnover")


def vwap() -> Column:
    """Of totals: the volume-weighted mean price to four places, and 0 without volume."""
    return F.coalesce(
        rounded_ratio(F.col("turnover"), F.col("total_volume")), F.lit(0.0)
    )


def vwap_measures() -> list[Column | str]:
    """Of totals: the figures that a VWAP record states."""
    return [
        vwap().alias("vwap"),
        *as_doubles("high", "low"),
        "total_volume",
        "tick_count",
    ]


def compute_window_totals(
    ticks: DataFrame, seconds: int = WINDOW_SECONDS, *more: Column
) -> DataFrame:
    """Totals, and any ``more`` aggregates, per symbol and epoch-aligned window of event time."""
    start = window_start("event_ts", seconds).alias("window_start")
    fine_prices = ticks.schema["price"].dataType.scale > PRICE_PLACES
    return ticks.groupBy("symbol", start).agg(*tick_total_aggs(fine_prices), *more)


def merge_windows(totals: DataFrame, *more: Column) -> DataFrame:
    """Add up the totals that belong to one symbol and window."""
    fine = [
        F.sum(name).alias(name) for name in totals.columns if name == "fine_turnover"
    ]
    return totals.groupBy("symbol", "window_start").agg(
        *merge_total_aggs(), *fine, *more
    )


def explode_sliding_windows(
    steps: DataFrame, seconds: int, slide_seconds: int
) -> DataFrame:
    """Repeat the totals of each step of ``slide_seconds`` for every longer window that covers it."""
    if seconds % slide_seconds:
        raise ValueError("the window must be a whole number of slides")
    steps_back = F.sequence(
        F.lit(0), F.lit(slide_seconds - seconds), F.lit(-slide_seconds)
    )
    return (
        steps.withColumn("shift", F.explode(steps_back))
        .withColumn("window_start", plus_seconds("window_start", F.col("shift")))
        .drop("shift")
    )


def to_vwap_records(totals: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Window totals as finished VWAP rows."""
    end = plus_seconds("window_start", seconds).alias("window_end")
    return finalize_turnover(totals).select(
        "symbol", "window_start", end, *vwap_measures()
    )


def compute_windowed_vwap(ticks: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """VWAP, high, low, volume and tick count per symbol and tumbling window."""
    return to_vwap_records(compute_window_totals(ticks, seconds), seconds)


def to_vwap_messages(totals: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Window totals, with the greatest ``event_ts`` and ``received_at`` of their ticks, as JSON.

    A record is stamped with the time of its newest tick, not with the clock. It is then dated like
    its window, even when old ticks are replayed. Its revision is its number of ticks, which only grows.
    """
    fields = F.struct(
        "symbol",
        format_iso("window_start").alias("window_start"),
        format_iso(plus_seconds("window_start", seconds)).alias("window_end"),
        *vwap_measures(),
        F.lit(f"{seconds}s_vwap").alias("record_type"),
        format_iso("event_ts").alias("timestamp"),
        F.col("tick_count").alias(REVISION_FIELD),
    )
    rounded = totals.withColumns(
        {name: round_as_written(F.col(name)) for name in ("high", "low")}
    )
    return to_topic_messages(
        finalize_turnover(rounded), F.lit(None), to_json_without_nulls(fields)
    )


def drop_superseded_revisions(records: DataFrame) -> DataFrame:
    """VWAP records that add up: all fragments, but of a window's revisions only the newest."""
    if REVISION_FIELD not in records.columns:
        return records
    is_fragment = F.col(REVISION_FIELD).isNull()
    age = F.row_number().over(
        Window.partitionBy("symbol", "window_start").orderBy(F.desc(REVISION_FIELD))
    )
    newest = (
        records.filter(~is_fragment)
        .withColumn("_age", age)
        .filter(F.col("_age") == 1)
        .drop("_age")
    )
    return records.filter(is_fragment).union(newest)


def build_ohlc_candles(ticks: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Candles of several widths, in seconds, from one pass over the ticks."""
    finest = compute_window_totals(ticks, math.gcd(*widths), *tick_first_last_aggs())
    placements = (
        F.struct(
            F.lit(width).alias("width"),
            window_start("window_start", width).alias("start"),
        )
        for width in sorted(set(widths))
    )
    return (
        finest.select("*", F.inline(F.array(*placements)))
        .groupBy("width", "symbol", "start")
        .agg(*merge_total_aggs(), *merge_first_last_aggs())
        .select(
            F.col("width").alias("width_seconds"),
            "symbol",
            F.col("start").alias("window_start"),
            *ohlc_prices(),
            vwap().alias("vwap"),
            "total_volume",
            "tick_count",
        )
    )


def ohlc_prices() -> list[Column]:
    """Of totals with ends: open, high, low and close."""
    sources = {
        "open_price": "first_price",
        "high_price": "high",
        "low_price": "low",
        "close_price": "last_price",
    }
    return [
        F.col(source).cast("double").alias(name) for name, source in sources.items()
    ]


def build_arrival_fragments(
    ticks: DataFrame, seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """The VWAP records of a processor that keeps one open window per symbol.

    Such a processor closes its window whenever a tick of another one arrives, so disorder splits
    windows. Fragments are numbered from 1 per symbol, in arrival order.
    """
    start = window_start("event_ts", seconds).alias("window_start")
    ticks = ticks.select("symbol", *ARRIVAL_ORDER, "price", "volume", start)
    timeline = Timeline.fit(ticks, ["symbol"], ARRIVAL_ORDER)
    opens = (~F.col("window_start").eqNullSafe(F.col("open_window"))).cast("bigint")
    marked = timeline.before(
        ticks, open_window=nearest_non_null("window_start")
    ).withColumn("opens", opens)
    return (
        timeline.before(marked, opened=running_sum("opens"))
        .groupBy(
            "symbol",
            (F.col("opened") + F.col("opens")).alias("fragment_no"),
            "window_start",
        )
        .agg(*tick_total_aggs())
        .select("symbol", "fragment_no", "window_start", *vwap_measures())
    )


def merge_fragments(records: DataFrame) -> DataFrame:
    """One candle per symbol and window from published VWAP records, weighted by their volume.

    Records without a window start, a VWAP, or a volume and count of at least 0 are left out.
    Figures from 1e14 up are no prices and fit no decimal, so their share is added as a double.
    """
    is_complete = (
        F.col("window_start").isNotNull()
        & F.col("vwap").isNotNull()
        & (F.col("total_volume") >= 0)
        & (F.col("tick_count") >= 0)
    )
    price = F.col("price")
    volume = F.col("total_volume")
    coarse, fine = split_product(price, volume)
    totals = (
        drop_superseded_revisions(records.filter(is_complete))
        .withColumn("price", double_to_decimal(F.col("vwap"), EXACT_PRICE_TYPE))
        .groupBy("symbol", "window_start")
        .agg(
            F.count("*").alias("fragment_count"),
            F.sum(coarse).alias("turnover"),
            F.sum(fine).alias("fine_turnover"),
            F.sum(F.when(price.isNull(), F.col("vwap") * volume)).alias(
                "outsize_turnover"
            ),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.sum(volume).alias("total_volume"),
            F.sum("tick_count").alias("tick_count"),
        )
    )
    mean = round_as_written(
        vwap() + F.zeroifnull(F.try_divide("outsize_turnover", volume))
    ).alias("vwap")
    return finalize_turnover(totals).select(
        "symbol",
        "window_start",
        "fragment_count",
        mean,
        "high",
        "low",
        "total_volume",
        "tick_count",
    )


def reconcile(
    tick_records: DataFrame, published: DataFrame, seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """The windows in which published ticks and published VWAP records disagree.

    Both sides go through one aggregate, so there is no join for a busy window to overload.
    """
    seen = tick_records.select(
        "symbol",
        window_start("timestamp", seconds).alias("window_start"),
        F.lit(1).alias("seen_ticks"),
        F.col("volume").alias("seen_volume"),
    )
    stated = drop_superseded_revisions(
        published.filter(F.col("window_start").isNotNull())
    ).select(
        "symbol",
        "window_start",
        F.lit(1).alias("statements"),
        F.col("tick_count").alias("stated_ticks"),
        F.col("total_volume").alias("stated_volume"),
    )
    figures = ("seen_ticks", "stated_ticks", "seen_volume", "stated_volume")
    differ = (F.col("seen_ticks") != F.col("stated_ticks")) | (
        F.col("seen_volume") != F.col("stated_volume")
    )
    finding = (
        F.when(F.col("statements") == 0, "no_vwap")
        .when(F.col("seen_ticks") == 0, "no_ticks")
        .when(differ, "mismatch")
    )
    return (
        seen.unionByName(stated, allowMissingColumns=True)
        .groupBy("symbol", "window_start")
        .agg(
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("statements", *figures)
            )
        )
        .select("symbol", "window_start", finding.alias("finding"), *figures)
        .filter(F.col("finding").isNotNull())
    )
