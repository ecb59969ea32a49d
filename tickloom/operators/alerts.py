"""Price and volume spike detection.

Detector state consists of two values per symbol: the previous price and the volume EMA.
Both are running values on a :class:`~tickloom.operators.timeline.Timeline`, so the same code
handles backtests in event-time order and micro-batches in arrival order, at any parallelism.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import format_iso, micros_between, utc_date
from tickloom.functions.exact import (
    FLOAT_TOLERANCE,
    PERCENT,
    PRICE_PLACES,
    moved_at_least,
    percent_change,
    round_with_tolerance,
)
from tickloom.operators.moving_average import (
    build_ema_timeline,
    next_ema,
    with_prior_emas,
)
from tickloom.operators.ticks import to_topic_messages, to_json_without_nulls
from tickloom.operators.timeline import Timeline, nearest_non_null
from tickloom.settings import (
    ARRIVAL_ORDER,
    DEFAULT_THRESHOLDS,
    EVENT_ORDER,
    PRICE_SPIKE,
    VOLUME_SPIKE,
    Thresholds,
)

# Schema of the alert detail fields. Fields that do not apply to an alert type are null.
ALERT_DETAILS = {
    "severity": "string",
    "threshold": "double",
    "prev_price": "double",
    "curr_price": "double",
    "pct_change": "double",
    "curr_volume": "bigint",
    "avg_volume": "double",
    "volume_ratio": "double",
}


def with_previous_price(
    ticks: DataFrame, timeline: Timeline | None = None
) -> DataFrame:
    """Add the price and timestamp of the symbol's previous tick, by default in event-time order."""
    timeline = timeline or Timeline.fit(ticks, ["symbol"], EVENT_ORDER)
    lagged = timeline.before(
        ticks,
        prev_price=nearest_non_null("price"),
        prev_ts=nearest_non_null("event_ts"),
    )
    return lagged.drop(timeline.slice_column)


def with_volume_average(
    ticks: DataFrame,
    weight: float = DEFAULT_THRESHOLDS.average_weight,
    timeline: Timeline | None = None,
    volume: str = "volume",
) -> DataFrame:
    """Add the symbol's volume EMA before and after each tick."""
    timeline = timeline or build_ema_timeline(ticks, ["symbol"], EVENT_ORDER)
    return (
        with_prior_emas(ticks, timeline, F.col(volume), {"prior_avg": weight})
        .withColumn("new_avg", next_ema(F.col("prior_avg"), F.col(volume), weight))
        .drop("average_started", timeline.slice_column)
    )


def with_detector_state(
    ticks: DataFrame,
    timeline: Timeline,
    weight: float = DEFAULT_THRESHOLDS.average_weight,
    volume: str = "volume",
) -> DataFrame:
    """Add the detector state (previous price and volume EMA) to each tick, in timeline order."""
    with_prev_price = timeline.before(ticks, prev_price=nearest_non_null("price"))
    return with_volume_average(with_prev_price, weight, timeline, volume)


def with_price_changes(ticks: DataFrame) -> DataFrame:
    """Add the absolute percent change, direction and elapsed time since the symbol's previous tick."""
    price = F.col("price")
    prev_price = F.col("prev_price")
    return with_previous_price(ticks).withColumns(
        {
            "pct_change": F.abs(percent_change(prev_price, price)),
            "direction": F.signum(price - prev_price).cast("int"),
            "gap_us": micros_between("prev_ts", "event_ts"),
        }
    )


def is_price_spike(price_move: float = DEFAULT_THRESHOLDS.price_move) -> Column:
    return moved_at_least(F.col("prev_price"), F.col("price"), price_move)


def is_volume_spike(multiple: float = DEFAULT_THRESHOLDS.volume_multiple) -> Column:
    return _volume_ratio() >= multiple - FLOAT_TOLERANCE


def detect_price_spikes(
    ticks: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return ticks whose price change from the previous tick, by event time, meets the threshold."""
    spikes = with_previous_price(ticks).filter(is_price_spike(thresholds.price_move))
    return spikes.withColumns(_price_details(thresholds))


def detect_volume_spikes(
    ticks: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return ticks whose ratio of volume to its prior EMA, by event time, meets the threshold."""
    with_ema = with_volume_average(ticks, thresholds.average_weight)
    spikes = with_ema.filter(is_volume_spike(thresholds.volume_multiple))
    return spikes.withColumns(_volume_details(thresholds))


def generate_alerts(
    ticks_with_state: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Generate up to two alerts per tick from the output of :func:`with_detector_state`."""
    has_price_spike = is_price_spike(thresholds.price_move)
    has_volume_spike = is_volume_spike(thresholds.volume_multiple)
    alerts = F.array(
        F.when(has_price_spike, _alert_struct(PRICE_SPIKE, _price_details(thresholds))),
        F.when(
            has_volume_spike, _alert_struct(VOLUME_SPIKE, _volume_details(thresholds))
        ),
    )
    return ticks_with_state.filter(has_price_spike | has_volume_spike).select(
        "tick_id",
        "symbol",
        "event_ts",
        "received_at",
        F.inline(F.array_compact(alerts)),
    )


def detect_alerts(
    ticks: DataFrame,
    order_by: Sequence[str] = EVENT_ORDER,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Detect price and volume spikes in a single pass over the ticks in the given order."""
    timeline = build_ema_timeline(ticks, ["symbol"], order_by)
    ticks_with_state = with_detector_state(ticks, timeline, thresholds.average_weight)
    return generate_alerts(ticks_with_state, thresholds)


def to_alert_messages(alerts: DataFrame) -> DataFrame:
    """Serialize alerts as JSON messages, omitting fields that do not apply to the alert type."""
    payload = F.struct(
        "alert_type",
        "symbol",
        format_iso("event_ts").alias("timestamp"),
        *ALERT_DETAILS,
    )
    return to_topic_messages(alerts, F.col("tick_id"), to_json_without_nulls(payload))


def diff_live_and_replay_alerts(
    ticks: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return alerts raised only in arrival order (``live``) or only in event-time order (``replay``)."""
    alert_key = ("tick_id", "alert_type", "symbol", "event_ts")
    live, replay = (
        detect_alerts(ticks, order_by, thresholds).select(
            *alert_key, F.lit(sign).alias("vote")
        )
        for order_by, sign in ((ARRIVAL_ORDER, 1), (EVENT_ORDER, -1))
    )
    return (
        live.unionByName(replay)
        .groupBy(*alert_key)
        .agg(F.sum("vote").alias("votes"))
        .filter(F.col("votes") != 0)
        .select(
            *alert_key,
            F.when(F.col("votes") > 0, "live").otherwise("replay").alias("raised_in"),
        )
    )


def sweep_thresholds(
    ticks: DataFrame, price_percents: Sequence[int], volume_multiples: Sequence[int]
) -> DataFrame:
    """Count the alerts each candidate threshold would raise, and the affected symbols, per date."""
    candidates = [
        *(
            (PRICE_SPIKE, threshold, is_price_spike(threshold / PERCENT))
            for threshold in price_percents
        ),
        *(
            (VOLUME_SPIKE, threshold, is_volume_spike(threshold))
            for threshold in volume_multiples
        ),
    ]
    alert_counts = (
        F.struct(
            F.lit(alert_type).alias("alert_type"),
            F.lit(threshold).alias("threshold"),
            F.count_if(condition).alias("alerts"),
        )
        for alert_type, threshold, condition in candidates
    )
    return (
        with_detector_state(ticks, build_ema_timeline(ticks, ["symbol"], EVENT_ORDER))
        .groupBy(utc_date("event_ts").alias("trade_date"), "symbol")
        .agg(F.array(*alert_counts).alias("outcomes"))
        .select("trade_date", F.inline_outer("outcomes"))
        .groupBy("trade_date", "alert_type", "threshold")
        .agg(
            F.sum("alerts").alias("alert_count"),
            F.count_if(F.col("alerts") > 0).alias("symbol_count"),
        )
    )


def evaluate_ema_weights(ticks: DataFrame, weight_percents: Sequence[int]) -> DataFrame:
    """Compute the mean absolute error of the next-volume forecast per symbol and EMA weight.

    ``is_best`` marks the smallest weight with the minimum error, within floating-point tolerance.
    """
    ema_columns = {
        percent: f"prior_{percent}" for percent in sorted(set(weight_percents))
    }
    timeline = build_ema_timeline(ticks, ["symbol"], EVENT_ORDER)
    weights = {name: percent / PERCENT for percent, name in ema_columns.items()}
    trials = (
        F.struct(
            F.lit(percent).alias("weight_pct"),
            F.avg(F.abs(F.col("volume") - F.col(name))).alias("mean_abs_error"),
        )
        for percent, name in ema_columns.items()
    )
    error_cutoff = F.array_min("trials.mean_abs_error") * (1 + FLOAT_TOLERANCE)
    best_trial = F.get(
        F.filter("trials", lambda trial: trial.mean_abs_error <= error_cutoff), 0
    )
    return (
        with_prior_emas(ticks, timeline, F.col("volume"), weights)
        .filter("average_started")
        .groupBy("symbol")
        .agg(F.count("*").alias("scored_ticks"), F.array(*trials).alias("trials"))
        .select(
            "symbol",
            "scored_ticks",
            best_trial.weight_pct.alias("best"),
            F.inline_outer("trials"),
        )
        .withColumn("is_best", F.col("weight_pct") == F.col("best"))
        .drop("best")
    )


def _volume_ratio() -> Column:
    return F.coalesce(F.try_divide(F.col("volume"), F.col("prior_avg")), F.lit(1.0))


def _price_details(thresholds: Thresholds) -> dict[str, Column]:
    price = F.col("price")
    prev_price = F.col("prev_price")
    return {
        "prev_price": F.round(prev_price, PRICE_PLACES).cast("double"),
        "curr_price": F.round(price, PRICE_PLACES).cast("double"),
        "pct_change": F.abs(percent_change(prev_price, price)),
        "threshold": F.lit(float(Decimal(str(thresholds.price_move)) * PERCENT)),
        "severity": F.when(is_price_spike(2 * thresholds.price_move), "HIGH").otherwise(
            "MEDIUM"
        ),
    }


def _volume_details(thresholds: Thresholds) -> dict[str, Column]:
    return {
        "curr_volume": F.col("volume").cast("bigint"),
        "avg_volume": round_with_tolerance(F.col("prior_avg"), 0),
        "volume_ratio": round_with_tolerance(_volume_ratio(), 2),
        "threshold": F.lit(float(thresholds.volume_multiple)),
        "severity": F.lit("MEDIUM"),
    }


def _alert_struct(alert_type: str, details: dict[str, Column]) -> Column:
    return F.struct(
        F.lit(alert_type).alias("alert_type"),
        *(
            details.get(name, F.lit(None)).cast(dtype).alias(name)
            for name, dtype in ALERT_DETAILS.items()
        ),
    )
