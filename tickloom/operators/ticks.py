"""Row-level tick transformations: validation, mid price and spread enrichment, and JSON serialization."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import format_iso, utc_date
from tickloom.functions.exact import (
    BASIS_POINTS,
    PRICE_PLACES,
    try_price_units,
    ratio,
    rounded_ratio,
)
from tickloom.functions.json_text import append_members, to_single_line, replace_members

ENRICHED_RECORD_TYPE = "enriched_tick"
ENRICHMENT_FIELDS = ("mid_price", "spread_bps", "record_type", "ingested_at")
NUMERIC_FIELDS = ("price", "volume", "bid", "ask", "spread")

_HALF = Decimal("0.5")
# Lower bound that avoids log10(0) when both bid and ask are zero.
_TINY_QUOTE = 5e-324

# Matches payloads that cannot simply be appended to: those with a quoted number, a non-integer
# volume or an existing enrichment field. False positives are harmless.
_NEEDS_REWRITING = (
    rf'"(?:(?:{"|".join(NUMERIC_FIELDS)})"\s*+:\s*+"'
    r'|volume"\s*+:\s*+-?\d++[.eE]'
    rf'|(?:{"|".join(ENRICHMENT_FIELDS)})")'
)
# The pattern above would miss field names that contain these Unicode escapes.
_ESCAPED_LETTER = r"\\u00[5-7]"


def is_valid_tick() -> Column:
    """Check that a typed tick has a symbol, a timestamp, and a non-negative price and volume."""
    has_key_fields = (F.col("symbol") != "") & F.col("event_ts").isNotNull()
    return has_key_fields & (F.col("price") >= 0) & (F.col("volume") >= 0)


def filter_valid_ticks(ticks: DataFrame) -> DataFrame:
    return ticks.filter(is_valid_tick())


def filter_invalid_ticks(ticks: DataFrame) -> DataFrame:
    return ticks.filter(~is_valid_tick().eqNullSafe(True))


def filter_priced_ticks(ticks: DataFrame) -> DataFrame:
    """Keep valid ticks with a positive price, as required for calculating returns."""
    return filter_valid_ticks(ticks).filter(F.col("price") > 0)


def with_trade_date(ticks: DataFrame) -> DataFrame:
    return ticks.withColumn("trade_date", utc_date("event_ts"))


def has_valid_quote() -> Column:
    """Check that the bid is positive and does not exceed the ask."""
    return (F.col("bid") > 0) & (F.col("ask") >= F.col("bid"))


def quoted_spread_bps() -> Column:
    """Return the unrounded spread in basis points of the mid price, or null for invalid quotes."""
    bid, ask = F.col("bid"), F.col("ask")
    return F.when(has_valid_quote(), ratio(ask - bid, ask + bid) * (2 * BASIS_POINTS))


def enrich(ticks: DataFrame) -> DataFrame:
    """Add ``mid_price``, ``spread_bps`` and ``record_type``. All other columns pass through.

    A missing bid or ask defaults to the trade price. Both metrics are computed from the original
    digits and rounded only once. Typical quotes with up to four decimal places use fixed-point
    integer arithmetic; all others fall back to decimal arithmetic.
    """
    bid, ask = (F.coalesce(side, "price") for side in ("bid", "ask"))
    bid_units = F.col("_bid_units")
    ask_units = F.col("_ask_units")
    scaled = ticks.withColumns(
        {
            "_bid_units": try_price_units(bid.cast("double")),
            "_ask_units": try_price_units(ask.cast("double")),
        }
    )
    twice_mid = bid_units + ask_units
    is_fixed_point = twice_mid.isNotNull()
    mid = (
        F.signum(twice_mid) * F.shiftright(F.abs(twice_mid) + 1, 1) / 10**PRICE_PLACES
        + 0.0
    )
    are_decimals = all(
        dtype.startswith("decimal") for _, dtype in ticks.select(bid, ask).dtypes
    )
    decimal_cols = dict(
        zip(
            ("_bid_digits", "_ask_digits"),
            (bid, ask) if are_decimals else _rescale_quote(bid, ask),
        )
    )
    scaled = scaled.withColumns(
        {name: F.when(~is_fixed_point, side) for name, side in decimal_cols.items()}
    )
    spread_bps = F.when(is_fixed_point, _spread_bps(bid_units, ask_units)).otherwise(
        _spread_bps(*map(F.col, decimal_cols))
    )
    return scaled.withColumns(
        {
            "mid_price": F.when(is_fixed_point, mid).otherwise(_decimal_mid(bid, ask)),
            "spread_bps": spread_bps,
            "record_type": F.lit(ENRICHED_RECORD_TYPE),
        }
    ).drop("_bid_units", "_ask_units", *decimal_cols)


def _spread_bps(bid: Column, ask: Column) -> Column:
    return F.when(
        bid + ask > 0, rounded_ratio((ask - bid) * 2, bid + ask, per=BASIS_POINTS)
    ).otherwise(0.0)


def _decimal_mid(bid: Column, ask: Column) -> Column:
    """Compute the rounded mid price using decimal arithmetic.

    A bid or ask of 1e16 or more overflows the decimal type and falls back to doubles, which have no
    fractional digits to round at that magnitude.
    """
    exact_mid = (
        bid.try_cast("decimal(35,19)") + ask.try_cast("decimal(35,19)")
    ) * _HALF
    return F.coalesce(
        F.round(exact_mid, PRICE_PLACES).cast("double"),
        bid.cast("double") / 2 + ask.cast("double") / 2,
    )


def _rescale_quote(bid: Column, ask: Column) -> list[Column]:
    """Scale bid and ask by the same power of ten so that the larger has 17 integer digits.

    The exponent is adjusted in the string form to avoid precision loss. The relative spread is unchanged.
    """
    shift = 16 - F.floor(
        F.log10(F.greatest(F.abs(bid), F.abs(ask), F.lit(_TINY_QUOTE)))
    )

    def shift_exponent(text: Column) -> Column:
        exponent = (
            F.zeroifnull(F.split_part(text, F.lit("E"), F.lit(2)).try_cast("int"))
            + shift
        )
        return F.concat_ws("E", F.substring_index(text, "E", 1), exponent).try_cast(
            "decimal(27,9)"
        )

    return [F.zeroifnull(shift_exponent(side.cast("string"))) for side in (bid, ask)]


def enrich_messages(decoded: DataFrame) -> DataFrame:
    """Convert accepted raw messages to enriched messages.

    ``ENRICHMENT_FIELDS`` are added to the payload, overwriting fields of the same name. The tick's
    numeric fields are unquoted and the volume is truncated to an integer, because the enriched topic
    is read with a typed schema. All other fields, including unknown and nested ones, are kept verbatim.
    """
    raw_payload = F.col("payload")
    enriched = enrich(decoded).withColumns(
        {
            "ingested_at": format_iso(F.current_timestamp()),
            "payload": to_single_line(raw_payload),
        }
    )
    payload = F.when(
        raw_payload.rlike(_NEEDS_REWRITING) | raw_payload.rlike(_ESCAPED_LETTER),
        replace_members(
            raw_payload,
            to_json_without_nulls(F.struct(*NUMERIC_FIELDS, *ENRICHMENT_FIELDS)),
        ),
    ).otherwise(
        append_members(raw_payload, to_json_without_nulls(F.struct(*ENRICHMENT_FIELDS)))
    )
    return to_topic_messages(enriched, F.col("message_id"), payload)


def impute_missing_quotes(ticks: DataFrame) -> DataFrame:
    """Return the ticks that have a spread but lack a bid or ask, with the missing sides imputed.

    An imputed side is offset from the price by half the spread. ``rebuilt`` names the imputed sides.
    """
    bid_missing = F.col("bid").isNull()
    ask_missing = F.col("ask").isNull()
    price = F.col("price")
    half_spread = F.col("spread") * _HALF
    return ticks.filter(
        (F.col("spread") >= 0) & (bid_missing | ask_missing)
    ).withColumns(
        {
            "bid": F.coalesce("bid", F.round(price - half_spread, PRICE_PLACES)),
            "ask": F.coalesce("ask", F.round(price + half_spread, PRICE_PLACES)),
            "rebuilt": F.when(bid_missing & ask_missing, "both")
            .when(bid_missing, "bid")
            .otherwise("ask"),
        }
    )


def to_tick_messages(ticks: DataFrame) -> DataFrame:
    """Serialize typed ticks as raw JSON messages, omitting null fields."""
    fields = F.struct(
        "symbol", format_iso("event_ts").alias("timestamp"), *NUMERIC_FIELDS, "source"
    )
    return to_topic_messages(ticks, F.col("tick_id"), to_json_without_nulls(fields))


def to_json_without_nulls(fields: Column) -> Column:
    return F.to_json(fields, {"ignoreNullFields": "true"})


def to_topic_messages(df: DataFrame, message_id: Column, payload: Column) -> DataFrame:
    """Convert rows with ``symbol`` and ``received_at`` columns to topic messages keyed by symbol."""
    return df.select(
        message_id.cast("bigint").alias("message_id"),
        F.col("symbol").alias("message_key"),
        payload.alias("payload"),
        "received_at",
    )
