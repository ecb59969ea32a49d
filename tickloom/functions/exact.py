"""Deterministic price arithmetic, independent of floating-point error and row order."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_PLACES = 4
PERCENT = 100
BASIS_POINTS = 10_000

# Fits any valid price with up to 18 decimal places.
EXACT_PRICE_TYPE = "decimal(32,18)"

# Distinct decimals with up to this many significant digits map to distinct doubles.
DOUBLE_DIGITS = 15

# A floating-point value within this tolerance of a threshold is treated as meeting it.
FLOAT_TOLERANCE = 1e-9

_QUOTIENT_ERROR = 1e-14
_MAX_EXACT_UNITS = 1e18


def decimal_literal(number: float) -> Column:
    """Build a decimal literal from ``str(number)``, so 0.02 is exact rather than the nearest double."""
    return F.lit(Decimal(str(number)))


def as_doubles(*names: str) -> list[Column]:
    """Cast the given columns to double, preserving their names."""
    return [F.col(name).cast("double").alias(name) for name in names]


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def rounded_ratio(
    numerator: Column, denominator: Column, *, per: int = 1, places: int = PRICE_PLACES
) -> Column:
    """Return ``numerator / denominator * per`` rounded half away from zero, or null on division by 0.

    Both operands must be decimals or integers, and ``per`` a power of ten. Decimal division is
    slow and would round twice, so the quotient is computed in doubles. Exact integer division is
    used only when the result is within floating-point error of a rounding tie.
    """
    scale_factor = per * 10**places
    quotient = ratio(numerator, denominator)
    units = F.abs(quotient) * scale_factor
    nearest = F.rint(units)
    is_near_tie = 0.5 - F.abs(units - nearest) <= units * _QUOTIENT_ERROR

    half_unit = F.abs(denominator) * F.lit(Decimal(1) / (2 * scale_factor))
    exact_units = F.shiftright(
        F.call_function("div", F.abs(numerator), half_unit) + 1, 1
    )

    rounded = F.when(is_near_tie & (units < _MAX_EXACT_UNITS), exact_units).otherwise(
        nearest
    )
    # Adding 0.0 normalizes -0.0 to 0.0.
    return F.signum(quotient) * rounded / 10**places + 0.0


def split_product(price: Column, volume: Column) -> tuple[Column, Column]:
    """Split ``price * volume`` into exact terms for the price floored to four places and its remainder.

    For an ``EXACT_PRICE_TYPE`` price, the full product would exceed the maximum decimal precision.
    """
    floored_price = F.floor(price, F.lit(PRICE_PLACES))
    decimal_volume = volume.cast("decimal(19,0)")
    return (
        floored_price * decimal_volume,
        (price - floored_price).cast("decimal(18,18)") * decimal_volume,
    )


def combine_for_rounding(floored_sum: Column, remainder_sum: Column) -> Column:
    """Combine summed :func:`split_product` terms, preserving rounding after division by an integer.

    The quotient can be a rounding tie at four decimal places only if the total has at most five.
    Beyond that, it only matters whether any digit is nonzero, which a sticky sixth digit records.
    """
    truncated_remainder = F.floor(remainder_sum, F.lit(PRICE_PLACES + 1))
    sticky_digit = F.when(
        remainder_sum > truncated_remainder, F.lit(Decimal(1).scaleb(-PRICE_PLACES - 2))
    ).otherwise(0)
    return floored_sum + F.zeroifnull(truncated_remainder) + sticky_digit


def percent_change(old: Column, new: Column) -> Column:
    """Return the signed percent change from ``old``, rounded to four places, or null if ``old`` is 0."""
    return rounded_ratio(new - old, old, per=PERCENT)


def moved_at_least(old: Column, new: Column, fraction: float) -> Column:
    """Check with exact arithmetic that ``old`` is positive and ``abs(new - old) >= old * fraction``."""
    return (old > 0) & (F.abs(new - old) >= old * decimal_literal(fraction))


def log_return(old: Column, new: Column) -> Column:
    """Return ``ln(new / old)`` for prices with four decimal places. Equal ratios give identical doubles."""
    return F.log(ratio(price_units(new), price_units(old)))


def price_units(price: Column) -> Column:
    """Convert a decimal price of scale 4 to an integer number of ten-thousandths."""
    return (price * 10**PRICE_PLACES).cast("bigint")


def try_price_units(number: Column) -> Column:
    """Return :func:`price_units` for a double with at most four decimal places, otherwise null."""
    units = F.rint(number * 10**PRICE_PLACES)
    is_exact = (units / 10**PRICE_PLACES == number) & (F.abs(units) < 10**DOUBLE_DIGITS)
    return F.when(is_exact, units.try_cast("bigint"))


def double_to_decimal(number: Column, decimal_type: str) -> Column:
    """Convert a double to the decimal matching its string representation, or null if it does not fit.

    Spark's cast formats the double as a string. Prices with up to four decimal places skip that step.
    """
    fast_path = try_price_units(number) * F.lit(Decimal(1).scaleb(-PRICE_PLACES))
    return F.coalesce(fast_path.try_cast(decimal_type), number.try_cast(decimal_type))


def round_as_written(number: Column) -> Column:
    """Round a double half away from zero to four places, based on its decimal string representation."""
    return F.when(
        try_price_units(number).isNull(), F.round(number, PRICE_PLACES)
    ).otherwise(number + 0.0)


def round_with_tolerance(value: Column, places: int) -> Column:
    """Round a computed, non-negative double half up, treating near-ties within ``FLOAT_TOLERANCE`` as ties."""
    return F.round(value + FLOAT_TOLERANCE, places)
