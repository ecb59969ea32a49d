"""UTC date and window arithmetic, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MINUTE_SECONDS = 60
HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400

_ISO_WITH_OFFSET = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)\z"
)


def window_index(instant: Column | str, seconds: int) -> Column:
    """Return the index of the epoch-aligned tumbling window containing the timestamp."""
    return F.floor(F.unix_seconds(instant) / seconds)


def window_start(instant: Column | str, seconds: int) -> Column:
    """Return the start of the epoch-aligned tumbling window containing the timestamp."""
    return F.timestamp_seconds(window_index(instant, seconds) * seconds)


def plus_seconds(instant: Column | str, seconds: Column | int) -> Column:
    offset_micros = F.lit(seconds).cast("bigint") * MICROS_PER_SECOND
    return F.timestamp_micros(F.unix_micros(instant) + offset_micros)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def utc_date(instant: Column | str) -> Column:
    return F.date_from_unix_date(window_index(instant, DAY_SECONDS).cast("int"))


def utc_hour(instant: Column | str) -> Column:
    return F.pmod(window_index(instant, HOUR_SECONDS), F.lit(24)).cast("int")


def utc_minute(instant: Column | str) -> Column:
    return F.pmod(window_index(instant, MINUTE_SECONDS), F.lit(60)).cast("int")


def hour_label(instant: Column | str) -> Column:
    """Format the UTC hour as a chronologically sortable, path-safe string, e.g. ``2025-03-03T14``."""
    hour = F.lpad(utc_hour(instant).cast("string"), 2, "0")
    return F.concat(utc_date(instant).cast("string"), F.lit("T"), hour)


def parse_iso(text: Column) -> Column:
    """Parse an ISO-8601 timestamp with an offset or ``Z``. Return null for any other input."""
    return F.when(text.rlike(_ISO_WITH_OFFSET), text.try_cast("timestamp"))


def format_iso(instant: Column | str) -> Column:
    """Format a timestamp as ``YYYY-MM-DDThh:mm:ss.ffffff+00:00``, omitting the fraction if zero."""
    micros = F.unix_micros(instant)
    fraction = F.pmod(micros, F.lit(MICROS_PER_SECOND))
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    datetime_str = F.timestamp_add("MICROSECOND", micros - fraction, epoch).cast(
        "string"
    )
    fraction_str = F.when(fraction > 0, F.lpad(fraction.cast("string"), 6, "0"))
    iso_str = F.concat_ws(
        ".", F.replace(datetime_str, F.lit(" "), F.lit("T")), fraction_str
    )
    return F.when(micros.isNotNull(), F.concat(iso_str, F.lit("+00:00")))
