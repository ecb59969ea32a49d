"""Strict parsing of JSON payloads against a fixed schema."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import parse_iso
from tickloom.functions.json_text import (
    STRICT_JSON_OPTIONS,
    ends_at_first_brace,
    is_json_object,
)

MALFORMED = "malformed"

# Populated by Spark's JSON parser on malformed input or a field type mismatch.
_CORRUPT_RECORD_COLUMN = "_trouble"
_DECIMAL_NOTATION = r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"


@dataclass(frozen=True)
class FieldType:
    """The Spark type that a field is parsed as, and the conversion applied to the parsed value.

    If ``from_text`` is set, a value of another type is parsed from its text instead of becoming null.
    """

    parsed_as: str
    convert: Callable[[Column], Column]
    from_text: Callable[[Column], Column] | None = None


def _finite_or_null(number: Column) -> Column:
    return F.when(F.abs(number) < float("inf"), number)


def _string_or_null(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def _parse_number(text: Column) -> Column:
    return F.when(
        text.rlike(_DECIMAL_NOTATION), _finite_or_null(text.try_cast("double"))
    )


def _parse_floored_number(text: Column) -> Column:
    """Going by the digits: as a double, 2.99999999999999999 would be 3."""
    number = _parse_number(text)
    decimal_value = F.regexp_replace(text, r"\.\d*+\z", ".0").try_cast("decimal(38,20)")
    return F.when(number < 0, F.floor(number)).when(
        number >= 0, F.floor(decimal_value).try_cast("bigint")
    )


TEXT = FieldType("variant", _string_or_null)
INSTANT = FieldType("string", parse_iso)
INTEGER = FieldType("bigint", lambda value: value)
NUMBER = FieldType("double", _finite_or_null)
NUMBER_MAYBE_QUOTED = FieldType("double", _finite_or_null, _parse_number)
FLOORED_MAYBE_QUOTED = FieldType("bigint", lambda value: value, _parse_floored_number)

RecordSchema = Mapping[str, FieldType]


def parse_payloads(df: DataFrame, schema: RecordSchema) -> DataFrame:
    """Parse the ``payload`` column, adding one column per ``schema`` field and an ``is_object`` flag.

    ``is_object`` is true if the payload is exactly one JSON object. A field is null if that flag is
    false, or if the field is missing or has the wrong JSON type. Field names are case-sensitive.

    Flat objects with the expected field types take the fast path and are parsed once. Other
    payloads are parsed again to distinguish malformed JSON from valid but atypical records.
    """
    payload = F.col("payload")
    record = F.col("_record")
    fallback_record = F.col("_texts")
    spark_types = {name: field_type.parsed_as for name, field_type in schema.items()}
    fallback_types = {
        name: "variant" for name, field_type in schema.items() if field_type.from_text
    }
    is_fast_path = (
        record.isNotNull()
        & record[_CORRUPT_RECORD_COLUMN].isNull()
        & ends_at_first_brace(payload)
    )

    def extract_field(name: str) -> Column:
        typed = schema[name].convert(record[name])
        if name in fallback_types:
            return F.when(fallback_record.isNull(), typed).otherwise(
                schema[name].from_text(fallback_record[name].try_cast("string"))
            )
        return typed

    parsed = df.withColumn("_record", _parse_json(payload, spark_types)).withColumns(
        {
            "is_object": F.when(is_fast_path, True).otherwise(is_json_object(payload)),
            "_texts": F.when(
                record[_CORRUPT_RECORD_COLUMN].isNotNull(),
                _parse_json(payload, fallback_types),
            ),
        }
    )
    fields = (
        F.when(F.col("is_object"), extract_field(name)).alias(name) for name in schema
    )
    # The inline generator blocks predicate pushdown, which would repeat the parse for each filter.
    return parsed.select(*df.columns, F.inline(F.array(F.struct("is_object", *fields))))


def _parse_json(payload: Column, spark_types: Mapping[str, str]) -> Column:
    ddl = ", ".join(
        f"`{name}` {dtype}"
        for name, dtype in {**spark_types, _CORRUPT_RECORD_COLUMN: "string"}.items()
    )
    return F.from_json(
        payload,
        ddl,
        {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN},
    )


def reject_reason(validation_rules: Mapping[str, Column]) -> Column:
    """Return ``malformed``, ``bad_<field>`` for the first failed rule, or null if the row is valid."""
    reason = F.when(~F.col("is_object"), MALFORMED)
    for field, is_valid in validation_rules.items():
        reason = reason.when(~F.coalesce(is_valid, F.lit(False)), f"bad_{field}")
    return reason


def filter_accepted(decoded: DataFrame) -> DataFrame:
    """Return the decoded rows that have no ``reject_reason``."""
    return decoded.filter(F.col("reject_reason").isNull()).drop("reject_reason")


def filter_rejected(decoded: DataFrame) -> DataFrame:
    """Return the decoded rows that have a ``reject_reason``."""
    return decoded.filter(F.col("reject_reason").isNotNull())
