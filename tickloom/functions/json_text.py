"""Column functions for inspecting and editing JSON object strings.

The editing functions expect input that has passed :func:`is_json_object`. They operate on the raw
text instead of parsing and re-serializing it, so unmodified values keep their original formatting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_STRING = f'"{_STRING_BODY}"'
_UP_TO_COMMA = f'(?:{_STRING}|[^",]++)++'
_WHITE_SPACE = " \t\r\n"

# Maps the first character of a value to its JSON type. Any other character starts a number.
_TYPE_BY_FIRST_CHARACTER = {
    "'": "string",
    "t": "boolean",
    "f": "boolean",
    "[": "array",
    "{": "object",
}


def is_json_object(text: Column) -> Column:
    """Return whether the text is exactly one standard JSON object, or false for null input.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped
    in an array followed by a sentinel holding its hash. The sentinel must be the second and last element.
    """
    text_hash = F.xxhash64(text).cast("string")
    wrapped = F.concat(
        F.lit("["), text, F.lit(',{"_end_seal":"'), text_hash, F.lit('"}]')
    )
    trailing_elements = F.slice(
        F.from_json(wrapped, "array<struct<_end_seal string>>", STRICT_JSON_OPTIONS),
        2,
        2,
    )
    return trailing_elements.eqNullSafe(
        F.array(F.struct(text_hash.alias("_end_seal")))
    ) & text.rlike(r"\A\s*+\{")


def ends_at_first_brace(text: Column) -> Column:
    """Return whether the text ends at its first closing brace, which rules out trailing content."""
    return text.endswith("}") & ~_drop_last_bytes(text, F.lit(1)).contains("}")


def to_single_line(text: Column) -> Column:
    """Replace line breaks with spaces. This is safe because JSON only allows them between tokens."""
    has_line_breaks = text.contains("\n") | text.contains("\r")
    return F.when(has_line_breaks, F.translate(text, "\n\r", "  ")).otherwise(text)


def append_members(text: Column, additions: Column) -> Column:
    """Append the members of ``additions``, which must be ``to_json`` output, to a JSON object.

    Both objects must be non-empty and should have no keys in common.
    """
    unclosed = _drop_last_bytes(
        text, F.octet_length(F.substring_index(text, "}", -1)) + 1
    )
    return F.concat(unclosed, F.lit(","), F.substr(additions, F.lit(2)))


def replace_members(text: Column, additions: Column) -> Column:
    """Merge two JSON objects, with ``additions`` taking precedence on duplicate top-level keys.

    This is much slower than :func:`append_members`.
    """
    override_keys = F.json_object_keys(additions)

    def scan_segment(state: Column, segment: Column) -> Column:
        segment_keys = F.json_object_keys(
            F.concat(F.lit("{"), F.regexp_extract(segment, _STRING, 0), F.lit(":0}"))
        )
        should_keep = F.when(
            state.depth == 0, ~F.arrays_overlap(segment_keys, override_keys)
        ).otherwise(state.keep)
        without_strings = F.regexp_replace(segment, _STRING, "")
        depth_delta = F.regexp_count(without_strings, F.lit(r"[\[{]")) - F.regexp_count(
            without_strings, F.lit(r"[\]}]")
        )
        retained_text = F.when(
            should_keep, F.concat_ws(",", state.kept, segment)
        ).otherwise(state.kept)
        return _make_scan_state(state.depth + depth_delta, should_keep, retained_text)

    segments = F.regexp_extract_all(_extract_object_body(text), F.lit(_UP_TO_COMMA), 0)
    initial_state = _make_scan_state(F.lit(0), F.lit(True), F.lit(None).cast("string"))
    return _build_json_object(
        F.aggregate(segments, initial_state, scan_segment).kept,
        _extract_object_body(additions),
    )


def member_types(text: Column) -> Column:
    """Return the top-level members as an array of ``(name, json_type)``, in source order.

    Spark's parser drops the quotes that distinguish ``"1"`` from ``1``, so every string is first
    tagged with a leading apostrophe.
    """
    tagged_text = F.regexp_replace(text, f'"({_STRING_BODY})"', '"\'$1"')
    type_lookup = F.create_map(
        *(F.lit(part) for pair in _TYPE_BY_FIRST_CHARACTER.items() for part in pair)
    )

    def describe_member(member: Column) -> Column:
        matched_type = F.try_element_at(type_lookup, F.substring(member.value, 1, 1))
        json_type = F.when(member.value.isNull(), "null").otherwise(
            F.coalesce(matched_type, F.lit("number"))
        )
        return F.struct(
            F.substr(member.key, F.lit(2)).alias("name"), json_type.alias("json_type")
        )

    return F.transform(
        F.map_entries(F.from_json(tagged_text, "map<string,string>")), describe_member
    )


def _drop_last_bytes(text: Column, num_bytes: Column) -> Column:
    """Drop the last ``num_bytes`` bytes. Slicing as binary avoids the cost of counting characters."""
    return F.substr(
        text.cast("binary"), F.lit(1), F.octet_length(text) - num_bytes
    ).cast("string")


def _make_scan_state(
    depth: Column, should_keep: Column, retained_text: Column
) -> Column:
    return F.struct(
        depth.alias("depth"), should_keep.alias("keep"), retained_text.alias("kept")
    )


def _extract_object_body(text: Column) -> Column:
    """Return the text between an object's outer braces, or null if the object is empty."""
    trimmed = F.btrim(text, F.lit(_WHITE_SPACE))
    body = F.substr(trimmed, F.lit(2), F.length(trimmed) - 2)
    return F.nullif(F.btrim(body, F.lit(_WHITE_SPACE)), F.lit(""))


def _build_json_object(*members: Column) -> Column:
    return F.concat(F.lit("{"), F.concat_ws(",", *members), F.lit("}"))
