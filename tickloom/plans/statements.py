"""Reference implementations of the built-in queries in DuckDB SQL, used to verify their results.

``sql/<query>.sql`` defines a query's expected result as simply as possible, ignoring scalability. A
file can reference the relations in ``sql/shared`` by name, and can use two kinds of macro:

* ``rounded(n; d; places)``: the exact quotient of two integers, rounded half away from zero;
* ``<kind>_field(name)``: a field of the JSON column ``doc``, or null if it is not of that type.
"""

from __future__ import annotations

import re
from pathlib import Path

STATEMENT_FOLDER = Path(__file__).parent / "sql"

_IS_NUMBER = "json_type(doc, '@') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
_TEXT = "json_extract_string(doc, '@')"
_AS_DOUBLE = f"try_cast({_TEXT} AS DOUBLE)"
_ISO_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)"
)

# Maps each field kind to its type check and value expression; @ is a placeholder for the field name.
_FIELD_KINDS = {
    "text": ("json_type(doc, '@') = 'VARCHAR'", _TEXT),
    "integer": (
        "json_type(doc, '@') IN ('BIGINT', 'UBIGINT')",
        f"try_cast({_TEXT} AS BIGINT)",
    ),
    "number": (_IS_NUMBER, _AS_DOUBLE),
    "loose_number": (f"isfinite({_AS_DOUBLE})", _AS_DOUBLE),
    "usd": (_IS_NUMBER, f"try_cast({_TEXT} AS DECIMAL(28, 4))"),
    "instant": (
        f"regexp_full_match({_TEXT}, '{_ISO_TIMESTAMP_PATTERN}')",
        f"make_timestamp(epoch_us(try_cast({_TEXT} AS TIMESTAMPTZ)))",
    ),
}


def load_duckdb_statements(folder: Path = STATEMENT_FOLDER) -> dict[str, str]:
    """Return a self-contained statement for each ``.sql`` file in ``folder``, keyed by file stem."""
    return {
        path.stem: render_statement(path.read_text())
        for path in sorted(folder.glob("*.sql"))
    }


def render_statement(sql: str) -> str:
    """Prepend the shared relations referenced by ``sql`` as CTEs, and expand all macros."""
    shared_relations = {
        path.stem: path.read_text()
        for path in sorted(STATEMENT_FOLDER.glob("shared/*.sql"))
    }
    ctes = ",\n".join(
        f"{name} AS (\n{shared_relations[name]})"
        for name in _resolve_dependencies(sql, shared_relations)
    )
    statement = f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql
    statement = re.sub(
        r"rounded\(([^;]+);\s*([^;]+);\s*(\d)\)", _expand_rounding_macro, statement
    )
    return re.sub(r"\b(\w+)_field\((\w+)\)", _expand_field_macro, statement)


def _resolve_dependencies(sql: str, shared_relations: dict[str, str]) -> list[str]:
    """Return the shared relations that ``sql`` transitively depends on, in topological order."""
    direct_deps = [
        name for name in shared_relations if re.search(rf"(FROM|JOIN) {name}\b", sql)
    ]
    ordered_deps = (
        dep
        for name in direct_deps
        for dep in (
            *_resolve_dependencies(shared_relations[name], shared_relations),
            name,
        )
    )
    return list(dict.fromkeys(ordered_deps))


def _expand_rounding_macro(call: re.Match[str]) -> str:
    numerator = f"({call[1]})::HUGEINT"
    denominator = f"({call[2]})::HUGEINT"
    scale = 10 ** int(call[3])
    scaled_quotient = f"(2 * abs({numerator}) * {scale} + abs({denominator})) // nullif(2 * abs({denominator}), 0)"
    return f"((sign({numerator}) * sign({denominator}) * ({scaled_quotient}))::DOUBLE / {scale})"


def _expand_field_macro(call: re.Match[str]) -> str:
    type_check, value_expr = _FIELD_KINDS[call[1]]
    return f"if({type_check}, {value_expr}, NULL)".replace("@", call[2])
