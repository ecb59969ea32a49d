"""Column expressions for parsing URLs and extracting the aliases that a page declares."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.llm.columns import WHITESPACE, ascii_lower

_URL_PARTS = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_TRACKING_PARAMETER = r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid)(=|$)|^$"
_IGNORED_HOST_PARTS = r"^(.*@)?(www\.)?|\.?(:(80|443)?)?$"

# Also match comments and scripts, so that tags inside them are skipped.
_LINK_OR_META_TAG = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*)>)"
)
_CANONICAL = r"""(?is)^link(?=.*\srel\s*=\s*(?:["'][^"']*)?\bcanonical\b)"""
_REFRESH = r"""(?is)^meta(?=.*\shttp-equiv\s*=\s*["']?refresh\b)"""
_REFRESH_TARGET = r"""(?is)^[\s\d.]*[;,]\s*(?:url\s*=\s*)?["']?([^"']*)"""


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to a ``/``, ``?`` or ``#``; empty if absent."""
    return ascii_lower(_part(url, 1))


def extract_path(url: Column) -> Column:
    """Extract the path, from the host up to a ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return _part(url, 2)


def normalize_url(url: Column) -> Column:
    """Normalize a URL so that conventionally equivalent forms compare equal; null if it has no host.

    Strips the scheme, credentials, ``www.``, default ports, dot segments, a trailing slash or
    index page, tracking parameters and the fragment.
    """
    host = F.regexp_replace(extract_host(url), _IGNORED_HOST_PARTS, "")
    path = F.regexp_replace(
        _remove_dot_segments(extract_path(url)), r"/(index\.html?)?\z", ""
    )
    query = F.array_join(
        F.filter(
            F.split(_part(url, 3), "&"), lambda param: ~param.rlike(_TRACKING_PARAMETER)
        ),
        "&",
    )
    return F.when(
        _part(url, 1) != "",
        F.concat_ws("?", F.concat(host, path), F.nullif(query, F.lit(""))),
    )


def extract_declared_aliases(html: Column) -> Column:
    """Extract the unresolved targets of a page's canonical links and meta refresh redirects."""

    def extract_target(tag: Column) -> Column:
        refresh = F.regexp_extract(
            _extract_attribute(tag, "content"), _REFRESH_TARGET, 1
        )
        raw_target = F.when(
            tag.rlike(_CANONICAL), _extract_attribute(tag, "href")
        ).when(tag.rlike(_REFRESH), refresh)
        return F.replace(
            F.btrim(raw_target, F.lit(WHITESPACE)), F.lit("&amp;"), F.lit("&")
        )

    tags = F.regexp_extract_all(
        F.coalesce(html, F.lit("")), F.lit(_LINK_OR_META_TAG), 1
    )
    return F.filter(
        F.transform(F.array_remove(tags, ""), extract_target),
        lambda target: target != "",
    )


def resolve_url(base: Column, reference: Column) -> Column:
    """Resolve ``reference`` against the ``base`` URL; null if it cannot be resolved."""

    def prepend_base(pattern: str) -> Column:
        return F.concat(
            F.nullif(F.regexp_extract(base, pattern, 0), F.lit("")), reference
        )

    origin = r"^[^/?#]*://[^/?#]*"
    return (
        F.when(reference.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(reference.startswith("//"), prepend_base(r"^[^/?#]*:(?=//)"))
        .when(reference.startswith("/"), prepend_base(origin))
        .when(reference.startswith("?"), prepend_base(origin + r"[^?#]*"))
        .when(reference.startswith("#"), base)
        .when(extract_path(base) != "", prepend_base(origin + r"[^?#]*/"))
        .when(
            base.rlike(origin),
            F.concat(F.regexp_extract(base, origin, 0), F.lit("/"), reference),
        )
    )


def _part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS, group)


def _extract_attribute(tag: Column, name: str) -> Column:
    pattern = rf"""(?is)\s{name}\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+))"""
    return F.concat(*(F.regexp_extract(tag, pattern, group) for group in (1, 2, 3)))


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.regexp_replace(acc, r"/[^/]*\z", "")
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(F.concat_ws("/", acc, segment))
        )

    resolved = F.aggregate(
        F.split(F.substr(path, F.lit(2)), "/"), F.lit(""), apply_segment
    )
    return F.when(path.contains("/."), resolved).otherwise(path)
