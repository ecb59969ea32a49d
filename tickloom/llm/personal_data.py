"""Detect and mask PII: email addresses, IPv4 addresses, card numbers and phone numbers.

Each text is scanned in its original form and again after deobfuscation. Matches found only by the
second scan are mapped back to offsets in the original text so they can be masked in place.
"""

from __future__ import annotations

import functools
import re
import string
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import apply_text_kernel
from tickloom.llm.deobfuscation import Transducer, normalize, standard_transducers

PII_KINDS = ("email", "ip", "card", "phone")

Span = tuple[str, int, int]

_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGIT = re.compile("[0-9]")
# The lookbehind avoids retrying the match at every position in a long run of digits.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9]+(?:[ -][0-9]+)*")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans`` (``kind``, ``start``, ``end``, ``disguised``).

    Offsets are in code points, ``end`` is exclusive, and spans are ordered by ``PII_KINDS``, then start.
    Unobfuscated matches of the same kind are leftmost and non-overlapping. IP octets must be at most
    255, cards need 16 to 19 digits that pass the Luhn check, and phone numbers need a ``+`` and 8 to
    15 digits. A match that fails validation is not retried with a shorter span. An obfuscated span
    may overlap a separate match for its unobfuscated part.

    Runtime is linear in text length. Null and empty texts have no spans. Duplicate rows and null ids
    are preserved, other columns are ignored, and empty input produces empty output.
    """
    kernel = functools.partial(_find_spans_batch, standard_transducers())
    detections = apply_text_kernel(
        kernel,
        "spans array<struct<kind string, start long, end long, disguised boolean>>",
    )
    return docs.select("doc_id", detections.spans.alias("spans"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``<EMAIL>``.

    Overlapping spans are merged into one placeholder with the first span's kind. Null texts and all
    other columns are unchanged.
    """
    masked = apply_text_kernel(
        functools.partial(_mask_batch, standard_transducers()), "text string"
    )
    return docs.withColumn("text", F.when(F.col("text").isNotNull(), masked.text))


def find_spans(
    text: str, transducers: Sequence[Transducer]
) -> list[tuple[str, int, int, bool]]:
    """Return the PII spans in a single text, as described in :func:`find_personal_data`."""
    spans = dict.fromkeys(_find_plain_spans(text), False)
    normalized = normalize(text, transducers)
    if normalized.passes:
        for kind, start, end in _find_plain_spans(normalized.text):
            # Deobfuscation can join separate words, so require a plausible top-level domain for emails.
            if kind != "email" or re.search(
                r"\.[A-Za-z]{2,}$", normalized.text[start:end]
            ):
                spans.setdefault((kind, *normalized.source_span(start, end)), True)
    return [
        (*span, spans[span])
        for span in sorted(spans, key=lambda span: (PII_KINDS.index(span[0]), span))
    ]


def _find_spans_batch(
    transducers: Sequence[Transducer], texts: list[bytes]
) -> list[list]:
    return [[find_spans(text.decode(errors="replace"), transducers) for text in texts]]


def _mask_batch(
    transducers: Sequence[Transducer], texts: list[bytes]
) -> list[list[str]]:
    def mask(text: str) -> str:
        parts, cursor = [], 0
        for kind, start, end, _ in sorted(
            find_spans(text, transducers), key=lambda span: span[1]
        ):
            if start >= cursor:
                parts += [text[cursor:start], f"<{kind.upper()}>"]
            cursor = max(cursor, end)
        return "".join(parts) + text[cursor:]

    return [[mask(text.decode(errors="replace")) for text in texts]]


def _find_plain_spans(text: str) -> Iterator[Span]:
    if "@" in text:
        yield from _find_emails(text)
    if first_digit := _DIGIT.search(text):
        for kind, pattern, is_valid in (
            ("ip", _IP, _is_ip),
            ("card", _CARD, _is_card),
            ("phone", _PHONE, _is_phone),
        ):
            matches = pattern.finditer(text, max(first_digit.start() - 1, 0))
            yield from (
                (kind, *match.span()) for match in matches if is_valid(match[0])
            )


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans by matching the domain, then scanning backward over the local part.

    Matching left to right would take quadratic time on long words.
    """
    search_start = 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield "email", start, domain.end()
        search_start = domain.end() if start < domain.start() else domain.start()


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = _DIGIT.findall(match)
    weighted = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return (
        16 <= len(digits) <= 19
        and sum(value // 10 + value % 10 for value in weighted) % 10 == 0
    )


def _is_phone(match: str) -> bool:
    return 8 <= len(_DIGIT.findall(match)) <= 15
