"""Transducers that reverse common identifier obfuscations while tracking source offsets.

``john [at] example [dot] org`` becomes ``john@example.org``, ``plus four four`` becomes ``+44``, and
escapes such as ``&#64;`` and homoglyphs from other scripts become ASCII. Spans in the output can be
mapped back to the source.
"""

from __future__ import annotations

import bisect
import html
import re
import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

# Cyrillic, Greek and punctuation homoglyphs, paired by position with their ASCII equivalents.
_HOMOGLYPHS = (
    "АВЕЅІЈКМНОРСТУХ" "аеѕіјорсух" "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ" "αινορυ" "‐‑‒–−。",
    "ABESIJKMHOPCTYX" "aesijopcyx" "ABEZHIKMNOPTYX" "aivopu" "-----.",
)
# Unicode blocks containing punctuation, digits, and enclosed, full-width and mathematical forms.
_UNICODE_SCAN_RANGES = ((0xA0, 0x3001), (0xFE50, 0xFFF0), (0x1D400, 0x1D800))
_DIGIT_WORDS = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)
# Repeat count for a spelled-out digit that follows each of these words.
_REPEATS = {"double": 2, "triple": 3}

_DIGIT_WORD = rf"(?:{'|'.join(_DIGIT_WORDS)})\b"
_BRACKETED = r" {{0,3}}[\[({{<] ?(?:{}) ?[\])}}>] {{0,3}}"
_BRACKETED_AT = _BRACKETED.format("at|@")
_DOT = _BRACKETED.format(r"dot|\.") + "| dot "


class Edit(NamedTuple):
    """Maps the output span ``[start, end)`` to the source span it replaced."""

    start: int
    end: int
    source_start: int
    source_end: int


@dataclass(frozen=True)
class Transducer:
    """Rewrites each match of ``pattern``. As a prefilter, the lowercased text must contain one of ``cues``."""

    pattern: re.Pattern[str]
    rewrite: Callable[[re.Match[str]], str]
    cues: tuple[str, ...] = ("",)

    def apply(self, text: str) -> tuple[str, list[Edit]]:
        edits: list[Edit] = []

        def rewrite_and_record(match: re.Match[str]) -> str:
            replacement = self.rewrite(match)
            start = match.start() + (
                edits[-1].end - edits[-1].source_end if edits else 0
            )
            edits.append(
                Edit(start, start + len(replacement), match.start(), match.end())
            )
            return replacement

        return self.pattern.sub(rewrite_and_record, text), edits


@dataclass(frozen=True)
class Normalized:
    """Normalized text and the edits from each transducer that changed it."""

    text: str
    passes: list[list[Edit]]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a span of normalized text back to its source span, including any obfuscation."""
        for edits in reversed(self.passes):
            start = _get_source_span(edits, start)[0]
            end = _get_source_span(edits, end - 1)[1]
        return start, end


def normalize(text: str, transducers: Sequence[Transducer]) -> Normalized:
    passes, lower_text = [], text.lower()
    for transducer in transducers:
        if any(cue in lower_text for cue in transducer.cues):
            text, edits = transducer.apply(text)
            if edits:
                passes.append(edits)
                lower_text = text.lower()
    return Normalized(text, passes)


def standard_transducers() -> tuple[Transducer, ...]:
    """Return the default transducers in the order they must be applied.

    They handle escapes, homoglyphs, spelled-out digits, and spelled-out ``+``, ``@`` and ``.``.
    A bare "at" is a common word, so it is only rewritten before a domain whose dot is also obfuscated.
    """

    def compile_pattern(pattern: str) -> re.Pattern[str]:
        return re.compile(pattern, re.IGNORECASE | re.ASCII)

    ascii_map = _build_ascii_map()
    repeat = "|".join(_REPEATS)
    return (
        Transducer(
            compile_pattern(
                r"&(?:#[0-9]{1,7}|#x[0-9a-f]{1,6}|commat|period|plus|nbsp);"
            ),
            lambda match: html.unescape(match[0].lower()),
            ("&",),
        ),
        Transducer(compile_pattern(r"%40(?=[a-z0-9])"), lambda match: "@", ("%40",)),
        Transducer(
            _compile_character_class(ascii_map),
            lambda match: ascii_map.get(match[0], match[0]),
        ),
        Transducer(
            compile_pattern(
                rf"\b(?:({repeat})[ -])?({_DIGIT_WORD})(?:(?:,? |-)(?=(?:(?:{repeat})[ -])?{_DIGIT_WORD}))?"
            ),
            _parse_spelled_digits,
            _DIGIT_WORDS,
        ),
        Transducer(compile_pattern(r"\bplus ?(?=[0-9])"), lambda match: "+", ("plus",)),
        Transducer(
            compile_pattern(rf"{_BRACKETED_AT}| @ | at (?=[\w.-]+(?:{_DOT})\w)"),
            lambda match: "@",
            (*"[({<", " @ ", " dot "),
        ),
        Transducer(
            compile_pattern(rf"\b(?:{_DOT})\b"), lambda match: ".", (*"[({<", " dot ")
        ),
    )


def _parse_spelled_digits(match: re.Match[str]) -> str:
    repeat, digit = (word.lower() for word in match.groups(""))
    return str(_DIGIT_WORDS.index(digit)) * _REPEATS.get(repeat, 1)


def _build_ascii_map() -> dict[str, str]:
    """Map each obfuscating character to its ASCII equivalent, or to an empty string if it is invisible."""
    ascii_map = {}
    for char in (chr(code) for block in _UNICODE_SCAN_RANGES for code in range(*block)):
        normalized = unicodedata.normalize("NFKC", char)
        if unicodedata.category(char) == "Cf":
            ascii_map[char] = ""
        elif char.isdecimal():
            ascii_map[char] = str(unicodedata.decimal(char))
        elif (
            normalized.isascii()
            and len(normalized) == 1
            and "<su" not in unicodedata.decomposition(char)
        ):
            ascii_map[char] = normalized
    return ascii_map | dict(zip(*_HOMOGLYPHS))


def _compile_character_class(ascii_map: dict[str, str]) -> re.Pattern[str]:
    """Compile a regex character class that covers the keys of ``ascii_map``.

    Characters outside the Basic Multilingual Plane are collapsed into one range, because listing
    them individually would force a linear scan.
    """
    bmp_chars = "".join(char for char in ascii_map if char <= "\uffff")
    non_bmp_chars = [char for char in ascii_map if char > "\uffff"]
    return re.compile(f"[{bmp_chars}{min(non_bmp_chars)}-{max(non_bmp_chars)}]")


def _get_source_span(edits: list[Edit], offset: int) -> tuple[int, int]:
    """Return the source span of the output character at ``offset``."""
    n_edits = bisect.bisect_right(edits, offset, key=lambda edit: edit.start)
    if not n_edits:
        return offset, offset + 1
    edit = edits[n_edits - 1]
    if offset < edit.end:
        return edit.source_start, edit.source_end
    source_offset = offset - edit.end + edit.source_end
    return source_offset, source_offset + 1
