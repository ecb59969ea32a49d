"""Tests for detecting and masking plain and obfuscated PII. All addresses and numbers are synthetic."""

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import collect_rows
from tests.llm.corpus import make_documents
from tickloom.llm.deobfuscation import standard_transducers
from tickloom.llm.personal_data import (
    find_personal_data,
    mask_personal_data,
    find_spans,
)

TRANSDUCERS = standard_transducers()


def reference_pii_spans(text):
    def extract_digits(match):
        return [int(char) for char in match if char in "0123456789"]

    def passes_luhn(digits):
        return (
            sum(digits[::-2])
            + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
        ) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 16 <= len(extract_digits(match)) <= 19
            and passes_luhn(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a@.+- (é_07",
                "x.y",
                "@b.c",
                "1.2.",
                "256",
                "4111",
                "1111",
                " dot ",
                "one",
                "７",
            ]
        )
    )
)
def test_plain_spans_match_reference_regexes(fragments):
    text = "".join(fragments * 2)
    spans = find_spans(text, TRANSDUCERS)
    assert [span[:3] for span in spans if not span[3]] == reference_pii_spans(text)
    assert all(0 <= start < end <= len(text) for _, start, end, _ in spans)


@pytest.mark.parametrize(
    "kind, disguise",
    [
        ("email", "jo.doe [at] example [dot] org"),
        ("email", "jo dot doe AT mail dot example DOT org"),
        ("email", "jo(@)example(.)org"),
        ("email", "j\u043e\u200b\uff20ex\u0430mple.org"),
        ("email", "j\u043ehn@example.org"),
        ("email", "&#106;&#x6F;&commat;example&#46;org"),
        ("email", "j&#1086;%40example.org"),
        ("phone", "plus one two zero two, Triple five, zero one double-four"),
        ("ip", "192[.]0[.]2[.]1"),
        ("ip", "one nine two dot zero dot two dot One"),
        ("ip", "１９２．０．２．𝟏"),
        ("card", "four one one one 1111 1111 one-one-one-one"),
        ("card", "4111\u00a01111\u20111111 11\u200b11"),
        ("phone", "plus one, two zero two 555 zero one four three"),
        ("phone", "+١٢٠٢٥٥٥٠١٤٣"),
    ],
)
def test_obfuscated_span_offsets_match_original_text(kind, disguise):
    prefix = "😀\u200b six items [dot] here: \u200b"
    spans = find_spans(f"{prefix}{disguise}\u200b; and two more", TRANSDUCERS)
    assert [span[:3] for span in spans if span[3]] == [
        (kind, len(prefix), len(prefix + disguise))
    ]


@pytest.mark.parametrize(
    "text",
    [
        "look at example.org",
        "meet at nine dot five",
        "someone alone at home. Then",
        "one or two",
        "1.2.3.²",
        "a double six &amp; 5%40 &#9999999; &#0;",
    ],
)
def test_no_false_positives_on_ordinary_text(text):
    assert find_spans(text, TRANSDUCERS) == []


def test_scans_long_repetitive_input_in_linear_time():
    start_time = time.process_time()
    for fragment in ("a", "1", "1 ", "a@", " at a", "+1(", " "):
        assert find_spans(fragment * 100_000 + "@ [ dot ", TRANSDUCERS) == []
    assert time.process_time() - start_time < 10


def test_finds_and_masks_pii_in_dataframe(spark):
    text = (
        "é j\u043ehn@example.org or +1 (202) 555-0143, 010.0.2.255 but not 10.0.2.256"
    )
    docs = make_documents(spark, [(1, text), (1, text), (None, ""), (2, None)])
    actual = find_personal_data(docs).collect()
    expected = [
        ("email", 2, 18, True),
        ("email", 4, 18, False),
        ("ip", 41, 52, False),
        ("phone", 22, 39, False),
    ]
    assert [(row.doc_id, row.spans) for row in actual] == [
        (1, expected),
        (1, expected),
        (None, []),
        (2, []),
    ]

    masked_df = mask_personal_data(docs)
    assert masked_df.columns == docs.columns
    assert collect_rows(masked_df, "text")[1:] == [
        ("é <EMAIL> or <PHONE>, <IP> but not 10.0.2.256",),
        ("",),
        (None,),
    ]
    assert find_personal_data(make_documents(spark, [])).isEmpty()
