"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    as_sorted_tuples,
    documents,
    edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)
from tillhouse.llm.kernels.transducers import OBFUSCATION_PATTERN, NormalisedText
from tillhouse.llm.pii import PII_KINDS, find_personal_data, search_texts


def reference_plain_spans(text):
    """Find unobfuscated PII spans with a naive reference implementation."""

    def extract_digits(candidate):
        return [int(digit) for digit in re.findall("[0-9]", candidate)]

    def is_luhn_valid(candidate):
        return (
            sum(
                sum(map(int, str(digit * (1 + i % 2))))
                for i, digit in enumerate(extract_digits(candidate)[::-1])
            )
            % 10
            == 0
        )

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda candidate: max(map(int, candidate.split("."))) <= 255,
        ),
        (
            r"[0-9]([\x20-]?[0-9])+",
            lambda candidate: 12 <= len(extract_digits(candidate)) <= 19
            and is_luhn_valid(candidate),
        ),
        (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda candidate: 9 <= len(extract_digits(candidate)) <= 15,
        ),
    ]
    spans = [
        (match.start(), kind, match.end())
        for kind, (pattern, is_valid) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return [(PII_KINDS[kind], start, end) for start, kind, end in sorted(spans)]


def search(text):
    [spans], [redacted] = search_texts([text.encode()])
    return spans, redacted or text


TEXT_FRAGMENTS = [
    *"a@.-_+ (é0",
    "b.c",
    "1.2",
    "255",
    "256",
    "4111111111111111",
    "555 0100",
    " at ",
    " dot ",
    "one",
    "\u200b",
]
pii_like_texts = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join)


@settings(max_examples=500, deadline=None)
@given(pii_like_texts)
def test_plain_spans_match_reference_implementation(text):
    spans, _ = search(text)
    assert [span[:3] for span in spans if span[3]] == reference_plain_spans(text)
    assert all(0 <= start < end <= len(text) for _, start, end, _ in spans)


@settings(max_examples=200, deadline=None)
@given(pii_like_texts)
def test_normalisation_preserves_text_without_obfuscation_or_digits(text):
    assert (
        re.search(f"{OBFUSCATION_PATTERN}|[0-9]", text)
        or NormalisedText(text).text == text
    )


@pytest.mark.parametrize(
    ("kind", "disguised"),
    [
        ("email", "jo [at] example [dot] com"),
        ("email", "jo(at)example.org"),
        ("email", "jo dot doe AT mail DOT example DOT com"),
        ("email", "jo.81 at mail7.example.com"),
        ("email", "jo_at_example_dot_com"),
        ("email", "ana arroba example punto es"),
        ("email", "jо＠exаmple．com"),
        ("email", "j\u200bo@exam\u00adple.com"),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "one nine two dot zero dot two dot one seven"),
        ("card", "four one one one 1111 1111 one one one one"),
        ("card", "４１１１\u00a0１１１１‑１１１１ ١١١١"),
        ("card", "4l11 1111 11I1 1111"),
        ("phone", "plus one two zero two five five five zero one four three"),
        ("phone", "+49 drei null 5550 eins vier drei"),
        ("phone", "+1 202 five 55 O143"),
    ],
)
def test_obfuscated_pii_maps_to_original_offsets(kind, disguised):
    spans, redacted = search(f"😀\u200b a[dot]b:  {disguised}; thanks")
    assert (kind, 13, 13 + len(disguised), False) in spans
    assert redacted == f"😀\u200b a[dot]b:  [{kind.upper()}]; thanks"


@pytest.mark.parametrize(
    "text",
    [
        "Look at example.com or meet us at the dot com fair.",
        "One, two, three: 3 @ 4.50 in version 1.2.3, not 300.1.1.1.",
        "Привет, это обычный текст. 4111 1111 1111 1112",
        generate_prose(2000, "clean"),
    ],
    ids=["at", "numbers", "cyrillic", "prose"],
)
def test_text_without_pii_is_unchanged(text):
    assert search(text) == ([], text)


def test_redacts_adjacent_identifiers_separately():
    assert (
        search("+1 (202) 555-0143 4111111111111111 192.0.2.17")[1]
        == "[PHONE] [CARD] [IP]"
    )
    assert search("Ring +1 202 555 0143 one day")[1] == "Ring [PHONE] one day"


@pytest.mark.parametrize(
    "unit", ["a", "1", "a@", "1.", "one ", " at a", "a1.", "l", "+1 ("]
)
def test_runs_in_linear_time_on_adversarial_input(unit):
    start = time.process_time()
    search(unit * 60_000 + " 1@")
    assert time.process_time() - start < 5


def test_preserves_edge_case_rows_and_extra_columns(spark):
    rows = [*edge_case_rows(), (1, generate_prose(30_000, 1) + " jo@example.com")]
    result_df = find_personal_data(
        with_conflicting_columns(documents(spark, rows), "Spans", "redacted")
    )
    expected = [
        (doc_id, text and text.replace("jo@example.com", "[EMAIL]"), "extra")
        for doc_id, text in rows
    ]
    assert as_sorted_tuples(
        result_df.select("doc_id", "redacted", "`odd.name`")
    ) == as_sorted_tuples(expected)
    assert find_personal_data(documents(spark, [])).isEmpty()


def test_invalid_utf8_bytes_count_as_one_character_each(spark):
    malformed_df = spark.sql(
        "SELECT concat(CAST(X'FF20' AS STRING), 'jo@example.com') AS text"
    )
    [row] = find_personal_data(malformed_df).select("spans").collect()
    assert as_sorted_tuples(row.spans) == [("email", 2, 16, True)]
