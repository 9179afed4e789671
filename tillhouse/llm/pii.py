"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers, including obfuscated ones.

A chain of transducers normalises homoglyphs, invisible characters, spelled-out digits, and the words "at" and "dot".
Detection runs on the normalised text and spans are mapped back to source offsets, so ``jo [at] example dot com`` is
fully redacted without altering the surrounding text. Each document is processed independently.
"""

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from tillhouse.llm.kernels.transducers import OBFUSCATION_PATTERN, NormalisedText
from tillhouse.llm.tasks import ColumnValues, annotate

PII_KINDS = ("email", "ip", "card", "phone")

_PII_SCHEMA = "spans ARRAY<STRUCT<kind: STRING, start: INT, end: INT, is_plain: BOOLEAN>>, redacted STRING"

_MAILBOX = re.compile(r"[A-Za-z0-9._%+-]+")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# A card number in a standard printed format, which can be distinguished from adjacent digits.
_FORMATTED_CARD = re.compile(
    r"(?<![\w.])[2-6](?:[0-9]{14,15}|[0-9]{3}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})\b"
)


class Span(NamedTuple):
    """The kind of a PII match and its code point offsets (end exclusive)."""

    kind: str
    start: int
    end: int


def _is_ip(found: str) -> bool:
    octets = [octet.lstrip("0") for octet in found.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(found: str) -> bool:
    digits = [int(digit) for digit in reversed(found) if digit.isdigit()]
    luhn_sum = sum(digits[0::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(found: str) -> bool:
    return 9 <= sum(map(str.isdigit, found)) <= 15


def _find_emails(text: str) -> Iterator[Span]:
    """Find email addresses by scanning outwards from each ``@``; a left-to-right search is quadratic in word length."""
    search_start = 0
    for domain in _DOMAIN.finditer(text):
        mailbox = _MAILBOX.match(text[search_start : domain.start()][::-1])
        if mailbox:
            yield Span("email", domain.start() - mailbox.end(), domain.end())
        search_start = domain.end() if mailbox else domain.start()


def _detect(text: str) -> set[Span]:
    """Return the leftmost non-overlapping matches of each kind. Invalid matches are dropped, not shortened."""
    spans = set(_find_emails(text))
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        spans.update(
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )
    return spans


def _sort_spans(spans: Iterable[Span]) -> list[Span]:
    return sorted(
        spans, key=lambda span: (span.start, PII_KINDS.index(span.kind), span.end)
    )


def _redact(text: str, spans: Iterable[Span], keep_offsets: bool = False) -> str:
    parts, cursor = [], 0
    for kind, start, end in _sort_spans(spans):
        if end > cursor:
            placeholder = f"[{kind.upper()}]" if start >= cursor else ""
            parts += text[cursor:start], (
                "#" * (end - max(start, cursor)) if keep_offsets else placeholder
            )
            cursor = end
    return "".join([*parts, text[cursor:]])


def _detect_obfuscated(text: str) -> set[Span]:
    """Detect PII in the normalised text, including matches that adjacent digits would otherwise invalidate."""
    normalised = NormalisedText(text)
    spans = _detect(normalised.text)
    spans.update(
        Span("card", *match.span())
        for match in _FORMATTED_CARD.finditer(normalised.text)
        if _is_card(match[0])
    )
    if spans:
        spans |= _detect(_redact(normalised.text, spans, keep_offsets=True))
    return {
        Span(kind, *normalised.source_span(start, end))
        for kind, start, end in spans
        # Require emails to end in a letter, to avoid matching prices such as "3 @ 4.50".
        if kind != "email" or normalised.text[end - 1].isalpha()
    }


def search_texts(texts: list[bytes]) -> ColumnValues:
    """Return the PII spans and redacted form of each UTF-8 text. The redacted form is null if no PII is found."""
    spans = [[]] * len(texts)
    redacted = [None] * len(texts)
    # Prefilter with a single regex, since most texts contain nothing that could trigger a transducer or detector.
    is_candidate = pc.match_substring_regex(
        pa.array(texts, pa.large_string()), f"{OBFUSCATION_PATTERN}|[0-9@]"
    )
    for row in pc.indices_nonzero(is_candidate).to_pylist():
        text = texts[row].decode()
        plain_spans = _detect(text)
        if detected_spans := plain_spans | _detect_obfuscated(text):
            spans[row] = [
                (*span, span in plain_spans) for span in _sort_spans(detected_spans)
            ]
            redacted[row] = _redact(text, detected_spans)
    return spans, redacted


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``spans``, the PII matches in ``text``, and ``redacted``, the text with placeholders such as ``[EMAIL]``.

    Each span has a ``kind``, code point offsets ``start`` and ``end`` (exclusive), and ``is_plain``, which is true if
    it matches without normalisation. Spans are sorted by start, then in :data:`PII_KINDS` order. Overlapping spans
    share one placeholder. IP octets must be at most 255, card numbers must have 12 to 19 digits and pass the Luhn
    check, and phone numbers must have a ``+`` and 9 to 15 digits.

    All rows are preserved, including duplicates, regardless of their other columns. Existing columns with the output
    names are replaced. Null or empty text has no spans and is returned unchanged. Runtime is linear in text length.
    """
    return annotate(docs, _PII_SCHEMA, search_texts).withColumn(
        "redacted", coalesce("redacted", "text")
    )
