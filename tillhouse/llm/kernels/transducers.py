"""Normalisation of obfuscated text, with offset mapping back to the source."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from operator import itemgetter

# A span of text to replace: (start, end, replacement).
Edit = tuple[int, int, str]
Transducer = Callable[[str], Iterable[Edit]]

# Maps Cyrillic and Greek letters, and the ideographic full stop, to their ASCII lookalikes.
_HOMOGLYPHS = dict(
    zip(
        "аеорсухіјѕԁһАВЕКМНОРСТХІЈЅαικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ。",
        "aeopcyxijsdhABEKMHOPCTXIJSaikvopuABEZHIKMNOPTYX.",
        strict=True,
    )
)

# The digits from 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = """
    zero one two three four five six seven eight nine
    null eins zwei drei vier fünf sechs sieben acht neun
    zéro un deux trois quatre cinq six sept huit neuf
    cero uno dos tres cuatro cinco seis siete ocho nueve
"""
_DIGITS = {name: str(i % 10) for i, name in enumerate(_DIGIT_NAMES.split())}
_DIGIT_NAME_PATTERN = "|".join(_DIGITS)

_DIGIT_SEPARATOR = r"[ ,.()-]{1,3}"
_NUMBER = re.compile(
    rf"\b(plus )?(?:{_DIGIT_NAME_PATTERN}|[0-9]+)\b(?:{_DIGIT_SEPARATOR}(?:{_DIGIT_NAME_PATTERN}|[0-9]+)\b)+",
    re.IGNORECASE,
)
_SPELLED_DIGIT = re.compile(rf"\b({_DIGIT_NAME_PATTERN})\b[ ,-]*", re.IGNORECASE)


def _bracketed_pattern(alternatives: str) -> str:
    return rf" ?[\[({{<] ?(?:{alternatives}) ?[\])}}>] ?"


_UNUSUAL_CHAR = "[^\\x00-\\x7f\u00c0-\u024f]"
_INVISIBLE = "[\u00ad\u200b-\u200f\u202a-\u202e\u2060-\u2064\ufe00-\ufe0f\ufeff]"
_DOT = _bracketed_pattern(r"dot|punkt|punto|point|\.") + "|[ _](?:dot|punkt|punto)[ _]"
_AT = _bracketed_pattern("at|@") + "| (?:@|arroba|arobase) "
_DOMAIN_LABEL = "[a-z0-9-]{1,63}"

# RE2-compatible prefilter: a text with no digits and no match for this pattern is unchanged by every transducer.
OBFUSCATION_PATTERN = rf"(?i){_UNUSUAL_CHAR}|{_DOT}|{_AT}| at [a-z0-9-]+\.[a-z0-9-]|\b(?:{_DIGIT_NAME_PATTERN}){_DIGIT_SEPARATOR}(?:{_DIGIT_NAME_PATTERN})\b"


@cache
def _fold_to_ascii(character: str) -> str:
    if character.isdecimal():
        return str(int(character))
    if unicodedata.category(character) == "Pd":
        return "-"
    folded = _HOMOGLYPHS.get(character) or unicodedata.normalize("NFKC", character)
    return folded if len(folded) == 1 and folded.isascii() else character


def _make_regex_transducer(
    pattern: str, replacement: str | Callable[[str], str]
) -> Transducer:
    """Build a transducer that replaces the first capture group of every match."""
    regex = re.compile(pattern)

    def find_edits(text: str) -> Iterator[Edit]:
        for match in regex.finditer(text):
            yield *match.span(1), (
                replacement if isinstance(replacement, str) else replacement(match[1])
            )

    return find_edits


def _replace_spelled_digits(text: str) -> Iterator[Edit]:
    """Yield edits that convert spelled-out digits within numbers to numerals.

    A lone spelled-out digit at either end, as in "555 0100 one day", is treated as an ordinary word.
    """
    for number in _NUMBER.finditer(text):
        matches = [
            match
            for match in _SPELLED_DIGIT.finditer(text, *number.span())
            if match[1].lower() in _DIGITS
        ]
        if len(matches) > 1 or any(
            number.start() < match.start() and match.end() < number.end()
            for match in matches
        ):
            if number[1]:
                yield *number.span(1), "+"
            for match in matches:
                yield *match.span(), _DIGITS[match[1].lower()]


TRANSDUCERS: tuple[Transducer, ...] = (
    _make_regex_transducer(f"({_INVISIBLE}+)", ""),
    _make_regex_transducer(
        f"({_UNUSUAL_CHAR}+)", lambda chars: "".join(map(_fold_to_ascii, chars))
    ),
    # Replace lookalike letters within digit sequences.
    _make_regex_transducer(
        r"\b(?=[OolI]*[0-9])([0-9OolI]+)\b",
        lambda chars: chars.translate(str.maketrans("OolI", "0011")),
    ),
    _make_regex_transducer(f"(?i)({_AT})", "@"),
    # A bare "at" is an ordinary word, unless it is followed by a domain with an obfuscated dot ...
    _make_regex_transducer(
        rf"(?i)([ _]at[ _])(?!(?:the|a|this|that) )(?=(?:{_DOMAIN_LABEL}\.){{0,8}}{_DOMAIN_LABEL}(?:{_DOT}))",
        "@",
    ),
    _make_regex_transducer(f"(?i)({_DOT})", "."),
    # ... or it appears between a username that is not an ordinary word and a domain.
    _make_regex_transducer(
        rf"(?i)(?<![\w.+@-])[a-z]+[0-9._+][\w.+-]*\b( at )(?=(?:{_DOMAIN_LABEL}\.){{1,8}}[a-z]{{2}})(?![\w.+-]*@)",
        "@",
    ),
    _replace_spelled_digits,
)


class NormalisedText:
    """The ``text`` produced by applying all transducers, with an offset mapping back to the source."""

    def __init__(self, source: str):
        self.text = source
        # For each transducer, the output and input spans of the edits that changed the text length.
        self._alignments: list[list[tuple[int, int, int, int]]] = []
        for transducer in TRANSDUCERS:
            self._apply(transducer(self.text))

    def _apply(self, edits: Iterable[Edit]) -> None:
        parts, alignment, cursor, shift = [], [], 0, 0
        for start, end, replacement in edits:
            parts += self.text[cursor:start], replacement
            cursor = end
            if len(replacement) != end - start:
                alignment.append(
                    (start + shift, start + shift + len(replacement), start, end)
                )
                shift += len(replacement) - (end - start)
        self.text = "".join([*parts, self.text[cursor:]])
        self._alignments.append(alignment)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a span of the normalised text to the corresponding span of the source."""
        for alignment in reversed(self._alignments):
            start = _get_source_span(alignment, start)[0]
            end = _get_source_span(alignment, end - 1)[1]
        return start, end


def _get_source_span(
    alignment: list[tuple[int, int, int, int]], position: int
) -> tuple[int, int]:
    if n_edits_before := bisect_right(alignment, position, key=itemgetter(0)):
        _, output_end, input_start, input_end = alignment[n_edits_before - 1]
        if position < output_end:
            return input_start, input_end
        position += input_end - output_end
    return position, position + 1
