"""Text normalization, so that IDs and labels match regardless of case and surrounding whitespace."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    initcap,
    lit,
    lower,
    regexp_replace,
    replace,
    substr,
    substring,
    upper,
    when,
)

# Unicode whitespace, as literal characters and as a regex character class.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_SPACE = r"\p{IsWhite_Space}"
_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"

# Most labels are already normalized ASCII (In-Store), and most IDs are ASCII letters followed
# by a number (TK00-0042). Each format has a fast path that is much cheaper than the general case.
_CLEAN_LABEL = r"\A(?:[A-Z][a-z]*+(?![A-Z])[ -@]*+)++(?<! )\z"
_SIMPLE_ID = r"\A[A-Za-z]*+[!-@]*+\z"

# initcap only splits words on spaces, so a temporary marker is inserted at all other word boundaries.
# A literal "~ " in the input is split by a marker so that it is preserved when the markers are removed.
_BOUNDARY_MARKER = "~ "
_NON_SPACE_WORD_BOUNDARY = rf"[^{_CASED} ](?:(?=[{_CASED}])|(?<=~)(?= ))"


def padded_pattern(pattern: str) -> str:
    """Build a regex that matches a whole value against ``pattern``, allowing surrounding whitespace."""
    return rf"\A{_SPACE}*+(?:{pattern}){_SPACE}*+\z"


def is_not_blank(text: Column) -> Column:
    """Return true if the text contains a non-whitespace character. Never returns null."""
    starts_with_visible_ascii = text.between("!", "~")
    return text.isNotNull() & (starts_with_visible_ascii | text.rlike(f"[^{_SPACE}]"))


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def title_case(text: Column) -> Column:
    """Capitalize only the letters that do not follow a cased letter: ``o'dell 3.5g`` becomes ``O'Dell 3.5G``."""
    marked_text = regexp_replace(
        text, _NON_SPACE_WORD_BOUNDARY, f"$0{_BOUNDARY_MARKER}"
    )
    return replace(initcap(marked_text), lit(_BOUNDARY_MARKER))


def _as_non_nullable(text: Column) -> Column:
    """Make the expression non-nullable so that null checks in joins and filters do not re-evaluate it."""
    return coalesce(text, lit(""))


def clean_text(text: Column) -> Column:
    """Trim and title-case the text, returning null if it is blank."""
    cleaned = when(text.rlike(_CLEAN_LABEL), text).otherwise(title_case(strip(text)))
    return when(is_not_blank(text), _as_non_nullable(cleaned))


def clean_id_or_empty(text: Column) -> Column:
    """Trim and title-case the text, returning an empty string if it is blank. Optimized for IDs."""
    capitalized = concat(upper(substring(text, 1, 1)), lower(substr(text, lit(2))))
    return _as_non_nullable(
        when(text.rlike(_SIMPLE_ID), capitalized).otherwise(title_case(strip(text)))
    )


def clean_id(text: Column) -> Column:
    """Return the same result as :func:`clean_text` for any input, with a fast path for IDs."""
    return when(is_not_blank(text), clean_id_or_empty(text))
