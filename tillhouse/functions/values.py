"""Parsers for numbers and boolean flags in exported text. The ``read_*`` functions return null for invalid input."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, ifnull, lit, nanvl, rint, try_divide, when

from tillhouse.functions.text import padded_pattern, strip

_NUMBER = padded_pattern(r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+")
# Fast path: nearly all numbers are plain decimals that need no trimming.
_SIMPLE_NUMBER = r"\A-?\d{1,15}+\.?+\d{0,15}+\z"

# Boolean literals used by POS systems, matched case-insensitively.
_TRUE = padded_pattern("(?i:true|t|yes|y|1)")
_FALSE = padded_pattern("(?i:false|f|no|n|0)")


def read_number(text: Column) -> Column:
    """Parse a finite decimal with optional sign and exponent. ``$18.50``, ``1,204`` and ``NaN`` return null."""
    number = (
        when(text.rlike(_SIMPLE_NUMBER), text)
        .when(text.rlike(_NUMBER), strip(text))
        .cast("double")
    )
    # Modulo infinity leaves finite values unchanged and turns overflowed values into NaN.
    return nanvl(number % math.inf, lit(None))


def read_quantity(text: Column) -> Column:
    """Parse a number and truncate it toward zero, returning null on 32-bit integer overflow."""
    return read_number(text).try_cast("int")


def read_count(text: Column) -> Column:
    """Parse a number and round it half to even, returning null on 32-bit integer overflow."""
    return rint(read_number(text)).try_cast("int")


def read_flag(text: Column) -> Column:
    """Parse a boolean flag, returning null for unrecognized values."""
    return when(text.rlike(_TRUE), True).when(text.rlike(_FALSE), False)


def is_set(text: Column) -> Column:
    """Parse a boolean flag for loading, treating null and unrecognized values as false."""
    return coalesce(text.rlike(_TRUE), lit(False))


def zero_if_null(number: Column | str) -> Column:
    """Replace null with 0."""
    return ifnull(number, lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient, or 0 if the denominator is zero."""
    return zero_if_null(try_divide(numerator, denominator))


def percent_change(current: Column, previous: Column) -> Column:
    """Return the percentage change from ``previous``, or null if ``previous`` is 0."""
    return try_divide(100 * (current - previous), previous)
