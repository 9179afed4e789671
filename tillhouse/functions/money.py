"""Expressions for dollar amounts, which are stored as doubles and summed deterministically regardless of row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, rint, try_divide, when

from tillhouse.functions.values import zero_if_null

# Digits past this decimal place are floating-point noise.
_DECIMAL_PLACES = 8
_SUBUNITS_PER_DOLLAR = 10.0**_DECIMAL_PLACES


def cents(amount: Column | str) -> Column:
    """Round an amount to cents, half away from zero."""
    return F.round(F.round(amount, _DECIMAL_PLACES), 2)


def exact_sum(amount: Column | str) -> Column:
    """Sum amounts without rounding to cents, for subtotals that will be re-aggregated. Empty input gives 0.

    Whole dollars and fractional subunits are summed separately. Both are integer-valued, so doubles add them
    exactly. This is as precise as a decimal type but several times faster, and it cannot overflow.
    """
    amount = col(amount) if isinstance(amount, str) else amount
    dollars = rint(amount)
    subunits = rint((amount - dollars) * _SUBUNITS_PER_DOLLAR)
    return zero_if_null(F.sum(dollars) + F.sum(subunits) / _SUBUNITS_PER_DOLLAR)


def cents_sum(amount: Column | str) -> Column:
    """Sum amounts with :func:`exact_sum` and round to cents."""
    return cents(exact_sum(amount))


def exceeds_one_cent(gap: Column) -> Column:
    """Return true if the absolute difference, rounded to cents, exceeds one cent."""
    return F.abs(gap) >= 0.015 - 0.5 / _SUBUNITS_PER_DOLLAR


def signed_total(total: Column, refunded: Column) -> Column:
    """Return the total, made negative for refunds regardless of its source sign. Avoids negative zero."""
    return when(refunded, 0.0 - F.abs(total)).otherwise(total)


def discount_rate(discount: Column, subtotal: Column) -> Column:
    """Return the discount as a fraction of the subtotal, clamped to [0, 1]. A zero subtotal gives 0."""
    return least(greatest(lit(0.0), try_divide(discount, subtotal)), lit(1.0))
