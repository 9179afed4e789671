"""Probability functions for count data."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    ceil,
    exp,
    factorial,
    least,
    lit,
    log,
    log1p,
    sequence,
    sqrt,
    when,
)

# Tail terms beyond this many standard deviations are negligible at double precision.
_TAIL_CUTOFF = 10


def _log_factorial(count: Column) -> Column:
    """Compute ``log(count!)`` with Spark's factorial up to 20 and Stirling's series, equally accurate, above that."""
    n = count.cast("double")
    series = (
        n * log(n)
        - n
        + log(2 * math.pi * n) / 2
        + 1 / (12 * n)
        - 1 / (360 * n**3)
        + 1 / (1260 * n**5)
    )
    return when(count <= 20, log(factorial(count.cast("int")))).otherwise(series)


def binomial_tail(successes: Column, trials: Column, rate: Column) -> Column:
    """Return the binomial ``P(X >= successes)``. Requires ``successes`` above the mean and ``0 < rate < 1``."""
    failures = trials - successes
    log_binomial_coeff = (
        _log_factorial(trials) - _log_factorial(successes) - _log_factorial(failures)
    )
    pmf = exp(log_binomial_coeff + successes * log(rate) + failures * log1p(-rate))
    upper_bound = least(
        trials, successes + ceil(_TAIL_CUTOFF * sqrt(successes)) + 2 * _TAIL_CUTOFF
    )

    def horner_step(acc: Column, k: Column) -> Column:
        return 1 + acc * (trials - k) / (k + 1) * rate / (1 - rate)

    return pmf * aggregate(
        sequence(upper_bound, successes, lit(-1).cast("long")), lit(0.0), horner_step
    )
