"""Proportions and percentages. A zero denominator yields null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The z-score for a two-sided 95% confidence interval.
Z_95 = 1.96


def share(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded ratio as a double."""
    return F.try_divide(numerator, denominator)


def rounded_percent(numerator: Column, denominator: Column) -> Column:
    """Return ``100 * numerator / denominator`` for counts, rounded half up to two decimal places.

    Uses integer arithmetic because floating-point error can round a tie in the wrong direction.
    """
    basis_points = F.call_function(
        "div", numerator * 20_000 + denominator, F.nullifzero(denominator * 2)
    )
    return basis_points / 100


def wilson_interval(
    successes: Column, trials: Column, z: float = Z_95
) -> tuple[Column, Column]:
    """Return the Wilson score interval for a proportion, which stays within [0, 1] even for small samples."""
    n = trials.cast("double")
    p = successes / n
    centre = p + z * z / (2 * n)
    margin = z * F.sqrt(p * (1 - p) / n + z * z / (4 * n * n))
    scale = 1 + z * z / n
    lower = F.when(successes == 0, 0.0).otherwise((centre - margin) / scale)
    upper = F.when(successes == trials, 1.0).otherwise((centre + margin) / scale)
    return lower, upper
