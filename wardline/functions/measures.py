"""Column expressions for the capacity measures and report ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardline.functions.common import col


def nan_to_null(c: Column | str) -> Column:
    """The value, or null where it is NaN. Aggregates then skip NaN like null."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def non_negative(c: Column | str) -> Column:
    """The value, or null where it is negative or NaN; zero is kept."""
    c = nan_to_null(c)
    return F.when(c >= 0, c)


def sum0(c: Column | str) -> Column:
    """Sum skipping null and NaN; 0 when no value remains, never null."""
    return F.coalesce(F.sum(nan_to_null(c)), F.lit(0.0))


def mean(c: Column | str) -> Column:
    """Mean skipping null and NaN; null when no value remains."""
    return F.avg(nan_to_null(c))


def count_values(c: Column | str) -> Column:
    """Number of values that are neither null nor NaN."""
    return F.count(nan_to_null(c))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """100 * numerator / denominator; null when either is null or NaN, when the
    divisor is 0, or when the result is not finite."""
    n, d = nan_to_null(numerator), nan_to_null(denominator)
    q = F.when(d != 0, F.lit(100.0) * n / d)
    # Spark orders NaN above infinity, so this keeps exactly the finite values.
    return F.when(F.abs(q) < F.lit(float("inf")), q)


def utilization(occupied: Column | str, beds: Column | str) -> Column:
    """Row bed utilization in percent: occupied over available beds, uncapped."""
    return percent(occupied, beds)


def round_half_even(c: Column | str) -> Column:
    """Round to a whole number with halves to even; -0.0 becomes 0.0."""
    return F.bround(col(c), 0) + F.lit(0.0)
