"""Monetary sums and ratios that are deterministic regardless of partitioning."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_UNIT = 1_000_000
_MICROS_PER_CENT = 10_000

# A double preserves 15 significant decimal digits. Further digits are floating-point representation error.
_PRECISION_DIGITS = 15
_DOUBLE_EPSILON = 2.0**-52
_FEMTOS_PER_MICRO = 10.0**_PRECISION_DIGITS / _MICROS_PER_UNIT


@cache
def _sum_fixed_point_parts(amount: str) -> tuple[Column, Column, Column]:
    """Return separate sums of whole units, micros (10^-6) and femtos (10^-15, for digits past six decimal places).

    Each part is an integer stored as a double. The sums are exact in any order, like decimal sums, but run at
    the speed of primitives and do not overflow on extremely large amounts.
    """
    units = F.rint(amount)
    micros = (F.col(amount) - units) * _MICROS_PER_UNIT
    residual = micros - F.rint(micros)
    rounding_step = F.pow(
        10.0, F.greatest(F.floor(F.log10(F.abs(amount))) + 1, F.lit(0))
    )
    femtos = F.rint(residual * _FEMTOS_PER_MICRO / rounding_step) * rounding_step
    has_femtos = F.abs(residual) > F.abs(amount) * (_MICROS_PER_UNIT * _DOUBLE_EPSILON)
    return (
        F.sum(units),
        F.sum(F.rint(micros)),
        F.sum(F.when(has_femtos, femtos).otherwise(0.0)),
    )


def exact_sum(amount: str = "total_amount") -> Column:
    """Sum a monetary column without rounding the total, using 15 digits of precision per amount."""
    units, micros, femtos = _sum_fixed_point_parts(amount)
    return units + (micros + femtos / _FEMTOS_PER_MICRO) / _MICROS_PER_UNIT


def money_sum(amount: str = "total_amount") -> Column:
    """Sum a monetary column, rounding only the final total half up to cents."""
    units, micros, femtos = _sum_fixed_point_parts(amount)
    total_micros = micros + F.floor(femtos / _FEMTOS_PER_MICRO)
    cents = F.floor((total_micros + _MICROS_PER_CENT // 2) / _MICROS_PER_CENT)
    return (units * 100 + cents) / 100


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is not positive."""
    return F.when(denominator > 0, numerator / denominator)


def rounded_ratio(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Return the `safe_ratio` of two counts, rounded half up in integer arithmetic so that ties are exact."""
    scale = 10**decimals
    return F.when(
        denominator > 0,
        F.call_function("div", numerator * (2 * scale) + denominator, denominator * 2)
        / scale,
    )


def percent_of(value: Column, total: Column) -> Column:
    """Return the value as an unrounded percentage of the total, or 0 if the total is not positive."""
    return F.coalesce(safe_ratio(value * 100, total), F.lit(0.0))


def growth_pct(value: Column, previous: Column) -> Column:
    """Return the percentage change from ``previous``, or null if ``previous`` is not positive."""
    return safe_ratio((value - previous) * 100, previous)
