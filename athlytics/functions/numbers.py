"""Arithmetic on sensor values, which may be null, NaN or infinite."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    # Spark orders NaN above infinity, so one comparison rules out both.
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp `value` to [low, high]. Null and NaN return null rather than a bound."""
    return F.when(
        value.isNotNull() & ~F.isnan(value),
        F.greatest(F.lit(low), F.least(F.lit(high), value)),
    )


def ieee_divide(dividend: Column, divisor: Column) -> Column:
    """Divide without raising: a zero divisor returns infinity with the dividend's sign, and 0/0 returns NaN."""
    return F.when(divisor == 0, dividend * math.inf).otherwise(
        F.try_divide(dividend, divisor)
    )
