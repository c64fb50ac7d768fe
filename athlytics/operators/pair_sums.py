"""Sum 1 / (a + b) over all pairs in a group, in time linear in the group size.

A group's values are binned on a logarithmic scale. For a bin with centre c and members b = c(1 + u),

    sum of 1 / (a + b)  =  1 / (a + c)  *  sum over k of (-c / (a + c))^k * (sum of u^k)

so the power sums of u are enough to summarise the bin. They are partially aggregated before the shuffle, and
each value then joins to one row per bin instead of one per member. Since |u| is below 0.18, the truncation error
is smaller than the rounding error of a double.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from athlytics.operators.skew import Salting

BIN_RATIO = math.sqrt(2)
SERIES_TERMS = 21


def reciprocal_pair_sums(
    df: DataFrame, member_col: str, value_col: str, salting: Salting
) -> DataFrame:
    """Compute `pair_sum` per member: 1 / (its value + other value), summed over the other members of all its groups.

    `df` has one row per group and member, with groups identified by `salting.keys`. Values must be positive. All
    other columns must be constant per member and are preserved in the output.
    """
    value, centre = F.col(value_col), F.col("_centre")
    in_own_bin = F.col("_bin") == F.col("_own_bin")
    bin_sum = _evaluate_power_series() / (value + centre) - F.when(
        in_own_bin, 0.5 / value
    ).otherwise(0.0)
    is_singleton = in_own_bin & (F.col("_sum_0") == 1)
    return (
        salting.join(
            df.withColumn("_own_bin", _bin_index(value)),
            _power_sums(df, value, salting.keys),
            member_col,
        )
        .withColumn("_ratio", -centre / (value + centre))
        .groupBy(*(name for name in df.columns if name not in salting.keys))
        .agg(F.sum(F.when(is_singleton, 0.0).otherwise(bin_sum)).alias("pair_sum"))
    )


def _bin_index(value: Column) -> Column:
    return F.floor(F.log(value) / math.log(BIN_RATIO))


def _power_sums(df: DataFrame, value: Column, group_keys: Sequence[str]) -> DataFrame:
    """Return `_centre` and the power sums `_sum_<k>` (the sum of u^k) for each group and `_bin`."""
    centre = F.pow(F.lit(BIN_RATIO), "_bin") * (1 + BIN_RATIO) / 2
    powers_df = df.withColumn("_bin", _bin_index(value)).withColumn(
        "_u_1", value / centre - 1
    )
    exponents = [2**bit for bit in range((SERIES_TERMS - 1).bit_length())]
    for previous, current in pairwise(exponents):
        powers_df = powers_df.withColumn(
            f"_u_{current}", F.expr(f"_u_{previous} * _u_{previous}")
        )
    powers = (
        " * ".join(f"_u_{exponent}" for exponent in exponents if k & exponent) or "1D"
        for k in range(SERIES_TERMS)
    )
    sums = (F.expr(f"sum({power}) AS _sum_{k}") for k, power in enumerate(powers))
    return powers_df.groupBy(*group_keys, "_bin").agg(centre.alias("_centre"), *sums)


def _evaluate_power_series() -> Column:
    """Evaluate the sum over k of `_ratio`^k times `_sum_<k>` using Horner's rule."""
    return F.expr(
        " + _ratio * (".join(f"_sum_{k}" for k in range(SERIES_TERMS))
        + ")" * (SERIES_TERMS - 1)
    )
