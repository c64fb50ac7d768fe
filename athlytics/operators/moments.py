"""Compute means and covariances of a small feature set in a single aggregation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Floating-point sums depend on the order of addition. Round weights well above that noise for reproducibility.
WEIGHT_DECIMALS = 6


@dataclass(frozen=True)
class Moments:
    count: int
    mean: np.ndarray
    covariance: np.ndarray


def compute_moments(df: DataFrame, features: Sequence[str]) -> Moments | None:
    """Return the moments of `features`, or None if `df` is empty. Features must be finite and roughly zero-centred."""
    products = (
        f"avg({left} * {right})"
        for left, right in combinations_with_replacement(["1D", *features], 2)
    )
    count, product_means = df.selectExpr(
        "count(*)", f"array({', '.join(products)})"
    ).first()
    if not count:
        return None
    raw_moments = np.zeros((len(features) + 1, len(features) + 1))
    raw_moments[np.triu_indices_from(raw_moments)] = product_means
    raw_moments += np.triu(raw_moments, 1).T
    mean = raw_moments[0, 1:]
    return Moments(count, mean, raw_moments[1:, 1:] - np.outer(mean, mean))


def linear_combination(
    features: Sequence[str], weights: np.ndarray, intercept: float
) -> Column:
    """Return `intercept` plus the weighted sum of the features."""
    terms = (
        f"{weight:.{WEIGHT_DECIMALS}f}D * {name}"
        for name, weight in zip(features, weights)
    )
    return F.expr(" + ".join([f"{intercept:.{WEIGHT_DECIMALS}f}D", *terms]))


def fit_least_squares(
    df: DataFrame, features: Sequence[str], label: str
) -> Column | None:
    """Fit a least-squares linear regression for `label`. Return the prediction column, or None if `df` is empty."""
    moments = compute_moments(df, [*features, label])
    if moments is None:
        return None
    feature_cov = moments.covariance[:-1, :-1]
    feature_label_cov = moments.covariance[:-1, -1]
    # A small ridge penalty keeps the weights well defined for constant or duplicate features.
    weights = np.linalg.solve(
        feature_cov + 1e-6 * np.eye(len(features)), feature_label_cov
    )
    return linear_combination(
        features, weights, moments.mean[-1] - weights @ moments.mean[:-1]
    )
