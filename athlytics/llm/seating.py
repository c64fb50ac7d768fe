"""Gibbs sampling steps for a hierarchical Pitman-Yor bigram model (Teh, ACL 2006).

In the Chinese restaurant process representation, each context word has a restaurant, the tokens that follow it are
customers, and their word types are dishes. Each table contributes one customer to a parent restaurant shared by all
contexts. Predictions depend on the seating only through the table count per dish, so only those counts are sampled
(Chen, Du and Buntine, 2011).

Two auxiliary variables make the dishes conditionally independent, so shards can be resampled in parallel: a
restaurant's table-opening rate and a dish's weight in the parent. Given their product x, the probability that a dish's
c customers occupy t tables is proportional to S(c, t) x^t, where S are generalised Stirling numbers.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Stirling numbers are tabulated up to this count. Above it, a saddle-point expansion gives the mean and variance of t.
TABULATED_CUSTOMERS = 128


@dataclass(frozen=True)
class Prior:
    """The parameters of a Pitman-Yor process."""

    discount: float
    strength: float

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "the discount must lie strictly between 0 and 1, and the strength above 0"
            )

    def opening_rate(
        self, tables: np.ndarray | int, rng: np.random.Generator
    ) -> np.ndarray:
        return self.discount * rng.standard_gamma(
            self.strength / self.discount + tables
        )

    def predict(
        self, dish: Occupancy, restaurant: Occupancy, parent_prob: np.ndarray | float
    ) -> np.ndarray:
        """Return the predictive probability of `dish` for the next customer in `restaurant`."""
        new_table_mass = (
            self.strength + self.discount * restaurant.tables
        ) * parent_prob
        return (dish.customers - self.discount * dish.tables + new_table_mass) / (
            self.strength + restaurant.customers
        )


class Occupancy(NamedTuple):
    customers: np.ndarray | int
    tables: np.ndarray | int


def draw_tables(
    customers: np.ndarray, rates: np.ndarray, discount: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample each dish's table count, given its customer count and rate x."""
    tables = np.ones(len(customers), np.int64)
    rates = np.maximum(rates.astype(float), 1e-300)
    sort_order = np.argsort(
        np.minimum(customers, TABULATED_CUSTOMERS + 1).astype(np.uint8), kind="stable"
    )
    bucket_ends = np.cumsum(
        np.bincount(
            np.minimum(customers, TABULATED_CUSTOMERS + 1),
            minlength=TABULATED_CUSTOMERS + 1,
        )
    )
    log_stirling = np.zeros(1)
    for n_customers in range(2, min(TABULATED_CUSTOMERS, customers.max(initial=0)) + 1):
        log_existing_table = log_stirling + np.log(
            n_customers - 1 - discount * np.arange(1, n_customers)
        )
        log_stirling = np.logaddexp(
            np.append(log_existing_table, -np.inf), np.append(-np.inf, log_stirling)
        )
        dish_ids = sort_order[bucket_ends[n_customers - 1] : bucket_ends[n_customers]]
        log_weights = log_stirling[:, None] + np.outer(
            np.arange(n_customers), np.log(rates[dish_ids])
        )
        cumulative_weights = np.exp(log_weights - log_weights.max(axis=0)).cumsum(
            axis=0
        )
        tables[dish_ids] += (
            cumulative_weights < rng.random(len(dish_ids)) * cumulative_weights[-1]
        ).sum(axis=0)
    frequent_dish_ids = sort_order[bucket_ends[TABULATED_CUSTOMERS] :]
    tables[frequent_dish_ids] += _draw_further_tables(
        customers[frequent_dish_ids] - 1, rates[frequent_dish_ids], discount, rng
    )
    return tables


def draw_dish_weights(
    dishes: Occupancy, rate: float, discount: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample the unnormalised parent distribution. The mass of empty tables is approximated by moment matching."""
    empty_table_mass = (1 - discount) * rng.standard_gamma(
        rate / (1 - discount), len(dishes.customers)
    )
    return (
        rng.standard_gamma(dishes.customers - discount * dishes.tables)
        + empty_table_mass
    )


def _draw_further_tables(
    extra_customers: np.ndarray,
    rates: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample the number of tables opened by customers after the first, using a moment-matched binomial.

    Those customers have the generating function (1 - z)^(d - 1) exp(x (1 - (1 - z)^d) / d). Its saddle point is
    found by bisection on the log odds of z.
    """
    log_odds = np.zeros(len(extra_customers))
    for step in 32 * 0.5 ** np.arange(36):
        odds = np.exp(log_odds)
        extra_table_customers = rates * odds * (1 + odds) ** -discount
        log_odds -= step * np.sign(
            extra_table_customers + (1 - discount) * odds - extra_customers
        )
    # The second and third cumulants of the customer count, which is held fixed.
    first_table_variance = (1 - discount) * odds * (1 + odds)
    growth_factor = 1 + (1 - discount) * odds
    kappa2 = first_table_variance + extra_table_customers * growth_factor
    kappa3 = first_table_variance * (1 + 2 * odds) + extra_table_customers * (
        growth_factor**2 + first_table_variance
    )
    unconditional_mean = -rates * np.expm1(-discount * np.log1p(odds)) / discount
    mean = unconditional_mean + extra_table_customers * (
        kappa3 / kappa2 - growth_factor
    ) / (2 * kappa2)
    trials = np.clip(
        np.ceil(kappa2 * (unconditional_mean / extra_table_customers) ** 2), 1, 2**50
    ).astype(np.int64)
    return np.minimum(
        rng.binomial(trials, np.minimum(mean / trials, 1)), extra_customers
    )
