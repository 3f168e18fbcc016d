"""Vectorised Gibbs updates and predictive probabilities for the Pitman-Yor Chinese restaurant process.

For a dish with ``c`` customers, the table count ``t`` is a sufficient statistic of the seating arrangement.
Given an auxiliary variable ``g ~ Gamma(strength / discount + tables)`` per restaurant, its dishes are
independent, with ``P(t)`` proportional to ``S(c, t) * (discount * g * parent) ** t``. Here ``S`` is a
generalised Stirling number and ``parent`` is the dish's probability in the parent distribution (Teh, 2006).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

MAX_EXACT_CUSTOMERS = 128


@dataclass(frozen=True)
class PitmanYor:
    """Pitman-Yor hyperparameters shared by all restaurants at one level of the hierarchy."""

    discount: float
    strength: float

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "The discount must lie between 0 and 1, and the strength must be positive"
            )

    def openness(self, total_tables: np.ndarray) -> np.ndarray:
        """Return the unnormalised weight of opening a new table, i.e. backing off to the parent distribution."""
        return self.strength + self.discount * total_tables

    def predict(
        self,
        customers: np.ndarray,
        tables: np.ndarray,
        backoff_mass: np.ndarray,
        total_customers: np.ndarray,
    ):
        """Return a dish's predictive probability. ``backoff_mass`` is ``openness`` times its parent probability."""
        return (customers - self.discount * tables + backoff_mass) / (
            self.strength + total_customers
        )

    def draw_rates(
        self, total_tables: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample ``discount * g`` for each restaurant."""
        return self.discount * rng.standard_gamma(
            self.strength / self.discount + total_tables
        )

    def draw_tables(
        self, customers: np.ndarray, rates: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Resample the table count of each dish, where ``rates`` is ``discount * g * parent``.

        Sampling is exact up to ``MAX_EXACT_CUSTOMERS``. For larger counts, Stirling numbers are too
        expensive to compute, so a binomial approximation around the saddle-point mean is used.
        """
        tables = np.ones(len(customers), np.int64)
        log_stirling = self.log_stirling(MAX_EXACT_CUSTOMERS)
        exact_idx = np.flatnonzero((customers > 1) & (customers <= MAX_EXACT_CUSTOMERS))
        exact_idx = exact_idx[np.argsort(customers[exact_idx], kind="stable")]
        counts, group_starts = np.unique(customers[exact_idx], return_index=True)
        for count, dish_idx in zip(counts, np.split(exact_idx, group_starts[1:])):
            logits = log_stirling[count, 1 : count + 1, None] + np.arange(count)[
                :, None
            ] * np.log(rates[dish_idx])
            cum_weights = np.exp(logits - logits.max(axis=0)).cumsum(axis=0)
            tables[dish_idx] += (
                cum_weights < cum_weights[-1] * rng.random(len(dish_idx))
            ).sum(axis=0)
        approx_idx = np.flatnonzero(customers > MAX_EXACT_CUSTOMERS)
        tables[approx_idx] += rng.binomial(
            customers[approx_idx] - 1,
            self._tables_per_customer(rates[approx_idx] / customers[approx_idx]),
        )
        return tables

    def log_stirling(self, max_customers: int) -> np.ndarray:
        """Tabulate ``log S(c, t)``, the log total weight of all seatings of ``c`` customers at ``t`` tables."""
        log_s = np.full((max_customers + 1, max_customers + 1), -np.inf)
        log_s[0, 0] = 0
        for c in range(1, max_customers + 1):
            existing_table_term = log_s[c - 1, 1:c] + np.log(
                c - 1 - self.discount * np.arange(1, c)
            )
            log_s[c, 1:c], log_s[c, c] = (
                np.logaddexp(log_s[c - 1, : c - 1], existing_table_term),
                0,
            )
        return log_s

    def _tables_per_customer(self, rates: np.ndarray) -> np.ndarray:
        """Estimate tables per customer, solving ``rate * z * (1 - z) ** (discount - 1) = 1`` by bisection on ``log(1 - z)``."""
        low = np.full(len(rates), -700.0)
        high = np.zeros(len(rates))
        for _ in range(45):
            mid = (low + high) / 2
            below_root = np.log(-rates * np.expm1(mid)) + (self.discount - 1) * mid > 0
            low = np.where(below_root, mid, low)
            high = np.where(below_root, high, mid)
        return np.minimum(-rates * np.expm1(self.discount * low) / self.discount, 1)
