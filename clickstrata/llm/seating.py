"""Vectorised Gibbs updates for the Pitman-Yor Chinese restaurant process (CRP).

Prediction only needs the table count of each dish (word type). Given an auxiliary Gamma variable
for its CRP and the dish's probability under the parent, a dish with c customers has t tables with
probability proportional to S(c, t) * rate ** t, where S is the generalised Stirling number for
the discount (Teh, A Bayesian Interpretation of Interpolated Kneser-Ney, 2006). Dishes are then
conditionally independent, so many tasks can resample one CRP in parallel.
"""

import math

import numpy as np

from clickstrata.llm.arrays import count_values

# Candidate values for the maximum-likelihood grid search over the strength parameter.
STRENGTH_GRID = 2.0 ** np.arange(-2, 17, 0.5)

# Largest customer count for which table counts are sampled from the exact distribution.
_MAX_EXACT_CUSTOMERS = 256

_LOG_GAMMA = np.vectorize(math.lgamma, otypes=[float])


def sample_rate_factors(
    tables: np.ndarray | float,
    discount: float,
    strength: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample the rate factor shared by each CRP's dishes, given its total number of `tables`."""
    return discount * rng.gamma(strength / discount + tables)


def sample_table_counts(
    customers: np.ndarray, rates: np.ndarray, discount: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample each dish's table count, given its number of `customers`.

    The work per dish is bounded: counts too large for the Stirling number lookup use a binomial
    approximation around the saddle point of the same distribution.
    """
    tables = np.minimum(customers, 1)
    stirling = log_stirling(_MAX_EXACT_CUSTOMERS, discount)
    for bucket_max in 2 ** np.arange(1, _MAX_EXACT_CUSTOMERS.bit_length()):
        bucket = np.flatnonzero(
            (customers > bucket_max // 2) & (customers <= bucket_max)
        )
        for chunk in np.array_split(bucket, 1 + (len(bucket) * bucket_max >> 18)):
            log_weights = stirling[customers[chunk], 1 : bucket_max + 1]
            log_weights = log_weights + np.log(rates[chunk])[:, None] * np.arange(
                bucket_max
            )
            cdf = np.cumsum(
                np.exp(log_weights - log_weights.max(axis=1, keepdims=True)), axis=1
            )
            draws = rng.random((len(chunk), 1)) * cdf[:, -1:]
            tables[chunk] = 1 + np.count_nonzero(cdf < draws, axis=1)
    large_idx = np.flatnonzero(customers > _MAX_EXACT_CUSTOMERS)
    table_ratio = _tables_per_customer(
        customers[large_idx] / rates[large_idx], discount
    )
    tables[large_idx] = 1 + rng.binomial(customers[large_idx] - 1, table_ratio)
    return tables


def log_stirling(max_customers: int, discount: float) -> np.ndarray:
    """Return log S(c, t) for all c and t up to `max_customers`."""
    log_s = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_s[0, 0] = 0
    for c in range(max_customers):
        t = np.arange(1, c + 1)
        log_s[c + 1, t] = np.logaddexp(
            log_s[c, t - 1], log_s[c, t] + np.log(c - discount * t)
        )
        log_s[c + 1, c + 1] = 0
    return log_s


def strength_log_likelihoods(
    customers: np.ndarray, tables: np.ndarray, discount: float
) -> np.ndarray:
    """Return log likelihoods over `STRENGTH_GRID`, up to a constant, given per-CRP totals."""

    def sum_log_rising_factorials(bases: np.ndarray, totals: np.ndarray) -> np.ndarray:
        values, counts = count_values(totals[totals > 1])
        log_terms = _LOG_GAMMA(bases[:, None] + values) - _LOG_GAMMA(bases + 1)[:, None]
        return (log_terms * counts).sum(axis=1)

    return sum_log_rising_factorials(
        STRENGTH_GRID / discount, tables
    ) - sum_log_rising_factorials(STRENGTH_GRID, customers)


def _tables_per_customer(load: np.ndarray, discount: float) -> np.ndarray:
    """Estimate the ratio of tables to customers at the saddle point.

    Solves `x * (1 - x) ** (discount - 1) = load` by bisection on the logit of x.
    """
    low = np.full(len(load), -60.0)
    high = np.full(len(load), 600.0)
    for _ in range(48):
        logit = (low + high) / 2
        too_high = (1 - discount) * np.logaddexp(0, logit) - np.logaddexp(
            0, -logit
        ) > np.log(load)
        low = np.where(too_high, low, logit)
        high = np.where(too_high, logit, high)
    return np.clip(
        -np.expm1(-discount * np.logaddexp(0, low)) / (discount * load), 0, 1
    )
