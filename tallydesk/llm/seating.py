"""Table count sampling for the Chinese restaurant representation of a hierarchical Pitman-Yor process.

Each table serves one dish and contributes one customer to the parent restaurant. Predictions depend on the seating
only through the number of tables per dish, so only that count is sampled. Given the parent distribution G and one
auxiliary variable g ~ Gamma(strength / discount + tables) per restaurant, dishes are conditionally independent:
c customers occupy t tables with probability proportional to S(c, t) * (discount * g * G(dish)) ** t, where S are the
generalized Stirling numbers (Teh, "A Bayesian Interpretation of Interpolated Kneser-Ney", 2006). A Gibbs sweep can
therefore resample the dishes of even the largest restaurant in parallel across machines.
"""

import math

import numpy as np

STRENGTH_GRID = 2.0 ** (np.arange(-4, 49) / 2)

_MAX_EXACT_CUSTOMERS = 1024


def estimate_discount(num_singletons: int, num_doubletons: int) -> float:
    """Return the leave-one-out discount estimate, smoothed to lie strictly between 0 and 1."""
    return (num_singletons + 2) / (num_singletons + 2 * num_doubletons + 4)


def sample_table_counts(
    customer_counts: np.ndarray,
    weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample each dish's table count t with probability proportional to S(customer_counts, t) * weights ** t.

    Above `_MAX_EXACT_CUSTOMERS` customers, use a binomial approximation with the saddle-point mean and variance.
    """
    table_counts = np.minimum(customer_counts, 1)
    order = np.argsort(
        np.minimum(customer_counts, _MAX_EXACT_CUSTOMERS + 1).astype(np.uint16),
        kind="stable",
    )
    bounds = np.searchsorted(
        np.minimum(customer_counts[order], _MAX_EXACT_CUSTOMERS + 1),
        np.arange(_MAX_EXACT_CUSTOMERS + 2),
    )
    log_stirling = np.zeros(1)
    for count in range(2, customer_counts[order[: bounds[-1]]].max(initial=0) + 1):
        log_existing_table = log_stirling + np.log(
            count - 1 - discount * np.arange(1, count)
        )
        log_stirling = np.concatenate(
            [
                log_existing_table[:1],
                np.logaddexp(log_existing_table[1:], log_stirling[:-1]),
                [0],
            ]
        )
        if len(dish_indices := order[bounds[count] : bounds[count + 1]]):
            logits = log_stirling + np.log(weights[dish_indices, None]) * np.arange(
                count
            )
            table_counts[dish_indices] += (
                logits + rng.gumbel(size=logits.shape)
            ).argmax(axis=1)
    approx_indices = order[bounds[-1] :]
    table_counts[approx_indices] += _sample_additional_tables(
        customer_counts[approx_indices] - 1, weights[approx_indices], discount, rng
    )
    return table_counts


def compute_strength_log_likelihoods(
    customer_counts: np.ndarray, table_counts: np.ndarray, discount: float
) -> np.ndarray:
    """Return the seating log-likelihood, up to a constant, for each value in `STRENGTH_GRID`.

    Results for disjoint sets of restaurants can be summed.
    """

    def sum_log_rising_factorials(bases: np.ndarray, counts: np.ndarray) -> np.ndarray:
        values, frequencies = np.unique(counts[counts > 1], return_counts=True)
        log_gamma = np.vectorize(math.lgamma, otypes=[float])
        return (
            log_gamma(bases[:, None] + values) - log_gamma(bases[:, None] + 1)
        ) @ frequencies

    return sum_log_rising_factorials(
        STRENGTH_GRID / discount, table_counts
    ) - sum_log_rising_factorials(STRENGTH_GRID, customer_counts)


def _sample_additional_tables(
    extra_customers: np.ndarray,
    weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample the number of tables beyond the first.

    Bisection finds the exponential tilt at which the expected customer count equals `extra_customers`.
    """
    low = np.full(len(extra_customers), -40.0)
    high = np.full(len(extra_customers), 6.0)
    for _ in range(48):
        tilt = np.exp((low + high) / 2)
        exceeds_target = np.log(weights * -np.expm1(-tilt)) + (
            1 - discount
        ) * tilt > np.log(extra_customers)
        low = np.where(exceeds_target, low, np.log(tilt))
        high = np.where(exceeds_target, np.log(tilt), high)
    mean = weights / discount * -np.expm1(-discount * tilt)
    trials = np.rint(mean**2 * (1 + (1 - discount) * np.expm1(tilt)) / extra_customers)
    trials = np.clip(trials, np.ceil(mean), np.ceil(1e6 * mean))
    return np.minimum(
        rng.binomial(trials.astype(np.int64), mean / trials), extra_customers
    )
