"""Estimate the CTR smoothing prior and its strength by beta-binomial maximum likelihood."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRIOR_CTR_RANGE = (0.0001, 0.9999)
ALPHA_RANGE = (0.1, 10_000.0)

_INVERSE_GOLDEN_RATIO = (math.sqrt(5) - 1) / 2
_STIRLING_THRESHOLD = 20


def fit_ctr_prior(users: DataFrame) -> DataFrame:
    """Fit ``prior_ctr`` and ``alpha`` for each arm, with the mean ``log_likelihood`` per user.

    ``alpha`` is the number of pseudo-views at the prior CTR that smoothing should add. Users
    without views are skipped, and likes are capped at views.

    The likelihood depends only on the frequency of each like, miss and view count, so Spark
    aggregates the users into three frequency tables and the optimiser runs on those. Since k
    distinct counts sum to at least about k^2/2, even a trillion views give under 1.5 million rows
    per table, and the optimiser makes a few hundred vectorised passes over them.
    """
    likes = F.least("likes", "views")
    counts = users.where(F.col("views") > 0).select(
        "exp_group",
        likes.alias("likes"),
        (F.col("views") - likes).alias("misses"),
        "views",
    )
    return (
        counts.unpivot("exp_group", ["likes", "misses", "views"], "tally", "count")
        .groupBy("exp_group", "tally", "count")
        .agg(F.count("*").alias("users"))
        .groupBy("exp_group")
        .applyInPandas(
            _fit_arm,
            "exp_group int, users long, prior_ctr double, alpha double, log_likelihood double",
        )
    )


def _fit_arm(key: tuple[int], rows: pd.DataFrame) -> pd.DataFrame:
    num_users = rows.loc[rows["tally"] == "views", "users"].sum()
    freq_tables = {
        name: (table["count"].to_numpy(float), table["users"].to_numpy() / num_users)
        for name, table in rows.sort_values("count").groupby("tally")
    }

    def mean_log_rising_factorial(table_name: str, base: float) -> np.ndarray:
        """Return the mean of lgamma(count + base) - lgamma(base) over users.

        The result also holds the first two derivatives with respect to ``base``.
        """
        counts, weights = freq_tables[table_name]
        return _log_gamma(counts + base) @ weights - _log_gamma(np.array([base]))[:, 0]

    def optimise_prior(alpha: float) -> tuple[float, float]:
        def objective(prior: float) -> np.ndarray:
            likes_term = mean_log_rising_factorial("likes", alpha * prior) * [
                1,
                alpha,
                alpha**2,
            ]
            return likes_term + mean_log_rising_factorial(
                "misses", alpha - alpha * prior
            ) * [1, -alpha, alpha**2]

        max_value, prior = _newton_maximise(objective, *PRIOR_CTR_RANGE)
        return max_value - mean_log_rising_factorial("views", alpha)[0], prior

    # The log-likelihood is concave in the prior CTR but not in alpha, so bracket the best alpha
    # with a grid search first.
    grid = np.geomspace(*ALPHA_RANGE, num=21)
    best_index = int(np.argmax([optimise_prior(alpha)[0] for alpha in grid]))
    bracket = grid[max(best_index - 1, 0) : best_index + 2]
    _, alpha = _golden_section_maximise(
        lambda alpha: optimise_prior(alpha)[0], bracket[0], bracket[-1]
    )
    log_likelihood, prior = optimise_prior(alpha)
    return pd.DataFrame([(*key, num_users, prior, alpha, log_likelihood)])


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Return log-gamma and its first two derivatives as rows, using Stirling's series.

    The series needs large arguments, so the few small ones are shifted up using the recurrence
    gamma(x + 1) = x * gamma(x).
    """
    is_small = x < _STIRLING_THRESHOLD
    z = x + _STIRLING_THRESHOLD * is_small
    log_z, inv_z = np.log(z), 1 / z
    inv_z2 = inv_z * inv_z
    values = np.array(
        [
            (z - 0.5) * log_z
            - z
            + math.log(math.tau) / 2
            + inv_z * (1 / 12 - inv_z2 * (1 / 360 - inv_z2 / 1260)),
            log_z - inv_z / 2 - inv_z2 * (1 / 12 - inv_z2 * (1 / 120 - inv_z2 / 252)),
            inv_z + inv_z2 / 2 + inv_z * inv_z2 * (1 / 6 - inv_z2 / 30),
        ]
    )
    factors = x[is_small, None] + np.arange(_STIRLING_THRESHOLD)
    values[:, is_small] -= np.sum(
        [np.log(factors), 1 / factors, -1 / factors**2], axis=2
    )
    return values


def _newton_maximise(
    objective: Callable[[float], np.ndarray],
    low: float,
    high: float,
    max_iter: int = 50,
) -> tuple[float, float]:
    """Maximise a concave function by Newton's method and return ``(maximum, argmax)``.

    ``objective`` returns the value and its first two derivatives. Falls back to bisection when a
    step would leave the interval that brackets the maximum.
    """
    next_x = (low + high) / 2
    for _ in range(max_iter):
        x = next_x
        value, slope, curvature = objective(x)
        low, high = (x, high) if slope > 0 else (low, x)
        next_x = x - slope / curvature
        if not low <= next_x <= high:
            next_x = (low + high) / 2
        if slope * (next_x - x) < 1e-10:
            break
    return value, x


def _golden_section_maximise(
    objective: Callable[[float], float], low: float, high: float, max_iter: int = 30
) -> tuple[float, float]:
    """Maximise a unimodal function by golden-section search and return ``(maximum, argmax)``.

    The endpoints are swapped as needed to keep the current best point closer to ``high``.
    """
    x = low + _INVERSE_GOLDEN_RATIO * (high - low)
    best = objective(x), x
    for _ in range(max_iter):
        x = high + _INVERSE_GOLDEN_RATIO * (low - high)
        candidate = objective(x), x
        if candidate[0] > best[0]:
            high, best = best[1], candidate
        else:
            low, high = high, x
    return best
