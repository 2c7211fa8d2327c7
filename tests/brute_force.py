"""Brute-force reference implementations for testing the library's sampling and model fitting."""

import math

import numpy as np

PRIOR_GRID = [
    (p, a) for p in np.linspace(0.0001, 0.9999, 21) for a in np.geomspace(0.1, 1e4, 16)
]


def empirical_cdf(sample, points):
    return np.searchsorted(np.sort(sample), points) / len(sample)


def beta_binomial_log_likelihood(user_counts, prior_ctr, alpha):
    """Return the mean log-likelihood of per-user ``(likes, views)`` pairs under a beta prior."""

    def log_beta(a, b):
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)

    a, b = alpha * prior_ctr, alpha * (1 - prior_ctr)
    capped_counts = [
        (min(likes, views), views) for likes, views in user_counts if views
    ]
    return np.mean([log_beta(k + a, n - k + b) for k, n in capped_counts]) - log_beta(
        a, b
    )
