"""Monte Carlo power analysis: how often each CTR test detects a drop in likes on real user data.

As in the bootstrap, users with identical counts are interchangeable, so each such group is sampled
once per trial, with its own seed. The simulated samples are then tested as weighted rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.hashing import hash_bucket
from feedgauge.functions.ratios import ctr, round_half_even
from feedgauge.operators.experiments import CTR_METRICS, SMOOTHING_VIEWS, USER_BUCKETS
from feedgauge.operators.joins import add_group_placeholders
from feedgauge.operators.resampling import SEED, group_identical_users
from feedgauge.operators.significance import build_scorecard
from feedgauge.session import materialize, repartition_for_parallelism

TRIALS = 1_000
DROP_PERCENTS = (0, 2, 5, 20)

_SIMULATED_ARMS = (1, 2)
_TRIAL_ARM_KEYS = ("drop_pct", "trial", "exp_group")
_OUTCOME_SCHEMA = (
    "drop_pct int, trial int, exp_group int, likes long, views long, users long"
)


def _binomial_thinning(
    rng: np.random.Generator, users_per_trial: np.ndarray, likes: int, keep_prob: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keep each of a user's ``likes`` with probability ``keep_prob``.

    Returns arrays of trial index, retained likes and user count. Samples per user or per outcome,
    whichever needs fewer draws.
    """
    if users_per_trial.max() <= likes:
        trial = np.repeat(np.arange(len(users_per_trial)), users_per_trial)
        return trial, rng.binomial(likes, keep_prob, len(trial)), np.ones_like(trial)
    pmf = np.ones(1)
    for _ in range(likes):
        pmf = np.convolve(pmf, [1 - keep_prob, keep_prob])
    counts = rng.multinomial(users_per_trial, pmf / pmf.sum())
    return *np.nonzero(counts), counts[counts > 0]


def _simulate_user_samples(
    users: DataFrame, drop_pcts: Sequence[int], trials: int, seed: int
) -> DataFrame:
    """Simulate raw and smoothed CTRs per trial and arm, with the number of ``users`` for each."""

    def simulate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for likes, views, num_users, group_seed in batch.itertuples(index=False):
                rng, arm_outcomes = np.random.default_rng(group_seed), []
                for drop_pct in drop_pcts:
                    n_control = rng.binomial(num_users, 0.5, trials)
                    trial, retained_likes, n_treatment = _binomial_thinning(
                        rng, num_users - n_control, likes, 1 - drop_pct / 100
                    )
                    arm_outcomes.append(
                        (
                            drop_pct,
                            *np.nonzero(n_control),
                            1,
                            likes,
                            views,
                            n_control[n_control > 0],
                        )
                    )
                    arm_outcomes.append(
                        (drop_pct, trial, 2, retained_likes, views, n_treatment)
                    )
                yield pd.DataFrame(
                    np.hstack(
                        [np.broadcast_arrays(*outcome) for outcome in arm_outcomes]
                    ).T
                )

    user_groups = group_identical_users(users, ["likes", "views"], seed)
    outcomes = user_groups.mapInPandas(simulate, _OUTCOME_SCHEMA)
    # Sum as decimal so that the result, and thus ties in smoothed CTR, don't depend on row order.
    ctr_sum = F.sum((F.col("users") * ctr()).cast("decimal(28, 15)")).cast("double")
    # Safe to broadcast: one row per drop percentage, trial and arm.
    arm_means = F.broadcast(
        outcomes.groupBy(*_TRIAL_ARM_KEYS).agg((ctr_sum / F.sum("users")).alias("mean"))
    )
    pseudo_likes = SMOOTHING_VIEWS * F.col("mean")
    smoothed = (F.col("likes") + pseudo_likes) / (F.col("views") + SMOOTHING_VIEWS)
    rates = F.create_map(
        F.lit("ctr"), ctr(), F.lit("smoothed_ctr"), round_half_even(smoothed, 12)
    )
    samples = outcomes.join(arm_means, list(_TRIAL_ARM_KEYS))
    return samples.select(
        *_TRIAL_ARM_KEYS, "users", F.explode(rates).alias("metric", "value")
    )


def _simulate_bucket_samples(
    users: DataFrame, drop_pcts: Sequence[int], trials: int, seed: int
) -> DataFrame:
    """Simulate the pooled CTR of each non-empty bucket per trial and arm."""

    def simulate(bucket_pdf: pd.DataFrame) -> pd.DataFrame:
        rng = np.random.default_rng(bucket_pdf["stream"].min())
        likes, views = totals = np.zeros(
            (2, len(_SIMULATED_ARMS), len(drop_pcts), trials), np.int64
        )
        for group in bucket_pdf.sort_values("stream").itertuples():
            n_control = rng.binomial(group.users, 0.5, likes.shape[1:])
            arm_sizes = n_control, group.users - n_control
            totals += np.multiply.outer((group.likes, group.views), arm_sizes)
        likes[1] = rng.binomial(likes[1], 1 - np.array(drop_pcts)[:, None] / 100)
        arm_index, drop_index, trial = non_empty = np.nonzero(views)
        columns = [
            np.array(drop_pcts)[drop_index],
            trial,
            arm_index + 1,
            likes[non_empty],
            views[non_empty],
            1,
        ]
        return pd.DataFrame(np.transpose(np.broadcast_arrays(*columns)))

    bucketed = users.withColumn("bucket", hash_bucket("user_id", USER_BUCKETS))
    user_groups = group_identical_users(bucketed, ["bucket", "likes", "views"], seed)
    outcomes = user_groups.groupBy("bucket").applyInPandas(simulate, _OUTCOME_SCHEMA)
    metric = F.lit("bucket_ctr").alias("metric")
    return outcomes.select(*_TRIAL_ARM_KEYS, "users", metric, ctr().alias("value"))


def simulate_power(
    users: DataFrame, drop_pcts: Sequence[int], trials: int = TRIALS, seed: int = SEED
) -> DataFrame:
    """Estimate ``power`` per ``drop_pct``, ``metric`` and ``test``, and count ``users`` with views.

    Each trial randomly assigns users to two arms with equal probability, then removes each like in
    the treatment arm with probability ``drop_pct`` percent. Power is the fraction of trials with a
    significant result; with no drop, it is the test's false positive rate.
    """
    users = materialize(users.where("views > 0").select("user_id", "likes", "views"))
    samples = _simulate_user_samples(users, drop_pcts, trials, seed)
    samples = samples.union(_simulate_bucket_samples(users, drop_pcts, trials, seed))
    placeholders = add_group_placeholders(samples.limit(0), "drop_pct", drop_pcts)
    placeholders = placeholders.withColumn(
        "metric", F.explode(F.lit(list(CTR_METRICS)))
    )
    by = ["drop_pct", "trial", "metric"]
    test_results = build_scorecard(
        repartition_for_parallelism(samples.union(placeholders), *by),
        "value",
        _SIMULATED_ARMS,
        by,
        weight="users",
    )
    return test_results.groupBy("drop_pct", "metric", "test").agg(
        F.lit(users.count()).cast("long").alias("users"),
        (F.count_if("significant") / trials).alias("power"),
    )
