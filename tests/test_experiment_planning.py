"""Tests for power analysis, sample ratio mismatch checks and multiple testing across segments."""

import math

import numpy as np
import pandas as pd
import pytest

from feedgauge.operators import discoveries, experiments, power, register, significance
from feedgauge.periods import Days
from feedgauge.sources.schemas import EXPERIMENT_PLANS_SCHEMA, EXPERIMENTS_SCHEMA
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.rows import MAY_18, make_action, make_actions, create_feed_df, create_df


def test_q_values_match_worked_example(spark):
    p_q_pairs = [
        (0.0, 0.0),
        (0.01, 0.03),
        (0.04, 0.0492),
        (0.04, 0.0492),
        (0.041, 0.0492),
        (0.5, 0.5),
    ]
    p_values_df = create_df(
        spark, [(p,) for p, _ in p_q_pairs] + [(None,)], "p_value double"
    )
    expected = [(p, q, q < 0.05) for p, q in p_q_pairs] + [(None, None, None)]
    assert_rows_equal(discoveries.with_q_values(p_values_df), expected)


def test_fdr_correction_flags_only_the_segment_with_an_injected_effect(spark):
    rng, rows = np.random.default_rng(3), []
    for user_id in range(2400):
        age, arm = user_id % 60, 1 + user_id // 60 % 2
        likes = rng.binomial(10, 0.7 if (age, arm) == (33, 2) else 0.3)
        rows += make_actions(user_id, likes, 10, "2022-05-18", age=age, exp_group=arm)
    experiment = experiments.Experiment(Days(MAY_18, MAY_18))
    segment_tests_df = experiments.effect_by_segment(
        create_feed_df(spark, rows), experiment, ["age"]
    )
    result = discoveries.with_q_values(segment_tests_df).toPandas()
    assert list(result.segment[result.is_discovery]) == ["33"]
    assert (result.p_value < 0.05).sum() > 1


def test_sample_ratio_check_uses_only_valid_plans(spark):
    rows = [
        make_action(user_id, None, "2022-05-18", exp_group=1 + (user_id < 30))
        for user_id in range(100)
    ]
    experiment_rows = [
        (experiment_id, None, MAY_18, None, 1, 2) for experiment_id in range(4)
    ]
    experiment_rows.append((4, None, None, None, 1, 2))
    plan_rows = [
        (0, 0.1, 0.1),
        (1, 0.35, 0.15),
        (2, 50.0, 50.0),
        (4, 0.5, 0.5),
        (9, 0.5, 0.5),
    ]
    result_df = register.sample_ratio_check(
        create_feed_df(spark, rows * 2),
        create_df(spark, experiment_rows, EXPERIMENTS_SCHEMA),
        create_df(spark, plan_rows, EXPERIMENT_PLANS_SCHEMA),
    )
    assert_rows_equal(
        result_df,
        [
            (0, 70, 30, 50.0, 50.0, 16.0, math.erfc(4 / math.sqrt(2)), True),
            (1, 70, 30, 70.0, 30.0, 0.0, 1.0, False),
            *((experiment_id, 70, 30, *[None] * 5) for experiment_id in (2, 3)),
            (4, 0, 0, 0.0, 0.0, None, None, None),
        ],
    )


def test_frequency_weights_are_equivalent_to_repeated_rows(spark):
    rows = [
        (1, 0.1, 3),
        (1, 0.4, 1),
        (1, None, 5),
        (2, 0.1, 2),
        (2, 0.3, 4),
        (2, 0.9, 2),
    ]
    schema = "exp_group int, x double, n long"
    repeated_df = create_df(spark, [row for row in rows for _ in range(row[2])], schema)
    weighted_df = significance.build_scorecard(
        create_df(spark, rows, schema), "x", (1, 2), weight="n"
    )
    assert_rows_equal(
        weighted_df, significance.build_scorecard(repeated_df, "x", (1, 2))
    )


def simulate_power(likes, views, drop_pct, trials=600):
    """Estimate power by per-user simulation. A normal approximation suffices at this sample size."""
    rng = np.random.default_rng(drop_pct)
    rejections = {}
    bucket_ids = rng.integers(50, size=len(likes))
    for _ in range(trials):
        is_treated = rng.random(len(likes)) < 0.5
        simulated_likes = np.where(
            is_treated, rng.binomial(likes, 1 - drop_pct / 100), likes
        )
        arms = [
            (simulated_likes[mask], views[mask], bucket_ids[mask])
            for mask in (~is_treated, is_treated)
        ]
        samples = {
            "ctr": [k / n for k, n, _ in arms],
            "smoothed_ctr": [(k + 5 * (k / n).mean()) / (n + 5) for k, n, _ in arms],
            "bucket_ctr": [np.bincount(b, k) / np.bincount(b, n) for k, n, b in arms],
        }
        for metric, (a, b) in samples.items():
            t = (a.mean() - b.mean()) / math.sqrt(
                a.var(ddof=1) / len(a) + b.var(ddof=1) / len(b)
            )
            ranks = pd.Series(np.concatenate([a, b])).rank().to_numpy()
            rank_sum_std = ranks.std(ddof=1) * math.sqrt(len(a) * len(b) / len(ranks))
            z = (ranks[: len(a)] - ranks.mean()).sum() / rank_sum_std
            for test, statistic in ("welch", t), ("mann_whitney", z):
                rejections.setdefault((drop_pct, metric, test), []).append(
                    abs(statistic) > 1.97
                )
    return {case: np.mean(outcomes) for case, outcomes in rejections.items()}


def test_simulated_power_matches_per_user_simulation(spark):
    rng = np.random.default_rng(5)
    views = 1 + rng.poisson(4, 2000)
    likes = rng.binomial(views, 0.4)
    rows = [*zip(range(2000), likes.tolist(), views.tolist()), (2000, 3, 0)]
    users_df = create_df(spark, rows, "user_id long, likes long, views long")
    actual = collect_sorted_rows(power.simulate_power(users_df, [0, 5]))
    assert {row[3] for row in actual} == {2000}
    expected = simulate_power(likes, views, 0) | simulate_power(likes, views, 5)
    assert {row[:3]: row[4] for row in actual} == pytest.approx(expected, abs=0.07)
