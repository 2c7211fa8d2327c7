import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from feedgauge.operators import mixtures, priors, responders, subgroups, traits
from feedgauge.operators.experiments import Experiment
from feedgauge.periods import Days
from tests.brute_force import PRIOR_GRID, beta_binomial_log_likelihood
from tests.compare import assert_rows_equal
from tests.rows import (
    MAY_18,
    make_action,
    make_actions,
    create_feed_df,
    create_df,
    make_message,
    create_messages_df,
)

EXPERIMENT = Experiment(Days(MAY_18, MAY_18))


def create_ctr_df(spark, values):
    return create_df(spark, [(value,) for value in values], "ctr double")


@pytest.fixture(scope="module")
def two_humps():
    rng = np.random.default_rng(6)
    values = np.concatenate([rng.normal(0.1, 0.03, 2100), rng.normal(0.35, 0.08, 900)])
    return np.round(values, 3)


def test_gaussian_mixture_recovers_true_components_and_converges(spark, two_humps):
    fit = mixtures.fit_gaussian_mixture(
        create_ctr_df(spark, [*two_humps, None]), "ctr"
    ).toPandas()
    assert list(fit.component) == [1, 2] and list(fit.users) == [3000, 3000]
    weight, mean, sd = (fit[name].to_numpy() for name in ("weight", "mean", "sd"))
    assert np.allclose(
        [weight, mean, sd], [[0.7, 0.3], [0.1, 0.35], [0.03, 0.08]], atol=0.01
    )

    x = two_humps[:, None]

    def compute_weighted_densities(weight, mean, sd):
        return (
            weight
            * np.exp(-(((x - mean) / sd) ** 2) / 2)
            / (sd * math.sqrt(2 * math.pi))
        )

    density = compute_weighted_densities(weight, mean, sd)
    assert np.allclose(fit.log_likelihood, np.log(density.sum(axis=1)).mean())
    responsibilities = density / density.sum(axis=1, keepdims=True)
    mean = (responsibilities * x).sum(axis=0) / responsibilities.sum(axis=0)
    sd = np.sqrt(
        (responsibilities * (x - mean) ** 2).sum(axis=0) / responsibilities.sum(axis=0)
    )
    next_log_likelihood = np.log(
        compute_weighted_densities(responsibilities.mean(axis=0), mean, sd).sum(axis=1)
    ).mean()
    assert next_log_likelihood - fit.log_likelihood[0] < 1e-4


def test_gaussian_mixture_floors_sd_and_requires_two_distinct_values(spark):
    fit_df = mixtures.fit_gaussian_mixture(
        create_ctr_df(spark, [0.0, 0.0, 0.0, 40.0]), "ctr"
    )
    assert_rows_equal(
        fit_df.drop("log_likelihood"),
        [(1, 4, 0.75, 0.0, 0.01), (2, 4, 0.25, 40.0, 0.01)],
    )
    for values in ([], [0.3, 0.3, None]):
        assert_rows_equal(
            mixtures.fit_gaussian_mixture(create_ctr_df(spark, values), "ctr"), []
        )


def test_two_means_clusters_match_reference_implementation(spark, two_humps):
    is_high, prev_is_high = two_humps > two_humps.mean(), None
    while not np.array_equal(is_high, prev_is_high):
        means = two_humps[~is_high].mean(), two_humps[is_high].mean()
        is_high, prev_is_high = two_humps > sum(means) / 2, is_high
    expected = [
        (x, ("low", "high")[h], means[h]) for x, h in zip(two_humps, is_high.tolist())
    ]
    assert_rows_equal(
        mixtures.assign_two_means_clusters(
            create_ctr_df(spark, [*two_humps, None]), "ctr"
        ),
        expected,
    )


@pytest.mark.parametrize("values", [[], [0.1] * 3])
def test_two_means_assigns_identical_values_to_low_cluster(spark, values):
    clusters_df = mixtures.assign_two_means_clusters(
        create_ctr_df(spark, values), "ctr"
    )
    assert_rows_equal(clusters_df, [(0.1, "low", 0.1)] * len(values))


def test_ctr_prior_beats_grid_search_and_recovers_true_parameters(spark):
    rng = np.random.default_rng(7)
    views = rng.poisson(40, 1000)
    likes = rng.binomial(views, rng.beta(4, 16, 1000))
    counts_by_arm = {
        1: list(zip(likes.tolist(), views.tolist())),
        2: [(0, 5), (0, 9), (3, 0)],
        3: [(9, 2), (0, 7), (0, 3), (4, 4)],
        4: [(10, 50)] * 20,
    }
    rows = [(arm, *user) for arm, users in counts_by_arm.items() for user in users] + [
        (5, 1, 0)
    ]
    fits = priors.fit_ctr_prior(
        create_df(spark, rows, "exp_group int, likes long, views long")
    )
    fits = {fit.exp_group: fit for fit in fits.collect()}

    assert {arm: fit.users for arm, fit in fits.items()} == {1: 1000, 2: 2, 3: 4, 4: 20}
    assert (fits[1].prior_ctr, fits[1].alpha) == pytest.approx((0.2, 20), rel=0.15)
    for arm, fit in fits.items():
        assert 0.0001 <= fit.prior_ctr <= 0.9999 and 0.1 <= fit.alpha <= 1e4
        log_likelihood = beta_binomial_log_likelihood(
            counts_by_arm[arm], fit.prior_ctr, fit.alpha
        )
        assert fit.log_likelihood == pytest.approx(log_likelihood, abs=1e-8)
        assert (
            log_likelihood
            > max(
                beta_binomial_log_likelihood(counts_by_arm[arm], *point)
                for point in PRIOR_GRID
            )
            - 1e-5
        )


def test_ctr_prior_is_accurate_with_high_cardinality_counts(spark):
    rng = np.random.default_rng(10)
    views = np.arange(1, 100_001)
    likes = rng.binomial(views, rng.beta(4, 16, len(views)))
    users_df = spark.createDataFrame(pa.table({"likes": likes, "views": views}))
    fit = priors.fit_ctr_prior(users_df.selectExpr("1 AS exp_group", "*")).first()
    assert (fit.prior_ctr, fit.alpha) == pytest.approx((0.2, 20), rel=0.02)
    counts = list(zip(likes.tolist(), views.tolist()))
    log_likelihood = beta_binomial_log_likelihood(counts, fit.prior_ctr, fit.alpha)
    assert fit.log_likelihood == pytest.approx(log_likelihood, abs=1e-6)
    assert log_likelihood > beta_binomial_log_likelihood(counts, 0.2, 20) - 1e-6


def create_responder_feed(spark, treated_users):
    """Create a feed with one control user (CTR 0.5) and the given treated users (CTR 0 or 1)."""
    rows = make_actions(0, 1, 2, "2022-05-18")
    for user_id, age, os, label in treated_users:
        rows += make_actions(
            user_id, label, 1, "2022-05-18", exp_group=2, age=age, os=os
        )
    return create_feed_df(spark, rows)


def test_responder_scores_approximate_true_probabilities_and_are_out_of_fold(spark):
    rng = np.random.default_rng(8)
    ages = rng.integers(10, 50, 1500)
    os_names = rng.choice(["iOS", "Android"], 1500)
    true_probabilities = 0.9 - 0.15 * (ages // 10) - 0.2 * (os_names == "Android")
    labels = rng.binomial(1, true_probabilities)
    user_ids = np.arange(-700, 800)

    def compute_scores(labels):
        treated_users = zip(
            user_ids.tolist(), ages.tolist(), os_names.tolist(), labels.tolist()
        )
        scores_df = responders.responder_scores(
            create_responder_feed(spark, treated_users), EXPERIMENT
        )
        return scores_df.orderBy("user_id").toPandas()

    scores = compute_scores(labels)
    assert list(scores.label) == list(labels) and list(scores.fold) == list(
        user_ids % 5
    )
    assert ((scores.score - true_probabilities) ** 2).mean() < 0.003
    flipped_scores = compute_scores(np.where(user_ids % 5 == 0, 1 - labels, labels))
    assert np.array_equal(scores.score == flipped_scores.score, user_ids % 5 == 0)


def test_responder_scores_fit_rare_age_decades(spark):
    common_users = [(user_id, 25, "iOS", user_id % 2) for user_id in range(1, 4713)]
    rare_users = [
        (5000 + n, 40 + n // 24 * 10, "iOS", n // 24 % 2) for n in range(12 * 24)
    ]
    scores = responders.responder_scores(
        create_responder_feed(spark, common_users + rare_users), EXPERIMENT
    ).toPandas()
    baseline_brier_score = 0.25 * len(common_users) / len(scores)
    assert ((scores.score - scores.label) ** 2).mean() < baseline_brier_score + 0.001


def test_responder_scores_without_training_data(spark):
    single_treated_df = create_responder_feed(spark, [(7, None, None, 1)])
    assert_rows_equal(
        responders.responder_scores(single_treated_df, EXPERIMENT), [(7, 2, 1, 0.5)]
    )
    assert_rows_equal(
        responders.responder_scores(
            single_treated_df.where("exp_group = 2"), EXPERIMENT
        ),
        [],
    )


def create_profiles_df(spark, effect_fn):
    rng = np.random.default_rng(9)
    users = pd.DataFrame(
        {
            "user_id": np.arange(4000),
            "exp_group": rng.integers(1, 3, 4000),
            "age": rng.choice([20, 30, 40, 50], 4000),
            "os": rng.choice(["iOS", "Android", None], 4000),
            "noise": rng.normal(size=4000),
        }
    )
    is_treated = users.exp_group == 2
    users["ctr"] = (
        rng.normal(0.2 + users.age / 500, 0.05) + effect_fn(users) * is_treated
    )
    return spark.createDataFrame(users)


def find_rules(profiles_df, min_z=3.0):
    rules_df = subgroups.fit_subgroup_rules(
        profiles_df, (1, 2), ["age", "noise"], ["os"], min_z=min_z
    )
    return rules_df.orderBy("effect").toPandas()


def test_subgroup_rules_recover_true_subgroups_and_effects(spark):
    def treatment_effect(users):
        return np.where(users.age > 30, -0.15, np.where(users.os == "iOS", 0.12, 0.04))

    rules = find_rules(create_profiles_df(spark, treatment_effect))
    assert list(zip(rules.rule, rules.verdict)) == [
        ("age > 30", "hurt"),
        ('age <= 30 and os is not "iOS"', "helped"),
        ('age <= 30 and os is "iOS"', "helped"),
    ]
    assert list(rules.effect) == pytest.approx([-0.15, 0.04, 0.12], abs=0.015)
    assert rules.users.sum() == 4000


def test_subgroup_rules_isolate_rare_category_and_distribution_tail(spark):
    rng, num_users = np.random.default_rng(11), 20_000
    users = pd.DataFrame(
        {
            "user_id": np.arange(num_users),
            "exp_group": rng.integers(1, 3, num_users),
            "age": rng.integers(1, 101, num_users),
            "os": rng.choice(
                ["iOS", "Android", "rare"], num_users, p=[0.491, 0.491, 0.018]
            ),
        }
    )
    effect = np.where(users.os == "rare", -0.25, 0.15 * (users.age > 97))
    users["ctr"] = rng.normal(0.4, 0.05, num_users) + effect * (users.exp_group == 2)
    rules_df = subgroups.fit_subgroup_rules(
        spark.createDataFrame(users), (1, 2), ["age"], ["os"], min_z=3
    )
    assert_rows_equal(
        rules_df.where("abs(effect) > 0.05").select("rule", "verdict"),
        [('os is "rare"', "hurt"), ('os is not "rare" and age > 97', "helped")],
    )


def test_features_affecting_both_arms_equally_produce_no_split(spark):
    rules = find_rules(create_profiles_df(spark, lambda users: 0))
    assert list(zip(rules.rule, rules.users, rules.verdict)) == [
        ("everyone", 4000, "unclear")
    ]


def test_spurious_splits_are_not_significant(spark):
    rules = find_rules(create_profiles_df(spark, lambda users: 0), min_z=0)
    assert len(rules) > 4 and rules.users.sum() == 4000
    assert rules.p_value.min() > 0.05 / len(rules)


def test_format_rule_keeps_tightest_bounds():
    up_to_39 = subgroups.Condition("age", 39, complete=False, holds=False)
    up_to_24 = up_to_39._replace(value=24)
    assert subgroups.format_rule((up_to_39, up_to_24)) == "age <= 24 (or unknown)"
    assert (
        subgroups.format_rule((up_to_39, up_to_24._replace(holds=True)))
        == "age <= 39 and age > 24"
    )


def test_user_profile_features_use_only_pre_experiment_activity(spark):
    feed_rows = make_actions(1, 1, 4, "2022-03-01") + make_actions(
        1, 1, 2, "2022-05-18"
    )
    feed_rows += [
        make_action(2, "view", "2022-05-18", os=os, age=None)
        for os in ("iOS", "Android", None)
    ]
    message_rows = [make_message(1, 2, "2022-05-17"), make_message(2, 1, "2022-05-18")]
    profiles_df = traits.build_user_profiles(
        create_feed_df(spark, feed_rows),
        create_messages_df(spark, message_rows),
        EXPERIMENT,
    )
    assert_rows_equal(
        profiles_df.select("user_id", "ctr", "os", *subgroups.NUMERIC_FEATURES),
        [(1, 0.5, "iOS", 20, 0.25, 4, 1, 0), (2, 0.0, "Android", None, None, 0, 0, 1)],
    )
