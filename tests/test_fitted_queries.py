"""Validate the built-in sampling, model-fitting and approximate queries against NumPy references."""

import math

import numpy as np
import pytest

from feedgauge.queries import experiments
from feedgauge.queries.experiments_sql import EXPERIMENT_USER_CTR, TREATED_USERS_AGE
from tests.brute_force import PRIOR_GRID, beta_binomial_log_likelihood, empirical_cdf
from tests.compare import run_sql
from tests.odd_snapshot import write_edge_case_snapshot


@pytest.fixture(scope="module", params=["largest", "odd"])
def tables(request, tmp_path_factory):
    if request.param == "largest":
        return str(request.getfixturevalue("data_dir") / "sf0.1")
    folder = str(tmp_path_factory.mktemp("odd"))
    write_edge_case_snapshot(folder)
    return folder


def group_users_by_arm(tables):
    users = run_sql(EXPERIMENT_USER_CTR, tables).to_pandas().sort_values("user_id")
    return dict(list(users.groupby("exp_group")))


@pytest.fixture(scope="module")
def arms(tables):
    return group_users_by_arm(tables)


@pytest.fixture(scope="module")
def true_replicates(arms):
    """Return reference bootstrap replicates per series, using independent Poisson(1) user weights."""
    rng, series = np.random.default_rng(15), {}
    for arm, users in arms.items():
        weights = rng.poisson(1, (10_000, len(users)))
        series[f"arm_{arm}"] = (weights @ users.likes) / (weights @ users.views)
    return {**series, "difference": series["arm_1"] - series["arm_2"]}


def test_bootstrap_replicates_match_reference_distribution(
    spark, tables, true_replicates
):
    replicates = experiments.ctr_poisson_bootstrap(spark, tables).toPandas()
    for arm in (1, 2):
        actual = replicates.ctr[replicates.exp_group == arm]
        expected = true_replicates[f"arm_{arm}"]
        assert (
            np.abs(
                empirical_cdf(actual, expected) - empirical_cdf(expected, expected)
            ).max()
            < 0.05
        )
        assert actual.mean() == pytest.approx(expected.mean(), abs=expected.std() / 10)
        assert actual.std() == pytest.approx(expected.std(), rel=0.06)


def test_confidence_interval_matches_reference_quantiles(
    spark, tables, true_replicates
):
    interval = experiments.bootstrap_ctr_difference(spark, tables).first()
    quantile_levels = empirical_cdf(
        true_replicates["difference"], [interval.low, interval.high]
    )
    assert quantile_levels == pytest.approx([0.025, 0.975], abs=0.015)


def test_histogram_bins_match_reference_cdf(spark, tables, true_replicates):
    histograms = (
        experiments.bootstrap_histograms(spark, tables).toPandas().sort_values("bin")
    )
    assert set(histograms.series) == set(true_replicates)
    for series, bins in histograms.groupby("series"):
        expected_cdf = empirical_cdf(true_replicates[series], bins.high)
        assert list(bins.replicates.cumsum() / 2000) == pytest.approx(
            expected_cdf, abs=0.05
        )


def test_fitted_prior_is_at_least_as_good_as_grid_search(spark, tables, arms):
    fits = experiments.ctr_prior_fit(spark, tables).collect()
    assert {fit.exp_group: fit.users for fit in fits} == {
        a: arms[a].ctr.count() for a in arms
    }
    for fit in fits:
        users = list(zip(arms[fit.exp_group].likes, arms[fit.exp_group].views))
        fitted_loglik = beta_binomial_log_likelihood(users, fit.prior_ctr, fit.alpha)
        assert fit.log_likelihood == pytest.approx(fitted_loglik, abs=1e-8)
        assert (
            fitted_loglik
            > max(beta_binomial_log_likelihood(users, *point) for point in PRIOR_GRID)
            - 1e-6
        )


def test_aa_false_positive_rate_is_five_percent(spark, tables, arms):
    splits = experiments.aa_split_calibration(spark, tables).toPandas()
    assert set(splits.users) == {arms[1].ctr.count()}
    assert (splits.p_value < 0.05).mean() == pytest.approx(0.05, abs=0.025)


def test_approx_quantiles_are_within_one_rank(spark, tables, arms):
    estimates = experiments.approx_ctr_quantiles(spark, tables).collect()
    assert len(estimates) == 10
    for arm, percentile, num_users, estimate in estimates:
        ctrs = arms[arm].ctr.dropna()
        rank = num_users * percentile / 100
        assert num_users == len(ctrs)
        assert (ctrs < estimate).sum() - 1 <= rank <= (ctrs <= estimate).sum() + 1


def test_gaussian_mixture_fits_better_than_mean_split(spark, tables, arms):
    ctrs = arms[2].ctr.dropna().to_numpy()

    def log_likelihood(components):
        density = sum(
            w * np.exp(-(((ctrs - m) / sd) ** 2) / 2) / sd for w, m, sd in components
        )
        return np.log(density / math.sqrt(2 * math.pi)).mean()

    mean_split = ctrs[ctrs <= ctrs.mean()], ctrs[ctrs > ctrs.mean()]
    fit = experiments.treatment_ctr_mixture(spark, tables).collect()
    fitted_loglik = log_likelihood([(row.weight, row.mean, row.sd) for row in fit])
    assert [row.log_likelihood for row in fit] == pytest.approx([fitted_loglik] * 2)
    assert fitted_loglik > log_likelihood(
        [(len(s) / len(ctrs), s.mean(), s.std()) for s in mean_split]
    )


def test_treated_users_are_assigned_to_nearest_subgroup_mean(spark, tables, arms):
    assignments = experiments.treatment_ctr_split(spark, tables).toPandas()
    means = assignments.groupby("subgroup").ctr.mean()
    assert sorted(assignments.user_id) == sorted(arms[2].dropna().user_id)
    assert np.allclose(assignments.subgroup_mean, assignments.subgroup.map(means))
    assert ((assignments.subgroup == "high") == (assignments.ctr > means.mean())).all()


def test_responder_model_beats_out_of_fold_age_group_baseline(spark, data_dir):
    tables = str(data_dir / "sf0.1")
    arms = group_users_by_arm(tables)
    scores = experiments.treatment_responder_model(spark, tables).toPandas()
    users = scores.merge(arms[2]).merge(run_sql(TREATED_USERS_AGE, tables).to_pandas())
    assert len(users) == arms[2].ctr.count()
    assert (users.label == (users.ctr > arms[1].ctr.mean())).all()
    baseline_errors = []
    for fold, held_out in users.groupby("fold"):
        train = users[users.fold != fold]
        baseline_scores = (held_out.age // 10).map(
            train.groupby(train.age // 10).label.mean()
        )
        baseline_errors += list(
            held_out.label - baseline_scores.fillna(train.label.mean())
        )
    assert np.mean((users.label - users.score) ** 2) < np.mean(
        np.square(baseline_errors)
    )


def test_each_user_matches_exactly_one_subgroup_rule(spark, tables, arms):
    rules = experiments.treatment_subgroup_rules(spark, tables).toPandas()
    assert rules.rule.is_unique
    assert rules.users.sum() == sum(users.ctr.count() for users in arms.values())
