from datetime import date
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedgauge.operators import effects, experiments, register, resampling
from feedgauge.operators.experiments import Experiment
from feedgauge.periods import Days
from feedgauge.plans import ab_test
from feedgauge.sources.schemas import EXPERIMENTS_SCHEMA
from tests.brute_force import empirical_cdf
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.rows import (
    MAY_17,
    MAY_18,
    MAY_19,
    make_action,
    make_actions,
    create_feed_df,
    create_df,
    create_two_day_dfs,
)

EXPERIMENT = Experiment(Days(MAY_17, MAY_18))
ARMS = EXPERIMENT.arms


@pytest.fixture(scope="module")
def counts():
    """Return like and view counts for 600 users per arm, with many ties."""
    rng = np.random.default_rng(4)
    views = rng.poisson(8, (2, 600))
    return rng.binomial(views, [[0.21], [0.2]]), views


@pytest.fixture(scope="module")
def users(spark, counts):
    rows = [
        (arm, int(likes), int(views), likes / views if views else None)
        for arm, arm_likes, arm_views in zip(ARMS, *counts)
        for likes, views in zip(arm_likes, arm_views)
    ]
    return create_df(spark, rows, "exp_group int, likes long, views long, ctr double")


@pytest.fixture(scope="module")
def weighed_one_by_one(counts):
    """Return reference bootstrap replicates per arm, using independent Poisson(1) user weights."""
    weights = np.random.default_rng(5).poisson(1, (10_000, 2, 600))
    likes, views = ((weights * count).sum(axis=2).T for count in counts)
    return likes / views


def test_experiment_requires_distinct_arms():
    with pytest.raises(ValueError):
        Experiment(EXPERIMENT.days, control=3, treatment=3)


def test_smoothed_ctr_is_defined_for_users_without_views(spark):
    smoothed_df = experiments.smoothed_ctr(
        experiments.user_ctr(create_two_day_dfs(spark)[0], EXPERIMENT)
    )
    assert_rows_equal(
        smoothed_df,
        [
            (1, 1, 1, 3, 1 / 3, 1 / 3, 1 / 3),
            (2, 2, 1, 2, 0.5, 0.5, 0.5),
            (2, 3, 1, 0, None, 0.5, 0.7),
        ],
    )


def test_bucket_ctr_is_pooled_across_users(spark):
    rows = make_actions(3, 1, 1, "2022-05-17") + make_actions(5, 0, 9, "2022-05-17")
    users_df = experiments.user_ctr(
        create_feed_df(spark, rows + make_actions(1, 1, 0, "2022-05-17")), EXPERIMENT
    )
    assert_rows_equal(
        experiments.bucket_ctr(users_df),
        [(1, 15, 2, 1, 10, 0.1), (1, 19, 1, 1, 0, None)],
    )


def test_cumulative_daily_tests_forward_fill_inactive_days(spark):
    feed_df = create_feed_df(
        spark, make_actions(1, 1, 2, "2022-05-17") + make_actions(1, 0, 2, "2022-05-19")
    )
    may_16 = date(2022, 5, 16)
    may_20 = date(2022, 5, 20)
    cumulative_df = experiments.cumulative_daily_tests(
        feed_df, Experiment(Days(may_16, may_20))
    )
    assert_rows_equal(
        cumulative_df.select("day", "mean1"),
        [(may_16, None), (MAY_17, 0.5), (MAY_18, 0.5), (MAY_19, 0.25), (may_20, 0.25)],
    )


@pytest.mark.parametrize("broadcast_arms", [register.MAX_BROADCAST_ARMS, 0])
def test_overlapping_experiments_with_and_without_broadcast_join(spark, broadcast_arms):
    experiment_rows = [
        (1, "first day", MAY_17, MAY_17, 1, 2),
        (2, "still running, against itself", MAY_18, None, 1, 1),
        (3, "backwards", MAY_18, MAY_17, 1, 2),
        (4, "no start", None, MAY_18, 1, 2),
        (5, "no arms", MAY_17, MAY_18, None, 9),
    ]
    unassigned_df = create_feed_df(
        spark, [make_action(9, "view", "2022-05-17", exp_group=None)]
    )
    feed_df = create_two_day_dfs(spark)[0].union(unassigned_df)
    assert_rows_equal(
        register.registered_user_ctr(
            feed_df,
            create_df(spark, experiment_rows, EXPERIMENTS_SCHEMA),
            broadcast_arms,
        ),
        [
            (1, 1, 1, 0, 1, 0.0),
            (1, 2, 2, 1, 1, 1.0),
            *((2, arm, 1, 1, 3, 1 / 3) for arm in ARMS),
        ],
    )


def test_bootstrap_distribution_matches_per_user_weighting(users, weighed_one_by_one):
    replicates = resampling.poisson_bootstrap(users).toPandas()
    for arm, expected in zip(ARMS, weighed_one_by_one):
        arm_replicates = replicates[replicates.exp_group == arm]
        assert sorted(arm_replicates.replicate) == list(range(1, 2001))
        cdf_errors = empirical_cdf(arm_replicates.ctr, expected) - empirical_cdf(
            expected, expected
        )
        assert np.abs(cdf_errors).max() < 0.05
        assert arm_replicates.ctr.std() == pytest.approx(expected.std(), rel=0.08)


def test_resampling_depends_on_seed_but_not_row_order(users):
    shuffled_df = users.orderBy(F.rand(1)).repartition(5)
    baseline = collect_sorted_rows(resampling.poisson_bootstrap(users, 50))
    assert (
        collect_sorted_rows(resampling.poisson_bootstrap(shuffled_df, 50)) == baseline
    )
    assert (
        collect_sorted_rows(resampling.poisson_bootstrap(users, 50, seed=7)) != baseline
    )
    split_dfs = (
        resampling.simulate_aa_tests(df, "ctr", 50) for df in (users, shuffled_df)
    )
    assert_rows_equal(*split_dfs)


def test_difference_interval_and_histograms_match_reference(
    users, counts, weighed_one_by_one
):
    differences_df = resampling.replicate_differences(
        resampling.poisson_bootstrap(users), ARMS
    )
    control, treatment = weighed_one_by_one
    pooled_ctr = counts[0].sum(axis=1) / counts[1].sum(axis=1)

    interval = resampling.difference_interval(users, differences_df, ARMS).first()
    assert (interval.observed, interval.replicates) == (
        pytest.approx(pooled_ctr[0] - pooled_ctr[1]),
        2000,
    )
    quantile_levels = empirical_cdf(
        control - treatment, [interval.low, interval.middle, interval.high]
    )
    assert quantile_levels == pytest.approx([0.025, 0.5, 0.975], abs=0.02)
    assert interval.share_positive == pytest.approx(
        (control > treatment).mean(), abs=0.04
    )

    histograms = (
        resampling.bootstrap_histograms(differences_df).toPandas().sort_values("bin")
    )
    for series, expected in {
        "arm_1": control,
        "arm_2": treatment,
        "difference": control - treatment,
    }.items():
        bins = histograms[histograms.series == series]
        assert list(bins.bin) == list(
            range(1, 1 + (len(bins) if series == "difference" else 50))
        )
        assert bins.replicates.sum() == 2000
        cdf_errors = bins.replicates.cumsum() / 2000 - empirical_cdf(
            expected, bins.high
        )
        assert np.abs(cdf_errors).max() < 0.05


def test_delta_method_interval_matches_bootstrap(users, weighed_one_by_one):
    differences = weighed_one_by_one[0] - weighed_one_by_one[1]
    result = effects.pooled_ctr_test(users, ARMS).first()
    assert empirical_cdf(differences, [result.low, result.high]) == pytest.approx(
        [0.025, 0.975], abs=0.007
    )
    assert result.p_value == pytest.approx(
        2 * min((differences < 0).mean(), (differences > 0).mean()), abs=0.02
    )


def test_cuped_detects_effect_missed_by_unadjusted_test(spark):
    rng = np.random.default_rng(14)
    pre_period_ctrs = rng.normal(0.5, 0.2, 500).tolist()
    rows = [
        (arm, pre_period_ctr + 0.005 * arm + rng.normal(0, 0.005), pre_period_ctr)
        for arm in ARMS
        for pre_period_ctr in pre_period_ctrs
    ]
    rows += [(1, 0.5, None), (2, None, 0.9)]
    users_df = create_df(spark, rows, "exp_group int, ctr double, earlier double")
    adjusted, unadjusted = sorted(
        effects.cuped_ctr_test(users_df, "earlier", ARMS).collect()
    )
    assert (adjusted.n1, adjusted.n2) == (unadjusted.n1, unadjusted.n2) == (501, 500)
    assert adjusted.mean1 - adjusted.mean2 == pytest.approx(-0.005, abs=0.001)
    assert adjusted.p_value < 1e-20 and unadjusted.p_value > 0.5


def test_higher_variance_shifts_low_and_high_quantiles_in_opposite_directions(spark):
    rows = [(1, ctr) for ctr in (0.2, 0.3, 0.4)] + [
        (2, ctr) for ctr in (0.0, 0.3, 0.6, None)
    ]
    qte_df = effects.quantile_treatment_effects(
        create_df(spark, rows, "exp_group int, ctr double"), ARMS, [25, 75]
    )
    assert_rows_equal(qte_df, [(25, 0.25, 0.15, 0.1), (75, 0.35, 0.45, -0.1)])


def test_aa_splits_include_all_users_and_have_nominal_false_positive_rate(users):
    ctrs = users.dropna().toPandas().ctr
    splits = resampling.simulate_aa_tests(users, "ctr").toPandas()
    assert sorted(splits.split) == list(range(1, 1001))
    assert set(splits.n1 + splits.n2) == {len(ctrs)}
    assert np.allclose(splits.n1 * splits.mean1 + splits.n2 * splits.mean2, ctrs.sum())
    assert splits.n1.std() == pytest.approx(len(ctrs) ** 0.5 / 2, rel=0.1)
    assert (splits.p_value < 0.05).mean() == pytest.approx(0.05, abs=0.025)


@pytest.mark.parametrize("values", [[], [0.1] * 40])
def test_aa_p_value_is_null_for_empty_or_constant_input(spark, values):
    df = create_df(spark, [(value,) for value in values], "ctr double")
    splits_df = resampling.simulate_aa_tests(df, "ctr", splits=3)
    actual_df = splits_df.select("split", F.col("n1") + F.col("n2"), "p_value")
    assert_rows_equal(actual_df, [(split, len(values), None) for split in (1, 2, 3)])


def test_rerunning_analysis_overwrites_all_tables(spark, folder):
    def get_row_counts():
        return {
            path.name: spark.read.parquet(str(path)).count()
            for path in Path(folder).iterdir()
        }

    ab_test.analyse_experiment(
        create_two_day_dfs(spark)[0], EXPERIMENT, folder, replicates=20
    )
    row_counts = get_row_counts()
    assert len(row_counts) == 9 and all(row_counts.values())
    assert (
        row_counts["users"],
        row_counts["replicates"],
        row_counts["bucket_histogram"],
    ) == (3, 20, 40)

    scorecard_df = ab_test.analyse_experiment(
        create_feed_df(spark, []), EXPERIMENT, folder, replicates=20
    )
    assert get_row_counts() == {**dict.fromkeys(row_counts, 0), "scorecard": 6}
    assert_rows_equal(
        scorecard_df.drop("metric", "test"), [(0, 0, None, None, None)] * 6
    )


def test_written_replicates_contain_ctr_for_both_arms(spark, folder):
    feed_df = create_two_day_dfs(spark)[0]
    ab_test.bootstrap_difference(feed_df, EXPERIMENT, folder, replicates=30)
    replicates_df = resampling.poisson_bootstrap(
        experiments.user_ctr(feed_df, EXPERIMENT), 30
    )
    expected_ctr = {
        (arm, replicate): ctr for arm, replicate, ctr in replicates_df.collect()
    }
    written_df = spark.read.parquet(f"{folder}/replicates").select(
        "replicate", "arm_1", "arm_2"
    )
    assert_rows_equal(
        written_df, [(i, expected_ctr[1, i], expected_ctr[2, i]) for i in range(1, 31)]
    )
