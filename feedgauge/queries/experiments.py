"""Queries for the feed ranking A/B test and the other experiments in the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.operators import (
    discoveries,
    effects,
    experiments,
    mixtures,
    power,
    priors,
    ranks,
    register,
    resampling,
    responders,
    significance,
    subgroups,
    traits,
)
from feedgauge.plans import ab_test
from feedgauge.queries.snapshot import RANKING_TEST, Snapshot
from feedgauge.session import materialize, new_scratch_path

ARMS = RANKING_TEST.arms


def experiment_user_ctr(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's likes, views and CTR in each arm."""
    return experiments.user_ctr(Snapshot(spark, folder).feed, RANKING_TEST)


def _get_arm_user_ctr(spark: SparkSession, folder: str, arm: int) -> DataFrame:
    return experiment_user_ctr(spark, folder).filter(F.col("exp_group") == arm)


def ab_test_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full A/B test analysis, write its tables and return the scorecard."""
    feed = Snapshot(spark, folder).feed
    return ab_test.analyse_experiment(
        feed, RANKING_TEST, new_scratch_path(spark, "ab-test")
    )


def experiment_arm_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each arm's size and its mean, median and pooled CTR."""
    return experiments.arm_summary(experiment_user_ctr(spark, folder))


def ctr_welch_test(spark: SparkSession, folder: str) -> DataFrame:
    """Run Welch's t-test on mean user CTR."""
    return significance.welch_test(experiment_user_ctr(spark, folder), "ctr", ARMS)


def ctr_mann_whitney_test(spark: SparkSession, folder: str) -> DataFrame:
    """Run the Mann-Whitney U test on user CTR."""
    return significance.mann_whitney_test(
        experiment_user_ctr(spark, folder), "ctr", ARMS
    )


def ctr_midranks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's midrank by CTR across both arms."""
    ranked = ranks.add_midranks(
        experiment_user_ctr(spark, folder), "ctr", unit="user_id"
    )
    return ranked.select("exp_group", "user_id", "ctr", "tied", "midrank")


def approx_ctr_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate percentiles of user CTR per arm."""
    users = experiment_user_ctr(spark, folder)
    percentiles = ranks.estimate_percentiles(
        users, "ctr", [10, 25, 50, 75, 90], ["exp_group"]
    )
    return percentiles.select("exp_group", "percent", F.col("n").alias("users"), "ctr")


def smoothed_user_ctr(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's CTR, shrunk toward their arm's mean."""
    return experiments.smoothed_ctr(experiment_user_ctr(spark, folder))


def smoothed_ctr_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Run the Welch and Mann-Whitney tests on smoothed user CTR."""
    users = experiments.round_for_ranking(smoothed_user_ctr(spark, folder))
    return significance.build_scorecard(users, "smoothed_ctr", ARMS)


def ctr_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Return histograms of raw and smoothed user CTR."""
    return experiments.user_histograms(smoothed_user_ctr(spark, folder))


def ctr_prior_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the CTR smoothing prior for each arm."""
    return priors.fit_ctr_prior(experiment_user_ctr(spark, folder))


def bucket_ctr(spark: SparkSession, folder: str) -> DataFrame:
    """Return each arm's pooled CTR in 50 buckets of users."""
    return experiments.bucket_ctr(experiment_user_ctr(spark, folder))


def bucket_ctr_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean and median of each arm's bucketed CTR."""
    return experiments.bucket_summary(bucket_ctr(spark, folder))


def bucket_ctr_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Run the Welch and Mann-Whitney tests on bucketed CTR."""
    return significance.build_scorecard(bucket_ctr(spark, folder), "bucket_ctr", ARMS)


def bucket_ctr_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Return the histogram of bucketed CTR."""
    return experiments.bucket_histogram(bucket_ctr(spark, folder))


def ctr_poisson_bootstrap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each arm's pooled CTR in 2,000 bootstrap replicates."""
    return resampling.poisson_bootstrap(experiment_user_ctr(spark, folder))


def bootstrap_ctr_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Write the bootstrap replicates and return the pooled CTR difference with its 95% CI."""
    feed = Snapshot(spark, folder).feed
    return ab_test.bootstrap_difference(
        feed, RANKING_TEST, new_scratch_path(spark, "bootstrap")
    )


def bootstrap_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Return histograms of both arms' replicates and of their differences."""
    differences = resampling.replicate_differences(
        ctr_poisson_bootstrap(spark, folder), ARMS
    )
    return resampling.bootstrap_histograms(materialize(differences))


def pooled_ctr_test(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pooled CTR difference with its 95% CI and p-value, without resampling."""
    return effects.pooled_ctr_test(experiment_user_ctr(spark, folder), ARMS)


def adjusted_ctr_test(spark: SparkSession, folder: str) -> DataFrame:
    """Run Welch's t-test on user CTR, both raw and CUPED-adjusted for pre-experiment CTR."""
    users = experiment_user_ctr(spark, folder)
    enriched_users = traits.with_pre_experiment_feed_metrics(
        users, Snapshot(spark, folder).feed, RANKING_TEST
    )
    return effects.cuped_ctr_test(enriched_users, "earlier_ctr", ARMS)


def ctr_quantile_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Return each decile of user CTR in both arms, with the quantile treatment effect."""
    return effects.quantile_treatment_effects(experiment_user_ctr(spark, folder), ARMS)


def aa_split_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Run Welch's t-test on 1,000 random A/A splits of the control arm."""
    aa_results = resampling.simulate_aa_tests(
        _get_arm_user_ctr(spark, folder, RANKING_TEST.control), "ctr"
    )
    user_count = (F.col("n1") + F.col("n2")).alias("users")
    return aa_results.select(
        "split", user_count, "n1", "n2", "mean1", "mean2", "p_value"
    )


def experiment_effect_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Run the CTR test within each gender, age, operating system and source."""
    return experiments.effect_by_segment(
        Snapshot(spark, folder).feed, RANKING_TEST
    ).drop("df")


def segment_effect_discoveries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the per-segment CTR tests with q-values to correct for multiple comparisons."""
    return discoveries.with_q_values(
        experiment_effect_by_segment(spark, folder).drop("t")
    )


def experiment_power_simulation(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate each test's power to detect a drop in likes, with the control arm as baseline."""
    return power.simulate_power(
        _get_arm_user_ctr(spark, folder, RANKING_TEST.control), power.DROP_PERCENTS
    )


def experiment_daily_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Run the CTR test on cumulative data as of the end of each day."""
    return experiments.cumulative_daily_tests(
        Snapshot(spark, folder).feed, RANKING_TEST
    ).drop("df")


def experiment_messaging_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Test whether messaging activity differs between the arms."""
    return experiments.messaging_effect(
        *Snapshot(spark, folder).logs, RANKING_TEST
    ).drop("df")


def all_experiments_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Run the Welch and Mann-Whitney CTR tests for every registered experiment."""
    snapshot = Snapshot(spark, folder)
    return register.registry_scorecard(snapshot.feed, snapshot.table("experiments"))


def experiment_assignment_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the size, overlap and inactive users of every registered experiment's arms."""
    snapshot = Snapshot(spark, folder)
    return register.audit_assignments(snapshot.feed, snapshot.table("experiments"))


def experiment_sample_ratio_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check each registered experiment for sample ratio mismatch against its planned split."""
    snapshot = Snapshot(spark, folder)
    registry = snapshot.table("experiments")
    plans = snapshot.table("experiment_plans")
    return register.sample_ratio_check(snapshot.feed, registry, plans)


def treatment_ctr_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a two-component Gaussian mixture to the treated users' CTR."""
    return mixtures.fit_gaussian_mixture(
        _get_arm_user_ctr(spark, folder, RANKING_TEST.treatment), "ctr"
    )


def treatment_ctr_split(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each treated user to the low or high CTR cluster."""
    treated_users = _get_arm_user_ctr(spark, folder, RANKING_TEST.treatment)
    return mixtures.assign_two_means_clusters(
        treated_users.select("user_id", "ctr"), "ctr"
    )


def treatment_responder_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return each treated user's cross-validated probability of exceeding the control mean CTR."""
    return responders.responder_scores(Snapshot(spark, folder).feed, RANKING_TEST)


def treatment_subgroup_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Fit treatment effect subgroup rules over user attributes and pre-experiment activity."""
    profiles = traits.build_user_profiles(*Snapshot(spark, folder).logs, RANKING_TEST)
    return subgroups.fit_subgroup_rules(profiles, ARMS)
