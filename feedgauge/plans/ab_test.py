"""End-to-end analysis of one A/B test, written to a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedgauge.operators import experiments, resampling
from feedgauge.operators.experiments import Experiment
from feedgauge.session import materialize, run_concurrently
from feedgauge.sources.parquet import overwrite_table


def analyse_experiment(
    feed: DataFrame,
    experiment: Experiment,
    output_dir: str,
    replicates: int = resampling.REPLICATES,
    seed: int = resampling.SEED,
) -> DataFrame:
    """Test raw, smoothed and bucketed CTR between the arms, and return the scorecard.

    The log is read once. A rerun overwrites each of these tables in ``output_dir``:

    - ``users``, ``buckets``: the samples that are tested
    - ``user_summary``, ``bucket_summary``: each arm's size, mean and median
    - ``replicates``: both arms' bootstrapped pooled CTR, and the difference
    - ``user_histograms``, ``bucket_histogram``, ``replicate_histograms``: data for charts
    - ``scorecard``: Welch and Mann-Whitney tests on all three metrics
    """
    arms = experiment.arms

    def write_table(name: str, df: DataFrame) -> DataFrame:
        return overwrite_table(df, f"{output_dir}/{name}")

    def write_bootstrap_tables() -> None:
        bootstrap_df = resampling.poisson_bootstrap(users, replicates, seed)
        differences = write_table(
            "replicates", resampling.replicate_differences(bootstrap_df, arms)
        )
        write_table(
            "replicate_histograms", resampling.bootstrap_histograms(differences)
        )

    users = write_table(
        "users", experiments.smoothed_ctr(experiments.user_ctr(feed, experiment))
    )
    buckets = write_table("buckets", experiments.bucket_ctr(users))
    scorecard, *_ = run_concurrently(
        feed.sparkSession,
        lambda: write_table(
            "scorecard", experiments.ctr_scorecard(users, buckets, arms)
        ),
        lambda: write_table("user_summary", experiments.arm_summary(users)),
        lambda: write_table("bucket_summary", experiments.bucket_summary(buckets)),
        lambda: write_table("user_histograms", experiments.user_histograms(users)),
        lambda: write_table("bucket_histogram", experiments.bucket_histogram(buckets)),
        write_bootstrap_tables,
    )
    return scorecard


def bootstrap_difference(
    feed: DataFrame,
    experiment: Experiment,
    output_dir: str,
    replicates: int = resampling.REPLICATES,
    seed: int = resampling.SEED,
) -> DataFrame:
    """Write ``replicates`` to ``output_dir`` and return the 95% CI of the pooled CTR difference."""
    users = materialize(experiments.user_ctr(feed, experiment))
    bootstrap_df = resampling.poisson_bootstrap(users, replicates, seed)
    differences = resampling.replicate_differences(bootstrap_df, experiment.arms)
    stored_differences = overwrite_table(differences, f"{output_dir}/replicates")
    return resampling.difference_interval(users, stored_differences, experiment.arms)
