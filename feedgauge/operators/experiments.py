"""User-level and bucket-level click-through rate (CTR) analysis for A/B experiments.

The log is first aggregated to one row per arm and user; all other steps build on those rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.functions.columns import ColumnOrName
from feedgauge.functions.events import count_likes, count_views
from feedgauge.functions.hashing import hash_bucket
from feedgauge.functions.ratios import ctr
from feedgauge.functions.statistics import sample_mean
from feedgauge.functions.times import utc_date
from feedgauge.operators.histograms import histogram
from feedgauge.operators.joins import null_safe_join, add_group_placeholders
from feedgauge.operators.logs import filter_time_range, filter_known_users
from feedgauge.operators.ranks import exact_quantiles
from feedgauge.operators.significance import Arms, build_scorecard, welch_test
from feedgauge.periods import Days

USER_ATTRIBUTES = ("gender", "age", "os", "source")
CTR_METRICS = ("ctr", "smoothed_ctr", "bucket_ctr")

# Number of pseudo-views that smoothing adds at the arm's mean CTR, and number of user hash buckets.
SMOOTHING_VIEWS = 5
USER_BUCKETS = 50
BUCKET_BINS = 20


@dataclass(frozen=True)
class Experiment:
    """An experiment's date range and the ``exp_group`` values of its two arms."""

    days: Days
    control: int = 1
    treatment: int = 2

    def __post_init__(self) -> None:
        if self.control == self.treatment:
            raise ValueError(f"control and treatment are both arm {self.control}")

    @property
    def arms(self) -> Arms:
        """The ``(control, treatment)`` pair. Differences are always control minus treatment."""
        return self.control, self.treatment


def filter_experiment_actions(feed: DataFrame, experiment: Experiment) -> DataFrame:
    """Filter the feed to actions by known users in the experiment's arms and date range."""
    in_experiment = F.col("exp_group").isin(*experiment.arms)
    return filter_known_users(filter_time_range(feed, experiment.days)).filter(
        in_experiment
    )


def sum_likes_and_views() -> tuple[Column, Column]:
    """Return aggregate expressions that sum ``likes`` and ``views``."""
    return F.sum("likes").alias("likes"), F.sum("views").alias("views")


def user_ctr(
    feed: DataFrame, experiment: Experiment, by: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Aggregate to ``(exp_group, user_id, *by, likes, views, ctr)``; null CTR without views."""
    return (
        filter_experiment_actions(feed, experiment)
        .groupBy("exp_group", "user_id", *by)
        .agg(count_likes(), count_views())
        .withColumn("ctr", ctr())
    )


def arm_totals(users: DataFrame) -> DataFrame:
    """Aggregate users, users with a CTR, likes, views, and pooled and mean CTR per arm."""
    return users.groupBy("exp_group").agg(
        F.count("*").alias("users"),
        F.count("ctr").alias("users_with_ctr"),
        *sum_likes_and_views(),
        F.try_divide(F.sum("likes"), F.sum("views")).alias("pooled_ctr"),
        sample_mean("ctr").alias("mean_ctr"),
    )


def arm_summary(users: DataFrame) -> DataFrame:
    """Return users, users with a CTR, and mean, exact median and pooled CTR per arm."""
    medians = exact_quantiles(users, "ctr", {"median_ctr": 0.5}, ["exp_group"])
    return null_safe_join(arm_totals(users), medians, ["exp_group"], "left").select(
        "exp_group", "users", "users_with_ctr", "mean_ctr", "median_ctr", "pooled_ctr"
    )


def smoothed_ctr(users: DataFrame, alpha: float = SMOOTHING_VIEWS) -> DataFrame:
    """Add ``smoothed_ctr``: each user's CTR after adding ``alpha`` pseudo-views at ``arm_ctr``.

    ``arm_ctr`` is the unweighted mean of the arm's user CTRs, so one heavy user can't dominate it.
    """
    # Safe to broadcast: one row for each of the two arms in ``user_ctr``.
    arm_means = F.broadcast(
        users.groupBy("exp_group").agg(sample_mean("ctr").alias("arm_ctr"))
    )
    smoothed = F.try_divide(
        F.col("likes") + alpha * F.col("arm_ctr"), F.col("views") + alpha
    )
    return users.join(arm_means, "exp_group").withColumn("smoothed_ctr", smoothed)


def bucket_ctr(users: DataFrame, num_buckets: int = USER_BUCKETS) -> DataFrame:
    """Aggregate users, likes, views and pooled CTR per arm and deterministic user hash bucket."""
    return (
        users.groupBy("exp_group", hash_bucket("user_id", num_buckets).alias("bucket"))
        .agg(F.count("*").alias("users"), *sum_likes_and_views())
        .withColumn("bucket_ctr", ctr())
    )


def bucket_summary(buckets: DataFrame) -> DataFrame:
    """Return the number of buckets with views and their mean and median CTR per arm."""
    return buckets.groupBy("exp_group").agg(
        F.count("bucket_ctr").alias("buckets"),
        sample_mean("bucket_ctr").alias("mean_ctr"),
        F.median("bucket_ctr").alias("median_ctr"),
    )


def unpivot_samples(df: DataFrame, *metrics: str) -> DataFrame:
    """Unpivot user or bucket metric columns to long format: ``(exp_group, metric, value)``."""
    return df.unpivot("exp_group", list(metrics), "metric", "value")


def user_histograms(smoothed_users: DataFrame) -> DataFrame:
    """Count each arm's ``users`` by raw and smoothed CTR, on automatic bins shared across arms."""
    samples = unpivot_samples(smoothed_users, "ctr", "smoothed_ctr")
    return histogram(samples, "value", "metric", "exp_group").withColumnRenamed(
        "count", "users"
    )


def bucket_histogram(buckets: DataFrame, bins: int = BUCKET_BINS) -> DataFrame:
    """Count each arm's ``buckets`` by CTR, on bins shared across arms, including empty bins."""
    samples = unpivot_samples(buckets, "bucket_ctr")
    counts = histogram(samples, "value", "metric", "exp_group", bins, keep_empty=True)
    return counts.drop("metric").withColumnRenamed("count", "buckets")


def round_for_ranking(smoothed_users: DataFrame) -> DataFrame:
    """Round ``smoothed_ctr`` so that rank ties don't depend on floating-point summation order."""
    return smoothed_users.withColumn("smoothed_ctr", F.round("smoothed_ctr", 12))


def ctr_scorecard(
    smoothed_users: DataFrame, buckets: DataFrame, arms: Arms
) -> DataFrame:
    """Run both significance tests on raw, smoothed and bucketed CTR. Always returns six rows."""
    users = round_for_ranking(smoothed_users)
    samples = unpivot_samples(users, "ctr", "smoothed_ctr").union(
        unpivot_samples(buckets, "bucket_ctr")
    )
    return build_scorecard(
        add_group_placeholders(samples, "metric", CTR_METRICS),
        "value",
        arms,
        ["metric"],
    )


def effect_by_segment(
    feed: DataFrame, experiment: Experiment, dimensions: Sequence[str] = USER_ATTRIBUTES
) -> DataFrame:
    """Run Welch's t-test on user CTR for each value (``segment``) of each ``dimension``."""
    string_cols = {name: F.col(name).cast("string") for name in dimensions}
    users = (
        user_ctr(feed, experiment, dimensions)
        .withColumns(string_cols)
        .unpivot(
            ["exp_group", "user_id", "likes", "views"],
            list(string_cols),
            "dimension",
            "segment",
        )
        .groupBy("dimension", "segment", "exp_group", "user_id")
        .agg(*sum_likes_and_views())
        .withColumn("ctr", ctr())
    )
    return welch_test(users, "ctr", experiment.arms, ["dimension", "segment"])


def cumulative_daily_tests(feed: DataFrame, experiment: Experiment) -> DataFrame:
    """Run Welch's t-test on cumulative user CTR through each ``day`` of the experiment.

    There is no correction for repeated testing, so base decisions only on the last day's p-value.
    """
    user_window = Window.partitionBy("exp_group", "user_id").orderBy("day")
    # Forward-fill each user's cumulative CTR through the day before their next action.
    valid_to = F.coalesce(
        F.date_sub(F.lead("day").over(user_window), 1), F.lit(experiment.days.last)
    )
    cumulative = user_ctr(feed, experiment, [utc_date("time").alias("day")]).select(
        "exp_group",
        F.try_divide(
            F.sum("likes").over(user_window), F.sum("views").over(user_window)
        ).alias("ctr"),
        F.sequence("day", valid_to).alias("days"),
    )
    samples = cumulative.select("exp_group", "ctr", F.explode("days").alias("day"))
    return welch_test(
        add_group_placeholders(samples, "day", experiment.days),
        "ctr",
        experiment.arms,
        ["day"],
    )


def messaging_effect(
    feed: DataFrame, messages: DataFrame, experiment: Experiment
) -> DataFrame:
    """Run Welch's t-test on messages sent and distinct recipients per user.

    Users who sent no messages are included with a value of 0.
    """
    metrics = ("messages_sent", "users_sent")
    senders = (
        filter_known_users(filter_time_range(messages, experiment.days))
        .groupBy("user_id")
        .agg(
            F.count("receiver_id").alias("messages_sent"),
            F.count_distinct("receiver_id").alias("users_sent"),
        )
    )
    arm_users = (
        filter_experiment_actions(feed, experiment)
        .select("exp_group", "user_id")
        .distinct()
    )
    samples = unpivot_samples(
        arm_users.join(senders, "user_id", "left").fillna(0, metrics), *metrics
    )
    return welch_test(
        add_group_placeholders(samples, "metric", metrics),
        "value",
        experiment.arms,
        ["metric"],
    )
