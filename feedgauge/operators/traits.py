"""Per-user experiment features, used as input to treatment response models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.events import count_likes, count_views
from feedgauge.functions.ratios import ctr
from feedgauge.operators.experiments import (
    USER_ATTRIBUTES,
    Experiment,
    sum_likes_and_views,
    user_ctr,
)
from feedgauge.operators.logs import filter_known_users

PRE_EXPERIMENT_COUNT_COLUMNS = (
    "earlier_views",
    "earlier_messages_sent",
    "earlier_messages_received",
)


def aggregate_user_attributes(feed: DataFrame, experiment: Experiment) -> DataFrame:
    """Return ``ctr`` and each attribute's minimum non-null value, per arm and user with views."""
    # min() on strings needs a sort aggregate, so shrink the log with a hash aggregate first.
    return (
        user_ctr(feed, experiment, USER_ATTRIBUTES)
        .groupBy("exp_group", "user_id")
        .agg(
            *sum_likes_and_views(),
            *(F.min(attr).alias(attr) for attr in USER_ATTRIBUTES),
        )
        .filter(F.col("views") > 0)
        .select("exp_group", "user_id", ctr().alias("ctr"), *USER_ATTRIBUTES)
    )


def with_pre_experiment_feed_metrics(
    users: DataFrame, feed: DataFrame, experiment: Experiment
) -> DataFrame:
    """Add each user's pre-experiment ``earlier_views`` and ``earlier_ctr``."""
    feed_metrics = (
        filter_known_users(feed.filter(F.col("time") < experiment.days.start))
        .groupBy("user_id")
        .agg(count_likes(), count_views())
        .select(
            "user_id", F.col("views").alias("earlier_views"), ctr().alias("earlier_ctr")
        )
    )
    return users.join(feed_metrics, "user_id", "left")


def build_user_profiles(
    feed: DataFrame, messages: DataFrame, experiment: Experiment
) -> DataFrame:
    """Return each user's ``ctr``, attributes, and pre-experiment feed and messaging activity."""
    participants = F.posexplode(F.array("user_id", "receiver_id")).alias(
        "end", "user_id"
    )
    message_counts = (
        filter_known_users(
            messages.filter(F.col("time") < experiment.days.start).select(participants)
        )
        .groupBy("user_id")
        .agg(
            F.count_if(F.col("end") == 0).alias("earlier_messages_sent"),
            F.count_if(F.col("end") == 1).alias("earlier_messages_received"),
        )
    )
    profiles = with_pre_experiment_feed_metrics(
        aggregate_user_attributes(feed, experiment), feed, experiment
    )
    return profiles.join(message_counts, "user_id", "left").fillna(
        0, PRE_EXPERIMENT_COUNT_COLUMNS
    )


def unpivot_features(features: Sequence[str], data_type: str) -> Column:
    """Explode features into ``(feature, value)`` rows, casting every value to ``data_type``."""
    values = F.array(*(F.col(feature).cast(data_type) for feature in features))
    feature_map = F.map_from_arrays(F.lit(list(features)), values).cast(
        f"map<string,{data_type}>"
    )
    return F.explode(feature_map).alias("feature", "value")
