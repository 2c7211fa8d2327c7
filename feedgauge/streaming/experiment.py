"""Incremental metrics for a running experiment, computed from the streaming feed."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType

from feedgauge.functions.events import is_like, is_view
from feedgauge.functions.ratios import ctr
from feedgauge.operators.experiments import Experiment, filter_experiment_actions
from feedgauge.session import cached
from feedgauge.sources.append_table import AppendTable
from feedgauge.sources.schemas import INT, LONG, schema
from feedgauge.streaming import runner

_COUNT_COLUMNS = ("actions", "likes", "views")
# Rates are summed as decimals so that retracting a user's old rate leaves no rounding error.
_RATE_TYPE = DecimalType(36, 18)
_ARM_SUM_TYPES = dict(
    users=LONG, users_with_ctr=LONG, likes=LONG, views=LONG, summed_ctr=_RATE_TYPE
)


def _user_counts_table(spark: SparkSession, output_dir: str) -> AppendTable:
    table_schema = schema(exp_group=INT, user_id=LONG, likes=LONG, views=LONG)
    return AppendTable(
        spark, f"{output_dir}/users", table_schema, {"likes": "sum", "views": "sum"}
    )


def _arm_sums_table(spark: SparkSession, output_dir: str) -> AppendTable:
    table_schema = schema(exp_group=INT, **_ARM_SUM_TYPES)
    return AppendTable(
        spark, f"{output_dir}/arms", table_schema, dict.fromkeys(_ARM_SUM_TYPES, "sum")
    )


def read_user_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the cumulative per-user counts, in the format that the experiment operators accept."""
    return _user_counts_table(spark, output_dir).read().withColumn("ctr", ctr())


def read_arm_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read each arm's size and CTR as of the latest batch."""
    mean_ctr = F.try_divide(F.col("summed_ctr").cast("double"), "users_with_ctr")
    sums_df = _arm_sums_table(spark, output_dir).read()
    return sums_df.withColumns({"pooled_ctr": ctr(), "mean_ctr": mean_ctr}).drop(
        "summed_ctr"
    )


def _compute_arm_contributions(
    actions: Column, likes: Column, views: Column
) -> list[Column]:
    """Return a user's contribution to each column in ``_ARM_SUM_TYPES``, given their counts."""
    user_ctr = F.coalesce(F.try_divide(likes, views), F.lit(0)).cast(_RATE_TYPE)
    return [
        (actions > 0).cast("long"),
        (views > 0).cast("long"),
        likes,
        views,
        user_ctr,
    ]


def _compute_arm_deltas(users_df: DataFrame) -> DataFrame:
    after = _compute_arm_contributions(
        *(F.col(f"total_{name}") for name in _COUNT_COLUMNS)
    )
    before = _compute_arm_contributions(
        *(F.col(f"total_{name}") - F.col(name) for name in _COUNT_COLUMNS)
    )
    deltas = (
        F.sum(new - old).alias(name)
        for name, new, old in zip(_ARM_SUM_TYPES, after, before)
    )
    return users_df.groupBy("exp_group").agg(*deltas)


def start_experiment_ctr(
    feed_df: DataFrame,
    experiment: Experiment,
    output_dir: str,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Maintain per-user counts and per-arm metrics in ``output_dir``, applying each batch once.

    The streaming state provides running totals for the users in a batch. Subtracting the batch's
    counts gives their previous totals, so arm deltas are computed without reading the output tables.
    """
    spark = feed_df.sparkSession
    is_total = F.col("is_total")

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        counts_df = batch_df.groupBy("exp_group", "user_id").agg(
            *(
                F.sum(F.when(~is_total, F.col(name))).alias(name)
                for name in _COUNT_COLUMNS
            ),
            *(
                F.sum(F.when(is_total, F.col(name))).alias(f"total_{name}")
                for name in _COUNT_COLUMNS
            ),
        )
        with cached(counts_df) as users_df:
            _user_counts_table(spark, output_dir).append(users_df, load_id)
            _arm_sums_table(spark, output_dir).append(
                _compute_arm_deltas(users_df), load_id
            )

    events_df = filter_experiment_actions(feed_df, experiment).select(
        "exp_group",
        "user_id",
        F.lit(1).alias("actions"),
        F.when(is_like(), 1).otherwise(0).alias("likes"),
        F.when(is_view(), 1).otherwise(0).alias("views"),
    )
    totals_df = events_df.groupBy("exp_group", "user_id").agg(
        *(F.sum(c).alias(c) for c in _COUNT_COLUMNS)
    )
    events_df = events_df.withColumn("is_total", F.lit(False))
    totals_df = totals_df.select("*", F.lit(True))
    return runner.start_aggregate_sink(
        events_df.union(totals_df),
        "update",
        write_batch,
        "experiment",
        output_dir,
        trigger_interval,
    )
