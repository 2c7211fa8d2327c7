"""Analyze all registered experiments, each with its own date range and arms, in one log scan."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.events import count_likes, count_views
from feedgauge.functions.ratios import ctr, snap_to_zero
from feedgauge.functions.statistics import normal_two_sided_p_value
from feedgauge.functions.times import utc_date
from feedgauge.operators.experiments import sum_likes_and_views
from feedgauge.operators.logs import filter_time_range, filter_known_users
from feedgauge.operators.significance import SIGNIFICANCE_LEVEL, build_scorecard
from feedgauge.periods import DAY, Days
from feedgauge.sources.day_table import collect_distinct_days

CONTROL, TREATMENT = ROLES = (1, 2)

# Above this many arm-day rows (about 50 bytes each), a salted shuffle join replaces the broadcast.
MAX_BROADCAST_ARMS = 1_000_000
_JOIN_SALTS = 64
_OPEN_END_DATE = date.max - DAY


def _prepare_feed_and_arm_days(
    feed: DataFrame, registry: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the feed within the experiments' date span, and a row per arm and day with events."""
    roles = F.create_map(
        F.lit(CONTROL), "control_group", F.lit(TREATMENT), "treatment_group"
    )
    end_date = F.least("end_date", F.lit(_OPEN_END_DATE)).alias("end_date")
    arms = registry.select(
        "experiment_id",
        "start_date",
        end_date,
        F.explode(roles).alias("role", "exp_group"),
    ).filter("start_date <= end_date AND exp_group IS NOT NULL")
    min_date, max_date = arms.agg(F.min("start_date"), F.max("end_date")).first()
    events = (
        filter_time_range(feed, Days(min_date, max_date)) if min_date else feed.limit(0)
    )
    # Archived logs are partitioned by date, so their days are known from the partition directories.
    day = F.col("event_date") if "event_date" in events.columns else utc_date("time")
    events = events.withColumn("day", day)
    days = F.lit(sorted(collect_distinct_days(events, "day"))).cast("array<date>")
    active = F.filter(days, lambda d: d.between(F.col("start_date"), F.col("end_date")))
    return events, arms.select(
        "experiment_id", "role", "exp_group", F.explode(active).alias("day")
    )


def registered_user_ctr(
    feed: DataFrame, registry: DataFrame, broadcast_threshold: int = MAX_BROADCAST_ARMS
) -> DataFrame:
    """Aggregate likes, views and ``ctr`` per experiment and user.

    ``exp_group`` is recoded to ``ROLES``. Experiments may overlap. One with a null end date is
    still running; one with a null start date produces no rows. Events are pre-aggregated per user
    and day before the join to the experiments.
    """
    events, arm_days = _prepare_feed_and_arm_days(feed, registry)
    keys = ["exp_group", "day"]
    user_days = (
        filter_known_users(events)
        .groupBy(*keys, "user_id")
        .agg(count_likes(), count_views())
    )
    if arm_days.count() <= broadcast_threshold:
        joined = user_days.join(F.broadcast(arm_days), keys)
    else:
        salted = user_days.withColumn(
            "salt", F.pmod(F.hash("user_id"), F.lit(_JOIN_SALTS))
        )
        all_salts = F.explode(F.sequence(F.lit(0), F.lit(_JOIN_SALTS - 1)))
        joined = salted.join(arm_days.withColumn("salt", all_salts), [*keys, "salt"])
    return (
        joined.groupBy("experiment_id", F.col("role").alias("exp_group"), "user_id")
        .agg(*sum_likes_and_views())
        .withColumn("ctr", ctr())
    )


def _add_experiment_placeholders(df: DataFrame, registry: DataFrame) -> DataFrame:
    return df.unionByName(registry.select("experiment_id"), allowMissingColumns=True)


def registry_scorecard(feed: DataFrame, registry: DataFrame) -> DataFrame:
    """Run Welch and Mann-Whitney tests on user CTR for all experiments, even those without data."""
    users = _add_experiment_placeholders(registered_user_ctr(feed, registry), registry)
    return build_scorecard(users, "ctr", ROLES, ["experiment_id"])


def audit_assignments(feed: DataFrame, registry: DataFrame) -> DataFrame:
    """Count each experiment's users per arm, users in both arms and users without views."""

    def views_for_role(role: int) -> Column:
        return F.max(F.when(F.col("exp_group") == role, F.col("views")))

    users = (
        registered_user_ctr(feed, registry)
        .groupBy("experiment_id", "user_id")
        .agg(
            views_for_role(CONTROL).alias("control"),
            views_for_role(TREATMENT).alias("treatment"),
        )
    )
    control = F.col("control")
    treatment = F.col("treatment")
    treatment_share = F.try_divide(
        F.count(treatment), F.count(control) + F.count(treatment)
    )
    return (
        _add_experiment_placeholders(users, registry)
        .groupBy("experiment_id")
        .agg(
            F.count(control).alias("control_users"),
            F.count(treatment).alias("treatment_users"),
            F.count_if(control.isNotNull() & treatment.isNotNull()).alias(
                "users_in_both"
            ),
            F.count_if(control == 0).alias("control_without_views"),
            F.count_if(treatment == 0).alias("treatment_without_views"),
            treatment_share.alias("treatment_share"),
        )
    )


def sample_ratio_check(
    feed: DataFrame,
    registry: DataFrame,
    plans: DataFrame,
    alpha: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Check each experiment for sample ratio mismatch (SRM) with Pearson's chi-square test.

    The arm sizes, ``n1`` and ``n2``, are compared with the planned split. A mismatch means that
    users weren't assigned as planned, which invalidates every other test. The test columns are
    null if there are no users or either planned share is missing or outside (0, 1].
    """
    shares = F.col("control_share"), F.col("treatment_share")
    control_is_valid, treatment_is_valid = (
        (share > 0) & (share <= 1) for share in shares
    )
    observed = F.col("control_users"), F.col("treatment_users")
    expected = [sum(observed) * share / sum(shares) for share in shares]
    chi_square = sum(
        F.try_divide((obs - exp) ** 2, exp) for obs, exp in zip(observed, expected)
    )
    return (
        audit_assignments(feed, registry)
        .select("experiment_id", *observed)
        .join(
            plans.filter(control_is_valid & treatment_is_valid), "experiment_id", "left"
        )
        .select("experiment_id", *observed, *expected, snap_to_zero(chi_square, 1e-12))
        .toDF("experiment_id", "n1", "n2", "expected1", "expected2", "chi_square")
        .withColumn("p_value", normal_two_sided_p_value(F.sqrt("chi_square")))
        .withColumn("is_mismatch", F.col("p_value") < alpha)
    )
