"""Streaming jobs that maintain the daily tables. Late rows update their day, however late."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from feedgauge.functions.events import count_likes, count_views, is_like, is_view
from feedgauge.functions.times import utc_date
from feedgauge.operators import audience, segments
from feedgauge.operators.joins import null_safe_join
from feedgauge.operators.logs import FEED, MESSAGES, union_logs, filter_known_users
from feedgauge.plans.running_totals import add_stored_counts
from feedgauge.session import cached
from feedgauge.sources.append_table import AppendTable
from feedgauge.sources.day_table import DayPartitionedTable, collect_distinct_days
from feedgauge.sources.schemas import DATE, DOUBLE, INT, LONG, STRING, schema
from feedgauge.streaming import runner
from feedgauge.streaming.distinct import RunningCounts

NEW_USERS_SCHEMA = schema(day=DATE, source=STRING, users=LONG)
ENGAGEMENT_SCHEMA = schema(
    day=DATE,
    active_users=LONG,
    users_view=LONG,
    users_like=LONG,
    users_send_message=LONG,
    views_per_user=DOUBLE,
    likes_per_user=DOUBLE,
    messages_per_user=DOUBLE,
)

# A user's feed rows are counted per segment and their messages per receiver.
_ACTIVITY_KEY_COLUMNS = (
    "event_date",
    "log",
    "user_id",
    "receiver_id",
    *segments.SEGMENT,
)
_ACTIVITY_SCHEMA = schema(
    event_date=DATE,
    log=STRING,
    user_id=LONG,
    receiver_id=LONG,
    gender=INT,
    os=STRING,
    age=INT,
    views=LONG,
    likes=LONG,
    messages=LONG,
)
_FIRST_DAY_CHANGES_SCHEMA = schema(user_id=LONG, source=STRING, first_day=DATE)


def _compute_summary_deltas(
    activity_table: AppendTable, new_counts_df: DataFrame, days: set[date]
) -> DataFrame:
    """Compute the summary deltas as the affected users' new contribution minus their old one.

    A message affects both its sender and its receiver, so its count is looked up under each.
    """
    participant_id = F.explode(
        F.array_distinct(F.array("user_id", F.coalesce("receiver_id", "user_id")))
    )
    affected_users_df = new_counts_df.select(
        "event_date", participant_id.alias("concerns")
    ).distinct()
    stored_df = activity_table.read_unmerged().filter(F.col("event_date").isin(days))
    stored_df = stored_df.withColumn("concerns", participant_id).join(
        affected_users_df, affected_users_df.columns, "left_semi"
    )
    before_df = activity_table.merge(stored_df).drop("concerns").distinct()
    signed_df = before_df.withColumn("sign", F.explode(F.lit([-1, 1])))
    versions_df = activity_table.merge(
        signed_df.unionByName(new_counts_df.withColumn("sign", F.lit(1)))
    )
    message_days_df = segments.user_message_days(
        versions_df.filter(F.col("log") == MESSAGES), ["sign"]
    )
    return (
        segments.sum_by_segment(
            versions_df.filter(F.col("log") == FEED), message_days_df, ["sign"]
        )
        .groupBy(*segments.SUMMARY_KEY)
        .agg(
            *(
                F.sum(F.col("sign") * F.col(name)).alias(name)
                for name in segments.MEASURES
            )
        )
    )


def _auxiliary_sum_table(
    table: DayPartitionedTable, name: str, table_schema: StructType, *sum_columns: str
) -> AppendTable:
    path = f"{table.path}/_state/{name}"
    return AppendTable(
        table.spark, path, table_schema, dict.fromkeys(sum_columns, "sum")
    )


def start_segment_summary(
    feed_df: DataFrame,
    messages_df: DataFrame,
    table: DayPartitionedTable,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Update the segment summary incrementally, overwriting only the days that receive new rows.

    A user's messages count toward segments that may only appear in later feed rows. Each batch's
    per-user counts are therefore appended to an auxiliary table, and only the users in that batch
    are re-aggregated. Past days cost only file storage.
    """
    activity_table = _auxiliary_sum_table(
        table, "activity", _ACTIVITY_SCHEMA, "views", "likes", "messages"
    )
    summary_table = _auxiliary_sum_table(
        table, "summary", table.schema, *segments.MEASURES
    )

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        counts_df = batch_df.groupBy(*_ACTIVITY_KEY_COLUMNS).agg(
            count_views(),
            count_likes(),
            F.count_if(F.col("log") == MESSAGES).alias("messages"),
        )
        with cached(counts_df):
            days = collect_distinct_days(counts_df, "event_date")
            # Write the deltas first: they must be computed before this batch is in the activity table.
            summary_table.append(
                _compute_summary_deltas(activity_table, counts_df, days), load_id
            )
            activity_table.append(counts_df, load_id)
        table.replace_days(summary_table.read().filter(F.col("event_date").isin(days)))

    events_df = filter_known_users(union_logs(feed_df, messages_df)).withColumn(
        "event_date", utc_date("time")
    )
    return runner.start_batch_sink(
        events_df, write_batch, "segment-summary", table.path, trigger_interval
    )


def new_users_table(spark: SparkSession, path: str) -> DayPartitionedTable:
    """Return the table of new user counts per day and source."""
    return DayPartitionedTable(spark, path, NEW_USERS_SCHEMA, "day", small_days=True)


def _track_first_days(feed_df: DataFrame) -> DataFrame:
    """Track the earliest active day per user and source.

    Returns the current ``first_day``, its first recorded value (``initial_day``), and whether it
    was set or updated in this batch (``changed``).
    """
    batch_ts = F.current_timestamp()
    visits_df = filter_known_users(feed_df).withColumns(
        {"day": utc_date("time"), "batch": batch_ts}
    )
    users_df = visits_df.groupBy("user_id", "source").agg(
        F.min(F.struct("day", "batch")).alias("earliest"),
        F.min(F.struct("batch", "day")).alias("initial"),
    )
    return users_df.select(
        "user_id",
        "source",
        F.col("earliest.day").alias("first_day"),
        F.col("initial.day").alias("initial_day"),
        (F.col("earliest.batch") == batch_ts).alias("changed"),
    )


def start_new_users(
    feed_df: DataFrame,
    table: DayPartitionedTable,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Update the new user counts incrementally. The state store retains every user seen so far.

    A late row with an earlier event date reassigns its user to that day. Reassignments are
    recorded in an auxiliary table in case the user has to be reassigned again.
    """
    counts_table = _auxiliary_sum_table(table, "counts", NEW_USERS_SCHEMA, "users")
    reassignments_table = AppendTable(
        table.spark,
        f"{table.path}/_state/moves",
        _FIRST_DAY_CHANGES_SCHEMA,
        {"first_day": "min"},
    )

    def build_deltas(users_df: DataFrame, day: Column, delta: int) -> DataFrame:
        return users_df.select(day.alias("day"), "source", F.lit(delta).alias("users"))

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        changed_df = batch_df.filter("changed")
        days = collect_distinct_days(changed_df, "first_day", "initial_day")
        if not days:
            return
        deltas_df = build_deltas(changed_df, F.col("first_day"), 1)
        reassigned_df = changed_df.filter("first_day < initial_day")
        if has_reassignments := not reassigned_df.isEmpty():
            previous_df = reassignments_table.read().withColumnRenamed(
                "first_day", "moved_to"
            )
            retractions_df = null_safe_join(
                reassigned_df, previous_df, ["user_id", "source"], "left"
            )
            deltas_df = deltas_df.union(
                build_deltas(retractions_df, F.coalesce("moved_to", "initial_day"), -1)
            )
        counts_table.append(counts_table.merge(deltas_df), load_id)
        if has_reassignments:
            reassignments_table.append(reassigned_df, load_id)
        # Any day a user was previously assigned to lies between their first_day and initial_day.
        with cached(
            counts_table.read().filter(F.col("day").between(min(days), max(days)))
        ) as current_df:
            table.replace_days(
                current_df.filter("users > 0"), collect_distinct_days(current_df, "day")
            )

    # Spark fails to cache a micro-batch with a known sort order. This coalesce merges no
    # partitions, but clears the plan's output ordering.
    first_days_df = _track_first_days(feed_df).coalesce(1 << 30)
    return runner.start_aggregate_sink(
        first_days_df, "update", write_batch, "first-days", table.path, trigger_interval
    )


def engagement_table(spark: SparkSession, path: str) -> DayPartitionedTable:
    """Return the table of daily active users and actions per user."""
    return DayPartitionedTable(spark, path, ENGAGEMENT_SCHEMA, "day", small_days=True)


def start_engagement(
    feed_df: DataFrame,
    messages_df: DataFrame,
    table: DayPartitionedTable,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Upsert each day's exact active users, users by action and actions per user."""
    action_conditions = {
        "views": is_view(),
        "likes": is_like(),
        "messages": F.col("log") == MESSAGES,
    }
    user_conditions = {
        audience.USERS_BY_ACTION[action]: condition
        for action, condition in action_conditions.items()
    }
    running_counts = RunningCounts(
        "day",
        rows=action_conditions,
        users={"active_users": F.lit(True), **user_conditions},
    )

    def merge_counts(matched_df: DataFrame) -> DataFrame:
        totals_df = matched_df.withColumns(add_stored_counts(*running_counts.users))
        return totals_df.withColumns(audience.per_user_rates())

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        table.upsert(running_counts.changes(batch_df), ["day"], merge_counts, load_id)

    state_df = running_counts.track(
        union_logs(feed_df, messages_df).withColumn("day", utc_date("time"))
    )
    return runner.start_aggregate_sink(
        state_df, "update", write_batch, "engagement", table.path, trigger_interval
    )
