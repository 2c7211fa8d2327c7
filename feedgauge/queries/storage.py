"""Queries for ingestion, data quality checks and table maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.operators import logs, quality
from feedgauge.periods import DAY, start_of_day
from feedgauge.plans import ingest, running_totals
from feedgauge.queries.snapshot import TODAY, Snapshot
from feedgauge.session import new_scratch_path
from feedgauge.sources.outbox import Outbox
from feedgauge.sources.schemas import FEED_ACTIONS_SCHEMA

# Split the feed into three loads: the initial history, the next day, and all remaining rows.
LOAD_CUTOFFS = (start_of_day(TODAY - 2 * DAY), start_of_day(TODAY - DAY))


def _split_into_loads(feed: DataFrame) -> dict[str, DataFrame]:
    before_first, before_second = (
        F.col("loaded_at") < cutoff for cutoff in LOAD_CUTOFFS
    )
    return {
        "history": feed.filter(before_first),
        "next": feed.filter(~before_first & before_second),
        "latest": feed.filter(~before_second),
    }


def copy_stored_outbox(snapshot: Snapshot) -> Outbox:
    """Create an outbox seeded with the snapshot's stored notifications."""
    outbox = Outbox(snapshot.spark, new_scratch_path(snapshot.spark, "outbox"))
    outbox.add_unique(snapshot.table("stored_outbox"))
    return outbox


def outbox_append_once(spark: SparkSession, folder: str) -> DataFrame:
    """Append the queued requests, deduplicated by key, and return the outbox contents."""
    snapshot = Snapshot(spark, folder)
    outbox = copy_stored_outbox(snapshot)
    outbox.add(snapshot.table("notice_queue"))
    return outbox.notices()


def feed_export_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load valid export lines, quarantine invalid ones, and return each line's status and values."""
    store = ingest.ExportStore(spark, new_scratch_path(spark, "exports"))
    store.load(Snapshot(spark, folder).table("feed_export_lines"), load_id=str(TODAY))
    return store.outcomes().drop("file_name")


def event_logs_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the feed and message logs, partitioned by day, and return the manifest."""
    paths = map(Snapshot(spark, folder).path, ("feed_actions", "message_actions"))
    return ingest.archive_logs(spark, *paths, new_scratch_path(spark, "logs"))


def feed_column_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the non-null values in each feed log column, per experiment group."""
    feed = Snapshot(spark, folder).feed.select(*FEED_ACTIONS_SCHEMA.names)
    return quality.count_non_nulls(feed, ["exp_group"])


def event_log_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count data quality issues per day in the feed and message logs."""
    return quality.audit_logs(*Snapshot(spark, folder).logs)


def feed_first_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five earliest rows of the feed log."""
    sort_cols = ["time", "user_id", "post_id", "action"]
    return logs.first_n_rows(
        Snapshot(spark, folder).feed.select(*sort_cols), sort_cols, count=5
    )


def latest_user_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the two latest feed actions for each user."""
    sort_cols = ["time", "post_id", "action"]
    actions = logs.filter_known_users(Snapshot(spark, folder).feed).select(
        "user_id", *sort_cols
    )
    return logs.top_n_per_group(actions, ["user_id"], sort_cols, count=2)


def user_first_seen_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the feed in three incremental loads and return the first-seen table."""
    table = running_totals.first_seen_table(
        spark, new_scratch_path(spark, "first-seen")
    )
    for load_df in _split_into_loads(Snapshot(spark, folder).feed).values():
        running_totals.upsert_first_seen(load_df, table)
    return table.read()


def post_totals_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the post totals after three loads and an idempotent retry of the last one."""
    table = running_totals.post_totals_table(
        spark, new_scratch_path(spark, "post-totals")
    )
    loads = _split_into_loads(Snapshot(spark, folder).feed)
    for load_id in [*loads, "latest"]:
        running_totals.upsert_post_totals(loads[load_id], load_id, table)
    return table.read().drop("first_day")
