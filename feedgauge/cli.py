"""Command-line interface with one subcommand per job, for scheduled or manual runs.

Each job is a function in this module. Its name becomes the subcommand, and its parameters after
``spark`` become the options, as defined in ``OPTIONS``. Parameters without a default are required.
Streaming jobs return a StreamingQuery, and the CLI waits for it to terminate.
"""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedgauge.operators import power, quality
from feedgauge.operators.discoveries import with_q_values
from feedgauge.operators.experiments import Experiment, effect_by_segment, user_ctr
from feedgauge.operators.logs import filter_time_range
from feedgauge.operators.register import (
    audit_assignments,
    registry_scorecard,
    sample_ratio_check,
)
from feedgauge.periods import Buckets, Days
from feedgauge.plans import (
    feed_history,
    ingest,
    monitoring,
    running_totals,
    segment_summary,
)
from feedgauge.plans.ab_test import analyse_experiment
from feedgauge.plans.alert_review import review_alerts
from feedgauge.plans.daily_report import store_daily_report
from feedgauge.session import build_session
from feedgauge.sources import schemas
from feedgauge.sources.databases import ExternalDatabase, query_catalog
from feedgauge.sources.exports import read_export_stream
from feedgauge.sources.outbox import Outbox
from feedgauge.sources.parquet import read_validated_table, read_stream, overwrite_table
from feedgauge.streaming import alerts, buckets, daily, intake
from feedgauge.streaming.experiment import start_experiment_ctr
from feedgauge.streaming.runner import await_query


def _interval(text: str) -> timedelta:
    return timedelta(seconds=float(text))


OPTIONS = {
    "run_date": (
        date.fromisoformat,
        "the UTC day of the run, which covers the day before",
    ),
    "run_time": (
        datetime.fromisoformat,
        "the moment of the run; UTC unless it names a zone",
    ),
    "since": (datetime.fromisoformat, "the start of the first bucket to check"),
    "first": (date.fromisoformat, "the first UTC day"),
    "last": (date.fromisoformat, "the last UTC day"),
    "feed": (str, "the feed log: in Parquet, or a table of the --source database"),
    "messages": (
        str,
        "the message log: in Parquet, or a table of the --source database",
    ),
    "readings": (str, "readings (metric, ts, value), in Parquet"),
    "register": (str, "the register of experiments, in Parquet"),
    "plans": (str, "the experiments' planned shares of users, in Parquet"),
    "incidents": (str, "the known incidents, in Parquet"),
    "requests": (str, "requested notices, in Parquet"),
    "lines": (str, "export lines (line_id, file_name, line), in Parquet"),
    "exports": (str, "the folder in which export files appear"),
    "table": (str, "the folder of the table that the job maintains"),
    "first_seen": (
        str,
        "a current first-seen table, to use instead of the feed's history",
    ),
    "post_totals": (
        str,
        "a current table of post totals, to use instead of the feed's history",
    ),
    "history": (
        str,
        "a table in which to keep the buckets, so that only the latest are read",
    ),
    "outbox": (str, "the folder of the outbox"),
    "output": (str, "the folder to write to"),
    "control": (int, "the control arm's exp_group"),
    "treatment": (int, "the treatment arm's exp_group"),
    "load_id": (str, "a name for this load, which a retry repeats"),
    "keep_receivers": (bool, "also count the messages received by users who sent none"),
    "name": (str, "the table's name in the database"),
    "database": (str, "the catalog database that {db} stands for"),
    "text": (str, "the SQL text"),
    "connection": (
        Path,
        "a JSON file with the JDBC url and options, such as user and password",
    ),
    "source": (Path, "a JSON file with the JDBC url and options of the logs' database"),
    "append": (bool, "add the rows to those stored, rather than replace their days"),
    "every": (
        _interval,
        "seconds between micro-batches; without it, stop when caught up",
    ),
    "max_files": (
        int,
        "files per micro-batch, so that a long backlog is worked off in steps",
    ),
}

Job = Callable[..., StreamingQuery | None]

JOBS: list[Job] = []


def job(function: Job) -> Job:
    """Register a function as a CLI subcommand."""
    JOBS.append(function)
    return function


def _read_feed(spark: SparkSession, path: str) -> DataFrame:
    return read_validated_table(spark, path, schemas.FEED_ACTIONS_SCHEMA)


def _read_messages(spark: SparkSession, path: str) -> DataFrame:
    return read_validated_table(spark, path, schemas.MESSAGE_ACTIONS_SCHEMA)


def _build_database(config_path: Path) -> ExternalDatabase:
    options = json.loads(config_path.read_text())
    return ExternalDatabase(options.pop("url"), options)


def _read_logs(
    spark: SparkSession, feed: str, messages: str, source: Path | None, days: Days
) -> tuple[DataFrame, DataFrame]:
    if source:
        return segment_summary.database_logs(
            spark, _build_database(source), days, feed, messages
        )
    return _read_feed(spark, feed), _read_messages(spark, messages)


def _read_feed_stream(
    spark: SparkSession, path: str, max_files: int | None
) -> DataFrame:
    return read_stream(spark, path, schemas.FEED_ACTIONS_SCHEMA, max_files)


def _read_message_stream(
    spark: SparkSession, path: str, max_files: int | None
) -> DataFrame:
    return read_stream(spark, path, schemas.MESSAGE_ACTIONS_SCHEMA, max_files)


@job
def load_summary(
    spark, run_date, feed, messages, table, keep_receivers=False, source=None
):
    """Load the previous day's data into the segment summary."""
    logs = _read_logs(spark, feed, messages, source, Days.before(run_date))
    target = segment_summary.summary_table(spark, table)
    segment_summary.load_yesterday(run_date, *logs, target, keep_receivers)


@job
def reload_summary(
    spark, first, last, feed, messages, table, keep_receivers=False, source=None
):
    """Overwrite a date range in the segment summary."""
    logs = _read_logs(spark, feed, messages, source, Days(first, last))
    target = segment_summary.summary_table(spark, table)
    segment_summary.load_days(Days(first, last), *logs, target, keep_receivers)


@job
def backfill_summary(
    spark, first, last, feed, messages, table, keep_receivers=False, source=None
):
    """Backfill the segment summary's missing days within a date range."""
    logs = _read_logs(spark, feed, messages, source, Days(first, last))
    target = segment_summary.summary_table(spark, table)
    segment_summary.load_missing_days(Days(first, last), *logs, target, keep_receivers)


@job
def load_database_summary(spark, run_date, source, connection, name):
    """Aggregate the previous day's logs from one database and overwrite that day in another."""
    databases = _build_database(source), _build_database(connection)
    segment_summary.load_between_databases(spark, run_date, *databases, name)


@job
def repair_summary(spark, table):
    """Deduplicate the segment summary."""
    target = segment_summary.summary_table(spark, table)
    target.recover()
    segment_summary.repair_copies(target.read(), target)


@job
def register_summary(spark, table, name):
    """Register the segment summary in the Spark catalog for SQL queries."""
    segment_summary.summary_table(spark, table).register(name)


@job
def export_summary(spark, first, last, table, connection, name, append=False):
    """Export a date range of the segment summary to a database, overwriting it by default."""
    days = Days(first, last)
    summary_df = segment_summary.summary_table(spark, table).read(days)
    segment_summary.export_summary(
        summary_df, _build_database(connection), name, None if append else days
    )


@job
def report(spark, run_date, feed, messages, outbox, first_seen=None, post_totals=None):
    """Write the previous day's report and its chart data."""
    logs = _read_feed(spark, feed), _read_messages(spark, messages)
    first_seen_df = (
        running_totals.first_seen_table(spark, first_seen).read()
        if first_seen
        else None
    )
    post_totals_df = (
        running_totals.post_totals_table(spark, post_totals).read()
        if post_totals
        else None
    )
    store_daily_report(
        run_date, *logs, Outbox(spark, outbox), first_seen_df, post_totals_df
    )


@job
def check_feed(spark, run_time, feed, outbox, history=None):
    """Alert on feed anomalies in the latest closed 15-minute bucket."""
    feed_df = _read_feed(spark, feed)
    target = Outbox(spark, outbox)
    if history:
        table = feed_history.feed_history_table(spark, history)
        monitoring.check_feed_from_history(run_time, feed_df, table, target)
    else:
        monitoring.check_feed(run_time, feed_df, target)


@job
def check_segments(spark, run_time, feed, outbox):
    """Alert on feed anomalies by operating system and source."""
    monitoring.check_segments(run_time, _read_feed(spark, feed), Outbox(spark, outbox))


@job
def check_messenger(spark, run_time, messages, outbox):
    """Alert on messenger anomalies in the latest closed 15-minute bucket."""
    monitoring.check_messenger(
        run_time, _read_messages(spark, messages), Outbox(spark, outbox)
    )


@job
def check_readings(spark, run_time, readings, outbox):
    """Alert on anomalies in the latest closed 15-minute bucket of each metric series."""
    readings_df = read_validated_table(spark, readings, schemas.METRIC_READINGS_SCHEMA)
    monitoring.check_readings(run_time, readings_df, Outbox(spark, outbox))


@job
def tune_alerts(spark, run_time, readings, feed, messages, incidents, output):
    """Backtest 30 days of alerts against known incidents for several band widths."""
    readings_df = read_validated_table(spark, readings, schemas.METRIC_READINGS_SCHEMA)
    logs = _read_feed(spark, feed), _read_messages(spark, messages)
    incidents_df = read_validated_table(
        spark, incidents, schemas.KNOWN_INCIDENTS_SCHEMA
    )
    review_alerts(readings_df, *logs, incidents_df, Buckets.closed_at(run_time), output)


@job
def seed_history(spark, run_time, feed, table):
    """Backfill the last 30 days of closed buckets so that a new stream can alert immediately."""
    history = feed_history.feed_history_table(spark, table)
    feed_history.seed_history(
        _read_feed(spark, feed), Buckets.closed_at(run_time), history
    )


@job
def repair_history(spark, run_time, feed, table):
    """Update closed 15-minute buckets in the history table with late-arriving rows."""
    history = feed_history.feed_history_table(spark, table)
    feed_history.repair_history(
        _read_feed(spark, feed), Buckets.closed_at(run_time), history
    )


@job
def ab_test(spark, feed, first, last, output, control=1, treatment=2):
    """Write the full analysis of an experiment and print its scorecard."""
    experiment = Experiment(Days(first, last), control, treatment)
    analyse_experiment(_read_feed(spark, feed), experiment, output).show(truncate=False)


@job
def screen_segments(spark, feed, first, last, output, control=1, treatment=2):
    """Write an experiment's effect per segment, corrected for multiple comparisons."""
    effects_df = effect_by_segment(
        _read_feed(spark, feed), Experiment(Days(first, last), control, treatment)
    )
    overwrite_table(with_q_values(effects_df), f"{output}/segments")


@job
def plan_experiment(spark, feed, first, last, output, control=1, treatment=2):
    """Simulate each test's power to detect a drop in likes, using a historical control arm."""
    user_ctr_df = user_ctr(
        _read_feed(spark, feed), Experiment(Days(first, last), control, treatment)
    )
    control_df = user_ctr_df.filter(user_ctr_df.exp_group == control)
    overwrite_table(
        power.simulate_power(control_df, power.DROP_PERCENTS), f"{output}/power"
    )


@job
def review_experiments(spark, feed, register, output, plans=None):
    """Write each registered experiment's scorecard, audit and optional sample ratio check."""
    inputs = _read_feed(spark, feed), read_validated_table(
        spark, register, schemas.EXPERIMENTS_SCHEMA
    )
    overwrite_table(registry_scorecard(*inputs), f"{output}/scorecard")
    overwrite_table(audit_assignments(*inputs), f"{output}/assignment")
    if plans:
        plans_df = read_validated_table(spark, plans, schemas.EXPERIMENT_PLANS_SCHEMA)
        overwrite_table(sample_ratio_check(*inputs, plans_df), f"{output}/sample_ratio")


@job
def audit_logs(spark, first, last, feed, messages, output):
    """Write the data quality issues and outages found in both logs for a date range."""
    days = Days(first, last)
    logs = filter_time_range(_read_feed(spark, feed), days), filter_time_range(
        _read_messages(spark, messages), days
    )
    overwrite_table(quality.audit_logs(*logs), f"{output}/faults")
    overwrite_table(
        quality.find_outages(*logs, Buckets(days.start, days.end)), f"{output}/gaps"
    )


@job
def archive_logs(spark, feed, messages, output):
    """Archive both logs partitioned by day so that downstream jobs can prune partitions."""
    ingest.archive_logs(spark, feed, messages, output)


@job
def ingest_exports(spark, lines, output, load_id):
    """Load export lines as typed actions and quarantine invalid records."""
    lines_df = read_validated_table(spark, lines, schemas.EXPORT_LINES_SCHEMA)
    ingest.ExportStore(spark, output).load(lines_df, load_id)


@job
def add_notices(spark, requests, outbox):
    """Add requested notices to the outbox, deduplicated by key."""
    Outbox(spark, outbox).add(
        read_validated_table(spark, requests, schemas.NOTICES_SCHEMA)
    )


@job
def update_first_seen(spark, feed, table):
    """Upsert a batch of feed events into the first-seen table."""
    target = running_totals.first_seen_table(spark, table)
    running_totals.upsert_first_seen(_read_feed(spark, feed), target)


@job
def update_post_totals(spark, feed, table, load_id):
    """Idempotently upsert a batch of feed events into the post totals table."""
    target = running_totals.post_totals_table(spark, table)
    running_totals.upsert_post_totals(_read_feed(spark, feed), load_id, target)


@job
def sketch_users(spark, first, last, feed, messages, table):
    """Write distinct-user sketches of each log for a date range."""
    logs = _read_feed(spark, feed), _read_messages(spark, messages)
    target = running_totals.user_sketch_table(spark, table)
    running_totals.store_user_sketches(Days(first, last), *logs, target)


@job
def sql(spark, text, database, output):
    """Run a SQL query against a catalog database and write the result to a new directory."""
    query_catalog(spark, text, database).write.parquet(output)


@job
def stream_feed_metrics(spark, feed, table, every=None, max_files=None):
    """Incrementally update the 15-minute feed metrics, including late-arriving rows."""
    history = feed_history.feed_history_table(spark, table)
    return buckets.start_feed_metrics(
        _read_feed_stream(spark, feed, max_files), history, every
    )


@job
def stream_closed_buckets(spark, feed, output, every=None, max_files=None):
    """Append the feed metrics of each 15-minute bucket as it closes."""
    return buckets.start_closed_buckets(
        _read_feed_stream(spark, feed, max_files), output, every
    )


@job
def stream_alerts(spark, feed, since, table, outbox, every=None, max_files=None):
    """Store each 15-minute feed bucket as it closes and check it for anomalies."""
    targets = feed_history.feed_history_table(spark, table), Outbox(spark, outbox)
    return alerts.start_feed_alerts(
        _read_feed_stream(spark, feed, max_files), since, *targets, every
    )


@job
def stream_readings(spark, readings, table, every=None, max_files=None):
    """Maintain one value per metric series and 15-minute bucket."""
    readings_df = read_stream(
        spark, readings, schemas.METRIC_READINGS_SCHEMA, max_files
    )
    return buckets.start_reading_history(
        readings_df, buckets.reading_history_table(spark, table), every
    )


@job
def stream_summary(spark, feed, messages, table, every=None, max_files=None):
    """Incrementally update the segment summary."""
    logs = _read_feed_stream(spark, feed, max_files), _read_message_stream(
        spark, messages, max_files
    )
    return daily.start_segment_summary(
        *logs, segment_summary.summary_table(spark, table), every
    )


@job
def stream_engagement(spark, feed, messages, table, every=None, max_files=None):
    """Incrementally update daily active users and actions per user."""
    logs = _read_feed_stream(spark, feed, max_files), _read_message_stream(
        spark, messages, max_files
    )
    return daily.start_engagement(*logs, daily.engagement_table(spark, table), every)


@job
def stream_new_users(spark, feed, table, every=None, max_files=None):
    """Incrementally update new user counts by day and source."""
    target = daily.new_users_table(spark, table)
    return daily.start_new_users(
        _read_feed_stream(spark, feed, max_files), target, every
    )


@job
def stream_experiment(
    spark, feed, first, last, output, control=1, treatment=2, every=None, max_files=None
):
    """Incrementally update a running experiment's per-user counts and per-arm metrics."""
    experiment = Experiment(Days(first, last), control, treatment)
    return start_experiment_ctr(
        _read_feed_stream(spark, feed, max_files), experiment, output, every
    )


@job
def stream_notices(spark, requests, outbox, every=None, max_files=None):
    """Add requested notices to the outbox as they arrive."""
    notices_df = read_stream(spark, requests, schemas.NOTICES_SCHEMA, max_files)
    return intake.start_outbox(notices_df, Outbox(spark, outbox), every)


@job
def stream_exports(spark, exports, output, every=None, max_files=None):
    """Ingest export files as they arrive in a directory."""
    lines_df = read_export_stream(spark, exports, max_files)
    return intake.start_export_ingest(
        lines_df, ingest.ExportStore(spark, output), every
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subparser per registered job."""
    parser = argparse.ArgumentParser(
        prog="feedgauge", description="Run an analytics job on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job_fn in JOBS:
        name = job_fn.__name__.replace("_", "-")
        description = job_fn.__doc__
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(job=job_fn)
        _, *parameters = inspect.signature(job_fn).parameters.values()
        for parameter in parameters:
            arg_type, help_text = OPTIONS[parameter.name]
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                help=help_text,
                default=parameter.default,
                required=parameter.default is parameter.empty,
                **(
                    {"action": "store_true"} if arg_type is bool else {"type": arg_type}
                ),
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser().parse_args(argv))
    job_fn = options.pop("job")
    query = job_fn(build_session(f"feedgauge {job_fn.__name__}"), **options)
    if query is not None:
        await_query(query)
