"""Streaming tests: run several micro-batches, restart with a replay, and compare to reference SQL."""

import os
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedgauge.periods import QUARTER_HOUR, Buckets, start_of_day
from feedgauge.plans.feed_history import feed_history_table, seed_history
from feedgauge.plans.ingest import ExportStore
from feedgauge.plans.monitoring import check_feed
from feedgauge.queries import streams_sql
from feedgauge.queries.experiments_sql import EXPERIMENT_USER_CTR
from feedgauge.queries.snapshot import RANKING_TEST, TABLES, TODAY
from feedgauge.sources.exports import read_export_stream
from feedgauge.sources.outbox import Outbox
from feedgauge.sources.parquet import read_stream, read_table
from feedgauge.streaming import alerts, buckets, daily, experiment, intake
from feedgauge.streaming.runner import OutOfOrderRowsError, await_query
from tests.compare import assert_matches_sql, assert_rows_equal, collect_sorted_rows
from tests.rows import MAY_17, make_action, to_utc, deliver, create_feed_df
from tests.traffic import START, generate_traffic

FEED = "feed_actions"
MESSAGES = "message_actions"
READINGS = "metric_readings"


class FileStreamSources:
    """File stream sources with one input directory per table and one file per micro-batch."""

    def __init__(self, spark, folder, snapshot):
        self.spark = spark
        self.folder = folder
        self.snapshot = snapshot

    def stream(self, table):
        return read_stream(
            self.spark, f"{self.folder}/{table}", TABLES[table], files_per_batch=1
        )

    def deliver(self, table, rows):
        deliver(f"{self.folder}/{table}", rows, TABLES[table])

    def rows(self, table):
        arrow_table = pq.read_table(f"{self.snapshot}/{table}.parquet").select(
            TABLES[table].names
        )
        return list(zip(*arrow_table.to_pydict().values()))

    def run(self, start_query, output, batches_by_table):
        """Process all but the last batch, delete the last commit, then restart with the final batch."""
        for batch_slice in (slice(None, -1), slice(-1, None)):
            for table, batches in batches_by_table.items():
                for rows in batches[batch_slice]:
                    self.deliver(table, rows)
            delete_last_commit(output)
            query = start_query(*map(self.stream, batches_by_table))
            await_query(query)
        return query

    def run_shuffled(self, start_query, output, *tables):
        """Run with rows split round-robin, so every batch spans the full time range."""
        rows_by_table = {table: self.rows(table) for table in tables}
        return self.run(
            start_query,
            output,
            {
                table: [rows[i::3] for i in range(3)]
                for table, rows in rows_by_table.items()
            },
        )

    def run_in_load_order(self, start_query, output):
        rows = sorted(self.rows(FEED), key=lambda row: row[-1])
        boundaries = [
            0,
            *(int(fraction * len(rows)) for fraction in (0.6, 0.985, 0.995)),
            len(rows),
        ]
        return self.run(
            start_query,
            output,
            {FEED: [rows[start:end] for start, end in zip(boundaries, boundaries[1:])]},
        )


def delete_last_commit(output):
    """Delete the latest checkpoint commit to simulate a crash between writing and committing a batch."""
    for commits_dir in Path(output).glob("_checkpoints/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def backdate(path, days):
    os.utime(path, (os.path.getmtime(path) - days * 86_400,) * 2)


@pytest.fixture
def arrivals(spark, folder, snapshot):
    return FileStreamSources(spark, f"{folder}/in", snapshot)


@pytest.fixture
def output(folder):
    return f"{folder}/out"


def test_feed_metrics(spark, arrivals, output, snapshot):
    history = feed_history_table(spark, output)
    arrivals.run_shuffled(
        lambda feed_df: buckets.start_feed_metrics(feed_df, history), output, FEED
    )
    assert_matches_sql(
        history.read().drop("day"), streams_sql.STREAM_FEED_METRICS, snapshot
    )


@pytest.fixture
def counted_state(spark):
    config_key = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
    spark.conf.set(config_key, "true")
    yield
    spark.conf.unset(config_key)


def test_closed_buckets_are_evicted_from_state(
    spark, arrivals, output, snapshot, counted_state
):
    query = arrivals.run_in_load_order(
        lambda feed_df: buckets.start_closed_buckets(feed_df, output), output
    )
    closed_df = read_table(spark, output, buckets.CLOSED_BUCKETS_SCHEMA)
    assert_matches_sql(closed_df, streams_sql.STREAM_CLOSED_BUCKETS, snapshot)
    max_users = closed_df.agg(F.max("users")).first()[0]
    assert (
        0
        < sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)
        <= 2 * max_users
    )


def test_alerts_are_emitted_exactly_once(spark, arrivals, folder, output, snapshot):
    history = feed_history_table(spark, output)
    outbox = Outbox(spark, f"{folder}/outbox")
    arrivals.run_in_load_order(
        lambda feed_df: alerts.start_feed_alerts(
            feed_df, start_of_day(TODAY), history, outbox
        ),
        output,
    )
    alerts_df = outbox.alert_details().select("metric", "ts", "value", "prediction")
    assert_matches_sql(alerts_df, streams_sql.STREAM_ANOMALY_ALERTS, snapshot)
    last_30_days_sql = (
        f"FROM ({streams_sql.STREAM_CLOSED_BUCKETS}) WHERE ts >= '2022-03-21'"
    )
    assert_matches_sql(history.read().drop("day"), last_30_days_sql, snapshot)
    assert_rows_equal(
        outbox.notices().select("notice_key"),
        outbox.alert_details().select("notice_key"),
    )


def test_first_row_after_outage_triggers_alerts(spark, arrivals, folder, output):
    history = feed_history_table(spark, output)
    outbox = Outbox(spark, f"{folder}/outbox")
    outage_start = START + 350 * QUARTER_HOUR
    future_dated_row = make_action(
        1, "view", outage_start + timedelta(days=2), loaded_at=outage_start
    )
    batches = [
        [*generate_traffic(350), future_dated_row],
        [make_action(1, "view", outage_start + timedelta(hours=1))],
    ]
    arrivals.run(
        lambda feed_df: alerts.start_feed_alerts(
            feed_df, outage_start, history, outbox
        ),
        output,
        {FEED: batches},
    )
    assert_rows_equal(
        outbox.alert_details().select("metric", "ts", "value"),
        [(metric, outage_start, 0.0) for metric in ("users", "views", "likes")],
    )


def test_micro_batch_spanning_midnight_raises_same_alerts_as_batch_checks(
    spark, arrivals, folder, output
):
    stream_outbox = Outbox(spark, f"{folder}/streamed")
    batch_outbox = Outbox(spark, f"{folder}/checked")
    spike_buckets = [4 * 96 - 3, 4 * 96]
    rows = generate_traffic(4 * 96 + 4, extra_likes=spike_buckets)
    since = START + spike_buckets[0] * QUARTER_HOUR
    arrivals.deliver(FEED, rows)
    history = feed_history_table(spark, output)
    alerts.start_feed_alerts(
        arrivals.stream(FEED), since, history, stream_outbox
    ).awaitTermination()
    for bucket_offset in range(1, 7):
        check_feed(
            since + bucket_offset * QUARTER_HOUR,
            create_feed_df(spark, rows),
            batch_outbox,
        )

    assert_rows_equal(stream_outbox.notices(), batch_outbox.notices())
    expected_alerts = {
        (metric, START + i * QUARTER_HOUR)
        for i in spike_buckets
        for metric in ("likes", "ctr")
    }
    assert expected_alerts <= set(
        collect_sorted_rows(stream_outbox.alert_details().select("metric", "ts"))
    )


def test_new_stream_alerts_immediately_with_seeded_history(
    spark, arrivals, folder, output
):
    history = feed_history_table(spark, output)
    outbox = Outbox(spark, f"{folder}/outbox")
    since = START + 350 * QUARTER_HOUR
    seed_rows = generate_traffic(350)
    seed_history(create_feed_df(spark, seed_rows), Buckets.closed_at(since), history)
    arrivals.deliver(FEED, generate_traffic(353, extra_likes=[350])[len(seed_rows) :])
    alerts.start_feed_alerts(
        arrivals.stream(FEED), since, history, outbox
    ).awaitTermination()
    assert_rows_equal(
        outbox.alert_details().select("metric", "ts"),
        [("likes", since), ("ctr", since)],
    )


def test_reading_history(spark, arrivals, output, snapshot):
    history = buckets.reading_history_table(spark, output)
    arrivals.run_shuffled(
        lambda readings_df: buckets.start_reading_history(readings_df, history),
        output,
        "metric_readings",
    )
    assert_matches_sql(
        history.read().drop("day"), streams_sql.STREAM_METRIC_HISTORY, snapshot
    )


def test_new_users(spark, arrivals, output, snapshot):
    table = daily.new_users_table(spark, output)
    arrivals.run_shuffled(
        lambda feed_df: daily.start_new_users(feed_df, table), output, FEED
    )
    assert_matches_sql(table.read(), streams_sql.STREAM_NEW_USERS, snapshot)


def test_engagement(spark, arrivals, output, snapshot):
    table = daily.engagement_table(spark, output)
    arrivals.run_shuffled(
        lambda *log_dfs: daily.start_engagement(*log_dfs, table), output, FEED, MESSAGES
    )
    assert_matches_sql(table.read(), streams_sql.STREAM_DAILY_ENGAGEMENT, snapshot)


def test_experiment_ctr(spark, arrivals, output, snapshot):
    arrivals.run_shuffled(
        lambda feed_df: experiment.start_experiment_ctr(feed_df, RANKING_TEST, output),
        output,
        FEED,
    )
    totals_df = experiment.read_arm_totals(spark, output)
    assert_matches_sql(totals_df, streams_sql.STREAM_EXPERIMENT_CTR, snapshot)
    assert_matches_sql(
        experiment.read_user_counts(spark, output), EXPERIMENT_USER_CTR, snapshot
    )


def test_polling_outbox_keeps_first_request_by_arrival_order(spark, arrivals, output):
    # Synthetic chat notices.
    first_notice = ("a", "ops", to_utc("2022-05-18"), "first")
    other_notice = ("b", "ops", to_utc("2022-05-18"), "other")
    outbox = Outbox(spark, output)
    arrivals.deliver("notice_queue", [first_notice])
    query = intake.start_outbox(
        arrivals.stream("notice_queue"), outbox, timedelta(seconds=0.2)
    )
    try:
        arrivals.deliver(
            "notice_queue",
            [("a", "ops", to_utc("2022-05-17"), "dated earlier"), other_notice],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(outbox.notices(), [first_notice, other_notice])


def test_export_files_are_loaded_once_regardless_of_modification_time(
    spark, tmp_path, output
):
    valid_line = "1\t2\tview\t2022-05-18 07:05:00\t0\t20\tiOS\tads\t1\n"
    input_dir = tmp_path / "exports"
    store = ExportStore(spark, output)
    input_dir.mkdir()
    # The second file ends with a synthetic truncated line.
    files = [
        ("a.tsv", valid_line * 2 + "\n", 0),
        ("b +1%.tsv", valid_line + "1\t2\tvi", 30),
    ]
    for name, text, days_old in files:
        (input_dir / name).write_text(text)
        backdate(input_dir / name, days_old)
        delete_last_commit(output)
        intake.start_export_ingest(
            read_export_stream(spark, str(input_dir)), store
        ).awaitTermination()
    assert_rows_equal(store.file_counts(), [("a.tsv", 2, 1, 0), ("b +1%.tsv", 1, 0, 1)])
    assert_rows_equal(
        store.read("quarantine"), [("b +1%.tsv", "1\t2\tvi", "bad_shape")]
    )
    assert store.read("actions").count() == 3


def test_month_old_file_is_read_after_restart(spark, arrivals, output):
    history = buckets.reading_history_table(spark, output)
    for file_index, metric in enumerate("ab"):
        arrivals.deliver(READINGS, [(metric, to_utc("2022-05-18"), 1.0)])
        backdate(
            f"{arrivals.folder}/{READINGS}/part-{file_index:04}.parquet",
            days=30 * file_index,
        )
        await_query(buckets.start_reading_history(arrivals.stream(READINGS), history))
    assert_rows_equal(history.read().select("metric"), [("a",), ("b",)])


@pytest.mark.parametrize("job", ["closed buckets", "alerts"])
def test_overlapping_files_in_separate_batches_raise_out_of_order_error(
    spark, arrivals, folder, output, job
):
    for writer_index in range(3):
        arrivals.deliver(FEED, generate_traffic(8)[writer_index::3])
    if job == "alerts":
        sinks = feed_history_table(spark, output), Outbox(spark, f"{folder}/outbox")
        query = alerts.start_feed_alerts(
            arrivals.stream(FEED), START + timedelta(days=1), *sinks
        )
    else:
        query = buckets.start_closed_buckets(arrivals.stream(FEED), output)
    with pytest.raises(OutOfOrderRowsError, match="already closed"):
        await_query(query)


def test_outbox_restart_does_not_duplicate_or_overwrite_notices(
    spark, arrivals, output
):
    # Synthetic chat notices.
    originals = [(key, "ops", to_utc("2022-05-18"), "first") for key in "abc"]
    retries = [(key, "ops", to_utc("2022-05-17"), "retried") for key in "ab"]
    batches = [originals[:1], [retries[0], originals[1]], [*retries, originals[2]]]
    outbox = Outbox(spark, output)
    arrivals.run(
        lambda requests_df: intake.start_outbox(requests_df, outbox),
        output,
        {"notice_queue": batches},
    )
    assert_rows_equal(outbox.notices(), originals)


def test_new_user_is_counted_once_when_first_seen_date_changes_twice(
    spark, arrivals, output
):
    table = daily.new_users_table(spark, output)
    batches = [[make_action(1, "view", f"2022-05-{day}")] for day in (19, 18, 17, 18)]
    arrivals.run(
        lambda feed_df: daily.start_new_users(feed_df, table), output, {FEED: batches}
    )
    assert_rows_equal(table.read(), [(MAY_17, "ads", 1)])
