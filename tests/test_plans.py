"""Tests for the physical plan properties that determine how the queries scale."""

import re
from datetime import timedelta

import pytest

from feedgauge.functions.times import utc_date
from feedgauge.operators import quality
from feedgauge.operators.register import registered_user_ctr
from feedgauge.periods import DAY, QUARTER_HOUR
from feedgauge.queries import experiments, monitoring, reports, storage, summaries
from feedgauge.queries.monitoring_sql import SERIES_OUTLIER_EPISODES
from feedgauge.queries.snapshot import CLOSED_BUCKETS
from feedgauge.session import materialize
from feedgauge.sources.schemas import EXPERIMENTS_SCHEMA, METRIC_READINGS_SCHEMA
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.rows import (
    MAY_18,
    make_action,
    deliver,
    create_feed_df,
    create_df,
    create_messages_df,
    readings,
    create_two_day_dfs,
)


def get_executed_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffles(plan):
    return len(re.findall(r"- Exchange ", plan))


def get_shuffle_row_counts(df):
    """Execute ``df`` and return the row count of each shuffle stage."""
    df.collect()
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    plan = explain(df._jdf.queryExecution(), "formatted")
    return [
        float(count)
        for count in re.findall(r"ShuffleQueryStage .*rowCount=([^,)]+)", plan)
    ]


def write_metric_series(folder, *spike_indices):
    """Write and return five days of readings for one metric, ending at the last closed bucket."""
    values = [
        100 + (n + n // 96) % 2 * 2 + 60 * (n in spike_indices) for n in range(480)
    ]
    rows = readings("m", CLOSED_BUCKETS.end - 5 * DAY, values)
    deliver(f"{folder}/metric_readings.parquet", rows, METRIC_READINGS_SCHEMA)
    return rows


@pytest.mark.parametrize(
    ("query", "scans"),
    [
        (summaries.daily_user_messaging, 1),
        (summaries.segment_summary_restatement, 2),
        (reports.daily_engagement, 2),
        (experiments.experiment_arm_summary, 1),
        (experiments.ctr_midranks, 1),
        (experiments.ctr_histograms, 1),
        (experiments.smoothed_ctr_tests, 1),
        (experiments.bucket_ctr_histogram, 1),
        (experiments.experiment_daily_progress, 1),
        (experiments.all_experiments_scorecard, 1),
        (monitoring.alert_chart_series, 1),
    ],
)
def test_each_log_is_scanned_once_with_time_filter_pushdown(
    spark, snapshot, query, scans
):
    plan = get_executed_plan(query(spark, snapshot))
    log_scans = re.findall(r"FileScan parquet \[[^\]]*\btime#.*", plan)
    assert len(log_scans) == scans
    assert all(
        re.search(r"PushedFilters: .*GreaterThanOrEqual\(time", scan)
        for scan in log_scans
    )
    assert not any("post_id#" in scan for scan in log_scans)
    assert not re.search("CartesianProduct|NestedLoopJoin|Python", plan)


def test_series_modelling_uses_two_shuffles_and_no_join(spark, snapshot):
    plan = get_executed_plan(monitoring.series_outlier_episodes(spark, snapshot))
    assert count_shuffles(plan) == 2 and "Join" not in plan


def test_readings_check_packs_multiple_buckets_per_shuffle_row(
    spark, folder, monkeypatch
):
    shuffle_row_counts = []

    def count_and_materialize(df):
        shuffle_row_counts.extend(get_shuffle_row_counts(df))
        return materialize(df)

    monkeypatch.setattr("feedgauge.plans.monitoring.materialize", count_and_materialize)
    rows = write_metric_series(folder, 479)
    alerts_df = monitoring.series_anomaly_alerts(spark, folder)
    assert_rows_equal(
        alerts_df.select("metric", "value", "is_alert"), [("m", 162.0, True)]
    )
    assert len(shuffle_row_counts) == 2 and max(shuffle_row_counts) < len(rows) / 10


def test_episode_detection_packs_multiple_buckets_per_shuffle_row(spark, folder):
    # The two spikes form one episode that spans noon, the boundary between two packed rows of buckets.
    rows = write_metric_series(folder, 455, 456)
    episodes_df = monitoring.series_outlier_episodes(spark, folder)
    assert_matches_sql(episodes_df, SERIES_OUTLIER_EPISODES, folder)
    assert [
        episode.slots_above for episode in episodes_df.collect() if episode.slots_above
    ] == [2]
    shuffle_row_counts = get_shuffle_row_counts(episodes_df)
    assert len(shuffle_row_counts) == 2 and max(shuffle_row_counts) < len(rows) / 10


def test_decomposition_packs_multiple_buckets_per_shuffle_row(spark, folder):
    rows = write_metric_series(folder)
    decomposition_df = monitoring.series_decomposition(spark, folder)
    assert_rows_equal(decomposition_df.select("metric", "ts", "filled"), rows)
    shuffle_row_counts = get_shuffle_row_counts(decomposition_df)
    assert len(shuffle_row_counts) == 2 and max(shuffle_row_counts) < len(rows) / 10


def test_gap_fill_shuffle_size_does_not_grow_with_reading_frequency(spark, folder):
    def count_shuffled_rows(name, interval):
        rows = readings("m", CLOSED_BUCKETS.start, range(DAY // interval), interval)
        deliver(
            f"{folder}/{name}/metric_readings.parquet", rows, METRIC_READINGS_SCHEMA
        )
        return sum(
            get_shuffle_row_counts(
                monitoring.series_gap_fill(spark, f"{folder}/{name}")
            )
        )

    assert (
        0
        < count_shuffled_rows("busy", timedelta(seconds=10))
        <= count_shuffled_rows("quiet", QUARTER_HOUR)
    )


def test_alert_replay_refits_each_series_once(spark, snapshot):
    plan = get_executed_plan(monitoring.series_alert_replay(spark, snapshot))
    assert count_shuffles(plan) == 2 and plan.count("ArrowEvalPython") == 1


def test_audit_avoids_in_memory_partial_aggregation_before_user_shuffle(spark):
    plan = get_executed_plan(quality.audit_logs(*create_two_day_dfs(spark)))
    shuffle_inputs = re.findall(r"Exchange hashpartitioning\(.*user_id#.*\n(.*)", plan)
    assert len(shuffle_inputs) == 2 and not any(
        "Aggregate" in node for node in shuffle_inputs
    )


def test_audit_scales_partitions_with_row_count_and_preaggregates_skewed_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 50)
    num_partitions = spark.sparkContext.defaultParallelism + 3
    num_users = 25 * num_partitions
    feed_rows = [
        make_action(user_id, "view", "2022-05-18 10:00") for user_id in range(num_users)
    ] * 2
    for loaded_at in ("2022-05-18 09:00", "2022-05-19 05:00"):
        feed_rows += [
            make_action(None, None, "2022-05-18 10:00", loaded_at=loaded_at)
        ] * 100
    audit_df = quality.audit_logs(
        create_feed_df(spark, feed_rows), create_messages_df(spark, [])
    )
    plan = get_executed_plan(audit_df)
    assert re.search(
        rf"hashpartitioning\(user_id#.*, {num_partitions}\), REPARTITION_BY_NUM", plan
    )
    assert re.search(
        r"Exchange hashpartitioning\(time#.*\n.*HashAggregate.*partial_count", plan
    )
    assert_rows_equal(
        audit_df,
        [("feed", MAY_18, len(feed_rows), 200, 0, 200, num_users + 199, 100, 100)],
    )


def test_latest_actions_apply_window_group_limit_before_shuffle(spark, snapshot):
    plan = get_executed_plan(storage.latest_user_actions(spark, snapshot))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_registered_user_ctr_prunes_partitions_and_joins_on_day(spark, folder):
    feed_df = create_two_day_dfs(spark)[0].withColumn("event_date", utc_date("time"))
    feed_df.write.partitionBy("event_date").parquet(f"{folder}/feed")
    experiments_df = create_df(
        spark, [(1, "one day", MAY_18, MAY_18, 1, 2)], EXPERIMENTS_SCHEMA
    )
    plan = get_executed_plan(
        registered_user_ctr(spark.read.parquet(f"{folder}/feed"), experiments_df)
    )
    assert re.search(r"PartitionFilters: \[[^\]]*event_date#\d+ >= 2022-05-18", plan)
    assert re.search(r"HashJoin \[exp_group#\d+, (day|event_date)#", plan)
