import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from feedgauge.operators import attribution, series
from feedgauge.periods import QUARTER_HOUR, Buckets
from feedgauge.plans import feed_history, monitoring
from feedgauge.sources.outbox import Outbox
from feedgauge.sources.schemas import KNOWN_INCIDENTS_SCHEMA, METRIC_READINGS_SCHEMA
from tests.compare import assert_rows_equal
from tests.rows import (
    make_action,
    to_utc,
    create_feed_df,
    create_df,
    make_message,
    create_messages_df,
    readings,
)
from tests.traffic import START, generate_traffic


@pytest.mark.parametrize(
    ("spike", "label", "values_today"),
    [(3 * 96 + 71, "17:45", 72), (3 * 96 + 8, "02:00", 9), (4 * 96 - 1, "23:45", 0)],
    ids=["evening", "before today has a trend", "just after midnight"],
)
def test_spike_alerts_once_per_affected_metric(
    spark, folder, spike, label, values_today
):
    feed_df = create_feed_df(spark, generate_traffic(spike + 2, extra_likes=[spike]))
    run_time = START + (spike + 1) * QUARTER_HOUR + timedelta(minutes=10)
    outbox = Outbox(spark, folder)
    for _ in range(2):
        results_df = monitoring.check_feed(run_time, feed_df, outbox)
    expected_alerts = [
        ("users", False),
        ("views", False),
        ("likes", True),
        ("ctr", True),
    ]
    assert_rows_equal(results_df.select("metric", "is_alert"), expected_alerts)

    expected_keys = [
        f"alert:feed:2022-05-18T{label}:{metric}" for metric in ("ctr", "likes")
    ]
    notices = outbox.notices().orderBy("notice_key").collect()
    assert [notice.notice_key for notice in notices] == expected_keys
    text_pattern = (
        r"Metric likes:\nCurrent value: (29|30)\nDeviation from forecast: \+\d+\.\d\d?%"
    )
    assert re.fullmatch(text_pattern, notices[1].text)

    details = outbox.alert_details().orderBy("notice_key").collect()
    assert [alert.notice_key for alert in details] == expected_keys
    points = details[1].chart
    assert (len(points), points[0].hm, points[-1].hm) == (96, "00:00", "23:45")
    assert sum(point.value is not None for point in points) == values_today


def test_check_from_history_needs_only_recent_rows(spark, folder):
    feed_df = create_feed_df(spark, generate_traffic(350, extra_likes=[349]))
    prev_run_time, run_time = (
        START + bucket_index * QUARTER_HOUR for bucket_index in (340, 350)
    )
    history_table = feed_history.feed_history_table(spark, f"{folder}/history")
    outbox = Outbox(spark, f"{folder}/outbox")
    initial_df = feed_df.filter(F.col("time") < prev_run_time - timedelta(minutes=42))
    monitoring.check_feed_from_history(prev_run_time, initial_df, history_table, outbox)
    recent_df = feed_df.filter(F.col("time") >= prev_run_time - timedelta(hours=1))
    assert_rows_equal(
        monitoring.check_feed_from_history(run_time, recent_df, history_table, outbox),
        monitoring.check_feed(run_time, feed_df, outbox),
    )


def test_check_from_history_includes_rows_arriving_days_late(spark, folder):
    prev_run_time, run_time = (
        START + bucket_index * QUARTER_HOUR for bucket_index in (349, 350)
    )
    rows = generate_traffic(350)
    late_rows = [
        make_action(1000 + n, "view", START + n * QUARTER_HOUR, loaded_at=run_time)
        for n in range(200)
    ]
    history_table = feed_history.feed_history_table(spark, f"{folder}/history")
    outbox = Outbox(spark, f"{folder}/outbox")
    feed_history.update_history(
        create_feed_df(spark, rows), Buckets.closed_at(prev_run_time), history_table
    )
    feed_df = create_feed_df(spark, rows + late_rows)
    assert_rows_equal(
        monitoring.check_feed_from_history(run_time, feed_df, history_table, outbox),
        monitoring.check_feed(run_time, feed_df, outbox),
    )


def create_messages_with_spike(spark):
    rows = generate_traffic(350, extra_likes=[349])
    return create_messages_df(spark, [make_message(row[0], 1, row[3]) for row in rows])


def create_readings_with_spikes(spark, *spike_indices):
    values = [
        100 + (n + n // 96) % 2 * 2 + 60 * (n in spike_indices) for n in range(350)
    ]
    return create_df(spark, readings("stories", START, values), METRIC_READINGS_SCHEMA)


def test_messenger_and_readings_checks_write_alerts_to_outbox(spark, folder):
    outbox = Outbox(spark, folder)
    run_time = START + 350 * QUARTER_HOUR
    monitoring.check_messenger(run_time, create_messages_with_spike(spark), outbox)
    monitoring.check_readings(run_time, create_readings_with_spikes(spark, 349), outbox)
    expected_alerts = ("messenger", "messages"), ("series", "stories")
    expected_keys = [
        (f"alert:{scope}:2022-05-18T15:15:{metric}",)
        for scope, metric in expected_alerts
    ]
    assert_rows_equal(outbox.notices().select("notice_key"), expected_keys)
    assert_rows_equal(outbox.alert_details().select("notice_key"), expected_keys)


def test_outage_yields_zero_counts_and_null_ctr(spark, folder):
    feed_df = create_feed_df(spark, generate_traffic(350))
    results_df = monitoring.check_feed(
        START + 351 * QUARTER_HOUR, feed_df, Outbox(spark, folder)
    )
    assert_rows_equal(
        results_df.select("metric", "value", "is_alert"),
        [
            ("users", 0.0, True),
            ("views", 0.0, True),
            ("likes", 0.0, True),
            ("ctr", None, False),
        ],
    )


def test_checks_return_one_row_per_metric_without_history(spark, folder):
    run_time = to_utc("2022-05-18 10:20")
    last_bucket = to_utc("2022-05-18 10:00")
    outbox = Outbox(spark, folder)
    no_forecast_fields = (None, None, None, None, False)
    expected_values = {"users": 1.0, "views": 1.0, "likes": 0.0, "ctr": 0.0}
    assert_rows_equal(
        monitoring.check_feed(
            run_time,
            create_feed_df(spark, [make_action(1, "view", last_bucket)]),
            outbox,
        ),
        [
            (metric, last_bucket, value, *no_forecast_fields)
            for metric, value in expected_values.items()
        ],
    )
    assert_rows_equal(
        monitoring.check_messenger(run_time, create_messages_df(spark, []), outbox),
        [
            (metric, last_bucket, 0.0, *no_forecast_fields)
            for metric in series.MESSENGER_METRICS
        ],
    )
    assert_rows_equal(outbox.notices(), [])


def test_segments_are_checked_independently_including_null_segment(spark, folder):
    baseline_df = create_feed_df(spark, generate_traffic(350))
    spike_df = create_feed_df(
        spark, generate_traffic(350, extra_likes=[349])
    ).withColumn("os", F.lit(None))
    new_segment_df = create_feed_df(
        spark, [make_action(1, "view", START + 340 * QUARTER_HOUR, os="new")]
    )
    outbox = Outbox(spark, folder)
    feed_df = baseline_df.union(spike_df).union(new_segment_df)
    results_df = monitoring.check_segments(START + 350 * QUARTER_HOUR, feed_df, outbox)
    assert_rows_equal(
        results_df.groupBy("os").agg(F.count_if("is_alert")), [("iOS", 0), (None, 2)]
    )
    assert outbox.holds(
        'alert:segment:2022-05-18T15:15:{"os":null,"source":"ads","metric":"ctr"}'
    )


def test_spike_is_attributed_to_affected_segment(spark):
    spike_df = create_feed_df(
        spark, generate_traffic(350, extra_likes=[349])
    ).withColumn("os", F.lit("Android"))
    buckets = Buckets.closed_at(START + 350 * QUARTER_HOUR)
    deviations_df = attribution.deviation_by_segment(
        create_feed_df(spark, generate_traffic(350)).union(spike_df),
        buckets,
        buckets.last.date(),
        ["os"],
    )
    shares = {
        row.segment: row.share
        for row in deviations_df.filter("metric = 'likes'").collect()
    }
    assert shares == pytest.approx({"Android": 1, "iOS": 0}, abs=0.05)


def test_spike_is_attributed_to_new_segment_without_forecast(spark):
    buckets = Buckets.closed_at(START + 350 * QUARTER_HOUR)
    feed_df = create_feed_df(
        spark,
        generate_traffic(350) + [make_action(1, "view", buckets.last, os="new")] * 500,
    )
    deviations_df = attribution.deviation_by_segment(
        feed_df, buckets, buckets.last.date(), ["os"]
    )
    new_segment = deviations_df.filter("segment = 'new'").first()
    assert (new_segment.prediction, new_segment.is_new, new_segment.excess) == (
        None,
        True,
        500,
    )
    assert new_segment.share > 0.99


def test_repair_history_upserts_late_rows_and_is_idempotent(spark, folder):
    first_bucket, second_bucket, third_bucket = (
        to_utc("2022-05-18 10:00") + n * QUARTER_HOUR for n in range(3)
    )
    late_kwargs = dict(loaded_at="2022-05-18 12:00")
    rows = [
        make_action(1, "view", first_bucket),
        make_action(1, "share", first_bucket, **late_kwargs),
        make_action(1, "view", second_bucket),
    ]
    rows += [
        make_action(2, "like", second_bucket, **late_kwargs),
        make_action(1, None, third_bucket, **late_kwargs),
    ]
    feed_df = create_feed_df(spark, rows)
    buckets = Buckets.closed_at(to_utc("2022-05-18 13:00"))
    history_table = feed_history.feed_history_table(spark, folder)
    feed_history.seed_history(feed_df, buckets, history_table)

    expected_metrics = [
        (first_bucket, 1, 1, 0, 0.0),
        (second_bucket, 2, 1, 1, 100.0),
        (third_bucket, 1, 0, 0, None),
    ]
    for change_types in (["unchanged", "updated", "inserted"], ["unchanged"] * 3):
        expected = [
            (*row, change_type)
            for row, change_type in zip(expected_metrics, change_types)
        ]
        assert_rows_equal(
            feed_history.repair_history(feed_df, buckets, history_table), expected
        )
