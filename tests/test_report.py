from datetime import date

from pyspark.sql import functions as F

from feedgauge.operators import audience, kpis, retention
from feedgauge.periods import Days
from feedgauge.plans import running_totals
from feedgauge.plans.daily_report import store_daily_report
from feedgauge.sources.outbox import Outbox
from tests.compare import assert_rows_equal
from tests.rows import (
    MAY_17,
    MAY_18,
    MAY_19,
    make_action,
    to_utc,
    create_feed_df,
    make_message,
    create_messages_df,
    create_two_day_dfs,
)

YESTERDAY = Days.before(MAY_19)

EXPECTED_MESSAGE = """Daily report for 18/5/2022
New users from ads: 0 (-100.0%)
New organic users: 1 (0.0%)
New posts: 2 (+100.0%)
Users who viewed: 2 (0.0%)
Users who liked: 2 (+100.0%)
Users who wrote: 2 (+100.0%)
Views per user: 0.75 (-25.0%)
Likes per user: 0.5 (0.0%)
Messages per user: 0.75 (+50.0%)"""


def test_daily_report_is_stored_once_with_charts(spark, folder):
    feed_df, messages_df = create_two_day_dfs(spark)
    outbox = Outbox(spark, folder)
    kpis_df = store_daily_report(MAY_19, feed_df, messages_df, outbox)
    store_daily_report(MAY_19, feed_df.union(feed_df), messages_df, outbox)

    assert_rows_equal(
        outbox.notices(),
        [("report:2022-05-18", "reports", to_utc("2022-05-19"), EXPECTED_MESSAGE)],
    )
    expected_charts_df = kpis.chart_series(feed_df, messages_df, Days.before(MAY_19, 7))
    assert_rows_equal(
        outbox.report_charts.read([MAY_18]).drop("report_date"), expected_charts_df
    )
    assert_rows_equal(
        kpis_df.filter(F.col("kpi").isin("new_users_ads", "views_per_user")),
        [
            (MAY_18, "new_users_ads", 0.0, 1.0, -100.0),
            (MAY_18, "views_per_user", 0.75, 1.0, -25.0),
        ],
    )


def test_chart_series_from_incremental_tables_matches_full_history(spark, folder):
    feed_df, messages_df = create_two_day_dfs(spark)
    first_seen_table = running_totals.first_seen_table(spark, f"{folder}/users")
    post_totals_table = running_totals.post_totals_table(spark, f"{folder}/posts")
    running_totals.upsert_first_seen(feed_df, first_seen_table)
    running_totals.upsert_post_totals(feed_df, "all", post_totals_table)
    recent_df = feed_df.filter(F.col("time") >= YESTERDAY.start)
    assert_rows_equal(
        kpis.chart_series(
            recent_df,
            messages_df,
            YESTERDAY,
            first_seen_table.read(),
            post_totals_table.read(),
        ),
        kpis.chart_series(feed_df, messages_df, YESTERDAY),
    )


def test_report_includes_all_nine_kpis_for_day_without_activity(spark):
    kpis_df = kpis.daily_kpis(
        create_feed_df(spark, []), create_messages_df(spark, []), YESTERDAY
    )
    formatted_kpis = kpis.format_report(kpis_df, MAY_18).first().figures
    assert formatted_kpis.split("\n") == ["0 (n/a)"] * 6 + ["n/a (n/a)"] * 3


def test_new_users_are_counted_once_per_source(spark):
    feed_rows = [
        make_action(1, "view", "1970-01-01"),
        make_action(1, "view", "2022-05-18"),
        make_action(1, "share", "2022-05-18", source=None),
        make_action(1, "view", "2022-05-18", source="organic"),
        make_action(1, "view", "2022-05-18 01:00", source="organic"),
        make_action(None, "view", "2022-05-18", source="organic"),
    ]
    new_users_df = audience.new_users(create_feed_df(spark, feed_rows), YESTERDAY)
    assert_rows_equal(new_users_df, [(MAY_18, None, 1), (MAY_18, "organic", 1)])


def test_user_activity_includes_users_from_either_log(spark):
    assert_rows_equal(
        audience.user_activity(*create_two_day_dfs(spark), YESTERDAY).drop("day"),
        [(1, 2, 1, 2), (2, 1, 0, 0), (3, 0, 1, 0), (4, 0, 0, 1)],
    )


def test_kpi_changes_are_relative_to_previous_calendar_day(spark):
    feed_rows = [
        make_action(1, "view", str(day), os=None) for day in (MAY_17, MAY_17, MAY_19)
    ]
    kpis_df = kpis.segment_kpis(
        create_feed_df(spark, feed_rows), Days(MAY_18, MAY_19), by=["os"]
    )
    assert_rows_equal(
        kpis_df.filter(F.col("kpi").isin("views", "ctr")),
        [
            (MAY_18, None, "views", 0.0, 2.0, -100.0),
            (MAY_19, None, "views", 1.0, 0.0, None),
            (MAY_18, None, "ctr", None, 0.0, None),
            (MAY_19, None, "ctr", 0.0, None, None),
        ],
    )


def test_cohort_retention_includes_only_users_first_seen_on_cohort_day(spark):
    active_days = {1: [17, 17, 19], 2: [17], 3: [1, 17], 4: [19, 20]}
    feed_rows = [
        make_action(user_id, "view", f"2022-05-{day:02}")
        for user_id in active_days
        for day in active_days[user_id]
    ]
    assert_rows_equal(
        retention.cohort_retention(
            create_feed_df(spark, feed_rows), Days(MAY_17, MAY_19)
        ).drop("source"),
        [
            (MAY_17, 0, 2, 1.0),
            (MAY_17, 1, 0, 0.0),
            (MAY_17, 2, 1, 0.5),
            (MAY_19, 0, 1, 1.0),
        ],
    )


def test_weekly_growth_accounting_uses_both_logs_and_excludes_partial_weeks(spark):
    active_days = {1: [2, 8, 16], 2: [1, 3, 9], 3: [23]}
    feed_rows = [
        make_action(user_id, "view", f"2022-05-{day:02}")
        for user_id in active_days
        for day in active_days[user_id]
    ]
    log_dfs = create_feed_df(spark, feed_rows), create_messages_df(
        spark, [make_message(2, 9, "2022-05-22 23:59")]
    )
    assert_rows_equal(
        retention.weekly_growth_accounting(
            *log_dfs, Days(date(2022, 5, 1), date(2022, 5, 24))
        ),
        [
            (date(2022, 5, 2), 1, 1, 0, 0),
            (date(2022, 5, 9), 0, 1, 0, 1),
            (date(2022, 5, 16), 0, 1, 1, 0),
        ],
    )
