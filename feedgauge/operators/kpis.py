"""Chart data, KPIs with day-over-day change, and message text for the daily report."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.functions.columns import map_lookup
from feedgauge.functions.events import count_likes, count_views
from feedgauge.functions.ratios import ctr_percent, percent_change
from feedgauge.functions.text import (
    REPORT_DATE,
    count_text,
    decimal_text,
    signed_percent_text,
)
from feedgauge.functions.times import explode_days, utc_date
from feedgauge.operators import audience
from feedgauge.operators.joins import add_group_placeholders
from feedgauge.operators.logs import filter_time_range, filter_known_users
from feedgauge.operators.segments import SEGMENT
from feedgauge.periods import Days

NEW_USERS = "new_users"
NEW_POSTS = "new_posts"
USERS_BY_ACTION = "users_by_action"
ACTIONS_PER_USER = "actions_per_user"


class Kpi(NamedTuple):
    """A KPI definition: its name, source chart panel and series, and display label."""

    name: str
    panel: str
    series: str
    label: str

    @property
    def is_rate(self) -> bool:
        """Whether the KPI is a rate. On days with no activity, rates are null and counts are 0."""
        return self.panel == ACTIONS_PER_USER


REPORT_KPIS = (
    Kpi("new_users_ads", NEW_USERS, "ads", "New users from ads"),
    Kpi("new_users_organic", NEW_USERS, "organic", "New organic users"),
    Kpi("new_posts", NEW_POSTS, "posts", "New posts"),
    Kpi("users_view", USERS_BY_ACTION, "view", "Users who viewed"),
    Kpi("users_like", USERS_BY_ACTION, "like", "Users who liked"),
    Kpi("users_send_message", USERS_BY_ACTION, "send_message", "Users who wrote"),
    Kpi("views_per_user", ACTIONS_PER_USER, "views_per_user", "Views per user"),
    Kpi("likes_per_user", ACTIONS_PER_USER, "likes_per_user", "Likes per user"),
    Kpi(
        "messages_per_user", ACTIONS_PER_USER, "messages_per_user", "Messages per user"
    ),
)


def chart_series(
    feed: DataFrame,
    messages: DataFrame,
    days: Days,
    users_seen: DataFrame | None = None,
    posts_seen: DataFrame | None = None,
) -> DataFrame:
    """Build the report's four charts as one long-format table: ``(panel, day, series, value)``.

    If stored first-seen dates are given for users and posts, the logs are read only for ``days``.
    """

    def make_point(panel: str, series: Column, value_col: str) -> Column:
        value = F.col(value_col).cast("double")
        return F.struct(
            F.lit(panel).alias("panel"), series.alias("series"), value.alias("value")
        )

    def explode_points(daily: DataFrame, *points: Column) -> DataFrame:
        return daily.select("day", F.inline(F.array(*points)))

    activity_points = [
        make_point(kpi.panel, F.lit(kpi.series), kpi.name)
        for kpi in REPORT_KPIS
        if kpi.panel in (USERS_BY_ACTION, ACTIONS_PER_USER)
    ]
    new_users = audience.new_users(feed, days, users_seen)
    new_posts = audience.new_posts(feed, days, posts_seen)
    panels = [
        explode_points(new_users, make_point(NEW_USERS, F.col("source"), "users")),
        explode_points(new_posts, make_point(NEW_POSTS, F.lit("posts"), "posts")),
        explode_points(
            audience.engagement(audience.user_activity(feed, messages, days)),
            *activity_points,
        ),
    ]
    return reduce(DataFrame.unionByName, panels).select(
        "panel", "day", "series", "value"
    )


def day_over_day(
    daily: DataFrame, by: Sequence[str], days: Days, rates: Sequence[str]
) -> DataFrame:
    """Add the ``previous`` day's value and ``change_pct`` to ``(day, *by, kpi, value)`` rows.

    ``daily`` should also cover the day before ``days``. Missing days are filled with null for the
    KPIs in ``rates`` and 0 for the others, so ``previous`` is always the previous calendar day.
    """
    entry = F.when(F.col("day").isNotNull(), F.struct("day", "value"))
    fill_value = F.when(~F.col("kpi").isin(*rates), 0.0)
    value = F.coalesce(F.try_element_at("by_day", "day"), fill_value)
    previous = F.lag("value").over(Window.partitionBy(*by, "kpi").orderBy("day"))
    return (
        daily.groupBy(*by, "kpi")
        .agg(F.map_from_entries(F.collect_list(entry)).alias("by_day"))
        .withColumn("day", explode_days(days.with_earlier(1)))
        .select("day", *by, "kpi", value.alias("value"))
        .withColumn("previous", previous)
        .filter(F.col("day") >= days.first)
        .withColumn("change_pct", percent_change("value", "previous"))
    )


def kpi_changes(
    charts: DataFrame, days: Days, kpis: Sequence[Kpi] = REPORT_KPIS
) -> DataFrame:
    """Compute daily KPI values and changes from ``chart_series`` output starting a day earlier."""
    kpi_names = {f"{kpi.panel}/{kpi.series}": kpi.name for kpi in kpis}
    with_kpi = charts.withColumn(
        "kpi", map_lookup(kpi_names, F.concat("panel", F.lit("/"), "series"))
    )
    daily = add_group_placeholders(
        with_kpi.dropna(subset="kpi"), "kpi", kpi_names.values()
    )
    return day_over_day(
        daily, [], days, rates=[kpi.name for kpi in kpis if kpi.is_rate]
    )


def daily_kpis(feed: DataFrame, messages: DataFrame, days: Days) -> DataFrame:
    """Compute the report's nine KPIs for each day, with day-over-day change."""
    return kpi_changes(chart_series(feed, messages, days.with_earlier(1)), days)


def segment_kpis(feed: DataFrame, days: Days, by: Sequence[str] = SEGMENT) -> DataFrame:
    """Compute feed users, views, likes and CTR per segment and day, with day-over-day change."""
    daily = (
        filter_known_users(filter_time_range(feed, days.with_earlier(1)))
        .groupBy(utc_date("time").alias("day"), *by)
        .agg(F.count_distinct("user_id").alias("users"), count_views(), count_likes())
        .withColumn("ctr", ctr_percent())
        .unpivot(["day", *by], ["users", "views", "likes", "ctr"], "kpi", "value")
    )
    return day_over_day(daily, by, days, rates=["ctr"])


def format_report(
    changes: DataFrame,
    day: date,
    kpis: Sequence[Kpi] = REPORT_KPIS,
    title: str = "Daily report for",
) -> DataFrame:
    """Format one day of ``kpi_changes`` as a message: ``(report_date, figures, text)``.

    ``figures`` has a line like ``41 (+2.5%)`` per KPI; ``text`` adds the title and the labels.
    """
    is_rate = F.col("kpi").isin([kpi.name for kpi in kpis if kpi.is_rate])
    value_text = F.when(is_rate, decimal_text("value")).otherwise(count_text("value"))
    figure = F.format_string("%s (%s)", value_text, signed_percent_text("change_pct"))
    label = map_lookup({kpi.name: kpi.label for kpi in kpis}, "kpi")
    entry = F.struct(
        map_lookup({kpi.name: position for position, kpi in enumerate(kpis)}, "kpi"),
        figure.alias("figure"),
        F.concat_ws(": ", label, figure).alias("line"),
    )
    entries = F.sort_array(F.collect_list(entry)).alias("entries")
    report = changes.filter(F.col("day") == day).agg(entries)
    report_date = F.date_format(F.lit(day), REPORT_DATE)
    return report.select(
        report_date.alias("report_date"),
        F.concat_ws("\n", "entries.figure").alias("figures"),
        F.concat_ws(
            "\n", F.concat(F.lit(f"{title} "), report_date), "entries.line"
        ).alias("text"),
    )
