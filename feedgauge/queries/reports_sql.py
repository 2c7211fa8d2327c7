"""DuckDB SQL for the queries in ``reports``."""

from feedgauge.queries.snapshot_sql import (
    FEED,
    LAST_WEEK_FILTER,
    LIKES,
    MESSAGES,
    VIEWS,
    date_spine,
)


def _user_days(condition: str) -> str:
    return f"""
        SELECT day, user_id, coalesce(views, 0) AS views, coalesce(likes, 0) AS likes,
               coalesce(messages, 0) AS messages
        FROM (SELECT day, user_id, {VIEWS} AS views, {LIKES} AS likes FROM {FEED} GROUP BY ALL)
        FULL JOIN (SELECT day, user_id, count(*) AS messages FROM {MESSAGES} GROUP BY ALL)
            USING (day, user_id)
        WHERE user_id IS NOT NULL AND {condition}
    """


def new_users(condition: str) -> str:
    """Build SQL that counts new users per day and source, filtered by ``condition``."""
    return f"""
        SELECT day, source, count(*) AS users
        FROM (SELECT source, min(day) AS day FROM {FEED}
              WHERE user_id IS NOT NULL GROUP BY user_id, source)
        WHERE {condition} GROUP BY ALL
    """


def _new_posts(condition: str) -> str:
    return f"""
        SELECT day, count(*) AS posts
        FROM (SELECT min(day) AS day FROM {FEED} WHERE post_id IS NOT NULL GROUP BY post_id)
        WHERE {condition} GROUP BY ALL
    """


def engagement(condition: str) -> str:
    """Build SQL for daily active users and engagement metrics, filtered by ``condition``."""
    return f"""
        SELECT day, count(*) AS active_users, count(*) FILTER (views > 0) AS users_view,
               count(*) FILTER (likes > 0) AS users_like,
               count(*) FILTER (messages > 0) AS users_send_message,
               sum(views) / count(*) AS views_per_user, sum(likes) / count(*) AS likes_per_user,
               sum(messages) / count(*) AS messages_per_user
        FROM ({_user_days(condition)}) GROUP BY day
    """


USER_DAY_ACTIVITY = _user_days(LAST_WEEK_FILTER)
NEW_USERS_BY_SOURCE = new_users(LAST_WEEK_FILTER)
NEW_POSTS_PER_DAY = _new_posts(LAST_WEEK_FILTER)
DAILY_ENGAGEMENT = engagement(LAST_WEEK_FILTER)

REPORT_CHART_SERIES = f"""
    WITH daily AS ({DAILY_ENGAGEMENT})
    SELECT 'new_users' AS panel, day, source AS series, CAST(users AS DOUBLE) AS value
    FROM ({NEW_USERS_BY_SOURCE})
    UNION ALL SELECT 'new_posts', day, 'posts', posts FROM ({NEW_POSTS_PER_DAY})
    UNION ALL SELECT 'users_by_action', day, unnest(['view', 'like', 'send_message']),
                     unnest([users_view, users_like, users_send_message]) FROM daily
    UNION ALL SELECT 'actions_per_user', day,
                     unnest(['views_per_user', 'likes_per_user', 'messages_per_user']),
                     unnest([views_per_user, likes_per_user, messages_per_user]) FROM daily
"""

_KPIS = {
    "new_users_ads": "coalesce(ads.users, 0)",
    "new_users_organic": "coalesce(organic.users, 0)",
    "new_posts": "coalesce(posts, 0)",
    "users_view": "coalesce(users_view, 0)",
    "users_like": "coalesce(users_like, 0)",
    "users_send_message": "coalesce(users_send_message, 0)",
    "views_per_user": "views_per_user",
    "likes_per_user": "likes_per_user",
    "messages_per_user": "messages_per_user",
}


def _changes(values_sql: str, partition_by: str, start_date: str) -> str:
    return f"""
        SELECT *, lag(value) OVER (PARTITION BY {partition_by} ORDER BY day) AS previous,
               100 * (value / nullif(previous, 0) - 1) AS change_pct
        FROM ({values_sql}) QUALIFY day >= DATE '{start_date}'
    """


_KPI_VALUES = f"""
    SELECT day, unnest({list(_KPIS)}) AS kpi, unnest([{", ".join(_KPIS.values())}]) AS value
    FROM {date_spine("2022-03-13", "2022-04-19")}
    LEFT JOIN ({new_users("source = 'ads'")}) AS ads USING (day)
    LEFT JOIN ({new_users("source = 'organic'")}) AS organic USING (day)
    LEFT JOIN ({_new_posts("true")}) USING (day)
    LEFT JOIN ({engagement("true")}) USING (day)
"""

KPI_HISTORY = _changes(_KPI_VALUES, "kpi", "2022-03-14")
DAILY_KPI_REPORT = _changes(_KPI_VALUES, "kpi", "2022-04-19")

_LABELS = [
    "New users from ads",
    "New organic users",
    "New posts",
    "Users who viewed",
    "Users who liked",
    "Users who wrote",
    "Views per user",
    "Likes per user",
    "Messages per user",
]

REPORT_MESSAGE = f"""
    WITH entries AS (
        SELECT list_position({list(_KPIS)}, kpi) AS position,
               round_even(change_pct * 100, 0) / 100 AS change,
               CASE WHEN position <= 6 THEN CAST(CAST(value AS BIGINT) AS VARCHAR)
                    ELSE CAST(round_even(value * 100, 0) / 100 AS VARCHAR) END AS shown,
               CASE WHEN change > 0 THEN '+' || change || '%' WHEN change = 0 THEN '0.0%'
                    ELSE change || '%' END AS signed,
               coalesce(shown, 'n/a') || ' (' || coalesce(signed, 'n/a') || ')' AS entry
        FROM ({DAILY_KPI_REPORT})
    )
    SELECT '19/4/2022' AS report_date, string_agg(entry, chr(10) ORDER BY position) AS figures,
           'Daily report for 19/4/2022' || chr(10)
           || string_agg({_LABELS}[position] || ': ' || entry, chr(10) ORDER BY position) AS text
    FROM entries
"""

_SEGMENT_VALUES = f"""
    WITH kept AS (
        SELECT * FROM {FEED}
        WHERE user_id IS NOT NULL AND day BETWEEN DATE '2022-04-12' AND DATE '2022-04-19'
    ),
    every_day AS (
        SELECT DISTINCT gender, os, age,
               DATE '2022-04-12' + CAST(unnest(range(8)) AS INTEGER) AS day
        FROM kept
    ),
    daily AS (
        SELECT day, gender, os, age, count(DISTINCT user_id) AS users, {VIEWS} AS views,
               {LIKES} AS likes
        FROM (SELECT * FROM kept UNION ALL BY NAME SELECT * FROM every_day) GROUP BY ALL
    )
    SELECT day, gender, os, age, unnest(['users', 'views', 'likes', 'ctr']) AS kpi,
           unnest([users, views, likes, 100 * likes / nullif(views, 0)]) AS value
    FROM daily
"""

SEGMENT_KPI_CHANGES = _changes(_SEGMENT_VALUES, "gender, os, age, kpi", "2022-04-13")

NEW_USER_RETENTION = f"""
    WITH visits AS (
        SELECT source, min(day) AS first_day, unnest(list(DISTINCT day)) AS visit
        FROM {FEED} WHERE user_id IS NOT NULL GROUP BY user_id, source
    )
    SELECT cohorts.day AS first_day, cohorts.source,
           CAST(days.day - cohorts.day AS INTEGER) AS days_later,
           count(visit) AS users, count(visit) / max(cohorts.users) AS share
    FROM ({new_users("day >= DATE '2022-03-14'")}) AS cohorts
    JOIN {date_spine("2022-03-14", "2022-04-19")} AS days ON days.day >= cohorts.day
    LEFT JOIN visits ON visits.first_day = cohorts.day AND visit = days.day
                    AND visits.source IS NOT DISTINCT FROM cohorts.source
    GROUP BY ALL
"""

WEEKLY_AUDIENCE_FLOW = f"""
    WITH users AS (
        SELECT list(CAST(date_trunc('week', day) AS DATE)) AS weeks,
               DATE '2022-03-14' + CAST(unnest(range(0, 35, 7)) AS INTEGER) AS week
        FROM ({_user_days("true")}) GROUP BY user_id
    )
    SELECT week, count(*) FILTER (NOT known) AS new,
           count(*) FILTER (is_active AND was_active) AS retained,
           count(*) FILTER (known AND NOT was_active) AS returned,
           count(*) FILTER (NOT is_active) AS lapsed
    FROM (SELECT week, week IN weeks AS is_active, week - 7 IN weeks AS was_active,
                 list_min(weeks) < week AS known FROM users)
    WHERE is_active OR was_active GROUP BY week
"""

# The exact counts that ``approx_weekly_users`` estimates.
EXACT_WEEKLY_USERS = f"""
    WITH active AS (
        SELECT DISTINCT 'feed' AS log, day AS seen, user_id FROM {FEED}
        UNION ALL SELECT DISTINCT 'messages', day, user_id FROM {MESSAGES}
    )
    SELECT day, unnest(['feed', 'messages', 'either']) AS audience,
           unnest([count(DISTINCT user_id) FILTER (log = 'feed'),
                   count(DISTINCT user_id) FILTER (log = 'messages'),
                   count(DISTINCT user_id)]) AS users
    FROM {date_spine("2022-03-20", "2022-04-19")} LEFT JOIN active ON seen BETWEEN day - 6 AND day
    GROUP BY day
"""
