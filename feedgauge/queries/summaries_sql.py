"""DuckDB SQL for the queries in ``summaries``."""

from feedgauge.queries.snapshot_sql import (
    BEFORE_NIGHTLY_LOAD_FILTER,
    FEED,
    COMPLETE_DAYS_FILTER,
    LIKES,
    MESSAGES,
    VIEWS,
    YESTERDAY_FILTER,
)

_MEASURES = (
    "views",
    "likes",
    "messages_received",
    "messages_sent",
    "users_received",
    "users_sent",
)


def _format_measures(template: str) -> str:
    return ", ".join(
        f"{template.format(measure)} AS {measure}" for measure in _MEASURES
    )


def _user_feed(condition: str) -> str:
    return f"""
        SELECT day AS event_date, user_id, gender, age, os, {LIKES} AS likes, {VIEWS} AS views
        FROM {FEED} WHERE user_id IS NOT NULL AND {condition} GROUP BY ALL
    """


def _user_messaging(condition: str, join_type: str) -> str:
    return f"""
        WITH kept AS (SELECT * FROM {MESSAGES} WHERE user_id IS NOT NULL AND {condition}),
        sent AS (
            SELECT day, user_id, count(receiver_id) AS n, count(DISTINCT receiver_id) AS partners
            FROM kept GROUP BY ALL
        ),
        received AS (
            SELECT day, receiver_id AS user_id, count(*) AS n,
                   count(DISTINCT kept.user_id) AS partners
            FROM kept WHERE receiver_id IS NOT NULL GROUP BY day, receiver_id
        )
        SELECT day AS event_date, user_id,
               coalesce(sent.n, 0) AS messages_sent, coalesce(sent.partners, 0) AS users_sent,
               coalesce(received.n, 0) AS messages_received,
               coalesce(received.partners, 0) AS users_received
        FROM sent {join_type} JOIN received USING (day, user_id)
    """


def segment_summary(condition: str, receivers_join_type: str = "LEFT") -> str:
    """Build the segment summary SQL for the log rows that match ``condition``."""
    return f"""
        SELECT event_date, CAST(gender AS VARCHAR) AS gender, os, age,
               {_format_measures("CAST(coalesce(sum({}), 0) AS BIGINT)")}
        FROM ({_user_feed(condition)})
        LEFT JOIN ({_user_messaging(condition, receivers_join_type)}) USING (event_date, user_id)
        GROUP BY ALL
    """


DAILY_USER_FEED = _user_feed(YESTERDAY_FILTER)
DAILY_USER_MESSAGING = _user_messaging(YESTERDAY_FILTER, "LEFT")
MESSAGING_DEGREES_BY_DAY = _user_messaging("receiver_id IS NOT NULL", "FULL")
DAILY_SEGMENT_ETL = segment_summary(YESTERDAY_FILTER)
SEGMENT_SUMMARY_WITH_RECEIVERS = segment_summary(YESTERDAY_FILTER, "FULL")
SEGMENT_SUMMARY_BACKFILL = segment_summary(COMPLETE_DAYS_FILTER)

SEGMENT_SUMMARY_MERGE = f"""
    SELECT * FROM stored_summary WHERE event_date NOT BETWEEN '2022-04-17' AND '2022-04-19'
    UNION ALL {segment_summary("day BETWEEN '2022-04-17' AND '2022-04-19'")}
"""

_MISSING_DAYS_FILTER = (
    f"{COMPLETE_DAYS_FILTER} AND day NOT IN (SELECT event_date FROM stored_summary)"
)
SEGMENT_SUMMARY_CATCH_UP = f"""
    SELECT * FROM stored_summary UNION ALL {segment_summary(_MISSING_DAYS_FILTER)}
"""

SEGMENT_SUMMARY_DEDUPE = f"""
    SELECT event_date, gender, os, age, {_format_measures("max({})")}, count(*) AS copies
    FROM stored_summary GROUP BY ALL
"""

SEGMENT_SUMMARY_RESTATEMENT = f"""
    SELECT * FROM (
        SELECT whole.event_date, whole.gender, whole.os, whole.age,
               {_format_measures("whole.{0} - coalesce(early.{0}, 0)")},
               early.event_date IS NULL AS is_new
        FROM ({SEGMENT_SUMMARY_BACKFILL}) AS whole
        LEFT JOIN ({segment_summary(COMPLETE_DAYS_FILTER + " AND " + BEFORE_NIGHTLY_LOAD_FILTER)}) AS early
          ON whole.event_date = early.event_date
         AND whole.gender IS NOT DISTINCT FROM early.gender
         AND whole.os IS NOT DISTINCT FROM early.os
         AND whole.age IS NOT DISTINCT FROM early.age
    )
    WHERE is_new OR {" OR ".join(measure + " <> 0" for measure in _MEASURES)}
"""
