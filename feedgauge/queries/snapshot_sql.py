"""DuckDB SQL fragments for the snapshot's event logs, using timezone-naive UTC timestamps."""


def _event_log_subquery(table: str) -> str:
    return f"""(
        SELECT *, CAST(time AS DATE) AS day, time_bucket(INTERVAL 15 MINUTE, time) AS ts
        FROM (
            SELECT * REPLACE (make_timestamp(epoch_us(time)) AS time,
                              make_timestamp(epoch_us(loaded_at)) AS loaded_at)
            FROM {table}
        )
    )"""


FEED = _event_log_subquery("feed_actions")
MESSAGES = _event_log_subquery("message_actions")

VIEWS = "count(*) FILTER (action = 'view')"
LIKES = "count(*) FILTER (action = 'like')"

YESTERDAY_FILTER = "day = DATE '2022-04-19'"
LAST_WEEK_FILTER = "day BETWEEN DATE '2022-04-13' AND DATE '2022-04-19'"
COMPLETE_DAYS_FILTER = "day BETWEEN DATE '2022-03-14' AND DATE '2022-04-19'"
CLOSED_BUCKETS_FILTER = (
    "ts >= TIMESTAMP '2022-03-21' AND ts < TIMESTAMP '2022-04-20 18:00:00'"
)
ON_TIME_FILTER = "time <= loaded_at AND loaded_at < ts + INTERVAL 20 MINUTE"
BEFORE_NIGHTLY_LOAD_FILTER = "loaded_at < day + INTERVAL 29 HOUR"


def date_spine(start_date: str, end_date: str) -> str:
    """Build a subquery with one row per ``day`` from ``start_date`` to ``end_date``, inclusive."""
    return f"""(
        SELECT CAST(moment AS DATE) AS day
        FROM generate_series(DATE '{start_date}', DATE '{end_date}', INTERVAL 1 DAY) AS days(moment)
    )"""
