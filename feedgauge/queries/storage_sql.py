"""DuckDB SQL for the queries in ``storage``."""

from feedgauge.queries.snapshot_sql import (
    BEFORE_NIGHTLY_LOAD_FILTER,
    FEED,
    LIKES,
    MESSAGES,
    VIEWS,
)

OUTBOX_APPEND_ONCE = """
    SELECT notice_key, channel, make_timestamp(epoch_us(ts)) AS ts, text FROM (
        SELECT * FROM stored_outbox
        UNION ALL BY NAME
        SELECT * FROM notice_queue ANTI JOIN stored_outbox USING (notice_key)
        WHERE notice_key IS NOT NULL AND channel IS NOT NULL AND text IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY notice_key ORDER BY ts, channel, text) = 1
    )
"""

_FIELD_TYPES = {
    "user_id": "BIGINT",
    "post_id": "BIGINT",
    "action": "VARCHAR",
    "time": "TIMESTAMP",
    "gender": "INTEGER",
    "age": "INTEGER",
    "os": "VARCHAR",
    "source": "VARCHAR",
    "exp_group": "INTEGER",
}


def parsed_lines(lines_table: str) -> str:
    """Build SQL that parses each export line in a table into a status and typed values."""
    indexed_fields = list(enumerate(_FIELD_TYPES.items(), start=1))
    integer_checks = " AND ".join(
        rf"""(f[{i}] = '\N' OR (regexp_full_match(f[{i}], '-?[0-9]+')
                                AND TRY_CAST(f[{i}] AS {sql_type}) IS NOT NULL))"""
        for i, (_, sql_type) in indexed_fields
        if "INT" in sql_type
    )
    value_exprs = ", ".join(
        rf"CASE WHEN status = 'ok' THEN TRY_CAST(nullif(f[{i}], '\N') AS {sql_type}) END AS {name}"
        for i, (name, sql_type) in indexed_fields
    )
    return f"""
        SELECT line_id, file_name, status, {value_exprs} FROM (
            SELECT *, CASE
                WHEN coalesce(line, '') = '' THEN 'blank'
                WHEN f = {list(_FIELD_TYPES)} THEN 'header'
                WHEN len(f) <> 9 THEN 'bad_shape'
                WHEN {integer_checks} AND f[4] NOT LIKE '0000%' AND length(f[4]) = 19
                 AND strftime(TRY_CAST(f[4] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = f[4] THEN 'ok'
                ELSE 'bad_value' END AS status
            FROM (SELECT *, string_split(line, chr(9)) AS f FROM {lines_table})
        )
    """


FEED_EXPORT_INGEST = (
    f"SELECT * EXCLUDE (file_name) FROM ({parsed_lines('feed_export_lines')})"
)

EVENT_LOGS_BY_DAY = f"""
    SELECT log, day AS event_date, count(*) AS row_count, count(DISTINCT user_id) AS users,
           min(time) AS first_time, max(time) AS last_time
    FROM (SELECT 'feed' AS log, day, user_id, time FROM {FEED}
          UNION ALL SELECT 'messages', day, user_id, time FROM {MESSAGES})
    GROUP BY ALL
"""

FEED_COLUMN_COUNTS = """
    SELECT exp_group, count(*) AS row_count, count(user_id) AS n_user_id,
           count(post_id) AS n_post_id, count(action) AS n_action, count(time) AS n_time,
           count(gender) AS n_gender, count(age) AS n_age, count(os) AS n_os,
           count(source) AS n_source, count(loaded_at) AS n_loaded_at
    FROM feed_actions GROUP BY exp_group
"""


def _audit(
    log_name: str,
    table: str,
    target_col: str,
    unknown_action_expr: str,
    dedup_cols: str,
) -> str:
    return f"""
        SELECT '{log_name}' AS log, day AS event_date, count(*) AS row_count,
               count(*) - count(user_id) AS no_user, count(*) - count({target_col}) AS no_target,
               {unknown_action_expr} AS unknown_action, count(*) - count(DISTINCT row({dedup_cols})) AS repeats,
               count(*) FILTER (NOT {BEFORE_NIGHTLY_LOAD_FILTER}) AS late,
               count(*) FILTER (time > loaded_at) AS ahead
        FROM {table} GROUP BY day
    """


EVENT_LOG_AUDIT = " UNION ALL ".join(
    [
        _audit(
            "feed",
            FEED,
            "post_id",
            f"count(*) - {VIEWS} - {LIKES}",
            ", ".join(_FIELD_TYPES),
        ),
        _audit("messages", MESSAGES, "receiver_id", "0", "user_id, receiver_id, time"),
    ]
)

FEED_FIRST_ROWS = f"""
    SELECT CAST(row_number() OVER (ORDER BY time, user_id NULLS LAST, post_id NULLS LAST,
                                            action NULLS LAST) AS INTEGER) AS position,
           time, user_id, post_id, action
    FROM {FEED} QUALIFY position <= 5
"""

LATEST_USER_ACTIONS = f"""
    SELECT user_id,
           CAST(row_number() OVER (PARTITION BY user_id ORDER BY time DESC, post_id DESC NULLS LAST,
                                   action DESC NULLS LAST) AS INTEGER) AS position,
           time, post_id, action
    FROM {FEED} WHERE user_id IS NOT NULL QUALIFY position <= 2
"""

USER_FIRST_SEEN_UPSERT = f"""
    SELECT user_id, source, min(time) AS first_time, min(day) AS first_day
    FROM {FEED} WHERE user_id IS NOT NULL GROUP BY ALL
"""

POST_TOTALS_UPSERT = f"""
    SELECT post_id, min(time) AS first_time, {VIEWS} AS views, {LIKES} AS likes,
           {LIKES} / nullif({VIEWS}, 0) AS ctr
    FROM {FEED} WHERE post_id IS NOT NULL GROUP BY post_id
"""
