"""DuckDB SQL for the queries in ``databases``."""

from feedgauge.queries.experiments_sql import user_ctr

TEMPLATED_SQL_SOURCE = f"""
    SELECT 'live' AS database_name, * FROM ({user_ctr()})
    UNION ALL SELECT 'frozen', * FROM ({user_ctr("loaded_at < TIMESTAMP '2022-04-11'")})
"""

SUMMARY_DATABASE_ROUND_TRIP = """
    SELECT strftime(event_date, '%Y-%m-%dT%H:%M:%S') AS event_date, count(*) AS row_count,
           count(*) FILTER (gender IS NULL OR os IS NULL OR age IS NULL) AS unknown_rows,
           CAST(sum(views) AS BIGINT) AS views, CAST(sum(likes) AS BIGINT) AS likes,
           CAST(sum(messages_received) AS BIGINT) AS messages_received,
           CAST(sum(messages_sent) AS BIGINT) AS messages_sent,
           CAST(sum(users_received) AS BIGINT) AS users_received,
           CAST(sum(users_sent) AS BIGINT) AS users_sent
    FROM stored_summary GROUP BY ALL
"""
