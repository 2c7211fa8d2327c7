"""DuckDB SQL for the final result of each query in ``streams``, after all input is processed."""

from feedgauge.queries import monitoring_sql, reports_sql, summaries_sql
from feedgauge.queries.experiments_sql import EXPERIMENT_USER_CTR
from feedgauge.queries.snapshot_sql import FEED, ON_TIME_FILTER
from feedgauge.queries.storage_sql import OUTBOX_APPEND_ONCE

STREAM_FEED_METRICS = monitoring_sql.feed_buckets("true")
STREAM_SEGMENT_SUMMARY = summaries_sql.segment_summary("true")
STREAM_NEW_USERS = reports_sql.new_users("true")
STREAM_DAILY_ENGAGEMENT = reports_sql.engagement("true")

_LAST_CLOSED_BUCKET_CUTOFF = f"""(
    SELECT max(time) - INTERVAL 20 MINUTE FROM {FEED} WHERE user_id IS NOT NULL AND {ON_TIME_FILTER}
)"""

STREAM_CLOSED_BUCKETS = monitoring_sql.feed_buckets(
    f"{ON_TIME_FILTER} AND ts <= {_LAST_CLOSED_BUCKET_CUTOFF}"
)

_CLOSED_POINTS = monitoring_sql.unpivot_metrics(
    STREAM_CLOSED_BUCKETS, monitoring_sql.FEED_METRICS
)
_MONITORED_BUCKETS = f"""
    SELECT unnest(generate_series(TIMESTAMP '2022-04-20', {_LAST_CLOSED_BUCKET_CUTOFF}, INTERVAL 15 MINUTE))
           AS cut
"""

STREAM_ANOMALY_ALERTS = f"""
    {monitoring_sql.model(_CLOSED_POINTS, _MONITORED_BUCKETS)}
    SELECT name AS metric, ts, value, prediction FROM verdicts WHERE is_alert
"""

STREAM_METRIC_HISTORY = """
    SELECT metric, time_bucket(INTERVAL 15 MINUTE, make_timestamp(epoch_us(ts))) AS ts,
           max(value) AS value
    FROM metric_readings WHERE isfinite(value) GROUP BY 1, 2
"""

STREAM_EXPERIMENT_CTR = f"""
    SELECT exp_group, count(*) AS users, count(ctr) AS users_with_ctr,
           CAST(sum(likes) AS BIGINT) AS likes, CAST(sum(views) AS BIGINT) AS views,
           sum(likes) / nullif(sum(views), 0) AS pooled_ctr, avg(ctr) AS mean_ctr
    FROM ({EXPERIMENT_USER_CTR}) GROUP BY exp_group
"""

# All of a snapshot's requests arrive in one micro-batch, so deduplication keeps the earliest per key.
STREAM_OUTBOX = f"""
    SELECT notice_key, notice_key NOT IN (SELECT notice_key FROM stored_outbox) AS is_new,
           channel, ts, text
    FROM ({OUTBOX_APPEND_ONCE})
"""
