"""DuckDB SQL for the queries in ``monitoring``.

A ``points`` relation has the columns ``name``, ``ts``, ``value`` and ``idle`` (the default value
for a missing bucket). The model is refitted for each series and ``cut``, the training cutoff
bucket (inclusive).
"""

from feedgauge.queries.snapshot_sql import (
    CLOSED_BUCKETS_FILTER,
    FEED,
    LIKES,
    MESSAGES,
    ON_TIME_FILTER,
    VIEWS,
)

_LAST_BUCKET = "SELECT TIMESTAMP '2022-04-20 17:45:00' AS cut"


def feed_buckets(condition: str, keys: str = "") -> str:
    """Build SQL that aggregates feed metrics per bucket.

    ``keys`` lists additional grouping columns, each followed by a comma.
    """
    return f"""
        SELECT {keys} ts, count(DISTINCT user_id) AS users, {VIEWS} AS views, {LIKES} AS likes,
               100 * {LIKES} / nullif({VIEWS}, 0) AS ctr
        FROM {FEED} WHERE user_id IS NOT NULL AND {condition} GROUP BY {keys} ts
    """


def unpivot_metrics(wide_sql: str, metrics: str, name_expr: str = "metric") -> str:
    """Build SQL that unpivots the given metric columns into the long ``points`` format."""
    return f"""
        SELECT {name_expr} AS name, ts, value, CASE WHEN metric <> 'ctr' THEN 0 END AS idle
        FROM (SELECT *, unnest({metrics.split(", ")}) AS metric,
                     CAST(unnest([{metrics}]) AS DOUBLE) AS value
              FROM ({wide_sql}))
    """


_READINGS = """
    SELECT metric AS name, time_bucket(INTERVAL 15 MINUTE, make_timestamp(epoch_us(ts))) AS ts,
           max(value) AS value, CAST(NULL AS DOUBLE) AS idle
    FROM metric_readings WHERE isfinite(value) GROUP BY 1, 2
"""


def model(
    points_sql: str, cutoffs_sql: str = _LAST_BUCKET, width_days_back: int = 1
) -> str:
    """Build the seasonal model CTEs, including ``filled``, ``parts``, ``band`` and ``verdicts``."""
    return f"""
        WITH points AS ({points_sql}),
        spine AS (
            SELECT name, cut, idle, unnest(generate_series(first_ts, cut, INTERVAL 15 MINUTE)) AS ts
            FROM (SELECT name, idle, min(ts) AS first_ts FROM points
                  WHERE value > 0 AND ts >= TIMESTAMP '2022-03-21' GROUP BY ALL)
            JOIN ({cutoffs_sql}) ON first_ts <= cut
        ),
        filled AS (
            SELECT name, cut, ts, strftime(ts, '%H:%M') AS hm,
                   coalesce(points.value, spine.idle) AS value,
                   last_value(CASE WHEN points.value > 0 THEN points.value END IGNORE NULLS)
                       OVER (PARTITION BY name, cut ORDER BY ts) AS filled
            FROM spine LEFT JOIN points USING (name, ts)
        ),
        trended AS (
            SELECT *, CASE WHEN count(*) OVER (w ROWS BETWEEN 48 PRECEDING AND 48 FOLLOWING) = 97
                      THEN (avg(filled) OVER (w ROWS BETWEEN 48 PRECEDING AND 47 FOLLOWING)
                            + avg(filled) OVER (w ROWS BETWEEN 47 PRECEDING AND 48 FOLLOWING)) / 2
                      END AS trend
            FROM filled WINDOW w AS (PARTITION BY name, cut ORDER BY ts)
            QUALIFY count(*) OVER (PARTITION BY name, cut) >= 192
        ),
        factors AS (
            SELECT name, cut, hm, mean / avg(mean) OVER (PARTITION BY name, cut) AS seasonal
            FROM (SELECT name, cut, hm, avg(filled / trend) AS mean FROM trended GROUP BY ALL)
        ),
        parts AS (
            SELECT *, filled / (trend * seasonal) AS resid
            FROM trended JOIN factors USING (name, cut, hm)
        ),
        levels AS (
            SELECT name, cut,
                   coalesce(avg(trend) FILTER (ts::DATE = cut::DATE), arg_max(trend, ts)) AS level,
                   (quantile_cont(resid, 0.9) - quantile_cont(resid, 0.1))
                   * avg(trend) FILTER (ts::DATE = cut::DATE - {width_days_back}) AS half_width
            FROM parts GROUP BY ALL
        ),
        band AS (
            SELECT *, seasonal * level AS prediction,
                   prediction - half_width AS low, prediction + half_width AS high
            FROM factors JOIN levels USING (name, cut)
        ),
        checked AS (
            SELECT *, value NOT BETWEEN low - 1e-9 AND high + 1e-9 AS outside
            FROM filled LEFT JOIN band USING (name, cut, hm) WHERE ts > cut - INTERVAL 1 DAY
        ),
        verdicts AS (
            SELECT *, 100 * (value / prediction - 1) AS deviation_pct,
                   coalesce(outside AND NOT lag(outside) OVER (PARTITION BY name, cut ORDER BY ts),
                            false) AS is_alert
            FROM checked QUALIFY ts = cut
        )
    """


FEED_METRICS = "users, views, likes, ctr"
_FEED_BUCKETS = feed_buckets(CLOSED_BUCKETS_FILTER)

FEED_METRIC_SERIES = f"""
    SELECT ts, ts::DATE AS date, strftime(ts, '%H:%M') AS hm, {FEED_METRICS} FROM ({_FEED_BUCKETS})
"""

# The exact counts that ``approx_bucket_users`` estimates.
EXACT_BUCKET_USERS = f"""
    SELECT ts, count(*) AS actions, count(DISTINCT user_id) AS users
    FROM {FEED} WHERE user_id IS NOT NULL AND {CLOSED_BUCKETS_FILTER} GROUP BY ts
"""


def _log_anomaly_checks(wide_sql: str, metrics: str) -> str:
    return f"""
        {model(unpivot_metrics(wide_sql, metrics))}
        SELECT name AS metric, ts,
               coalesce(points.value, CASE WHEN name <> 'ctr' THEN 0 END) AS value,
               prediction, low, high, deviation_pct, coalesce(is_alert, false) AS is_alert
        FROM (SELECT unnest({metrics.split(", ")}) AS name, cut AS ts FROM ({_LAST_BUCKET}))
        LEFT JOIN points USING (name, ts) LEFT JOIN verdicts USING (name, ts)
    """


FEED_ANOMALY_ALERTS = _log_anomaly_checks(_FEED_BUCKETS, FEED_METRICS)

FEED_ALERT_NOTICES = f"""
    SELECT 'alert:feed:' || strftime(ts, '%Y-%m-%dT%H:%M:') || metric AS notice_key,
           'alerts' AS channel, ts,
           concat('Metric ', metric, ':', chr(10), 'Current value: ',
                  CASE WHEN value = floor(value) THEN CAST(CAST(value AS BIGINT) AS VARCHAR)
                       ELSE CAST(round_even(value * 100, 0) / 100 AS VARCHAR) END,
                  chr(10), 'Deviation from forecast: ', CASE WHEN change > 0 THEN '+' END,
                  change + 0, '%') AS text
    FROM (SELECT *, round_even(deviation_pct * 100, 0) / 100 AS change FROM ({FEED_ANOMALY_ALERTS}))
    WHERE is_alert
"""

_DIMENSION_BUCKETS = " UNION ALL ".join(
    f"""SELECT '{dimension}' AS dimension, CAST({dimension} AS VARCHAR) AS segment, ts, views, likes
        FROM ({feed_buckets(CLOSED_BUCKETS_FILTER, dimension + ",")})"""
    for dimension in ("gender", "os", "source")
)
_DIMENSION_NAME = "struct_pack(dimension, segment, metric)"

FEED_DEVIATION_BY_SEGMENT = f"""
    {model(unpivot_metrics(_DIMENSION_BUCKETS, "views, likes", _DIMENSION_NAME))}
    SELECT name.dimension, name.segment, name.metric, value, prediction,
           prediction IS NULL AS is_new, value - coalesce(prediction, 0) AS excess,
           excess / nullif(sum(abs(excess)) OVER (PARTITION BY name.dimension, name.metric), 0)
               AS share
    FROM verdicts
"""

_MESSENGER_BUCKETS = f"""
    SELECT ts, count(*) AS messages, count(DISTINCT user_id) AS senders,
           count(DISTINCT receiver_id) AS receivers
    FROM {MESSAGES} WHERE user_id IS NOT NULL GROUP BY ts
"""

MESSENGER_ANOMALY_ALERTS = f"""
    SELECT * EXCLUDE (ts, deviation_pct)
    FROM ({_log_anomaly_checks(_MESSENGER_BUCKETS, "messages, senders, receivers")})
"""

_SEGMENT_POINTS = unpivot_metrics(
    feed_buckets(CLOSED_BUCKETS_FILTER, "os, source,"),
    FEED_METRICS,
    "struct_pack(os, source, metric)",
)

SEGMENT_ANOMALY_ALERTS = f"""
    {model(_SEGMENT_POINTS)}
    SELECT name.os, name.source, name.metric, value, prediction, low, high, is_alert
    FROM verdicts WHERE prediction IS NOT NULL
"""

ALERT_CHART_SERIES = f"""
    {model(unpivot_metrics(_FEED_BUCKETS, FEED_METRICS))}
    SELECT name AS metric, hm, prediction, low, high, value
    FROM band LEFT JOIN (SELECT * FROM filled WHERE ts::DATE = cut::DATE) USING (name, hm)
"""

LOG_OUTAGE_GAPS = f"""
    WITH silent AS (
        SELECT unnest(['feed', 'messages']) AS log, ts
        FROM range(TIMESTAMP '2022-03-21', TIMESTAMP '2022-04-20 18:00:00', INTERVAL 15 MINUTE)
             AS buckets(ts)
        EXCEPT SELECT 'feed', ts FROM {FEED}
        EXCEPT SELECT 'messages', ts FROM {MESSAGES}
    )
    SELECT log, min(ts) AS gap_start, max(ts) + INTERVAL 15 MINUTE AS gap_end, count(*) AS slots
    FROM (SELECT *, epoch(ts) / 900 - row_number() OVER (PARTITION BY log ORDER BY ts) AS run
          FROM silent)
    GROUP BY log, run
"""

LATE_BUCKET_REPAIR = f"""
    SELECT whole.*, CASE
        WHEN early.ts IS NULL THEN 'inserted'
        WHEN (whole.users, whole.views, whole.likes) <> (early.users, early.views, early.likes)
        THEN 'updated' ELSE 'unchanged' END AS change
    FROM ({_FEED_BUCKETS}) AS whole
    LEFT JOIN ({feed_buckets(ON_TIME_FILTER)}) AS early ON whole.ts = early.ts
"""

SERIES_GAP_FILL = f"""
    {model(_READINGS)}
    SELECT name AS metric, ts, CAST(hour(ts) * 4 + minute(ts) // 15 AS INTEGER) AS slot, value,
           filled.filled, coalesce(value <= 0, true) AS carried
    FROM filled
"""

SERIES_SLOT_SPREAD = f"""
    SELECT name AS metric, strftime(ts, '%H:%M') AS hm, count(*) AS days, avg(value) AS mean,
           median(value) AS median, quantile_cont(value, 0.1) AS p10,
           quantile_cont(value, 0.9) AS p90, p90 - p10 AS spread
    FROM ({_READINGS}) WHERE {CLOSED_BUCKETS_FILTER} GROUP BY name, hm
"""

SERIES_DECOMPOSITION = f"""
    {model(_READINGS)} SELECT name AS metric, ts, filled, trend, seasonal, resid FROM parts
"""

SERIES_FORECAST_BAND = f"""
    {model(_READINGS)} SELECT name AS metric, hm, seasonal, prediction, low, high FROM band
"""

SERIES_ANOMALY_ALERTS = f"""
    {model(_READINGS)}
    SELECT name AS metric, value, prediction, low, high,
           CASE WHEN abs(deviation_pct) < 1e-6 THEN 0 ELSE deviation_pct END AS deviation_pct,
           is_alert
    FROM verdicts
"""

SERIES_OUTLIER_EPISODES = f"""
    {model(_READINGS)}
    SELECT name AS metric, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS slots,
           count(*) FILTER (value > high) AS slots_above
    FROM (SELECT *, count(*) FILTER (outside IS NOT TRUE) OVER (PARTITION BY name ORDER BY ts)
                        AS breaks_before
          FROM checked WHERE ts::DATE = cut::DATE)
    WHERE outside GROUP BY name, breaks_before
"""

_TODAY_BUCKETS = """
    SELECT cut FROM range(TIMESTAMP '2022-04-20', TIMESTAMP '2022-04-20 18:00:00',
                          INTERVAL 15 MINUTE) AS cuts(cut)
"""

SERIES_ALERT_REPLAY = f"""
    {model(_READINGS, _TODAY_BUCKETS)}
    SELECT name AS metric, ts, value, prediction, low, high FROM verdicts WHERE is_alert
"""

SERIES_FORECAST_BACKTEST = f"""
    {model(_READINGS, "SELECT TIMESTAMP '2022-04-18 23:45:00' AS cut", width_days_back=0)}
    SELECT name AS metric, half_width, count(value) AS points,
           count(*) FILTER (abs(value - prediction) > half_width + 1e-9) AS outside,
           avg(abs(value - prediction)) AS mae
    FROM band
    LEFT JOIN (SELECT name, strftime(ts, '%H:%M') AS hm, value FROM points
               WHERE ts::DATE = DATE '2022-04-19') USING (name, hm)
    GROUP BY name, half_width
"""
