"""DuckDB SQL for the ``experiments`` queries that involve no random sampling or model fitting."""

from feedgauge.queries.snapshot_sql import FEED, LIKES, MESSAGES, VIEWS, date_spine

_EXPERIMENT_DAYS_FILTER = "day BETWEEN DATE '2022-04-04' AND DATE '2022-04-10'"
_EXPERIMENT_ROWS = f"(SELECT * FROM {FEED} WHERE user_id IS NOT NULL AND exp_group IN (1, 2) AND {_EXPERIMENT_DAYS_FILTER})"
_CTR = f"{LIKES} / nullif({VIEWS}, 0)"


def user_ctr(condition: str = "true") -> str:
    """Build SQL for likes, views and CTR per arm and user, over rows matching ``condition``."""
    return f"""
        SELECT exp_group, user_id, {LIKES} AS likes, {VIEWS} AS views, {_CTR} AS ctr
        FROM {_EXPERIMENT_ROWS} WHERE {condition} GROUP BY exp_group, user_id
    """


def _tail_probability(log_density: str, lower_bound: str) -> str:
    """Build SQL that integrates a density in ``{x}`` from ``lower_bound`` to infinity.

    Uses the trapezoid rule in log space.
    """
    log_density_expr = log_density.format(x=f"({lower_bound} + exp(step / 20))")
    return f"list_sum([exp(step / 20 + {log_density_expr}) FOR step IN range(-800, 800)]) / 20"


_STUDENT_T_LOG_PDF = (
    "lgamma((df + 1) / 2) - lgamma(df / 2) - ln(df * pi()) / 2"
    " - (df + 1) / 2 * ln(1 + {x} ** 2 / df)"
)
_NORMAL_LOG_PDF = "-({x} ** 2) / 2 - ln(2 * pi()) / 2"


def _welch(samples: str, keys: str = "") -> str:
    """Build SQL for Welch's t-test on ``ctr``.

    ``keys`` lists the grouping columns, each followed by a comma.
    """
    moments = ", ".join(
        f"""count(ctr) FILTER (exp_group = {arm}) AS n{arm},
            avg(ctr) FILTER (exp_group = {arm}) AS mean{arm},
            count(DISTINCT ctr) FILTER (exp_group = {arm}) AS distinct{arm},
            var_samp(ctr) FILTER (exp_group = {arm}) AS variance{arm}"""
        for arm in (1, 2)
    )
    return f"""
        SELECT {keys} n1, n2, mean1, mean2, t, df, 2 * {_tail_probability(_STUDENT_T_LOG_PDF, "abs(t)")} AS p_value
        FROM (
            SELECT *, variance1 / n1 AS v1, variance2 / n2 AS v2,
                   CASE WHEN greatest(distinct1, distinct2) > 1 THEN v1 + v2 END AS v,
                   (mean1 - mean2) / sqrt(v) AS t,
                   v * v / (v1 * v1 / (n1 - 1) + v2 * v2 / (n2 - 1)) AS df
            FROM (SELECT {keys} {moments} FROM ({samples}) GROUP BY ALL)
        )
    """


def _with_midranks(samples: str, keys: str = "") -> str:
    return f"""
        SELECT *, count(ctr) OVER (PARTITION BY {keys} ctr) AS tied,
               rank() OVER (PARTITION BY {keys} ctr IS NULL ORDER BY ctr) + (tied - 1) / 2
                   AS midrank
        FROM ({samples})
    """


def _mann_whitney(samples: str, keys: str = "") -> str:
    return f"""
        SELECT {keys} n1, n2, u, z,
               CASE WHEN z <= 0 THEN 1 ELSE 2 * {_tail_probability(_NORMAL_LOG_PDF, "z")} END AS p_value
        FROM (
            SELECT *, n1 + n2 AS n,
                   CASE WHEN n1 * n2 > 0 AND different > 1 THEN ranks - n1 * (n1 + 1) / 2 END AS u,
                   (abs(u - n1 * n2 / 2) - 0.5)
                       / sqrt(n1 * n2 / 12 * (n + 1 - ties / nullif(n * (n - 1), 0))) AS z
            FROM (
                SELECT {keys} count(ctr) FILTER (exp_group = 1) AS n1,
                       count(ctr) FILTER (exp_group = 2) AS n2, count(DISTINCT ctr) AS different,
                       sum(midrank) FILTER (exp_group = 1 AND ctr IS NOT NULL) AS ranks,
                       sum(tied * tied - 1) FILTER (ctr IS NOT NULL) AS ties
                FROM ({_with_midranks(samples, keys)}) GROUP BY ALL
            )
        )
    """


def _scorecard(samples: str, keys: str = "") -> str:
    return f"""
        WITH samples AS ({samples})
        SELECT {keys} 'welch' AS test, n1, n2, t AS statistic, p_value,
               p_value < 0.05 AS significant
        FROM ({_welch("FROM samples", keys)})
        UNION ALL SELECT {keys} 'mann_whitney', n1, n2, u, p_value, p_value < 0.05
        FROM ({_mann_whitney("FROM samples", keys)})
    """


EXPERIMENT_USER_CTR = user_ctr()
CTR_WELCH_TEST = _welch(EXPERIMENT_USER_CTR)
CTR_MANN_WHITNEY_TEST = _mann_whitney(EXPERIMENT_USER_CTR)

# User ages for the baseline predictor that ``treatment_responder_model`` must outperform.
TREATED_USERS_AGE = f"SELECT user_id, min(age) AS age FROM {_EXPERIMENT_ROWS} WHERE exp_group = 2 GROUP BY ALL"

CTR_MIDRANKS = f"""
    SELECT exp_group, user_id, ctr, tied, midrank
    FROM ({_with_midranks(EXPERIMENT_USER_CTR)}) WHERE ctr IS NOT NULL
"""

EXPERIMENT_ARM_SUMMARY = f"""
    SELECT exp_group, count(*) AS users, count(ctr) AS users_with_ctr, avg(ctr) AS mean_ctr,
           median(ctr) AS median_ctr, sum(likes) / nullif(sum(views), 0) AS pooled_ctr
    FROM ({EXPERIMENT_USER_CTR}) GROUP BY exp_group
"""

SMOOTHED_USER_CTR = f"""
    SELECT *, avg(ctr) OVER (PARTITION BY exp_group) AS arm_ctr,
           (likes + 5 * arm_ctr) / (views + 5) AS smoothed_ctr
    FROM ({EXPERIMENT_USER_CTR})
"""

# The five prime constants from the XXH64 specification.
_P1, _P2, _P3, _P4, _P5 = (
    f"{prime}::UHUGEINT"
    for prime in (
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    )
)


def _with_hash(users_sql: str) -> str:
    """Add column ``h``, the XXH64 hash of ``user_id``. DuckDB has no built-in XXH64 function."""
    query = f"SELECT *, CAST((user_id + {2**64}) % {2**64} AS UHUGEINT) AS h FROM ({users_sql})"
    for step in (
        f"h * {_P2}",
        "(h << 31) | (h >> 33)",
        f"xor(h * {_P1}, {_P5} + 8)",
        "(h << 27) | (h >> 37)",
        f"h * {_P1} + {_P4}",
        f"xor(h, h >> 33) * {_P2}",
        f"xor(h, h >> 29) * {_P3}",
        "xor(h, h >> 32)",
    ):
        query = f"SELECT * REPLACE (({step}) % {2**64}::UHUGEINT AS h) FROM ({query})"
    return query


BUCKET_CTR = f"""
    SELECT exp_group, CAST(h % 50 AS INTEGER) AS bucket, count(*) AS users,
           CAST(sum(likes) AS BIGINT) AS likes, CAST(sum(views) AS BIGINT) AS views,
           sum(likes) / nullif(sum(views), 0) AS bucket_ctr
    FROM ({_with_hash(EXPERIMENT_USER_CTR)}) GROUP BY exp_group, bucket
"""

BUCKET_CTR_SUMMARY = f"""
    SELECT exp_group, count(bucket_ctr) AS buckets, avg(bucket_ctr) AS mean_ctr,
           median(bucket_ctr) AS median_ctr
    FROM ({BUCKET_CTR}) GROUP BY exp_group
"""

_CTR_METRIC_SAMPLES = f"""
    SELECT unnest(['ctr', 'smoothed_ctr']) AS metric, exp_group,
           unnest([ctr, round(smoothed_ctr, 12)]) AS ctr
    FROM ({SMOOTHED_USER_CTR})
    UNION ALL SELECT 'bucket_ctr', exp_group, bucket_ctr FROM ({BUCKET_CTR})
    UNION ALL SELECT unnest(['ctr', 'smoothed_ctr', 'bucket_ctr']), NULL, NULL
"""

AB_TEST_ANALYSIS = _scorecard(_CTR_METRIC_SAMPLES, "metric,")
SMOOTHED_CTR_TESTS = _scorecard(
    f"FROM ({_CTR_METRIC_SAMPLES}) WHERE metric = 'smoothed_ctr'"
)
BUCKET_CTR_TESTS = _scorecard(
    f"FROM ({_CTR_METRIC_SAMPLES}) WHERE metric = 'bucket_ctr'"
)

POOLED_CTR_TEST = f"""
    WITH arms AS (
        SELECT exp_group, count(*) AS n, rate,
               var_samp(likes - rate * views) / (n * avg(views) ** 2) AS variance
        FROM (SELECT *, sum(likes) OVER arm / nullif(sum(views) OVER arm, 0) AS rate
              FROM ({EXPERIMENT_USER_CTR}) WINDOW arm AS (PARTITION BY exp_group))
        GROUP BY exp_group, rate
    )
    SELECT n1, n2, ctr1, ctr2, difference, difference - 1.959963984540054 * error AS low,
           difference + 1.959963984540054 * error AS high,
           2 * {_tail_probability(_NORMAL_LOG_PDF, "abs(difference) / nullif(error, 0)")} AS p_value
    FROM (
        SELECT coalesce(max(n) FILTER (exp_group = 1), 0) AS n1,
               coalesce(max(n) FILTER (exp_group = 2), 0) AS n2,
               max(rate) FILTER (exp_group = 1) AS ctr1, max(rate) FILTER (exp_group = 2) AS ctr2,
               ctr1 - ctr2 AS difference,
               CASE WHEN count(variance) = 2 THEN sqrt(sum(variance)) END AS error
        FROM arms
    )
"""

_ADJUSTED_CTR_SAMPLES = f"""
    SELECT exp_group, unnest(['ctr', 'adjusted_ctr']) AS metric,
           unnest([rate, rate - coalesce(slope * (earlier - centre), 0)]) AS ctr
    FROM (
        SELECT exp_group, ctr AS rate, earlier, avg(earlier) OVER () AS centre,
               covar_samp(ctr, earlier) OVER () / nullif(var_samp(earlier) OVER (), 0) AS slope
        FROM ({EXPERIMENT_USER_CTR})
        LEFT JOIN (SELECT user_id, {_CTR} AS earlier FROM {FEED}
                   WHERE day < DATE '2022-04-04' GROUP BY user_id) USING (user_id)
        WHERE ctr IS NOT NULL
    )
    UNION ALL SELECT NULL, unnest(['ctr', 'adjusted_ctr']), NULL
"""

ADJUSTED_CTR_TEST = _welch(_ADJUSTED_CTR_SAMPLES, "metric,")

_DECILES = [n / 10 for n in range(1, 10)]

CTR_QUANTILE_SHIFT = f"""
    SELECT *, ctr1 - ctr2 AS difference FROM (
        SELECT CAST(unnest(range(10, 100, 10)) AS INTEGER) AS "percent",
               unnest(quantile_cont(ctr, {_DECILES}) FILTER (exp_group = 1)) AS ctr1,
               unnest(quantile_cont(ctr, {_DECILES}) FILTER (exp_group = 2)) AS ctr2
        FROM ({EXPERIMENT_USER_CTR}) HAVING count(ctr) > 0
    )
"""


def _histogram(values_sql: str, bin_count_expr: str) -> str:
    """Build SQL for a histogram per ``metric`` and arm, including empty bins.

    The count ``n`` is computed by comparing values with the bin edges.
    """
    return f"""
        WITH kept AS (SELECT * FROM ({values_sql}) WHERE value IS NOT NULL),
        scales AS (
            SELECT metric, min(value) AS lo, max(value) AS hi,
                   CAST(CASE WHEN lo = hi THEN 1 ELSE {bin_count_expr} END AS INTEGER) AS bins
            FROM kept GROUP BY metric
        ),
        edges AS (
            SELECT *, lo + (bin - 1) * (hi - lo) / bins AS low, lo + bin * (hi - lo) / bins AS high
            FROM (SELECT *, CAST(unnest(range(1, bins + 1)) AS INTEGER) AS bin FROM scales)
        )
        SELECT metric, exp_group, bin, low, high,
               count(*) FILTER (value + 1e-12 >= low AND (value + 1e-12 < high OR bin = bins)) AS n
        FROM kept JOIN edges USING (metric) GROUP BY ALL
    """


_USER_VALUES = f"""
    SELECT exp_group, unnest(['ctr', 'smoothed_ctr']) AS metric,
           unnest([ctr, smoothed_ctr]) AS value
    FROM ({SMOOTHED_USER_CTR})
"""
_AUTO_BIN_COUNT = """ceil(greatest(
    log2(count(*)) + 1,
    (hi - lo) * cbrt(count(*))
        / nullif(2 * (quantile_cont(value, 0.75) - quantile_cont(value, 0.25)), 0)
))"""

CTR_HISTOGRAMS = f"""
    SELECT * RENAME (n AS users) FROM ({_histogram(_USER_VALUES, _AUTO_BIN_COUNT)}) WHERE n > 0
"""

_BUCKET_VALUES = (
    f"SELECT exp_group, 'bucket' AS metric, bucket_ctr AS value FROM ({BUCKET_CTR})"
)

BUCKET_CTR_HISTOGRAM = f"""
    SELECT exp_group, bin, low, high, n AS buckets FROM ({_histogram(_BUCKET_VALUES, "20")})
"""

_SEGMENT_USERS = f"""
    SELECT dimension, segment, exp_group, user_id, {_CTR} AS ctr
    FROM (SELECT *, unnest(['gender', 'age', 'os', 'source']) AS dimension,
                 unnest([CAST(gender AS VARCHAR), CAST(age AS VARCHAR), os, source]) AS segment
          FROM {_EXPERIMENT_ROWS})
    GROUP BY ALL
"""

EXPERIMENT_EFFECT_BY_SEGMENT = f"""
    SELECT * EXCLUDE (df) FROM ({_welch(_SEGMENT_USERS, "dimension, segment,")})
"""

SEGMENT_EFFECT_DISCOVERIES = f"""
    SELECT * EXCLUDE (t, scaled),
           CASE WHEN p_value IS NOT NULL THEN min(scaled) OVER (ORDER BY p_value DESC) END
               AS q_value,
           q_value < 0.05 AS is_discovery
    FROM (SELECT *, count(p_value) OVER () * p_value / row_number() OVER (ORDER BY p_value)
                        AS scaled
          FROM ({EXPERIMENT_EFFECT_BY_SEGMENT}))
"""

_CUMULATIVE_USER_CTR = f"""
    SELECT days.day, exp_group, user_id, {_CTR} AS ctr
    FROM {date_spine("2022-04-04", "2022-04-10")} AS days
    LEFT JOIN {_EXPERIMENT_ROWS} AS actions ON actions.day <= days.day
    GROUP BY ALL
"""

EXPERIMENT_DAILY_PROGRESS = (
    f"SELECT * EXCLUDE (df) FROM ({_welch(_CUMULATIVE_USER_CTR, 'day,')})"
)

_MESSAGING_SAMPLES = f"""
    SELECT exp_group, unnest(['messages_sent', 'users_sent']) AS metric,
           unnest([count(receiver_id), count(DISTINCT receiver_id)]) AS ctr
    FROM ({EXPERIMENT_USER_CTR})
    LEFT JOIN (SELECT * FROM {MESSAGES} WHERE {_EXPERIMENT_DAYS_FILTER}) USING (user_id)
    GROUP BY exp_group, user_id
    UNION ALL SELECT NULL, unnest(['messages_sent', 'users_sent']), NULL
"""

EXPERIMENT_MESSAGING_EFFECT = (
    f"SELECT * EXCLUDE (df) FROM ({_welch(_MESSAGING_SAMPLES, 'metric,')})"
)

_ALL_EXPERIMENTS_USER_CTR = f"""
    SELECT experiment_id, role AS exp_group, user_id, {_CTR} AS ctr
    FROM (SELECT *, unnest([1, 2]) AS role, unnest([control_group, treatment_group]) AS arm
          FROM experiments)
    LEFT JOIN (SELECT * FROM {FEED} WHERE user_id IS NOT NULL) AS actions
      ON actions.exp_group = arm AND day >= start_date AND day <= coalesce(end_date, 'infinity')
    GROUP BY experiment_id, role, user_id
"""

ALL_EXPERIMENTS_SCORECARD = _scorecard(_ALL_EXPERIMENTS_USER_CTR, "experiment_id,")

EXPERIMENT_ASSIGNMENT_AUDIT = f"""
    SELECT experiment_id,
           count(user_id) FILTER (exp_group = 1) AS control_users,
           count(user_id) FILTER (exp_group = 2) AS treatment_users,
           count(user_id) - count(DISTINCT user_id) AS users_in_both,
           count(user_id) FILTER (exp_group = 1 AND ctr IS NULL) AS control_without_views,
           count(user_id) FILTER (exp_group = 2 AND ctr IS NULL) AS treatment_without_views,
           treatment_users / nullif(count(user_id), 0) AS treatment_share
    FROM ({_ALL_EXPERIMENTS_USER_CTR}) GROUP BY experiment_id
"""

EXPERIMENT_SAMPLE_RATIO_CHECK = f"""
    SELECT *, 2 * {_tail_probability(_NORMAL_LOG_PDF, "sqrt(chi_square)")} AS p_value, p_value < 0.05 AS is_mismatch
    FROM (
        SELECT experiment_id, control_users AS n1, treatment_users AS n2,
               (n1 + n2) * planned AS expected1, (n1 + n2) * (1 - planned) AS expected2,
               (n1 - expected1) ** 2 / nullif(expected1 * (1 - planned), 0) AS chi_square
        FROM ({EXPERIMENT_ASSIGNMENT_AUDIT})
        LEFT JOIN (
            SELECT experiment_id, control_share / (control_share + treatment_share) AS planned
            FROM experiment_plans
            WHERE control_share > 0 AND control_share <= 1
              AND treatment_share > 0 AND treatment_share <= 1
        ) USING (experiment_id)
    )
"""
