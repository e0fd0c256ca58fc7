"""Reference SQL (DuckDB dialect) for the alert-store jobs, over an
``alert_points`` view. Used by the tests to check the jobs' results."""

_LATEST = """
WITH points AS (
    SELECT seq, measurement, NULLIF(user_id, '') AS user_id, field, value, time FROM alert_points
), latest AS (
    SELECT * FROM points
    QUALIFY row_number() OVER (PARTITION BY measurement, user_id, field, time ORDER BY seq DESC) = 1
), alerts AS (
    SELECT * FROM latest
    WHERE measurement = 'suspicious_transactions'
      AND time >= TIMESTAMPTZ '1970-01-01 00:00:00+00' AND time < now()
)
"""

STORED_ALERTS_SQL = _LATEST + """
SELECT time, user_id, MAX(CASE WHEN field = 'amount' THEN value END) AS amount
FROM alerts GROUP BY user_id, time
ORDER BY user_id NULLS FIRST, time
"""

LAST_SIX_HOURS_AMOUNTS_SQL = _LATEST + """
SELECT time, value AS amount FROM latest
WHERE measurement = 'suspicious_transactions' AND field = 'amount'
  AND time BETWEEN now() - INTERVAL 6 HOUR AND now()
ORDER BY time
"""

POINTS_WIDE_SQL = _LATEST + """
SELECT measurement, user_id, time,
       MAX(CASE WHEN field = 'amount' THEN value END) AS amount,
       MAX(CASE WHEN field = 'risk_score' THEN value END) AS risk_score
FROM latest GROUP BY measurement, user_id, time
"""

COMPACTED_POINTS_SQL = _LATEST + """
SELECT seq, measurement, user_id, field, value, time, CAST(timezone('UTC', time) AS DATE) AS day FROM latest
"""

ALERTS_PER_USER_SQL = _LATEST + """
SELECT user_id, COUNT(*) AS alerts, CAST(SUM(CAST(value AS DECIMAL(38,10))) AS DOUBLE) AS total_amount,
       MAX(value) AS max_amount, MIN(time) AS first_time, MAX(time) AS last_time
FROM alerts WHERE field = 'amount' GROUP BY user_id
"""

HOURLY_ALERT_BUCKETS_SQL = _LATEST + """
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', time))) AS hour, COUNT(*) AS alerts,
       CAST(SUM(CAST(value AS DECIMAL(38,10))) AS DOUBLE) AS total_amount, MAX(value) AS max_amount
FROM alerts WHERE field = 'amount' GROUP BY 1
"""

POINT_REWRITES_SQL = """
SELECT measurement, field, COUNT(*) AS points, COUNT(*) FILTER (WHERE writes > 1) AS rewritten_points,
       SUM(writes - 1)::BIGINT AS superseded_writes
FROM (SELECT measurement, NULLIF(user_id, '') AS user_id, field, time, COUNT(*) AS writes
      FROM alert_points GROUP BY 1, 2, 3, 4)
GROUP BY measurement, field
"""
