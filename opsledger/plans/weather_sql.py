"""Reference SQL (DuckDB dialect) for the weather jobs, over a
``weather_messages`` view. Used by the tests to check the jobs' results."""

_PARSED = r"""
WITH cut AS (
    SELECT msg_id, ts, value, regexp_replace(value, ',+$', '') AS t
    FROM weather_messages WHERE value IS NOT NULL
), fields AS (
    SELECT *, CASE WHEN length(value) > 0 AND t = '' THEN []::VARCHAR[] ELSE string_split(t, ',') END AS f
    FROM cut
), stripped AS (
    SELECT msg_id, ts, value, len(f) AS n, f[1] AS station,
           regexp_replace(f[2], '^\s+|\s+$', '', 'g') AS c_txt,
           regexp_replace(f[3], '^\s+|\s+$', '', 'g') AS h_txt
    FROM fields
), typed AS (
    SELECT msg_id, ts, value, n, station,
        CASE WHEN regexp_full_match(c_txt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
               OR c_txt IN ('NaN', 'Infinity', '-Infinity') THEN TRY_CAST(c_txt AS DOUBLE) END AS celsius,
        CASE WHEN regexp_full_match(h_txt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
               OR h_txt IN ('NaN', 'Infinity', '-Infinity') THEN TRY_CAST(h_txt AS DOUBLE) END AS humidity
    FROM stripped
), parsed AS (
    SELECT *, CASE WHEN n < 3 THEN 'short' WHEN celsius IS NULL THEN 'bad_celsius'
                   WHEN humidity IS NULL THEN 'bad_humidity' END AS reason
    FROM typed
), readings AS (SELECT * FROM parsed WHERE reason IS NULL)
"""

_ONE_DECIMAL = """CASE WHEN isnan({x}) THEN 'NaN' WHEN {x} = 'Infinity'::DOUBLE THEN 'Infinity'
     WHEN {x} = '-Infinity'::DOUBLE THEN '-Infinity'
     ELSE CAST(ROUND(CAST({x} AS DECIMAL(38,6)), 1) AS VARCHAR) END"""

WEATHER_REJECTS_SQL = _PARSED + """
SELECT msg_id, value, reason FROM parsed WHERE reason IS NOT NULL
"""

HOT_READINGS_IN_FAHRENHEIT_SQL = _PARSED + """
SELECT msg_id, station || ',' || {f} || ',' || {h} AS value
FROM readings WHERE celsius > 30 OR isnan(celsius)
""".format(f=_ONE_DECIMAL.format(x="(celsius * 9.0 / 5.0 + 32)"), h=_ONE_DECIMAL.format(x="humidity"))

HOT_COUNTS_PER_STATION_SQL = _PARSED + """
SELECT station, COUNT(*) AS readings, COUNT(*) FILTER (WHERE celsius > 30 OR isnan(celsius)) AS hot,
       MAX(celsius) FILTER (WHERE isfinite(celsius)) AS max_celsius
FROM readings GROUP BY station
"""

STATION_AVERAGES_SQL = _PARSED + """
SELECT station, COUNT(*) AS readings, AVG(celsius) AS avg_celsius, AVG(humidity) AS avg_humidity,
       MIN(celsius) AS min_celsius, MAX(celsius) AS max_celsius
FROM readings WHERE isfinite(celsius) AND isfinite(humidity) GROUP BY station
"""

HOURLY_MAX_PER_STATION_SQL = _PARSED + """
SELECT station, timezone('UTC', date_trunc('hour', timezone('UTC', ts))) AS hour, COUNT(*) AS readings,
       MAX(celsius) AS max_celsius, AVG(celsius) AS avg_celsius
FROM readings WHERE isfinite(celsius) GROUP BY 1, 2
"""

DAILY_STATION_SUMMARY_SQL = _PARSED + """
SELECT station, CAST(timezone('UTC', ts) AS DATE) AS day, COUNT(*) AS readings,
       MIN(celsius) AS min_celsius, MAX(celsius) AS max_celsius, AVG(celsius) AS avg_celsius
FROM readings WHERE isfinite(celsius) GROUP BY 1, 2
"""

HOT_SPELLS_SQL = _PARSED + """
, placed AS (
    SELECT DISTINCT station, ts, celsius, kafka_partition, kafka_offset, celsius > 30 OR isnan(celsius) AS hot
    FROM readings JOIN (SELECT DISTINCT msg_id, kafka_partition, kafka_offset FROM weather_messages) USING (msg_id)
), numbered AS (
    SELECT *, COUNT(*) FILTER (WHERE NOT hot) OVER (PARTITION BY station ORDER BY ts, kafka_partition, kafka_offset) AS others
    FROM placed
)
SELECT station, row_number() OVER (PARTITION BY station ORDER BY others) AS spell, MIN(ts) AS start_time, MAX(ts) AS end_time,
       COUNT(*) AS readings, MAX(celsius) FILTER (WHERE isfinite(celsius)) AS max_celsius
FROM numbered WHERE hot GROUP BY station, others
"""
