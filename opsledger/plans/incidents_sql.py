"""Reference SQL (DuckDB dialect) for the incident jobs, over an
``incident_reports`` view. Used by the tests to check the jobs' results."""

_DAY = r"""
WITH dated AS (
    SELECT *,
        CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
              AND (length(date) = 10 OR try_strptime(date, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
             THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS day
    FROM incident_reports
)
"""

INCIDENTS_PER_SERVICE_SQL = """
SELECT service, COUNT(*) AS count FROM incident_reports GROUP BY service
"""

INCIDENTS_PER_SERVICE_SQL_FORM_SQL = """
SELECT service, COUNT(*) AS incident_count FROM incident_reports GROUP BY service
"""

TOP_TWO_INCIDENT_YEARS_SQL = _DAY + """
SELECT CAST(year(day) AS INTEGER) AS year, COUNT(*) AS incident_count
FROM dated GROUP BY 1
ORDER BY incident_count DESC, year ASC NULLS FIRST
LIMIT 2
"""

INCIDENTS_PER_SERVICE_YEAR_SQL = _DAY + """
SELECT service, CAST(year(day) AS INTEGER) AS year, COUNT(*) AS count FROM dated GROUP BY 1, 2
"""

INCIDENTS_PER_MONTH_SQL = _DAY + """
SELECT CAST(date_trunc('month', day) AS DATE) AS month, COUNT(*) AS count FROM dated GROUP BY 1
"""

TYPED_INCIDENTS_SQL = _DAY + """
SELECT id, titre, description, service, day AS incident_date, CAST(year(day) AS INTEGER) AS year,
       source_file, arrived_at
FROM dated
"""

DISTINCT_INCIDENTS_SQL = """
SELECT id, titre, description, service, date,
       MIN(arrived_at) AS first_arrived_at,
       MIN(struct_pack(a := arrived_at, f := source_file)).f AS first_file,
       COUNT(*) AS copies
FROM incident_reports GROUP BY id, titre, description, service, date
"""

REUSED_INCIDENT_IDS_SQL = """
SELECT id, SUM(n)::BIGINT AS rows, COUNT(*) AS versions
FROM (SELECT id, titre, description, service, date, COUNT(*) AS n
      FROM incident_reports GROUP BY id, titre, description, service, date)
GROUP BY id HAVING COUNT(*) > 1
"""

TOP_THREE_TITLES_PER_SERVICE_SQL = """
SELECT service, CAST(rank AS INTEGER) AS rank, titre, count FROM (
    SELECT service, titre, count,
           row_number() OVER (PARTITION BY service ORDER BY count DESC, titre ASC NULLS FIRST) AS rank
    FROM (SELECT service, titre, COUNT(*) AS count FROM incident_reports GROUP BY service, titre)
) WHERE rank <= 3
"""

FIRST_TWENTY_ARRIVALS_SQL = """
SELECT id, titre, description, service, date, source_file, arrived_at
FROM incident_reports
ORDER BY arrived_at NULLS FIRST, source_file NULLS FIRST, id NULLS FIRST, titre NULLS FIRST,
         description NULLS FIRST, service NULLS FIRST, date NULLS FIRST
LIMIT 20
"""

ARRIVAL_LAG_PER_SERVICE_SQL = _DAY + """
SELECT service, COUNT(*) AS rows, CAST(MAX(lag) AS INTEGER) AS max_lag_days,
       COUNT(*) FILTER (WHERE lag > 30) AS late_rows
FROM (SELECT service, date_diff('day', day, CAST(timezone('UTC', arrived_at) AS DATE)) AS lag
      FROM dated WHERE day IS NOT NULL)
GROUP BY service
"""

INCIDENT_REPORTS_SQL = _DAY + """
SELECT 'by_service' AS report, service AS key, COUNT(*) AS count FROM incident_reports GROUP BY service
UNION ALL
SELECT * FROM (
    SELECT 'top_years' AS report, CAST(year(day) AS VARCHAR) AS key, COUNT(*) AS count
    FROM dated GROUP BY year(day)
    ORDER BY count DESC, year(day) ASC NULLS FIRST LIMIT 2
)
"""

RUNNING_TOP_TWO_YEARS_SQL = _DAY + """
SELECT CAST(year(day) AS INTEGER) AS year, COUNT(*) AS count
FROM dated GROUP BY 1
ORDER BY count DESC, year ASC NULLS FIRST
LIMIT 2
"""

RUNNING_INCIDENTS_PER_SERVICE_DAY_SQL = _DAY + """
SELECT service, day, COUNT(*) AS count FROM dated GROUP BY service, day
"""

SERVICE_SPELLINGS_SQL = """
SELECT lower(trim(service)) AS service_key, COUNT(*) AS spellings, SUM(n)::BIGINT AS rows
FROM (SELECT service, COUNT(*) AS n FROM incident_reports GROUP BY service)
GROUP BY 1
"""

OUTAGES_SQL = _DAY + """
, reports AS (
    SELECT DISTINCT id, titre, description, service, date, day FROM dated WHERE day IS NOT NULL
), marked AS (
    SELECT *, CASE WHEN day - lag(day) OVER w <= 1 THEN 0 ELSE 1 END AS begins FROM reports
    WINDOW w AS (PARTITION BY service, titre ORDER BY day, id, description, date)
), numbered AS (
    SELECT *, SUM(begins) OVER (PARTITION BY service, titre ORDER BY day, id, description, date
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS outage FROM marked
)
SELECT service, titre, MIN(day) AS first_day, MAX(day) AS last_day, COUNT(*) AS reports
FROM numbered GROUP BY service, titre, outage
"""
