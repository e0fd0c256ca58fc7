"""Reference SQL (DuckDB dialect) for the sales jobs, over a ``sales_raw`` view.

It restates the line rules independently of the Spark code and is used by
the tests to check the jobs' results.
"""

_PARSED = r"""
WITH cut AS (
    SELECT line_id, source_file, line_no, value, regexp_replace(value, ',+$', '') AS t
    FROM sales_raw
    WHERE NOT starts_with(value, 'date')
), fields AS (
    SELECT *, CASE WHEN length(value) > 0 AND t = '' THEN []::VARCHAR[] ELSE string_split(t, ',') END AS f
    FROM cut
), typed AS (
    SELECT line_id, source_file, line_no, value, len(f) AS n, f[1] AS date, f[2] AS product,
        CASE WHEN regexp_full_match(f[3], '\s*[+-]?[0-9]+\s*')
             THEN TRY_CAST(regexp_replace(f[3], '^\s+|\s+$', '', 'g') AS HUGEINT) END AS q,
        CASE WHEN regexp_full_match(f[4], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
             THEN TRY_CAST(regexp_replace(f[4], '^\s+|\s+$', '', 'g') AS DECIMAL(27,12)) END AS price,
        CASE WHEN regexp_full_match(f[5], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
             THEN TRY_CAST(regexp_replace(f[5], '^\s+|\s+$', '', 'g') AS DECIMAL(20,2)) END AS total
    FROM fields
), parsed AS (
    SELECT *,
        CASE WHEN n < 5 THEN 'short'
             WHEN q IS NULL OR q < -2147483648 OR q > 2147483647 THEN 'bad_quantity'
             WHEN total IS NULL THEN 'bad_total' END AS reason
    FROM typed
), valid AS (
    SELECT line_id, source_file, line_no, date, product, CAST(q AS INTEGER) AS quantity, price, total
    FROM parsed WHERE reason IS NULL
)
"""

REVENUE_PER_PRODUCT_SQL = _PARSED + """
SELECT product, CAST(SUM(total) AS DOUBLE) AS total_sales FROM valid GROUP BY product
"""

UNITS_PER_PRODUCT_SQL = _PARSED + """
SELECT product, CAST(SUM(quantity) AS BIGINT) AS total_quantity FROM valid GROUP BY product
"""

REVENUE_PER_DAY_SQL = _PARSED + """
SELECT date, CAST(SUM(total) AS DOUBLE) AS total_sales FROM valid GROUP BY date
"""

REVENUE_AND_UNITS_PER_PRODUCT_DAY_SQL = _PARSED + """
SELECT date, product, CAST(SUM(total) AS DOUBLE) AS total_sales, CAST(SUM(quantity) AS BIGINT) AS total_quantity
FROM valid GROUP BY date, product
"""

TOP_TWO_PRODUCTS_SQL = _PARSED + """
SELECT CAST(row_number() OVER (ORDER BY s DESC, product ASC) AS INTEGER) AS rank, product, CAST(s AS DOUBLE) AS total_sales
FROM (SELECT product, SUM(total) AS s FROM valid GROUP BY product)
ORDER BY s DESC, product ASC
LIMIT 2
"""

RUNNING_DAILY_REVENUE_SQL = _PARSED + """
SELECT date, CAST(s AS DOUBLE) AS total_sales,
       CAST(SUM(s) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS running_sales
FROM (SELECT date, SUM(total) AS s FROM valid GROUP BY date)
ORDER BY date
"""

TOTAL_MISMATCH_LINES_SQL = _PARSED + """
SELECT line_id, product, quantity, CAST(price AS DOUBLE) AS unit_price, CAST(total AS DOUBLE) AS total_amount,
       CAST(ROUND(quantity * price, 2) AS DOUBLE) AS expected,
       CAST(total - ROUND(quantity * price, 2) AS DOUBLE) AS difference
FROM valid
WHERE price IS NOT NULL AND total <> ROUND(quantity * price, 2)
"""

MALFORMED_LINES_SQL = _PARSED + """
SELECT line_id, source_file, line_no, value, reason FROM parsed WHERE reason IS NOT NULL
"""

TYPED_SALES_LINES_SQL = _PARSED + """
SELECT line_id, source_file, line_no, date, product, quantity, CAST(price AS DOUBLE) AS unit_price,
       CAST(total AS DOUBLE) AS total_amount
FROM valid
"""

SALES_REPORT_LINES_SQL = _PARSED + """
SELECT 'revenue_by_product' AS report, product AS key, product || ': $' || CAST(SUM(total) AS VARCHAR) AS line
FROM valid GROUP BY product
UNION ALL
SELECT 'units_by_product', product, product || ': ' || CAST(SUM(quantity) AS VARCHAR) || ' units'
FROM valid GROUP BY product
UNION ALL
SELECT 'revenue_by_day', date, date || ': $' || CAST(SUM(total) AS VARCHAR)
FROM valid GROUP BY date
"""

LINE_QUALITY_PER_FILE_SQL = _PARSED + """
SELECT source_file, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE reason = 'header') AS header_lines,
       COUNT(*) FILTER (WHERE reason IS NULL) AS valid_lines,
       COUNT(*) FILTER (WHERE reason = 'short') AS short_lines,
       COUNT(*) FILTER (WHERE reason = 'bad_quantity') AS bad_quantity_lines,
       COUNT(*) FILTER (WHERE reason = 'bad_total') AS bad_total_lines
FROM (SELECT source_file, reason FROM parsed
      UNION ALL
      SELECT source_file, 'header' FROM sales_raw WHERE starts_with(value, 'date'))
GROUP BY source_file
"""

ABC_CLASSES_SQL = _PARSED + """
, revenue AS (
    SELECT product, CAST(SUM(total) AS DECIMAL(34,2)) AS total_sales FROM valid GROUP BY product
), shares AS (
    SELECT *, CAST(SUM(total_sales) OVER (ORDER BY total_sales DESC, product) AS DECIMAL(34,2)) AS so_far,
           CAST(SUM(total_sales) OVER () AS DECIMAL(34,2)) AS whole
    FROM revenue WHERE total_sales > 0
)
SELECT product, CAST(total_sales AS DOUBLE) AS total_sales, CAST(so_far AS DOUBLE) / CAST(whole AS DOUBLE) AS cumulative_share,
       CASE WHEN (so_far - total_sales) * 100 < whole * 80 THEN 'A'
            WHEN (so_far - total_sales) * 100 < whole * 95 THEN 'B' ELSE 'C' END AS class
FROM shares
UNION ALL
SELECT product, CAST(total_sales AS DOUBLE), NULL, 'C' FROM revenue WHERE total_sales <= 0
"""
