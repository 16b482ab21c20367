"""Reference SQL (DuckDB dialect) for reports over typed archive lines, used by the tests."""

from salesledger.plans.conversion_sql import TYPED_SALE_LINES_SQL

_NAME_PATTERN = r"(?:^|/)S_D_([^/]+)_([0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2})\.txt\.gz$"

# Archive data lines with the columns these reports use.
ARCHIVE_LINES_SQL = r"""
WITH split_lines AS (
    SELECT file_path, line_no, string_split(line, chr(9)) AS f
    FROM report_lines
    WHERE line_no > 1 AND starts_with(file_path, 'archive/')
), archive AS (
    SELECT
        file_path, line_no,
        CASE
            WHEN starts_with(file_path, 'archive/old_files/') THEN 'v1'
            WHEN starts_with(file_path, 'archive/new_files/') THEN 'v2'
            WHEN starts_with(file_path, 'archive/new_files_2/') THEN 'v3'
            WHEN starts_with(file_path, 'archive/new_files_3/') THEN 'v4'
        END AS layout,
        nullif(regexp_extract(file_path, '""" + _NAME_PATTERN + r"""', 1), '') AS vendor_number,
        CAST(strptime(replace(regexp_extract(file_path, '""" + _NAME_PATTERN + r"""', 2), '-', ''),
                      '%Y%m%d') AS DATE) AS report_day,
        nullif(f[5], '\N') AS title,
        nullif(f[7], '\N') AS product_types,
        CASE WHEN f[8] IN ('', '\N') THEN NULL ELSE CAST(f[8] AS INTEGER) END AS units,
        CASE WHEN f[9] IN ('', '\N') THEN NULL ELSE CAST(f[9] AS DECIMAL(18, 2)) END AS developer_proceeds,
        nullif(f[12], '\N') AS customer_currency,
        nullif(f[13], '\N') AS country_code,
        nullif(f[15], '\N') AS apple_id,
        CASE WHEN f[16] IN ('', '\N') THEN NULL ELSE CAST(f[16] AS DECIMAL(18, 2)) END AS customer_price,
        nullif(f[10], '\N') AS begin_date,
        CASE WHEN f[18] IN ('', '\N') THEN NULL ELSE CAST(f[18] AS INTEGER) END AS parent_id,
        nullif(f[21], '\N') AS category,
        nullif(f[23], '\N') AS device,
        nullif(f[24], '\N') AS supported_platforms
    FROM split_lines
)
"""

ACCOUNT_DAILY_TOTALS_SQL = ARCHIVE_LINES_SQL + r"""
SELECT vendor_number, report_day, count(*) AS lines, count(DISTINCT apple_id) AS apps,
       sum(units) AS units, count(*) FILTER (WHERE units < 0) AS refund_lines
FROM archive GROUP BY vendor_number, report_day
"""

UNITS_BY_DEVICE_SQL = ARCHIVE_LINES_SQL + r"""
SELECT CAST(date_trunc('month', report_day) AS DATE) AS month, device, supported_platforms,
       count(*) AS lines, sum(units) AS units
FROM archive WHERE layout IN ('v2', 'v3', 'v4')
GROUP BY 1, 2, 3
"""

SALES_BY_CATEGORY_SQL = ARCHIVE_LINES_SQL + r"""
SELECT CAST(date_trunc('month', report_day) AS DATE) AS month, category, customer_currency,
       count(*) AS lines, sum(units) AS units,
       CAST(sum(CAST(units * customer_price AS DECIMAL(38, 2))) AS DECIMAL(38, 2)) AS sales
FROM archive GROUP BY 1, 2, 3
"""

DEVELOPER_TAKE_RATE_SQL = ARCHIVE_LINES_SQL + r"""
SELECT country_code, customer_currency,
       CAST(sum(CAST(units * customer_price AS DECIMAL(38, 2))) AS DECIMAL(38, 2)) AS gross,
       CAST(sum(CAST(units * developer_proceeds AS DECIMAL(38, 2))) AS DECIMAL(38, 2)) AS net,
       CAST(sum(units * developer_proceeds) AS DOUBLE) / CAST(sum(units * customer_price) AS DOUBLE) AS take_rate
FROM archive
WHERE units > 0 AND customer_price > 0 AND developer_proceeds IS NOT NULL
GROUP BY country_code, customer_currency
"""

IAP_UNITS_BY_PARENT_SQL = ARCHIVE_LINES_SQL + r"""
, titles AS (SELECT apple_id, min(title) AS parent_title FROM archive GROUP BY apple_id)
SELECT a.parent_id, CAST(date_trunc('month', a.report_day) AS DATE) AS month, a.customer_currency,
       count(*) AS lines, sum(a.units) AS units,
       CAST(sum(CAST(a.units * a.customer_price AS DECIMAL(38, 2))) AS DECIMAL(38, 2)) AS sales,
       t.parent_title
FROM archive a LEFT JOIN titles t ON t.apple_id = CAST(a.parent_id AS VARCHAR)
WHERE a.parent_id IS NOT NULL
GROUP BY a.parent_id, 2, a.customer_currency, t.parent_title
"""

ACCOUNT_MONTHLY_EUR_SQL = TYPED_SALE_LINES_SQL + r"""
, per AS (
    SELECT nullif(regexp_extract(file_path, '(?:^|/)S_D_([^/]+)_([0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2})\.txt\.gz$', 1), '') AS vendor_number,
           CAST(date_trunc('month', sale_date) AS DATE) AS month,
           count(*) AS lines,
           sum(units * (CAST(customer_price AS DOUBLE) / effective_rate)) AS eur_revenue
    FROM carried GROUP BY 1, 2
)
SELECT p.vendor_number, a.vendor_id, a.account_name, p.month, p.lines, p.eur_revenue
FROM per p LEFT JOIN accounts a ON a.vendor_number = p.vendor_number
"""
