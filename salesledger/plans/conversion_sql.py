"""Reference SQL (DuckDB dialect) for the conversion jobs, used by the tests.

Each statement reads the input tables as views named ``report_lines`` and
``exchange_rates``. The flagship is written the textbook way, joining every
line to its quotes and running the carrying window over all joined rows, so
it checks the key-table plan of the Spark job independently.
"""

# Archive data lines with the columns the sales table needs, typed by layout.
TYPED_SALE_LINES_SQL = r"""
WITH split_lines AS (
    SELECT file_path, line_no, line, string_split(line, chr(9)) AS f
    FROM report_lines
    WHERE line_no > 1 AND starts_with(file_path, 'archive/')
), typed AS (
    SELECT
        file_path, line_no, line,
        CASE
            WHEN starts_with(file_path, 'archive/old_files/') THEN 'v1'
            WHEN starts_with(file_path, 'archive/new_files/') THEN 'v2'
            WHEN starts_with(file_path, 'archive/new_files_2/') THEN 'v3'
            WHEN starts_with(file_path, 'archive/new_files_3/') THEN 'v4'
        END AS layout,
        nullif(f[5], '\N') AS title,
        nullif(f[6], '\N') AS version,
        nullif(f[7], '\N') AS product_types,
        CASE WHEN f[8] IN ('', '\N') THEN NULL ELSE CAST(f[8] AS INTEGER) END AS units,
        CASE WHEN f[9] IN ('', '\N') THEN NULL ELSE CAST(f[9] AS DECIMAL(18, 2)) END AS developer_proceeds,
        nullif(f[10], '\N') AS begin_date,
        nullif(f[12], '\N') AS customer_currency,
        nullif(f[13], '\N') AS country_code,
        nullif(f[15], '\N') AS apple_id,
        CASE WHEN f[16] IN ('', '\N') THEN NULL ELSE CAST(f[16] AS DECIMAL(18, 2)) END AS customer_price,
        nullif(f[19], '\N') AS subscription,
        nullif(f[20], '\N') AS period
    FROM split_lines
), sales AS (
    SELECT *, CAST(strptime(begin_date, '%m/%d/%Y') AS DATE) AS sale_date FROM typed
), quotes AS (
    SELECT currency, "timestamp" AS ts, rate,
           DATE '1970-01-01' + CAST(floor("timestamp" / 86400) AS INTEGER) AS rate_day
    FROM exchange_rates
), joined AS (
    SELECT s.*, q.currency, q.ts, q.rate, q.rate_day
    FROM sales s
    LEFT JOIN quotes q ON q.currency = s.customer_currency AND q.rate_day = s.sale_date
), carried AS (
    SELECT *,
        coalesce(rate, last_value(rate IGNORE NULLS) OVER (
            PARTITION BY layout, currency
            ORDER BY rate_day, ts, rate NULLS FIRST
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS effective_rate
    FROM joined
), labelled AS (
    SELECT *,
        CASE product_types
            WHEN 'IAY' THEN 'In-App Purchase'
            WHEN '3F' THEN 'Re-Download'
            WHEN '3T' THEN 'IPad Re-Download'
            WHEN '1F' THEN 'Download'
            WHEN '7' THEN 'IPhone IPod Update'
            WHEN '1' THEN 'IPhone IPod Download'
            WHEN 'IA3' THEN 'Restore In-App Purchase'
            WHEN '7F' THEN 'Update'
            WHEN 'IA1' THEN 'In-App Purchase'
            WHEN '1T' THEN 'IPad Download'
            WHEN '7T' THEN 'IPad Update'
            ELSE 'Unknown'
        END AS product_type,
        units * (CAST(customer_price AS DOUBLE) / effective_rate) + 0.0 AS eur_amount
    FROM carried
)
"""

CONSOLIDATE_SALES_SQL = TYPED_SALE_LINES_SQL + r"""
SELECT title, version, product_type, units, developer_proceeds, date, customer_currency,
       country_code, apple_id, customer_price, eur_amount, subscription, period
FROM (
    SELECT DISTINCT layout, title, version, product_type, units, developer_proceeds,
           sale_date AS date, customer_currency, country_code, apple_id, customer_price,
           eur_amount, subscription, period
    FROM labelled
)
"""

CONSOLIDATE_LEGACY_SALES_SQL = TYPED_SALE_LINES_SQL + r"""
SELECT title, version, product_type, units, developer_proceeds, date, customer_currency,
       country_code, apple_id, customer_price, eur_amount, subscription, period
FROM (
    SELECT DISTINCT layout, title, version, product_type, units, developer_proceeds,
           sale_date AS date, customer_currency, country_code, apple_id, customer_price,
           eur_amount, subscription, period
    FROM labelled
    WHERE layout IN ('v1', 'v2')
)
"""

SALE_RATES_SQL = TYPED_SALE_LINES_SQL + r"""
SELECT file_path, line_no, layout, customer_currency, sale_date, ts AS rate_timestamp, rate,
       effective_rate
FROM carried
"""

UNCONVERTED_SALES_SQL = TYPED_SALE_LINES_SQL + r"""
SELECT customer_currency,
       count(*) AS lines,
       count(*) FILTER (WHERE ts IS NULL) AS no_rate_row,
       count(*) FILTER (WHERE ts IS NOT NULL AND effective_rate IS NULL) AS no_carry,
       count(*) FILTER (WHERE effective_rate IS NOT NULL) AS converted
FROM carried
GROUP BY customer_currency
"""

CONSOLIDATE_LEGACY_UNLABELLED_SQL = TYPED_SALE_LINES_SQL + r"""
SELECT title, version, units, developer_proceeds, date, customer_currency, country_code,
       apple_id, customer_price, eur_amount, subscription, period
FROM (
    SELECT DISTINCT layout, title, version, units, developer_proceeds, sale_date AS date,
           customer_currency, country_code, apple_id, customer_price, eur_amount, subscription,
           period
    FROM labelled
    WHERE layout IN ('v1', 'v2')
)
"""

RECONCILE_PUBLISHED_SALES_SQL = TYPED_SALE_LINES_SQL + r"""
, lines_per AS (
    SELECT layout, sale_date AS date, count(*) AS archive_lines FROM sales GROUP BY 1, 2
), joined_per AS (
    SELECT layout, sale_date AS date, count(*) AS joined_rows FROM carried GROUP BY 1, 2
), published_per AS (
    SELECT layout, date, count(*) AS published_rows FROM (
        SELECT DISTINCT layout, title, version, product_type, units, developer_proceeds,
               sale_date AS date, customer_currency, country_code, apple_id, customer_price,
               eur_amount, subscription, period
        FROM labelled
    ) GROUP BY 1, 2
)
SELECT l.layout, l.date, l.archive_lines, j.joined_rows, coalesce(p.published_rows, 0) AS published_rows
FROM lines_per l
JOIN joined_per j ON j.layout = l.layout AND j.date IS NOT DISTINCT FROM l.date
LEFT JOIN published_per p ON p.layout = l.layout AND p.date IS NOT DISTINCT FROM l.date
"""

# The same lines with money read as whole units, truncated toward zero.
TYPED_WHOLE_UNIT_LINES_SQL = TYPED_SALE_LINES_SQL.replace(
    "CAST(f[9] AS DECIMAL(18, 2))", "CAST(trunc(CAST(f[9] AS DECIMAL(18, 2))) AS DECIMAL(18, 2))"
).replace(
    "CAST(f[16] AS DECIMAL(18, 2))", "CAST(trunc(CAST(f[16] AS DECIMAL(18, 2))) AS DECIMAL(18, 2))"
)

CONSOLIDATE_SALES_WHOLE_UNITS_SQL = TYPED_WHOLE_UNIT_LINES_SQL + r"""
SELECT title, version, product_type, units, developer_proceeds, date, customer_currency,
       country_code, apple_id, customer_price, eur_amount, subscription, period
FROM (
    SELECT DISTINCT layout, title, version, product_type, units, developer_proceeds,
           sale_date AS date, customer_currency, country_code, apple_id, customer_price,
           eur_amount, subscription, period
    FROM labelled
)
"""

# Brute force as-of rate: the latest non-NULL quote on or before each (currency, date).
_AS_OF_CTE = r"""
, keys AS (SELECT DISTINCT customer_currency, sale_date FROM sales),
candidates AS (
    SELECT k.customer_currency, k.sale_date, q.rate,
           row_number() OVER (PARTITION BY k.customer_currency, k.sale_date
                              ORDER BY q.ts DESC, q.rate DESC) AS rn
    FROM keys k
    JOIN quotes q ON q.currency = k.customer_currency AND q.rate_day <= k.sale_date
                 AND q.rate IS NOT NULL
), as_of AS (
    SELECT customer_currency, sale_date, rate AS asof_rate FROM candidates WHERE rn = 1
)
"""

CONSOLIDATE_SALES_AS_OF_SQL = TYPED_SALE_LINES_SQL + _AS_OF_CTE + r"""
SELECT title, version, product_type, units, developer_proceeds, date, customer_currency,
       country_code, apple_id, customer_price, eur_amount, subscription, period
FROM (
    SELECT DISTINCT s.layout, s.title, s.version,
           CASE s.product_types
               WHEN 'IAY' THEN 'In-App Purchase'
               WHEN '3F' THEN 'Re-Download'
               WHEN '3T' THEN 'IPad Re-Download'
               WHEN '1F' THEN 'Download'
               WHEN '7' THEN 'IPhone IPod Update'
               WHEN '1' THEN 'IPhone IPod Download'
               WHEN 'IA3' THEN 'Restore In-App Purchase'
               WHEN '7F' THEN 'Update'
               WHEN 'IA1' THEN 'In-App Purchase'
               WHEN '1T' THEN 'IPad Download'
               WHEN '7T' THEN 'IPad Update'
               ELSE 'Unknown'
           END AS product_type,
           s.units, s.developer_proceeds, s.sale_date AS date, s.customer_currency,
           s.country_code, s.apple_id, s.customer_price,
           s.units * (CAST(s.customer_price AS DOUBLE) / a.asof_rate) + 0.0 AS eur_amount,
           s.subscription, s.period
    FROM sales s
    LEFT JOIN as_of a ON a.customer_currency = s.customer_currency AND a.sale_date = s.sale_date
)
"""

COMPARE_RATE_METHODS_SQL = TYPED_SALE_LINES_SQL + _AS_OF_CTE + r"""
, calendar AS (
    -- The rate calendar ends with a currency's last rate day.
    SELECT a.* FROM as_of a
    JOIN (SELECT currency, max(rate_day) AS last_day FROM quotes GROUP BY 1) e
      ON e.currency = a.customer_currency AND a.sale_date <= e.last_day
), lines_per AS (
    SELECT layout, sale_date, customer_currency, count(*) AS lines FROM sales GROUP BY 1, 2, 3
), rows_per AS (
    SELECT c.layout, c.sale_date, c.customer_currency,
           count(*) AS flagship_rows,
           count(*) FILTER (WHERE c.effective_rate IS NULL) AS flagship_null,
           count(*) FILTER (WHERE c.effective_rate IS DISTINCT FROM a.asof_rate) AS differing_rows
    FROM carried c
    LEFT JOIN calendar a ON a.customer_currency = c.customer_currency AND a.sale_date = c.sale_date
    GROUP BY 1, 2, 3
), asof_per AS (
    SELECT s.layout, s.sale_date, s.customer_currency,
           count(*) FILTER (WHERE a.asof_rate IS NULL) AS asof_null
    FROM sales s
    LEFT JOIN calendar a ON a.customer_currency = s.customer_currency AND a.sale_date = s.sale_date
    GROUP BY 1, 2, 3
)
SELECT l.layout, l.sale_date AS date, l.customer_currency, l.lines, r.flagship_rows,
       r.flagship_null, p.asof_null, r.differing_rows
FROM lines_per l
JOIN rows_per r ON r.layout = l.layout AND r.sale_date IS NOT DISTINCT FROM l.sale_date
               AND r.customer_currency IS NOT DISTINCT FROM l.customer_currency
JOIN asof_per p ON p.layout = l.layout AND p.sale_date IS NOT DISTINCT FROM l.sale_date
               AND p.customer_currency IS NOT DISTINCT FROM l.customer_currency
"""

DISTINCT_LOSS_AUDIT_SQL = TYPED_SALE_LINES_SQL + r"""
, grouped AS (
    SELECT layout, title, version,
           CASE product_types
               WHEN 'IAY' THEN 'In-App Purchase'
               WHEN '3F' THEN 'Re-Download'
               WHEN '3T' THEN 'IPad Re-Download'
               WHEN '1F' THEN 'Download'
               WHEN '7' THEN 'IPhone IPod Update'
               WHEN '1' THEN 'IPhone IPod Download'
               WHEN 'IA3' THEN 'Restore In-App Purchase'
               WHEN '7F' THEN 'Update'
               WHEN 'IA1' THEN 'In-App Purchase'
               WHEN '1T' THEN 'IPad Download'
               WHEN '7T' THEN 'IPad Update'
               ELSE 'Unknown'
           END AS product_type,
           units, developer_proceeds, sale_date AS date, customer_currency, country_code,
           apple_id, customer_price, subscription, period, line
    FROM sales
)
SELECT layout, title, version, product_type, units, developer_proceeds, date,
       customer_currency, country_code, apple_id, customer_price, subscription, period,
       count(*) AS lines, count(DISTINCT line) AS distinct_texts,
       CAST(units AS BIGINT) * (count(*) - 1) AS units_dropped
FROM grouped
GROUP BY layout, title, version, product_type, units, developer_proceeds, date,
         customer_currency, country_code, apple_id, customer_price, subscription, period
HAVING count(*) >= 2
"""
