"""Reference SQL (DuckDB dialect) for reports over the published sales table."""

from salesledger.plans.conversion_sql import CONSOLIDATE_SALES_SQL

_SALES = "WITH sales AS (" + CONSOLIDATE_SALES_SQL + ")\n"

DAILY_REVENUE_EUR_SQL = _SALES + r"""
SELECT date, count(*) AS rows, sum(units) AS units, sum(eur_amount) AS eur_revenue,
       count(*) FILTER (WHERE eur_amount IS NULL) AS unconverted_rows
FROM sales GROUP BY date
"""

MONTHLY_APP_REVENUE_SQL = _SALES + r"""
SELECT apple_id, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS rows, sum(units) AS units,
       sum(eur_amount) AS eur_revenue
FROM sales GROUP BY 1, 2
"""

FREE_VS_PAID_UNITS_SQL = _SALES + r"""
SELECT date,
       coalesce(sum(units) FILTER (WHERE customer_price = 0), 0) AS free_units,
       coalesce(sum(units) FILTER (WHERE customer_price > 0), 0) AS paid_units,
       coalesce(sum(units) FILTER (WHERE customer_price < 0), 0) AS negative_price_units
FROM sales GROUP BY date
"""

REFUND_SUMMARY_SQL = _SALES + r"""
SELECT apple_id, CAST(date_trunc('month', date) AS DATE) AS month,
       count(*) FILTER (WHERE units < 0) AS refund_rows,
       -sum(units) FILTER (WHERE units < 0) AS refund_units,
       sum(eur_amount) FILTER (WHERE units < 0) AS refund_eur,
       coalesce(sum(units) FILTER (WHERE units > 0), 0) AS sale_units
FROM sales GROUP BY 1, 2
HAVING count(*) FILTER (WHERE units < 0) > 0
"""

PRICE_POINTS_SQL = _SALES + r"""
SELECT apple_id, customer_currency, customer_price, count(*) AS rows, sum(units) AS units,
       min(date) AS first_date, max(date) AS last_date
FROM sales GROUP BY apple_id, customer_currency, customer_price
"""

REVENUE_ROLLUP_SQL = _SALES + r"""
SELECT CAST(3 - grouping(month) - grouping(country_code) - grouping(product_type) AS INTEGER) AS level,
       month, country_code, product_type, count(*) AS rows, sum(units) AS units,
       sum(eur_amount) AS eur_revenue
FROM (SELECT *, CAST(date_trunc('month', date) AS DATE) AS month FROM sales)
GROUP BY ROLLUP (month, country_code, product_type)
"""

TOP_APPS_BY_MONTH_SQL = _SALES + r"""
SELECT month, rank, apple_id, eur_revenue FROM (
    SELECT month, apple_id, eur_revenue,
           CAST(row_number() OVER (PARTITION BY month ORDER BY eur_revenue DESC, apple_id) AS INTEGER) AS rank
    FROM (SELECT apple_id, CAST(date_trunc('month', date) AS DATE) AS month, sum(eur_amount) AS eur_revenue
          FROM sales GROUP BY 1, 2)
    WHERE eur_revenue IS NOT NULL
) WHERE rank <= 10
"""

PRODUCT_TYPE_MIX_SQL = _SALES + r"""
SELECT CAST(date_trunc('month', date) AS DATE) AS month, product_type, count(*) AS rows,
       sum(units) AS units
FROM sales GROUP BY 1, 2
"""

COUNTRY_REVENUE_SHARE_SQL = _SALES + r"""
, per AS (
    SELECT CAST(date_trunc('month', date) AS DATE) AS month, country_code,
           sum(eur_amount) AS eur_revenue
    FROM sales GROUP BY 1, 2
), totals AS (
    SELECT CAST(date_trunc('month', date) AS DATE) AS month, sum(eur_amount) AS total
    FROM sales GROUP BY 1
)
SELECT p.month, p.country_code, p.eur_revenue,
       CASE WHEN t.total <> 0 THEN p.eur_revenue / t.total END AS share
FROM per p JOIN totals t ON t.month = p.month
"""

SUBSCRIPTION_ACTIVITY_SQL = _SALES + r"""
SELECT apple_id, CAST(date_trunc('month', date) AS DATE) AS month, subscription, period,
       count(*) AS rows, sum(units) AS units, sum(eur_amount) AS eur_revenue
FROM sales WHERE subscription IN ('New', 'Renewal')
GROUP BY 1, 2, 3, 4
"""

PROCEEDS_BY_CURRENCY_SQL = _SALES + r"""
SELECT CAST(date_trunc('month', date) AS DATE) AS month, customer_currency, sum(units) AS units,
       CAST(sum(CAST(units * developer_proceeds AS DECIMAL(38, 2))) AS DECIMAL(38, 2)) AS proceeds
FROM sales GROUP BY 1, 2
"""

RUNNING_APP_REVENUE_SQL = _SALES + r"""
, daily AS (
    SELECT apple_id, date, coalesce(sum(eur_amount), 0.0) AS day_eur FROM sales GROUP BY 1, 2
)
SELECT apple_id, date, day_eur,
       sum(day_eur) OVER (PARTITION BY apple_id ORDER BY date
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_eur
FROM daily
"""

REVENUE_DAY_OVER_DAY_SQL = _SALES + r"""
, daily AS (
    SELECT customer_currency, date, coalesce(sum(eur_amount), 0.0) AS eur_revenue
    FROM sales GROUP BY 1, 2
)
SELECT customer_currency, date, eur_revenue,
       lag(date) OVER w AS prev_date,
       lag(eur_revenue) OVER w AS prev_eur,
       eur_revenue - lag(eur_revenue) OVER w AS change
FROM daily
WINDOW w AS (PARTITION BY customer_currency ORDER BY date)
"""

CURRENCY_EXPOSURE_SQL = _SALES + r"""
SELECT CAST(date_trunc('month', date) AS DATE) AS month, customer_currency, count(*) AS rows,
       CAST(sum(CAST(units * customer_price AS DECIMAL(38, 2))) AS DECIMAL(38, 2)) AS local_sales,
       sum(eur_amount) AS eur_revenue,
       count(eur_amount) / count(*) AS converted_share
FROM sales GROUP BY 1, 2
"""

MONTHLY_UNITS_PIVOT_SQL = _SALES + r"""
SELECT CAST(date_trunc('month', date) AS DATE) AS month,
       coalesce(sum(units) FILTER (WHERE product_type = 'In-App Purchase'), 0) AS in_app_purchase,
       coalesce(sum(units) FILTER (WHERE product_type = 'Restore In-App Purchase'), 0) AS restore_in_app_purchase,
       coalesce(sum(units) FILTER (WHERE product_type = 'IPhone IPod Download'), 0) AS iphone_ipod_download,
       coalesce(sum(units) FILTER (WHERE product_type = 'Download'), 0) AS download,
       coalesce(sum(units) FILTER (WHERE product_type = 'IPad Download'), 0) AS ipad_download,
       coalesce(sum(units) FILTER (WHERE product_type = 'Re-Download'), 0) AS re_download,
       coalesce(sum(units) FILTER (WHERE product_type = 'IPad Re-Download'), 0) AS ipad_re_download,
       coalesce(sum(units) FILTER (WHERE product_type = 'IPhone IPod Update'), 0) AS iphone_ipod_update,
       coalesce(sum(units) FILTER (WHERE product_type = 'Update'), 0) AS update,
       coalesce(sum(units) FILTER (WHERE product_type = 'IPad Update'), 0) AS ipad_update,
       coalesce(sum(units) FILTER (WHERE product_type = 'Unknown'), 0) AS unknown
FROM sales GROUP BY 1
"""

CONSTANT_CURRENCY_REVENUE_SQL = _SALES + r"""
, sold AS (
    SELECT customer_currency, CAST(date_trunc('month', date) AS DATE) AS month,
           CAST(sum(CAST(units * customer_price AS DECIMAL(38, 2))) AS DECIMAL(38, 2)) AS local_revenue,
           sum(eur_amount) AS eur_revenue
    FROM sales WHERE eur_amount IS NOT NULL GROUP BY 1, 2
), quotes AS (
    SELECT currency, "timestamp" AS ts, rate,
           DATE '1970-01-01' + CAST(floor("timestamp" / 86400) AS INTEGER) AS rate_day
    FROM exchange_rates
), spans AS (
    SELECT currency, min(rate_day) AS lo, max(rate_day) AS hi FROM quotes GROUP BY 1
), days AS (
    SELECT currency, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM spans
), known AS (
    SELECT d.currency, d.day,
           (SELECT q.rate FROM quotes q
            WHERE q.currency = d.currency AND q.rate_day <= d.day AND q.rate IS NOT NULL
            ORDER BY q.ts DESC, q.rate DESC LIMIT 1) AS rate
    FROM days d
), averages AS (
    SELECT currency, CAST(date_trunc('month', day) + INTERVAL 1 MONTH AS DATE) AS month, avg(rate) AS previous_rate
    FROM known GROUP BY 1, 2
)
SELECT s.customer_currency, s.month, s.local_revenue, s.eur_revenue, a.previous_rate,
       CASE WHEN a.previous_rate <> 0 THEN CAST(s.local_revenue AS DOUBLE) / a.previous_rate END AS eur_at_previous_rate
FROM sold s
LEFT JOIN averages a ON a.currency = s.customer_currency AND a.month = s.month
"""

# Day by day: every sale has a row for each day of its term.
SUBSCRIPTION_REVENUE_SCHEDULE_SQL = _SALES + r"""
, terms AS (
    SELECT apple_id, date, eur_amount,
           CAST(CASE WHEN NOT regexp_full_match(coalesce(period, ''), '0*[1-9][0-9]{0,4} (Day|Month|Year)s?')
                     THEN date + INTERVAL 1 DAY
                     WHEN period LIKE '% Day%' THEN date + to_days(CAST(split_part(period, ' ', 1) AS INTEGER))
                     WHEN period LIKE '% Month%' THEN date + to_months(CAST(split_part(period, ' ', 1) AS INTEGER))
                     ELSE date + to_years(CAST(split_part(period, ' ', 1) AS INTEGER)) END AS DATE) AS term_end
    FROM sales WHERE subscription IN ('New', 'Renewal') AND date IS NOT NULL AND eur_amount IS NOT NULL
), days AS (
    SELECT apple_id, date, CAST(day AS DATE) AS day, sum(share) AS share
    FROM (SELECT apple_id, date, eur_amount / (term_end - date) AS share,
                 unnest(range(CAST(date AS TIMESTAMP), CAST(term_end AS TIMESTAMP), INTERVAL 1 DAY)) AS day FROM terms)
    GROUP BY ALL
), earned AS (
    SELECT apple_id, CAST(date_trunc('month', day) AS DATE) AS month, sum(share) AS earned_eur FROM days GROUP BY 1, 2
), billed AS (
    SELECT apple_id, CAST(date_trunc('month', date) AS DATE) AS month, sum(eur_amount) AS billed_eur
    FROM terms GROUP BY 1, 2
), deferred AS (
    SELECT e.apple_id, e.month, sum(d.share) AS deferred_eur
    FROM earned e JOIN days d ON d.apple_id IS NOT DISTINCT FROM e.apple_id
        AND d.date <= last_day(e.month) AND d.day > last_day(e.month)
    GROUP BY 1, 2
)
SELECT e.apple_id, e.month, coalesce(b.billed_eur, 0) AS billed_eur, e.earned_eur,
       coalesce(d.deferred_eur, 0) AS deferred_eur
FROM earned e
LEFT JOIN billed b ON b.apple_id IS NOT DISTINCT FROM e.apple_id AND b.month = e.month
LEFT JOIN deferred d ON d.apple_id IS NOT DISTINCT FROM e.apple_id AND d.month = e.month
"""
