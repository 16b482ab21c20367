"""Reference SQL (DuckDB dialect) for the rate-feed jobs, used by the tests."""

# Every quote with its UTC day.
DAILY_RATES_SQL = r"""
SELECT currency, "timestamp", rate,
       DATE '1970-01-01' + CAST(floor("timestamp" / 86400) AS INTEGER) AS rate_day
FROM exchange_rates
"""

MULTI_RATE_DAYS_SQL = r"""
SELECT currency, rate_day AS day, count(*) AS quotes, count(DISTINCT rate) AS distinct_rates,
       min(rate) AS min_rate, max(rate) AS max_rate
FROM (""" + DAILY_RATES_SQL + r""")
GROUP BY currency, rate_day
HAVING count(DISTINCT rate) >= 2
"""

RATE_FEED_ISSUES_SQL = r"""
SELECT currency, "timestamp", rate,
       CASE WHEN rate IS NULL THEN 'null_rate'
            WHEN rate <= 0 THEN 'non_positive'
            ELSE 'repeated' END AS issue,
       count(*) AS copies
FROM exchange_rates
GROUP BY currency, "timestamp", rate
HAVING rate IS NULL OR rate <= 0 OR count(*) > 1
"""

# Calendar days per currency, from its first to its last rate day.
_CALENDAR_DAYS_SQL = r"""
quotes AS (""" + DAILY_RATES_SQL + r"""),
span AS (SELECT currency, min(rate_day) AS lo, max(rate_day) AS hi FROM quotes GROUP BY currency),
days AS (
    SELECT currency, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day
    FROM span
)
"""

RATE_GAPS_SQL = "WITH " + _CALENDAR_DAYS_SQL + r""",
per_day AS (SELECT currency, rate_day, count(*) AS n, count(rate) AS usable
            FROM quotes GROUP BY currency, rate_day)
SELECT d.currency, d.day, CASE WHEN p.n IS NULL THEN 'no_row' ELSE 'null_only' END AS gap
FROM days d
LEFT JOIN per_day p ON p.currency = d.currency AND p.rate_day = d.day
WHERE p.n IS NULL OR p.usable = 0
"""

# Brute force: every earlier non-NULL quote is a candidate, the latest wins.
DAILY_RATE_CALENDAR_SQL = "WITH " + _CALENDAR_DAYS_SQL + r""",
candidates AS (
    SELECT d.currency, d.day, q.rate, q.rate_day,
           row_number() OVER (PARTITION BY d.currency, d.day
                              ORDER BY q."timestamp" DESC, q.rate DESC) AS rn
    FROM days d
    JOIN quotes q ON q.currency = d.currency AND q.rate_day <= d.day AND q.rate IS NOT NULL
)
SELECT d.currency, d.day, c.rate, c.rate_day AS source_day
FROM days d
LEFT JOIN candidates c ON c.currency = d.currency AND c.day = d.day AND c.rn = 1
"""
