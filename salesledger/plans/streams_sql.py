"""Reference SQL (DuckDB dialect) for the streaming jobs: what they must equal once caught up."""

from salesledger.plans.loading_sql import LOAD_VIOLATIONS_SQL, TYPED_REPORT_LINES_SQL
from salesledger.plans.rate_feed_sql import DAILY_RATES_SQL
from salesledger.plans.store_audits_sql import VALIDATE_INBOX_DELIVERIES_SQL

# Typed archive lines, leaving out whole files that break their layout.
STREAM_REPORT_INGEST_SQL = r"""
SELECT * FROM (""" + TYPED_REPORT_LINES_SQL + r""") t
WHERE t.file_path NOT IN (SELECT file_path FROM (""" + LOAD_VIOLATIONS_SQL + r"""))
"""

STREAM_DAILY_UNITS_SQL = r"""
SELECT report_day,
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
       count(*) AS lines, sum(units) AS units
FROM (""" + TYPED_REPORT_LINES_SQL + r""")
GROUP BY 1, 2
"""

STREAM_RATE_FEED_SQL = r"""
WITH q AS (""" + DAILY_RATES_SQL + r"""),
ranked AS (
    SELECT currency, rate_day, rate,
           row_number() OVER (PARTITION BY currency, rate_day
                              ORDER BY rate IS NULL, "timestamp" DESC, rate DESC) AS rn
    FROM q
)
SELECT currency, rate_day AS day,
       max(rate) FILTER (WHERE rn = 1) AS rate,
       count(*) AS quotes
FROM ranked GROUP BY currency, rate_day
"""

STREAM_INBOX_VALIDATION_SQL = r"""
SELECT v.* FROM (""" + VALIDATE_INBOX_DELIVERIES_SQL + r""") v
JOIN report_files f ON f.file_path = v.file_path
WHERE f.size_bytes > 0
"""
