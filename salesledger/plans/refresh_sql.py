"""Reference SQL (DuckDB dialect) for the write jobs whose result has a plain definition."""

from salesledger.plans.backfill_sql import _EXPECTED_CTE
from salesledger.plans.conversion_sql import CONSOLIDATE_SALES_SQL, TYPED_SALE_LINES_SQL
from salesledger.plans.loading_sql import LOAD_VIOLATIONS_SQL, TYPED_REPORT_LINES_SQL

# The union of the four layout tables is every typed archive line.
LOAD_LAYOUT_TABLES_SQL = TYPED_REPORT_LINES_SQL

# A reader of the published name sees the euro sales table.
PUBLISH_SALES_TABLE_SQL = CONSOLIDATE_SALES_SQL

# Ready deliveries (default run date 2016-11-01) and whether each lands or is rejected.
_LANDING_CTE = "WITH " + _EXPECTED_CTE + r""",
violations AS (""" + LOAD_VIOLATIONS_SQL + r"""),
ready AS (
    SELECT r.*,
           'inbox/S_D_' || r.vendor_number || '_' || strftime(r.report_day, '%Y%m%d') || '.txt.gz' AS inbox_path,
           CASE r.layout
               WHEN 'v1' THEN 'archive/old_files/'
               WHEN 'v2' THEN 'archive/new_files/'
               WHEN 'v3' THEN 'archive/new_files_2/'
               ELSE 'archive/new_files_3/'
           END || strftime(r.report_day, '%Y%m%d') || '/S_D_' || r.vendor_number || '_'
               || strftime(r.report_day, '%Y-%m-%d') || '.txt.gz' AS archive_path
    FROM routed r
    WHERE NOT EXISTS (SELECT 1 FROM landed l WHERE l.layout = r.layout
                      AND l.vendor_number = r.vendor_number AND l.report_day = r.report_day)
), outcomes AS (
    SELECT d.vendor_id, d.report_day, d.layout, d.inbox_path, d.archive_path,
           CASE WHEN d.inbox_path IN (SELECT file_path FROM violations) THEN 'rejected'
                ELSE 'landed' END AS outcome,
           (SELECT count(*) FROM report_lines l WHERE l.file_path = d.inbox_path AND l.line_no > 1)
               AS data_lines
    FROM ready d
    WHERE EXISTS (SELECT 1 FROM report_files f WHERE f.file_path = d.inbox_path AND f.size_bytes > 0)
)
"""

LAND_DELIVERED_REPORTS_SQL = _LANDING_CTE + r"""
SELECT vendor_id, report_day, layout, inbox_path, archive_path, outcome, data_lines FROM outcomes
"""

# The archive after landing: stored lines plus the landed deliveries under their archive keys.
_AFTER_LANDING_CTE = _LANDING_CTE + r""",
all_lines AS (
    SELECT file_path, line_no, line FROM report_lines
    UNION ALL
    SELECT o.archive_path AS file_path, l.line_no, l.line
    FROM outcomes o JOIN report_lines l ON l.file_path = o.inbox_path
    WHERE o.outcome = 'landed'
),
""" + TYPED_SALE_LINES_SQL.replace("WITH split_lines AS (", "split_lines AS (", 1).replace(
    "FROM report_lines", "FROM all_lines", 1
)

REFRESH_SALES_LEDGER_SQL = _AFTER_LANDING_CTE + CONSOLIDATE_SALES_SQL[len(TYPED_SALE_LINES_SQL):]

RESTART_AFTER_FAILED_REFRESH_SQL = REFRESH_SALES_LEDGER_SQL

INCREMENTAL_SALES_REFRESH_SQL = _AFTER_LANDING_CTE + r"""
SELECT DISTINCT layout, title, version, product_type, units, developer_proceeds,
       sale_date AS date, customer_currency, country_code, apple_id, customer_price,
       eur_amount, subscription, period
FROM labelled
"""
