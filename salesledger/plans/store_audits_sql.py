"""Reference SQL (DuckDB dialect) for the report-store audits, used by the tests."""

from salesledger.plans.archive_stats_sql import ARCHIVE_LINES_SQL
from salesledger.plans.backfill_sql import STORED_FILES_SQL
from salesledger.plans.loading_sql import LOAD_VIOLATIONS_SQL

_DATA_LINES_SQL = r"""
SELECT file_path, count(*) FILTER (WHERE line_no > 1) AS data_lines
FROM report_lines GROUP BY file_path
"""

EMPTY_REPORTS_SQL = r"""
SELECT f.file_path, f.vendor_number, f.report_day,
       CASE WHEN f.size_bytes = 0 THEN 'zero_bytes' ELSE 'header_only' END AS kind
FROM (""" + STORED_FILES_SQL + r""") f
LEFT JOIN (""" + _DATA_LINES_SQL + r""") c ON c.file_path = f.file_path
WHERE f.size_bytes = 0 OR coalesce(c.data_lines, 0) = 0
"""

DUPLICATE_LINES_REPORT_SQL = r"""
SELECT file_path, line, count(*) AS copies, min(line_no) AS first_line_no
FROM report_lines
WHERE line_no > 1
GROUP BY file_path, line
HAVING count(*) >= 2
"""

LATE_FILED_REPORTS_SQL = r"""
SELECT file_path, report_day, modified_at,
       CAST(CAST(modified_at AS DATE) - report_day AS INTEGER) AS lag_days
FROM (""" + STORED_FILES_SQL + r""")
WHERE layout IS NOT NULL AND size_bytes > 0
  AND CAST(modified_at AS DATE) - report_day > 2
"""

ARCHIVE_INVENTORY_SQL = r"""
WITH f AS (
    SELECT s.*,
           CASE
               WHEN starts_with(file_path, 'archive/old_files/') THEN 'archive/old_files/'
               WHEN starts_with(file_path, 'archive/new_files/') THEN 'archive/new_files/'
               WHEN starts_with(file_path, 'archive/new_files_2/') THEN 'archive/new_files_2/'
               WHEN starts_with(file_path, 'archive/new_files_3/') THEN 'archive/new_files_3/'
               WHEN starts_with(file_path, 'inbox/') THEN 'inbox/'
           END AS prefix
    FROM (""" + STORED_FILES_SQL + r""") s
)
SELECT prefix, count(*) AS files, count(*) FILTER (WHERE size_bytes = 0) AS zero_byte_files,
       sum(size_bytes) AS bytes, sum(coalesce(c.data_lines, 0)) AS data_lines,
       min(report_day) AS first_day, max(report_day) AS last_day,
       count(DISTINCT vendor_number) AS accounts
FROM f LEFT JOIN (""" + _DATA_LINES_SQL + r""") c ON c.file_path = f.file_path
WHERE prefix IS NOT NULL
GROUP BY prefix
"""

LAYOUT_RANGE_VIOLATIONS_SQL = r"""
WITH f AS (
    SELECT *, CASE
        WHEN report_day <= DATE '2015-10-25' THEN 'v1'
        WHEN report_day <= DATE '2016-06-13' THEN 'v2'
        WHEN report_day <= DATE '2016-09-11' THEN 'v3'
        ELSE 'v4' END AS day_layout
    FROM (""" + STORED_FILES_SQL + r""")
    WHERE layout IS NOT NULL AND size_bytes > 0
)
SELECT f.file_path, f.layout, f.report_day, f.day_layout, coalesce(c.data_lines, 0) AS data_lines
FROM f LEFT JOIN (""" + _DATA_LINES_SQL + r""") c ON c.file_path = f.file_path
WHERE f.layout <> f.day_layout
"""

LATE_LINES_SQL = ARCHIVE_LINES_SQL + r"""
, dated AS (
    SELECT file_path, line_no, report_day,
           CASE WHEN regexp_matches(begin_date, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$')
                THEN CAST(try_strptime(begin_date, '%m/%d/%Y') AS DATE) END AS sale_date
    FROM archive
)
SELECT file_path, line_no, report_day, sale_date,
       CAST(report_day - sale_date AS INTEGER) AS days_before
FROM dated WHERE sale_date <> report_day
"""

VALIDATE_INBOX_DELIVERIES_SQL = r"""
WITH violations AS (""" + LOAD_VIOLATIONS_SQL + r"""),
bad AS (SELECT file_path, count(DISTINCT line_no) AS bad_lines FROM violations GROUP BY file_path),
counts AS (""" + _DATA_LINES_SQL + r"""),
files AS (""" + STORED_FILES_SQL + r""")
SELECT f.file_path, f.vendor_number, f.report_day,
       CASE WHEN f.report_day <= DATE '2015-10-25' THEN 'v1'
            WHEN f.report_day <= DATE '2016-06-13' THEN 'v2'
            WHEN f.report_day <= DATE '2016-09-11' THEN 'v3'
            WHEN f.report_day IS NOT NULL THEN 'v4' END AS layout,
       coalesce(c.data_lines, 0) AS data_lines, coalesce(b.bad_lines, 0) AS bad_lines,
       CASE WHEN f.size_bytes = 0 THEN 'empty'
            WHEN coalesce(b.bad_lines, 0) > 0 THEN 'bad' ELSE 'clean' END AS verdict
FROM files f
LEFT JOIN counts c ON c.file_path = f.file_path
LEFT JOIN bad b ON b.file_path = f.file_path
WHERE starts_with(f.file_path, 'inbox/')
"""

RESTATED_DELIVERIES_SQL = r"""
WITH files AS (""" + STORED_FILES_SQL + r"""),
inbox AS (
    SELECT file_path AS inbox_path, vendor_number, report_day,
           CASE WHEN report_day <= DATE '2015-10-25' THEN 'v1'
                WHEN report_day <= DATE '2016-06-13' THEN 'v2'
                WHEN report_day <= DATE '2016-09-11' THEN 'v3'
                ELSE 'v4' END AS layout
    FROM files WHERE starts_with(file_path, 'inbox/') AND size_bytes > 0
), pairs AS (
    SELECT i.inbox_path, min(a.file_path) AS archive_path
    FROM inbox i JOIN files a
      ON a.layout = i.layout AND a.vendor_number = i.vendor_number
     AND a.report_day = i.report_day AND a.size_bytes > 0
    GROUP BY i.inbox_path
), texts AS (
    SELECT file_path, count(*) AS n, list_sort(list(line)) AS sorted_lines
    FROM report_lines WHERE line_no > 1 GROUP BY file_path
)
SELECT p.inbox_path, p.archive_path, coalesce(ti.n, 0) AS inbox_lines,
       coalesce(ta.n, 0) AS archive_lines,
       coalesce(ti.sorted_lines, []) = coalesce(ta.sorted_lines, []) AS identical
FROM pairs p
LEFT JOIN texts ti ON ti.file_path = p.inbox_path
LEFT JOIN texts ta ON ta.file_path = p.archive_path
"""

CROSS_LAYOUT_DUPLICATES_SQL = r"""
WITH files AS (""" + STORED_FILES_SQL + r"""),
arch AS (
    SELECT * FROM files
    WHERE layout IS NOT NULL AND size_bytes > 0 AND vendor_number IS NOT NULL AND report_day IS NOT NULL
), multi AS (
    SELECT vendor_number, report_day, list_sort(list(DISTINCT layout)) AS layouts, count(*) AS files
    FROM arch GROUP BY vendor_number, report_day
    HAVING count(DISTINCT layout) >= 2
), cut AS (
    SELECT a.vendor_number, a.report_day, a.file_path,
           array_to_string(string_split(l.line, chr(9))[1:22], chr(9)) AS c
    FROM arch a
    JOIN multi m ON m.vendor_number = a.vendor_number AND m.report_day = a.report_day
    JOIN report_lines l ON l.file_path = a.file_path AND l.line_no > 1
), per_file AS (
    SELECT a.vendor_number, a.report_day, a.file_path,
           coalesce(list_sort(list(c.c) FILTER (WHERE c.c IS NOT NULL)), []) AS sorted_cut,
           count(c.c) AS n
    FROM arch a
    JOIN multi m ON m.vendor_number = a.vendor_number AND m.report_day = a.report_day
    LEFT JOIN cut c ON c.file_path = a.file_path
    GROUP BY a.vendor_number, a.report_day, a.file_path
)
SELECT m.vendor_number, m.report_day, m.layouts, m.files, sum(p.n) AS data_lines,
       count(DISTINCT p.sorted_cut) = 1 AS same_sales
FROM multi m
JOIN per_file p ON p.vendor_number = m.vendor_number AND p.report_day = m.report_day
GROUP BY m.vendor_number, m.report_day, m.layouts, m.files
"""
