"""Reference SQL (DuckDB dialect) for the backfill jobs with their default parameters.

The backfill starts on 2016-06-14 and the run date is 2016-11-01, so the
last expected day is 2016-10-31.
"""

_NAME_PATTERN = r"(?:^|/)S_D_([^/]+)_([0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2})\.txt\.gz$"

# Files with their layout (by prefix), vendor number and report day (by name).
STORED_FILES_SQL = r"""
SELECT file_path, size_bytes, modified_at,
       CASE
           WHEN starts_with(file_path, 'archive/old_files/') THEN 'v1'
           WHEN starts_with(file_path, 'archive/new_files/') THEN 'v2'
           WHEN starts_with(file_path, 'archive/new_files_2/') THEN 'v3'
           WHEN starts_with(file_path, 'archive/new_files_3/') THEN 'v4'
       END AS layout,
       nullif(regexp_extract(file_path, '""" + _NAME_PATTERN + r"""', 1), '') AS vendor_number,
       CAST(strptime(nullif(replace(regexp_extract(file_path, '""" + _NAME_PATTERN + r"""', 2), '-', ''), ''),
                     '%Y%m%d') AS DATE) AS report_day
FROM report_files
"""

LANDED_DAYS_SQL = r"""
SELECT layout, vendor_number, report_day, count(*) AS files
FROM (""" + STORED_FILES_SQL + r""")
WHERE size_bytes > 0 AND layout IS NOT NULL AND vendor_number IS NOT NULL AND report_day IS NOT NULL
GROUP BY layout, vendor_number, report_day
"""

_EXPECTED_CTE = r"""
bounds AS (
    SELECT vendor_id, vendor_number,
           greatest(DATE '2016-06-14', opened_on) AS lo,
           CASE WHEN closed_on IS NULL OR closed_on > DATE '2016-10-31'
                THEN DATE '2016-10-31' ELSE closed_on END AS hi
    FROM accounts
), expected AS (
    SELECT vendor_id, vendor_number,
           CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS report_day
    FROM bounds WHERE lo <= hi
), routed AS (
    SELECT *, CASE
        WHEN report_day <= DATE '2015-10-25' THEN 'v1'
        WHEN report_day <= DATE '2016-06-13' THEN 'v2'
        WHEN report_day <= DATE '2016-09-11' THEN 'v3'
        ELSE 'v4' END AS layout
    FROM expected
), landed AS (""" + LANDED_DAYS_SQL + r""")
"""

EXPECTED_DAYS_SQL = "WITH " + _EXPECTED_CTE + "SELECT vendor_id, report_day FROM expected"

MISSING_DAYS_SQL = "WITH " + _EXPECTED_CTE + r"""
SELECT r.vendor_id, r.report_day, r.layout
FROM routed r
WHERE NOT EXISTS (
    SELECT 1 FROM landed l
    WHERE l.layout = r.layout AND l.vendor_number = r.vendor_number AND l.report_day = r.report_day)
"""

BACKFILL_DAY_STATUS_SQL = "WITH " + _EXPECTED_CTE + r"""
SELECT r.vendor_id, r.report_day, r.layout,
       CASE
           WHEN EXISTS (SELECT 1 FROM landed l WHERE l.layout = r.layout
                        AND l.vendor_number = r.vendor_number AND l.report_day = r.report_day)
               THEN 'landed'
           WHEN EXISTS (SELECT 1 FROM report_files f WHERE f.size_bytes > 0 AND f.file_path =
                        'inbox/S_D_' || r.vendor_number || '_' || strftime(r.report_day, '%Y%m%d') || '.txt.gz')
               THEN 'ready'
           ELSE 'unavailable'
       END AS status
FROM routed r
"""

ACCOUNT_LAYOUT_TIMELINE_SQL = r"""
SELECT vendor_number, layout, count(*) AS files, min(report_day) AS first_day,
       max(report_day) AS last_day
FROM (""" + STORED_FILES_SQL + r""")
WHERE size_bytes > 0 AND layout IS NOT NULL AND vendor_number IS NOT NULL
GROUP BY vendor_number, layout
"""

REPORT_KEYS_SQL = "WITH " + _EXPECTED_CTE + r"""
SELECT r.vendor_id, r.report_day,
       'S_D_' || r.vendor_number || '_' || strftime(r.report_day, '%Y%m%d') || '.txt.gz' AS delivered_name,
       CASE r.layout
           WHEN 'v1' THEN 'archive/old_files/'
           WHEN 'v2' THEN 'archive/new_files/'
           WHEN 'v3' THEN 'archive/new_files_2/'
           ELSE 'archive/new_files_3/'
       END || strftime(r.report_day, '%Y%m%d') || '/S_D_' || r.vendor_number || '_'
           || strftime(r.report_day, '%Y-%m-%d') || '.txt.gz' AS archive_key
FROM routed r
WHERE NOT EXISTS (
    SELECT 1 FROM landed l
    WHERE l.layout = r.layout AND l.vendor_number = r.vendor_number AND l.report_day = r.report_day)
"""

ACCOUNT_COVERAGE_SQL = r"""
WITH status AS (""" + BACKFILL_DAY_STATUS_SQL + r""")
SELECT a.vendor_id,
       count(s.vendor_id) AS expected,
       count(s.vendor_id) FILTER (WHERE s.status = 'landed') AS landed,
       count(s.vendor_id) FILTER (WHERE s.status = 'ready') AS ready,
       count(s.vendor_id) FILTER (WHERE s.status = 'unavailable') AS unavailable,
       CASE WHEN count(s.vendor_id) > 0
            THEN (count(s.vendor_id) FILTER (WHERE s.status = 'landed'))::DOUBLE / count(s.vendor_id) END
           AS completeness
FROM accounts a LEFT JOIN status s ON s.vendor_id = a.vendor_id
GROUP BY a.vendor_id
"""
