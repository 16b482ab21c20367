"""Reference SQL (DuckDB dialect) for the line-level jobs, used by the tests."""

from salesledger.plans.archive_stats_sql import ARCHIVE_LINES_SQL

PRODUCT_TYPE_LABEL_SQL = ARCHIVE_LINES_SQL + r"""
SELECT product_types,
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
       count(*) AS lines
FROM archive GROUP BY product_types
"""

UNPARSEABLE_REPORT_DATES_SQL = ARCHIVE_LINES_SQL + r"""
SELECT file_path, line_no, begin_date
FROM archive
WHERE begin_date IS NULL
   OR NOT regexp_matches(begin_date, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$')
   OR try_strptime(begin_date, '%m/%d/%Y') IS NULL
"""

# Report columns by position: name, kind and declared width in bytes.
_COLUMN_SPECS_SQL = r"""
spec(pos, name, kind, width) AS (VALUES
    (1, 'provider', 'text', 10), (2, 'provider_country', 'text', 5), (3, 'sku', 'text', 100),
    (4, 'developer', 'text', 200), (5, 'title', 'text', 200), (6, 'version', 'text', 10),
    (7, 'product_types', 'text', 20), (8, 'units', 'int', 0), (9, 'developer_proceeds', 'money', 0),
    (10, 'begin_date', 'text', 20), (11, 'end_date', 'text', 20), (12, 'customer_currency', 'text', 5),
    (13, 'country_code', 'text', 5), (14, 'country_proceeds', 'text', 5), (15, 'apple_id', 'text', 40),
    (16, 'customer_price', 'money', 0), (17, 'promo_code', 'text', 20), (18, 'parent_id', 'int', 0),
    (19, 'subscription', 'text', 20), (20, 'period', 'text', 20), (21, 'category', 'text', 15),
    (22, 'cmb', 'text', 10), (23, 'device', 'text', 10), (24, 'supported_platforms', 'text', 15),
    (25, 'proceeds_reason', 'text', 100), (26, 'preserved_pricing', 'text', 250), (27, 'client', 'text', 250)
)
"""

LOAD_VIOLATIONS_SQL = "WITH " + _COLUMN_SPECS_SQL + r""",
named AS (
    SELECT file_path, line_no, string_split(line, chr(9)) AS f,
           CAST(strptime(nullif(replace(regexp_extract(file_path,
                '(?:^|/)S_D_([^/]+)_([0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2})\.txt\.gz$', 2), '-', ''), ''),
                '%Y%m%d') AS DATE) AS name_day
    FROM report_lines WHERE line_no > 1
), laid AS (
    SELECT *, CASE
        WHEN starts_with(file_path, 'archive/old_files/') THEN 'v1'
        WHEN starts_with(file_path, 'archive/new_files/') THEN 'v2'
        WHEN starts_with(file_path, 'archive/new_files_2/') THEN 'v3'
        WHEN starts_with(file_path, 'archive/new_files_3/') THEN 'v4'
        WHEN starts_with(file_path, 'inbox/') AND name_day <= DATE '2015-10-25' THEN 'v1'
        WHEN starts_with(file_path, 'inbox/') AND name_day <= DATE '2016-06-13' THEN 'v2'
        WHEN starts_with(file_path, 'inbox/') AND name_day <= DATE '2016-09-11' THEN 'v3'
        WHEN starts_with(file_path, 'inbox/') AND name_day IS NOT NULL THEN 'v4'
    END AS layout
    FROM named
), counted AS (
    SELECT *, CASE layout WHEN 'v1' THEN 22 WHEN 'v2' THEN 24 WHEN 'v3' THEN 25 ELSE 27 END AS n
    FROM laid WHERE layout IS NOT NULL
)
SELECT file_path, line_no, layout, '*' AS "column", CAST(len(f) AS VARCHAR) AS value,
       'field_count' AS reason
FROM counted WHERE len(f) <> n
UNION ALL
SELECT c.file_path, c.line_no, c.layout, s.name AS "column", c.f[s.pos] AS value,
       CASE WHEN s.kind = 'text' THEN 'width' ELSE 'type' END AS reason
FROM counted c JOIN spec s ON s.pos <= c.n
WHERE len(c.f) = c.n AND (
    (s.kind = 'text' AND strlen(c.f[s.pos]) > s.width)
    OR (s.kind = 'int' AND c.f[s.pos] NOT IN ('', '\N')
        AND (NOT regexp_matches(c.f[s.pos], '^-?[0-9]+$') OR TRY_CAST(c.f[s.pos] AS INTEGER) IS NULL))
    OR (s.kind = 'money' AND c.f[s.pos] NOT IN ('', '\N')
        AND (NOT regexp_matches(c.f[s.pos], '^-?[0-9]+(\.[0-9]{1,2})?$')
             OR TRY_CAST(c.f[s.pos] AS DECIMAL(18, 2)) IS NULL))
)
"""

SCAN_REPORTS_SQL = r"""
SELECT file_path, line_no, len(string_split(line, chr(9))) AS field_count,
       string_split(line, chr(9)) AS fields
FROM report_lines
WHERE line_no > 1 AND starts_with(file_path, 'archive/')
"""

# Every archive data line with all report columns typed.
TYPED_REPORT_LINES_SQL = r"""
WITH split_lines AS (
    SELECT file_path, line_no, string_split(line, chr(9)) AS f
    FROM report_lines
    WHERE line_no > 1 AND starts_with(file_path, 'archive/')
)
SELECT
    file_path, line_no,
    CASE
        WHEN starts_with(file_path, 'archive/old_files/') THEN 'v1'
        WHEN starts_with(file_path, 'archive/new_files/') THEN 'v2'
        WHEN starts_with(file_path, 'archive/new_files_2/') THEN 'v3'
        WHEN starts_with(file_path, 'archive/new_files_3/') THEN 'v4'
    END AS layout,
    CAST(strptime(replace(regexp_extract(file_path,
        '(?:^|/)S_D_([^/]+)_([0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2})\.txt\.gz$', 2), '-', ''),
        '%Y%m%d') AS DATE) AS report_day,
    nullif(f[1], '\N') AS provider,
    nullif(f[2], '\N') AS provider_country,
    nullif(f[3], '\N') AS sku,
    nullif(f[4], '\N') AS developer,
    nullif(f[5], '\N') AS title,
    nullif(f[6], '\N') AS version,
    nullif(f[7], '\N') AS product_types,
    CASE WHEN f[8] IN ('', '\N') THEN NULL ELSE CAST(f[8] AS INTEGER) END AS units,
    CASE WHEN f[9] IN ('', '\N') THEN NULL ELSE CAST(f[9] AS DECIMAL(18, 2)) END AS developer_proceeds,
    nullif(f[10], '\N') AS begin_date,
    nullif(f[11], '\N') AS end_date,
    nullif(f[12], '\N') AS customer_currency,
    nullif(f[13], '\N') AS country_code,
    nullif(f[14], '\N') AS country_proceeds,
    nullif(f[15], '\N') AS apple_id,
    CASE WHEN f[16] IN ('', '\N') THEN NULL ELSE CAST(f[16] AS DECIMAL(18, 2)) END AS customer_price,
    nullif(f[17], '\N') AS promo_code,
    CASE WHEN f[18] IN ('', '\N') THEN NULL ELSE CAST(f[18] AS INTEGER) END AS parent_id,
    nullif(f[19], '\N') AS subscription,
    nullif(f[20], '\N') AS period,
    nullif(f[21], '\N') AS category,
    nullif(f[22], '\N') AS cmb,
    nullif(f[23], '\N') AS device,
    nullif(f[24], '\N') AS supported_platforms,
    nullif(f[25], '\N') AS proceeds_reason,
    nullif(f[26], '\N') AS preserved_pricing,
    nullif(f[27], '\N') AS client
FROM split_lines
"""

APP_VERSION_HISTORY_SQL = r"""
SELECT apple_id, version, min(report_day) AS first_day, max(report_day) AS last_day,
       count(*) AS lines, sum(units) AS units,
       list_sort(list(DISTINCT title) FILTER (WHERE title IS NOT NULL)) AS titles
FROM (""" + TYPED_REPORT_LINES_SQL + r""")
WHERE version IS NOT NULL AND version <> ''
GROUP BY apple_id, version
"""
