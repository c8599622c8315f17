"""Reference SQL (DuckDB) for the data-quality, legacy and store jobs with exact results."""

from __future__ import annotations

from airfall.plans.report_sql import _HEADER, TYPE_ACCIDENT_COUNTS_SQL, TYPED_ACCIDENTS_SQL

DUPLICATE_LINES_SQL = f"""
WITH r AS (
  SELECT file_name, line_no, value FROM accident_lines
  WHERE NOT starts_with(value, '{_HEADER}') AND NOT regexp_full_match(value, '[,\\s]*')
), g AS (SELECT value, count(*) AS copies FROM r GROUP BY value HAVING count(*) >= 2),
f AS (SELECT value, file_name, line_no,
             row_number() OVER (PARTITION BY value ORDER BY file_name, line_no) AS rn FROM r)
SELECT g.value, g.copies, f.file_name AS first_file, f.line_no AS first_line_no
FROM g JOIN f ON g.value = f.value AND f.rn = 1
"""

IMPLAUSIBLE_DATES_SQL = f"""
WITH t AS ({TYPED_ACCIDENTS_SQL}),
p AS (SELECT file_name, line_no, date_raw, year, year_month,
             string_split(regexp_replace(date_raw, '/+$', ''), '/') AS dp FROM t WHERE year IS NOT NULL),
n AS (SELECT *, TRY_CAST(dp[1] AS INTEGER) AS m, TRY_CAST(dp[2] AS INTEGER) AS d, TRY_CAST(dp[3] AS INTEGER) AS y,
             len(dp) = 3 AND regexp_full_match(dp[1], '[0-9]+') AND regexp_full_match(dp[2], '[0-9]+')
             AND regexp_full_match(dp[3], '[0-9]{{4}}') AS shaped FROM p)
SELECT file_name, line_no, date_raw, year, year_month FROM n
WHERE NOT coalesce(shaped AND m BETWEEN 1 AND 12 AND d >= 1 AND d <= CASE
        WHEN m IN (1, 3, 5, 7, 8, 10, 12) THEN 31 WHEN m IN (4, 6, 9, 11) THEN 30
        WHEN (y % 4 = 0 AND y % 100 <> 0) OR y % 400 = 0 THEN 29 ELSE 28 END, false)
"""

FATALITIES_OVER_ABOARD_SQL = f"""
WITH t AS ({TYPED_ACCIDENTS_SQL})
SELECT file_name, line_no, year, operator, aboard, fatalities,
       CASE WHEN aboard = 0 THEN 'nobody_aboard' ELSE 'more_fatalities_than_aboard' END AS issue
FROM t WHERE aboard IS NOT NULL AND fatalities IS NOT NULL AND (aboard = 0 OR fatalities > aboard)
"""

FILE_LINE_AUDIT_SQL = f"""
WITH c AS (
  SELECT file_name, line_no,
         CASE WHEN starts_with(value, '{_HEADER}') THEN 'header' WHEN value = '' THEN 'blank'
              WHEN len(regexp_extract_all(',' || value, ',((?:[^,"]|"[^"]*"?)*)', 1)) < 13 THEN 'short'
              ELSE 'record' END AS kind
  FROM accident_lines
)
SELECT file_name, count(*) AS lines, count(*) FILTER (kind = 'header') AS header_lines,
       count(*) FILTER (kind = 'blank') AS blank_lines, count(*) FILTER (kind = 'short') AS short_lines,
       count(*) FILTER (kind = 'record') AS record_lines, max(line_no) AS max_line_no
FROM c GROUP BY file_name
"""

REASSEMBLED_RECORDS_SQL = f"""
WITH l AS (
  SELECT file_name, line_no, value, starts_with(value, '{_HEADER}') AS h,
         CASE WHEN starts_with(value, '{_HEADER}') THEN 0
              ELSE (length(value) - length(replace(value, '"', ''))) % 2 END AS q
  FROM accident_lines
), s AS (
  SELECT *, sum(CASE WHEN h THEN 1 ELSE 0 END) OVER (PARTITION BY file_name ORDER BY line_no
                                                     ROWS UNBOUNDED PRECEDING) AS seg FROM l
), p AS (
  SELECT *, sum(q) OVER (PARTITION BY file_name, seg ORDER BY line_no ROWS UNBOUNDED PRECEDING) % 2 AS par FROM s
), st AS (
  SELECT *, (par + q) % 2 = 0 AS start FROM p WHERE NOT h
), r AS (
  SELECT *, sum(CASE WHEN start THEN 1 ELSE 0 END) OVER (PARTITION BY file_name ORDER BY line_no
                                                         ROWS UNBOUNDED PRECEDING) AS rec FROM st
)
SELECT file_name, min(line_no) AS first_line_no, max(line_no) AS last_line_no,
       string_agg(value, chr(10) ORDER BY line_no) AS text
FROM r GROUP BY file_name, rec
"""

TYPE_ACCIDENT_COUNTS_COMPAT_SQL = """
WITH t AS (SELECT regexp_extract_all(',' || value, ',((?:[^,"]|"[^"]*"?)*)', 1) AS p FROM accident_lines)
SELECT p[7] AS aircraft_type, count(*) AS accidents FROM t WHERE len(p) >= 13 AND p[7] <> '' GROUP BY 1
"""

TYPE_COUNTS_COMPAT_DIFF_SQL = f"""
WITH l AS ({TYPE_ACCIDENT_COUNTS_COMPAT_SQL}), c AS ({TYPE_ACCIDENT_COUNTS_SQL})
SELECT coalesce(l.aircraft_type, c.aircraft_type) AS aircraft_type, l.accidents AS legacy_accidents, c.accidents
FROM l FULL JOIN c ON l.aircraft_type = c.aircraft_type
WHERE l.accidents IS DISTINCT FROM c.accidents
"""

CURRENT_STORE_CELLS_SQL = """
SELECT table_name, row_key, family, qualifier, arg_max(value, written_at) AS value, max(written_at) AS written_at
FROM store_cells GROUP BY 1, 2, 3, 4
"""
