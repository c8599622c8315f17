"""Reference SQL (DuckDB) for the feed jobs: what the streams hold once the topic is read."""

from __future__ import annotations

from airfall.plans.report_sql import _RATIO, TYPE_ACCIDENT_COUNTS_SQL, typed_sql
from airfall.plans.quality_sql import CURRENT_STORE_CELLS_SQL

_MESSAGE_KEEP = '"partition", "offset", key, "timestamp"'

FEED_INGEST_STREAM_SQL = f"""
SELECT "partition", "offset", key, "timestamp", raw_line, n_fields, date_raw, operator, aircraft_type,
       aboard, fatalities, ground, summary, year, year_month
FROM ({typed_sql("SELECT * FROM accident_feed WHERE value IS NOT NULL", _MESSAGE_KEEP)})
"""

FEED_REJECTED_MESSAGES_SQL = """
WITH m AS (
  SELECT "partition", "offset", key, "timestamp", value,
         CASE WHEN len(regexp_extract_all(',' || value, ',((?:[^,"]|"[^"]*"?)*)', 1)) < 13 THEN 'too_few_fields'
              WHEN (length(value) - length(replace(value, '"', ''))) % 2 = 1 THEN 'unbalanced_quotes' END AS reason
  FROM accident_feed WHERE value IS NOT NULL
)
SELECT * FROM m WHERE reason IS NOT NULL
"""

FEED_DEDUP_STREAM_SQL = """
WITH k AS (
  SELECT "partition", "offset", key, value, "timestamp",
         row_number() OVER (PARTITION BY key, value ORDER BY "partition", "offset") AS rn
  FROM accident_feed WHERE key IS NOT NULL
)
SELECT "partition", "offset", key, value, "timestamp" FROM k WHERE rn = 1
UNION ALL
SELECT "partition", "offset", key, value, "timestamp" FROM accident_feed WHERE key IS NULL
"""

_CURRENT_MESSAGES = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC) AS rn
  FROM accident_feed WHERE key IS NOT NULL
) WHERE rn = 1 AND value IS NOT NULL
UNION ALL BY NAME
SELECT * FROM accident_feed WHERE key IS NULL AND value IS NOT NULL
"""

FEED_LATEST_REPORTS_SQL = f"""
SELECT key, "partition", "offset", "timestamp", raw_line, n_fields, date_raw, operator, aircraft_type,
       aboard, fatalities, year, year_month
FROM ({typed_sql(_CURRENT_MESSAGES, _MESSAGE_KEEP)})
"""


def _over_latest(body: str) -> str:
    return f"WITH typed AS ({FEED_LATEST_REPORTS_SQL})\n{body}"


FEED_TYPE_COUNTS_STREAM_SQL = _over_latest(
    "SELECT aircraft_type, count(*) AS accidents FROM typed WHERE n_fields >= 13 AND aircraft_type <> '' GROUP BY 1"
)

FEED_YEARLY_RATIO_STREAM_SQL = _over_latest(
    f"SELECT year, {_RATIO} AS ratio FROM typed WHERE n_fields >= 11 AND year IS NOT NULL "
    "AND aboard IS NOT NULL AND fatalities IS NOT NULL GROUP BY 1"
)

FEED_OPERATOR_FATALITIES_STREAM_SQL = _over_latest(
    "SELECT operator, CAST(sum(fatalities) AS BIGINT) AS fatalities FROM typed "
    "WHERE n_fields >= 11 AND fatalities IS NOT NULL GROUP BY 1"
)

FEED_MONTHLY_COUNTS_STREAM_SQL = _over_latest(
    "SELECT year_month, count(*) AS accidents FROM typed WHERE year_month IS NOT NULL GROUP BY 1"
)

FEED_LATE_REPORTS_SQL = _over_latest("""
, d AS (
  SELECT strftime(timezone('UTC', "timestamp"), '%Y-%m') AS arrival_month,
         date_diff('day', try_strptime(date_raw, '%m/%d/%Y')::DATE, CAST(timezone('UTC', "timestamp") AS DATE)) AS delay
  FROM typed WHERE regexp_full_match(date_raw, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
)
SELECT arrival_month, count(*) AS reports, count(*) FILTER (delay > 30) AS late,
       count(*) FILTER (delay > 30) / count(*) AS late_share
FROM d WHERE delay IS NOT NULL GROUP BY 1
""".replace("\n, d AS", ", d AS", 1))

COMBINED_TYPE_COUNTS_SQL = f"""
WITH f AS ({TYPE_ACCIDENT_COUNTS_SQL}), s AS ({FEED_TYPE_COUNTS_STREAM_SQL})
SELECT coalesce(f.aircraft_type, s.aircraft_type) AS aircraft_type,
       coalesce(f.accidents, 0) AS file_accidents, coalesce(s.accidents, 0) AS feed_accidents,
       coalesce(f.accidents, 0) + coalesce(s.accidents, 0) AS accidents
FROM f FULL JOIN s ON f.aircraft_type = s.aircraft_type
"""

# Types counted by some version of a report while the topic was read in
# offset order: every message with a value that passes the type rule.
FEED_STORE_PUBLISH_STREAM_SQL = f"""
WITH old AS ({CURRENT_STORE_CELLS_SQL}),
ever AS (
  SELECT DISTINCT aircraft_type
  FROM ({typed_sql("SELECT * FROM accident_feed WHERE value IS NOT NULL", _MESSAGE_KEEP)})
  WHERE n_fields >= 13 AND aircraft_type <> ''
),
counts AS ({FEED_TYPE_COUNTS_STREAM_SQL}),
new AS (
  SELECT 'AccidentsByFlightType' AS table_name, e.aircraft_type AS row_key, 'Count' AS family, 'count' AS qualifier,
         CAST(coalesce(c.accidents, 0) AS VARCHAR) AS value
  FROM ever e LEFT JOIN counts c USING (aircraft_type)
)
SELECT table_name, row_key, family, qualifier, value FROM new
UNION ALL
SELECT o.table_name, o.row_key, o.family, o.qualifier, o.value FROM old o
WHERE NOT EXISTS (SELECT 1 FROM new n WHERE n.table_name = o.table_name AND n.row_key = o.row_key
                  AND n.family = o.family AND n.qualifier = o.qualifier)
"""

_REPORT_VERSIONS = """
SELECT *, lead("offset") OVER w AS to_offset, lead(starts) OVER w AS corrected
FROM (
  SELECT *, value IS NOT NULL AS starts
  FROM (SELECT *, lag(value) OVER (PARTITION BY key ORDER BY "offset") AS earlier FROM accident_feed WHERE key IS NOT NULL)
  WHERE value IS NULL OR value IS DISTINCT FROM earlier
)
WINDOW w AS (PARTITION BY key ORDER BY "offset")
"""

FEED_REPORT_HISTORY_SQL = f"""
SELECT key, row_number() OVER w AS version, "partition", "offset" AS from_offset, "timestamp" AS from_time, to_offset,
       CASE WHEN corrected THEN 'correction' WHEN NOT corrected THEN 'delete' END AS ended_by,
       aboard, fatalities, fatalities - lag(fatalities) OVER w AS fatalities_change
FROM ({typed_sql(f"SELECT * FROM ({_REPORT_VERSIONS}) WHERE starts", _MESSAGE_KEEP + ", to_offset, corrected")})
WINDOW w AS (PARTITION BY key ORDER BY "offset")
"""
