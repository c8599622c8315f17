"""Reference SQL for the report jobs, written for DuckDB over the same tables.

Each constant states in plain SQL what one job returns; the tests run it on
DuckDB with the tables registered as views under their own names and compare
with the Spark job.  The SQL parses the raw lines independently of the Spark
code (RE2 regex, 1-based lists), so it checks the parser too.
"""

from __future__ import annotations

_HEADER = (
    "Date,Time,Location,Operator,Flight #,Route,Type,Registration,cn/In,"
    "Aboard,Fatalities,Ground,Summary"
)

def typed_sql(source: str, keep: str = "file_name, line_no", line: str = "value") -> str:
    """Typed accident rows of ``source``: the toggle split, quote stripping, strict integers and date keys.

    ``keep`` lists the columns passed through in front, ``line`` is the text column.
    """
    return f"""
WITH tok AS (
  SELECT {keep}, {line} AS raw_line,
         regexp_extract_all(',' || {line}, ',((?:[^,"]|"[^"]*"?)*)', 1) AS t
  FROM ({source})
), pieces AS (
  SELECT {keep}, raw_line, CAST(len(t) AS INTEGER) AS n_fields,
         list_transform(t, lambda p: CASE WHEN length(p) >= 2 AND starts_with(p, '"') AND ends_with(p, '"')
                                     THEN replace(substr(p, 2, length(p) - 2), '""', '"') ELSE p END) AS d
  FROM tok
), typed AS (
  SELECT {keep}, raw_line, n_fields,
         d[1] AS date_raw, d[2] AS time_raw, d[3] AS location, d[4] AS operator,
         d[5] AS flight_no, d[6] AS route, d[7] AS aircraft_type, d[8] AS registration,
         d[9] AS cn_in,
         CASE WHEN regexp_full_match(d[10], '[+-]?[0-9]+') THEN TRY_CAST(d[10] AS BIGINT) END AS aboard,
         CASE WHEN regexp_full_match(d[11], '[+-]?[0-9]+') THEN TRY_CAST(d[11] AS BIGINT) END AS fatalities,
         CASE WHEN regexp_full_match(d[12], '[+-]?[0-9]+') THEN TRY_CAST(d[12] AS BIGINT) END AS ground,
         d[13] AS summary, d[10] AS aboard_raw, d[11] AS fatalities_raw,
         string_split(regexp_replace(d[1], '/+$', ''), '/') AS dp
  FROM pieces
)
SELECT {keep}, raw_line, n_fields, date_raw, time_raw, location, operator,
       flight_no, route, aircraft_type, registration, cn_in, aboard, fatalities, ground,
       summary, aboard_raw, fatalities_raw,
       CASE WHEN len(dp) >= 3 THEN dp[3] END AS year,
       CASE WHEN len(dp) >= 3 THEN dp[3] || '-' || dp[1] END AS year_month
FROM typed
"""


# Typed accident rows of every non-header line of accident_lines.
TYPED_ACCIDENTS_SQL = typed_sql(
    f"SELECT file_name, line_no, value FROM accident_lines WHERE NOT starts_with(value, '{_HEADER}')"
)

INGEST_ACCIDENT_LINES_SQL = TYPED_ACCIDENTS_SQL


def _over_typed(body: str) -> str:
    return f"WITH typed AS ({TYPED_ACCIDENTS_SQL})\n{body}"


MONTHLY_ACCIDENT_COUNTS_SQL = _over_typed(
    "SELECT year_month, count(*) AS accidents FROM typed WHERE year_month IS NOT NULL GROUP BY 1"
)

YEARLY_ACCIDENT_COUNTS_SQL = _over_typed(
    "SELECT year, count(*) AS accidents FROM typed WHERE year IS NOT NULL GROUP BY 1"
)

TYPE_ACCIDENT_COUNTS_SQL = _over_typed(
    "SELECT aircraft_type, count(*) AS accidents FROM typed "
    "WHERE n_fields >= 13 AND aircraft_type <> '' GROUP BY 1"
)

YEARLY_FATALITIES_SQL = _over_typed(
    "SELECT year, CAST(sum(fatalities) AS BIGINT) AS fatalities FROM typed "
    "WHERE n_fields >= 13 AND year IS NOT NULL AND fatalities IS NOT NULL GROUP BY 1"
)

OPERATOR_FATALITIES_SQL = _over_typed(
    "SELECT operator, CAST(sum(fatalities) AS BIGINT) AS fatalities FROM typed "
    "WHERE n_fields >= 11 AND fatalities IS NOT NULL GROUP BY 1"
)

YEARLY_PEOPLE_ABOARD_SQL = _over_typed(
    "SELECT year, CAST(sum(aboard) AS BIGINT) AS aboard FROM typed "
    "WHERE n_fields >= 13 AND year IS NOT NULL AND aboard IS NOT NULL GROUP BY 1"
)

_RATIO = (
    "CASE WHEN sum(aboard) <> 0 THEN CAST(sum(fatalities) AS DOUBLE) / CAST(sum(aboard) AS DOUBLE) "
    "WHEN sum(fatalities) = 0 THEN CAST('nan' AS DOUBLE) "
    "WHEN sum(fatalities) > 0 THEN CAST('inf' AS DOUBLE) ELSE CAST('-inf' AS DOUBLE) END"
)

YEARLY_FATALITY_RATIO_SQL = _over_typed(
    f"SELECT year, {_RATIO} AS ratio FROM typed "
    "WHERE n_fields >= 11 AND year IS NOT NULL AND aboard IS NOT NULL AND fatalities IS NOT NULL "
    "GROUP BY 1"
)

TYPE_FATALITIES_SQL = _over_typed(
    "SELECT aircraft_type, CAST(sum(fatalities) AS BIGINT) AS fatalities FROM typed "
    "WHERE n_fields >= 13 AND aircraft_type <> '' AND fatalities IS NOT NULL GROUP BY 1"
)

YEARLY_OVERVIEW_SQL = f"""
WITH a AS ({YEARLY_ACCIDENT_COUNTS_SQL}), f AS ({YEARLY_FATALITIES_SQL}),
     b AS ({YEARLY_PEOPLE_ABOARD_SQL}), r AS ({YEARLY_FATALITY_RATIO_SQL}),
     y AS (SELECT year FROM a UNION SELECT year FROM f UNION SELECT year FROM b UNION SELECT year FROM r)
SELECT y.year, a.accidents, f.fatalities, b.aboard, r.ratio
FROM y LEFT JOIN a USING (year) LEFT JOIN f USING (year) LEFT JOIN b USING (year) LEFT JOIN r USING (year)
"""

TYPE_OVERVIEW_SQL = f"""
WITH c AS ({TYPE_ACCIDENT_COUNTS_SQL}), f AS ({TYPE_FATALITIES_SQL})
SELECT c.aircraft_type, c.accidents, f.fatalities FROM c LEFT JOIN f USING (aircraft_type)
"""

FATALITIES_BY_YEAR_AND_TYPE_SQL = _over_typed(
    "SELECT year, aircraft_type, count(*) AS accidents, CAST(sum(fatalities) AS BIGINT) AS fatalities "
    "FROM typed WHERE n_fields >= 13 AND aircraft_type <> '' AND fatalities IS NOT NULL "
    "AND year IS NOT NULL GROUP BY 1, 2"
)

TOP_OPERATORS_BY_FATALITIES_SQL = f"""
WITH o AS ({OPERATOR_FATALITIES_SQL}),
     r AS (SELECT operator, fatalities, CAST(rank() OVER (ORDER BY fatalities DESC) AS INTEGER) AS rank FROM o)
SELECT * FROM r WHERE rank <= 10
"""

# Reject reasons per report, in check order; a NULL reason means counted.
_REASONS = {
    "monthly_accident_counts": "CASE WHEN date_raw = '' THEN 'missing_key' WHEN year_month IS NULL THEN 'bad_date' END",
    "yearly_accident_counts": "CASE WHEN date_raw = '' THEN 'missing_key' WHEN year IS NULL THEN 'bad_date' END",
    "type_accident_counts": "CASE WHEN n_fields < 13 THEN 'too_few_fields' WHEN aircraft_type = '' THEN 'missing_key' END",
    "yearly_fatalities": (
        "CASE WHEN n_fields < 13 THEN 'too_few_fields' WHEN date_raw = '' THEN 'missing_key' "
        "WHEN year IS NULL THEN 'bad_date' WHEN fatalities_raw = '' THEN 'missing_measure' "
        "WHEN fatalities IS NULL THEN 'bad_measure' END"
    ),
    "operator_fatalities": (
        "CASE WHEN n_fields < 11 THEN 'too_few_fields' WHEN fatalities_raw = '' THEN 'missing_measure' "
        "WHEN fatalities IS NULL THEN 'bad_measure' END"
    ),
    "yearly_people_aboard": (
        "CASE WHEN n_fields < 13 THEN 'too_few_fields' WHEN date_raw = '' THEN 'missing_key' "
        "WHEN year IS NULL THEN 'bad_date' WHEN aboard_raw = '' THEN 'missing_measure' "
        "WHEN aboard IS NULL THEN 'bad_measure' END"
    ),
    "yearly_fatality_ratio": (
        "CASE WHEN n_fields < 11 THEN 'too_few_fields' WHEN date_raw = '' THEN 'missing_key' "
        "WHEN year IS NULL THEN 'bad_date' WHEN fatalities_raw = '' OR aboard_raw = '' THEN 'missing_measure' "
        "WHEN fatalities IS NULL OR aboard IS NULL THEN 'bad_measure' END"
    ),
    "type_fatalities": (
        "CASE WHEN n_fields < 13 THEN 'too_few_fields' WHEN aircraft_type = '' THEN 'missing_key' "
        "WHEN fatalities_raw = '' THEN 'missing_measure' WHEN fatalities IS NULL THEN 'bad_measure' END"
    ),
}

REPORT_REJECTS_SQL = _over_typed(
    "SELECT report, file_name, line_no, raw_line, reason FROM (\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{name}' AS report, file_name, line_no, raw_line, {expr} AS reason FROM typed"
        for name, expr in _REASONS.items()
    )
    + "\n) WHERE reason IS NOT NULL"
)

ACCEPTANCE_RECONCILIATION_SQL = f"""
WITH typed AS ({TYPED_ACCIDENTS_SQL}),
outcomes AS (
{chr(10).join(f"  SELECT '{name}' AS report, coalesce({expr}, 'counted') AS outcome FROM typed UNION ALL" for name, expr in _REASONS.items())}
  SELECT r.report, 'header' AS outcome
  FROM accident_lines, (VALUES {", ".join(f"('{n}')" for n in _REASONS)}) AS r(report)
  WHERE starts_with(value, '{_HEADER}')
)
SELECT report, outcome, count(*) AS lines FROM outcomes GROUP BY 1, 2
"""

ALL_REPORTS_LONG_SQL = f"""
SELECT 'monthly_accident_counts' AS report, year_month AS key, accidents AS value_long, CAST(NULL AS DOUBLE) AS value_double FROM ({MONTHLY_ACCIDENT_COUNTS_SQL})
UNION ALL SELECT 'yearly_accident_counts', year, accidents, NULL FROM ({YEARLY_ACCIDENT_COUNTS_SQL})
UNION ALL SELECT 'type_accident_counts', aircraft_type, accidents, NULL FROM ({TYPE_ACCIDENT_COUNTS_SQL})
UNION ALL SELECT 'yearly_fatalities', year, fatalities, NULL FROM ({YEARLY_FATALITIES_SQL})
UNION ALL SELECT 'operator_fatalities', operator, fatalities, NULL FROM ({OPERATOR_FATALITIES_SQL})
UNION ALL SELECT 'yearly_people_aboard', year, aboard, NULL FROM ({YEARLY_PEOPLE_ABOARD_SQL})
UNION ALL SELECT 'yearly_fatality_ratio', year, NULL, ratio FROM ({YEARLY_FATALITY_RATIO_SQL})
UNION ALL SELECT 'type_fatalities', aircraft_type, fatalities, NULL FROM ({TYPE_FATALITIES_SQL})
"""

OPERATOR_FATALITY_RATIO_SQL = _over_typed(
    "SELECT operator, count(*) AS accidents, CAST(sum(fatalities) AS BIGINT) AS fatalities, "
    f"CAST(sum(aboard) AS BIGINT) AS aboard, {_RATIO} AS ratio FROM typed "
    "WHERE n_fields >= 11 AND aboard IS NOT NULL AND fatalities IS NOT NULL GROUP BY 1"
)

TYPE_FATALITY_RATIO_SQL = _over_typed(
    "SELECT aircraft_type, count(*) AS accidents, CAST(sum(fatalities) AS BIGINT) AS fatalities, "
    f"CAST(sum(aboard) AS BIGINT) AS aboard, {_RATIO} AS ratio FROM typed "
    "WHERE n_fields >= 13 AND aircraft_type <> '' AND aboard IS NOT NULL AND fatalities IS NOT NULL GROUP BY 1"
)

YEARLY_SURVIVORS_SQL = _over_typed(
    "SELECT year, count(*) AS accidents, CAST(sum(aboard) AS BIGINT) AS aboard, "
    "CAST(sum(greatest(aboard - fatalities, 0)) AS BIGINT) AS survivors, "
    "CASE WHEN sum(aboard) <> 0 THEN CAST(sum(greatest(aboard - fatalities, 0)) AS DOUBLE) / CAST(sum(aboard) AS DOUBLE) "
    "WHEN sum(greatest(aboard - fatalities, 0)) = 0 THEN CAST('nan' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END AS survival_rate "
    "FROM typed WHERE n_fields >= 11 AND year IS NOT NULL AND aboard IS NOT NULL AND fatalities IS NOT NULL GROUP BY 1"
)
