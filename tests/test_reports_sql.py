"""Report jobs against their reference SQL on DuckDB over the same tables."""

from __future__ import annotations

import pytest

from airfall.plans import report_sql as S
from airfall.plans import reports as P
from tests.conftest import assert_same_rows, duck_rows

CASES = [
    ("monthly_accident_counts", S.MONTHLY_ACCIDENT_COUNTS_SQL),
    ("yearly_accident_counts", S.YEARLY_ACCIDENT_COUNTS_SQL),
    ("type_accident_counts", S.TYPE_ACCIDENT_COUNTS_SQL),
    ("yearly_fatalities", S.YEARLY_FATALITIES_SQL),
    ("operator_fatalities", S.OPERATOR_FATALITIES_SQL),
    ("yearly_people_aboard", S.YEARLY_PEOPLE_ABOARD_SQL),
    ("yearly_fatality_ratio", S.YEARLY_FATALITY_RATIO_SQL),
    ("type_fatalities", S.TYPE_FATALITIES_SQL),
    ("report_rejects", S.REPORT_REJECTS_SQL),
    ("all_reports_long", S.ALL_REPORTS_LONG_SQL),
    ("acceptance_reconciliation", S.ACCEPTANCE_RECONCILIATION_SQL),
    ("yearly_overview", S.YEARLY_OVERVIEW_SQL),
    ("type_overview", S.TYPE_OVERVIEW_SQL),
    ("fatalities_by_year_and_type", S.FATALITIES_BY_YEAR_AND_TYPE_SQL),
    ("top_operators_by_fatalities", S.TOP_OPERATORS_BY_FATALITIES_SQL),
    ("operator_fatality_ratio", S.OPERATOR_FATALITY_RATIO_SQL),
    ("type_fatality_ratio", S.TYPE_FATALITY_RATIO_SQL),
    ("yearly_survivors", S.YEARLY_SURVIVORS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, sf001, name, sql):
    actual = [tuple(r) for r in getattr(P, name)(spark, sf001).collect()]
    assert_same_rows(actual, duck_rows(sf001, sql))


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql_on_odd_tables(spark, data_root, name, sql):
    odd = f"{data_root}/odd"
    actual = [tuple(r) for r in getattr(P, name)(spark, odd).collect()]
    assert_same_rows(actual, duck_rows(odd, sql))


def test_ingest_matches_sql(spark, sf0001, scratch):
    actual = [tuple(r) for r in P.ingest_accident_lines(spark, sf0001, f"{scratch}/t").collect()]
    assert_same_rows(actual, duck_rows(sf0001, S.INGEST_ACCIDENT_LINES_SQL))


def test_ingest_rerun_replaces(spark, sf0001, scratch):
    P.ingest_accident_lines(spark, sf0001, f"{scratch}/t")
    again = P.ingest_accident_lines(spark, sf0001, f"{scratch}/t")
    assert again.count() == duck_rows(sf0001, "SELECT count(*) FROM (" + S.INGEST_ACCIDENT_LINES_SQL + ")")[0][0]
