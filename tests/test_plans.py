"""Physical plans of the reports: one scan of one column, one tokenizer, one exchange, no Python."""

from __future__ import annotations

import re

import pytest

from airfall.operators import reports as R
from airfall.plans.reports import typed_accidents


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("spec", R.REPORTS, ids=[s.name for s in R.REPORTS])
def test_report_plan_shape(spark, sf0001, spec):
    plan = plan_of(spec.compute(typed_accidents(spark, sf0001)))
    assert plan.count("regexp_extract_all") == 1
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    assert "Python" not in plan and "ArrowEval" not in plan
    df = spec.compute(typed_accidents(spark, sf0001))
    formatted = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "ReadSchema: struct<value:string>" in formatted


@pytest.mark.parametrize(
    "build",
    [R.all_reports_long, R.yearly_overview, R.type_overview, R.fatalities_by_year_and_type],
    ids=["all_reports_long", "yearly_overview", "type_overview", "fatalities_by_year_and_type"],
)
def test_combined_views_scan_once(spark, sf0001, build):
    plan = plan_of(build(typed_accidents(spark, sf0001)))
    assert plan.count("regexp_extract_all") == 1
    assert plan.count("FileScan parquet") == 1
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1


def test_rejects_need_no_shuffle_by_key(spark, sf0001):
    plan = plan_of(R.report_rejects(typed_accidents(spark, sf0001)))
    assert "hashpartitioning" not in plan
    assert plan.count("regexp_extract_all") == 1


def test_header_filter_reaches_the_scan(spark, sf0001):
    plan = plan_of(R.YEARLY_FATALITIES.compute(typed_accidents(spark, sf0001)))
    assert "PushedFilters: [IsNotNull(value), Not(StringStartsWith(value,Date,Time" in plan
