"""Hand-derived results on small invented accident lines, in default and legacy modes."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from airfall.functions.csv_fields import HEADER
from airfall.operators import reports as R
from airfall.operators.ingest import parse_accidents, with_measures, with_periods
from airfall.operators.reports import complete_records

# Invented accident lines (none of this is real data).
GOLDEN = [
    HEADER,
    '01/15/1950,08:30,"Alder Bay, North",Aero One,101,A - B,DC-3,N1,11,20,5,0,"Engine fire, forced landing."',
    "01/20/1950,,Birch,Aero One,,,DC-3,N2,12,10,10,2,",
    '07/04/1950,23:10,Cedar,"Sky, Ltd",7,,"Comet, Mk 1",N3,,30,0,0,"Crew said ""ice"", then landed."',
    "03/09/1972,,Dune,,,,,N4,,4,3,,No operator or type",
    "03/30/1972,,Elm,aero one,,,DC-3 ,N5,,4,1,0,Case and trailing space",
    "02/02/1972,,Holm,Cargo Co,,,DC-3,N6,,,7,0,Aboard unknown",
    "12/31/1999,,Fir,Cargo Co,,,Drone,N7,,0,0,0,Nobody aboard",
    "06/01/2001,,Gale,Cargo Co,,,Drone,N8,,0,2,0,More deaths than aboard",
    ",,Isle,Aero One,,,DC-3,N9,,6,6,0,Date unknown",
]

EXPECTED = {
    R.MONTHLY_ACCIDENT_COUNTS: {"1950-01": 2, "1950-07": 1, "1972-02": 1, "1972-03": 2, "1999-12": 1, "2001-06": 1},
    R.YEARLY_ACCIDENT_COUNTS: {"1950": 3, "1972": 3, "1999": 1, "2001": 1},
    R.TYPE_ACCIDENT_COUNTS: {"Comet, Mk 1": 1, "DC-3": 4, "DC-3 ": 1, "Drone": 2},
    R.YEARLY_FATALITIES: {"1950": 15, "1972": 11, "1999": 0, "2001": 2},
    R.OPERATOR_FATALITIES: {"": 3, "Aero One": 21, "Cargo Co": 9, "Sky, Ltd": 0, "aero one": 1},
    R.YEARLY_PEOPLE_ABOARD: {"1950": 60, "1972": 8, "1999": 0, "2001": 0},
    R.YEARLY_FATALITY_RATIO: {"1950": 0.25, "1972": 0.5, "1999": float("nan"), "2001": float("inf")},
    R.TYPE_FATALITIES: {"Comet, Mk 1": 0, "DC-3": 28, "DC-3 ": 1, "Drone": 2},
}


def lines_df(spark, lines, file_name="f.csv"):
    return spark.createDataFrame(
        [(file_name, i + 1, v) for i, v in enumerate(lines)], "file_name string, line_no long, value string"
    )


def as_dict(df):
    return {r[0]: r[1] for r in df.collect()}


def same_values(actual: dict, expected: dict) -> bool:
    if actual.keys() != expected.keys():
        return False
    for k, v in expected.items():
        a = actual[k]
        if isinstance(v, float) and math.isnan(v):
            if not (isinstance(a, float) and math.isnan(a)):
                return False
        elif a != v:
            return False
    return True


@pytest.mark.parametrize("spec", list(EXPECTED), ids=[s.name for s in EXPECTED])
def test_golden_reports(spark, spec):
    typed = parse_accidents(lines_df(spark, GOLDEN))
    got = as_dict(spec.compute(typed))
    assert same_values(got, EXPECTED[spec]), (spec.name, got)


def test_golden_all_reports_long_filters_to_each_report(spark):
    typed = parse_accidents(lines_df(spark, GOLDEN))
    long = R.all_reports_long(typed).collect()
    for spec, expected in EXPECTED.items():
        col = 3 if spec.aggregate == "ratio" else 2
        got = {r[1]: r[col] for r in long if r[0] == spec.name}
        assert same_values(got, expected), spec.name


def test_golden_overviews(spark):
    typed = parse_accidents(lines_df(spark, GOLDEN))
    years = {r[0]: tuple(r[1:]) for r in R.yearly_overview(typed).collect()}
    assert years["1972"] == (3, 11, 8, 0.5)
    types = {r[0]: tuple(r[1:]) for r in R.type_overview(typed).collect()}
    assert types["DC-3"] == (4, 28) and types["Comet, Mk 1"] == (1, 0)


def test_reject_law_on_golden(spark):
    typed = parse_accidents(lines_df(spark, GOLDEN))
    total = typed.count()
    rejects = R.report_rejects(typed).groupBy("report").count().collect()
    rejected = {r[0]: r[1] for r in rejects}
    for spec in R.REPORTS:
        counted = typed.filter(spec.accepted()).count()
        assert counted + rejected.get(spec.name, 0) == total, spec.name


# Malformed lines, one per case (invented), and each legacy report's reaction:
# ok = counted once, skip = not counted, abort = the legacy query fails.
MALFORMED = {
    "M1": ("05/05/1960,,X,Op,,,T,,,9,,0,s", "ok ok abort abort ok skip"),
    "M2": ("05/05/1960,,X,Op,,,T,,,many,1,0,s", "ok ok ok ok abort abort"),
    "M3": ("05/05/1960,,X,Op,,,T,,,9, 1,0,s", "ok ok abort abort ok abort"),
    "M4": ("05/05/1960,,X,Op,,,T,,,9,1", "ok skip skip ok skip ok"),
    "M5": ("05/05/1960,,X,Op,,,T,,,9", "ok skip skip skip skip abort"),
    "M6": ("05/05/1960,,X,Op,,,T,,,9,1,0,s,extra", "ok ok ok ok ok ok"),
    "M7": ("05/1960,,X,Op,,,T,,,9,1,0,s", "abort ok skip ok skip skip"),
    "M8": ("1960-05-05,,X,Op,,,T,,,9,1,0,s", "skip ok skip ok skip skip"),
    "M9": ("5/45/60,,X,Op,,,T,,,9,1,0,s", "ok ok ok ok ok ok"),
    "M10": ('05/05/1960,,X,Op,,,T,,,9,1,0,"starts here', "ok ok skip skip ok skip"),
    "M11": ('and ends, here."', "skip skip skip skip skip skip"),
    "M12": ("05/05/,,X,Op,,,T,,,9,1,0,s", "abort ok skip ok skip skip"),
    "M13": (",,,,,,,,,,,,", "skip skip skip abort skip skip"),
    "M14": ("", "skip skip skip skip skip skip"),
}

DEFAULT_SPECS = (
    R.MONTHLY_ACCIDENT_COUNTS, R.TYPE_ACCIDENT_COUNTS, R.YEARLY_FATALITIES,
    R.OPERATOR_FATALITIES, R.YEARLY_PEOPLE_ABOARD, R.YEARLY_FATALITY_RATIO,
)


@pytest.mark.parametrize("case", list(MALFORMED))
def test_malformed_default_mode(spark, case):
    line, outcomes = MALFORMED[case]
    typed = parse_accidents(lines_df(spark, [line]))
    for spec, outcome in zip(DEFAULT_SPECS, outcomes.split()):
        expected = 1 if (outcome == "ok" or case == "M10") else 0
        assert typed.filter(spec.accepted()).count() == expected, (case, spec.name)


def test_blank_lines_are_typed_rows(spark):
    typed = parse_accidents(lines_df(spark, ["", HEADER, "a,b"]))
    rows = sorted((r.n_fields, r.date_raw) for r in typed.collect())
    assert rows == [(1, ""), (2, "a")]


def test_quoted_pieces_lose_quotes_once(spark):
    typed = parse_accidents(lines_df(spark, [GOLDEN[3]]))
    row = typed.select("operator", "aircraft_type", "summary").first()
    assert tuple(row) == ("Sky, Ltd", "Comet, Mk 1", 'Crew said "ice", then landed.')


def test_measures_accept_only_signed_ascii_digits(spark):
    lines = [f"1/1/2000,,,,,,T,,,{a},1,0,s" for a in ("+7", "-3", "007", " 1", "1.0", "٣", "99999999999999999999")]
    got = [r.aboard for r in parse_accidents(lines_df(spark, lines)).orderBy("line_no").collect()]
    assert got == [7, -3, 7, None, None, None, None]


def test_text_dates_are_cut_without_checks(spark):
    lines = ["5/45/60,,,,,,T,,,1,1,0,s", "/5/1960,,,,,,T,,,1,1,0,s", "05/05//,,,,,,T,,,1,1,0,s"]
    got = [(r.year, r.year_month) for r in parse_accidents(lines_df(spark, lines)).orderBy("line_no").collect()]
    assert got == [("60", "60-5"), ("1960", "1960-"), (None, None)]


def test_tokenizer_is_not_copied_into_filters(spark):
    typed = parse_accidents(lines_df(spark, GOLDEN))
    plan = R.YEARLY_FATALITY_RATIO.compute(typed.filter(F.col("n_fields") >= 11))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("regexp_extract_all") == 1
    assert "Python" not in plan


def test_named_operations(spark):
    typed = parse_accidents(lines_df(spark, GOLDEN))
    assert same_values(as_dict(R.accidents_by_year(typed)), EXPECTED[R.YEARLY_ACCIDENT_COUNTS])
    assert same_values(as_dict(R.fatalities_by_type(typed)), EXPECTED[R.TYPE_FATALITIES])
    assert complete_records(typed, 13, ("aircraft_type", "aboard")).count() == 7
    reasons = {r.reason for r in R.rejected_records(typed, R.YEARLY_FATALITY_RATIO).collect()}
    assert reasons == {"missing_measure", "missing_key"}
    keys = [r[0] for r in R.order_by_key(R.fatalities_by_operator(typed), "operator").collect()]
    assert keys == sorted(keys, key=lambda k: k.encode("utf-8"))


def test_periods_and_measures_on_their_own(spark):
    df = spark.createDataFrame([("5/45/60", "+3", "x", "")], "date_raw string, aboard_raw string, fatalities_raw string, ground_raw string")
    row = with_periods(with_measures(df)).first()
    assert (row.year, row.year_month, row.aboard, row.fatalities, row.ground) == ("60", "60-5", 3, None, None)


@pytest.mark.parametrize(
    "date,real,real_mmdd",
    [
        ("02/29/2000", True, True), ("02/29/1900", False, False), ("02/29/2004", True, True),
        ("2/29/2001", False, False), ("12/31/1999", True, True), ("5/7/1946", True, False),
        ("13/01/2000", False, False), ("00/10/2000", False, False), ("04/31/2000", False, False),
        ("05/05/60", False, False), ("05/05/1960/", True, False), ("005/05/1960", True, False),
        ("1960-05-05", False, False), ("", False, False), ("05/x5/1960", False, False),
    ],
)
def test_calendar_checks(spark, date, real, real_mmdd):
    from airfall.functions.dates import date_parts, is_real_date, is_real_mmddyyyy

    df = spark.createDataFrame([(date,)], "d string").select(date_parts(F.col("d")).alias("p"), "d")
    row = df.select(is_real_date(F.col("p")).alias("a"), is_real_mmddyyyy(F.col("d")).alias("b")).first()
    assert (row.a, row.b) == (real, real_mmdd)


def test_compat_flag_runs_the_legacy_jobs(spark, scratch):
    from airfall.plans import reports as P

    lines_df(spark, GOLDEN).write.parquet(f"{scratch}/tables/accident_lines.parquet")
    tables = f"{scratch}/tables"
    legacy_types = as_dict(P.type_accident_counts(spark, tables, compat=True))
    assert legacy_types["Type"] == 1 and '"Comet, Mk 1"' in legacy_types
    months = as_dict(P.monthly_accident_counts(spark, tables, out_dir=f"{scratch}/m", compat=True))
    assert months == EXPECTED[R.MONTHLY_ACCIDENT_COUNTS]
    with open([f for f in __import__("glob").glob(f"{scratch}/m/part-*")][0]) as fh:
        assert fh.read().splitlines()[0] == "1950-01\t2"


def test_golden_survivors(spark):
    typed = parse_accidents(lines_df(spark, GOLDEN))
    rows = {r.year: (r.accidents, r.aboard, r.survivors) for r in R.yearly_survivors(typed).collect()}
    assert rows == {"1950": (3, 60, 45), "1972": (2, 8, 4), "1999": (1, 0, 0), "2001": (1, 0, 0)}
