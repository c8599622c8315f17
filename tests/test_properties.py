"""Laws that hold for any input, checked on generated lines (all invented)."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airfall.functions.csv_fields import HEADER, finish_lookahead, split_lookahead_prepared, split_toggle
from airfall.operators import reports as R
from airfall.operators.ingest import parse_accidents, parse_lines
from tests.test_fixtures import lines_df


def toggle_reference(line: str) -> list[str]:
    """Cut at every comma with an even number of quotes to its left."""
    out, cur, quotes = [], [], 0
    for ch in line:
        if ch == "," and quotes % 2 == 0:
            out.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
        if ch == '"':
            quotes += 1
    out.append("".join(cur))
    return out


def lookahead_reference(line: str) -> list[str]:
    """Cut at every comma with an even number of quotes between it and the line end."""
    total = line.count('"')
    out, cur, seen = [], [], 0
    for ch in line:
        if ch == "," and (total - seen) % 2 == 0:
            out.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
        if ch == '"':
            seen += 1
    out.append("".join(cur))
    return out


piece = st.one_of(
    st.text(alphabet='ab ,"/0123456789é\n', max_size=12),
    st.sampled_from(["", "05/05/1960", "5/45/60", "05/1960", "12", "-3", "+7", " 1", '"x, y"', '"a ""b"""', "?"]),
)
line = st.one_of(
    st.lists(piece, min_size=0, max_size=16).map(",".join),
    st.just(HEADER),
    st.text(alphabet='a,"', max_size=30),
)
lines = st.lists(line, min_size=1, max_size=80)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(lines)
def test_tokenizers_match_their_definitions(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "value string")
    toggled = df.select("value", split_toggle(F.col("value")).alias("t")).collect()
    assert all(r.t == toggle_reference(r.value) for r in toggled)
    prepared = df.select("value", split_toggle(split_lookahead_prepared(F.col("value"))).alias("t"))
    looked = prepared.select("value", finish_lookahead(F.col("t"), F.col("value")).alias("t")).collect()
    assert all(r.t == lookahead_reference(r.value) for r in looked)


@SETTINGS
@given(lines)
def test_report_laws(spark, values):
    raw = lines_df(spark, values)
    typed = parse_accidents(raw).cache()
    n_typed = typed.count()
    headers = sum(v.startswith(HEADER) for v in values)
    assert n_typed + headers == len(values)
    rejected = {r[0]: r[1] for r in R.report_rejects(typed).groupBy("report").count().collect()}
    for spec in R.REPORTS:
        assert typed.filter(spec.accepted()).count() + rejected.get(spec.name, 0) == n_typed
    months = {r[0]: r[1] for r in R.MONTHLY_ACCIDENT_COUNTS.compute(typed).collect()}
    years = {r[0]: r[1] for r in R.YEARLY_ACCIDENT_COUNTS.compute(typed).collect()}
    rolled: dict[str, int] = {}
    for r in typed.filter(F.col("year").isNotNull()).select("year", "year_month").collect():
        rolled[r.year] = rolled.get(r.year, 0) + 1
        assert r.year_month.startswith(r.year + "-")
    assert rolled == years
    assert sum(months.values()) == sum(years.values())
    typed.unpersist()


@SETTINGS
@given(lines)
def test_results_do_not_depend_on_partitioning(spark, values):
    raw = lines_df(spark, values)
    one = parse_lines(raw.repartition(1), keep=("file_name", "line_no"))
    many = parse_lines(raw.repartition(7), keep=("file_name", "line_no"))
    for spec in (R.OPERATOR_FATALITIES, R.YEARLY_FATALITY_RATIO, R.TYPE_ACCIDENT_COUNTS):
        a = sorted(map(repr, spec.compute(one).collect()))
        b = sorted(map(repr, spec.compute(many).collect()))
        assert a == b
