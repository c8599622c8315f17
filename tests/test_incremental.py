"""Incremental reports over files added in waves equal the reports over all lines."""

from __future__ import annotations

import contextlib
import io
import math

from pyspark.sql import functions as F

from airfall.operators import reports as R
from airfall.operators.incremental import IncrementalReports, lines_of
from airfall.operators.ingest import parse_accidents
from airfall.sources.tables import read_accident_lines


def as_dict(df):
    return {r[0]: r[1] for r in df.collect()}


def same(a, b):
    if a.keys() != b.keys():
        return False
    return all((isinstance(v, float) and math.isnan(v) and math.isnan(b[k])) or v == b[k] for k, v in a.items())


def test_incremental_reports_match_full_recompute(spark, sf001, scratch):
    lines = read_accident_lines(spark, sf001)
    names = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    inc = IncrementalReports(spark, f"{scratch}/state")
    assert inc.update(lines.filter(F.col("file_name") == names[0])) == 1
    assert inc.update(lines.filter(F.col("file_name") == names[0])) == 0
    assert inc.update(lines) == len(names) - 1
    assert inc.update(lines) == 0
    typed = parse_accidents(lines)
    for spec in R.REPORTS:
        assert same(as_dict(inc.report(spec)), as_dict(spec.compute(typed))), spec.name


def test_uncommitted_update_is_ignored(spark, sf0001, scratch):
    import os

    lines = read_accident_lines(spark, sf0001)
    inc = IncrementalReports(spark, f"{scratch}/state")
    inc.update(lines)
    before = as_dict(inc.report(R.YEARLY_ACCIDENT_COUNTS))
    os.makedirs(f"{scratch}/state/update=zzzz")
    spark.createDataFrame([("x.csv", R.YEARLY_ACCIDENT_COUNTS.name, "1900", 99, None)],
                          "file_name string, report string, key string, a long, b long") \
        .write.parquet(f"{scratch}/state/update=zzzz/part")
    assert as_dict(inc.report(R.YEARLY_ACCIDENT_COUNTS)) == before


def test_refreshes_equal_recomputes_up_to_each_day(spark, sf001, scratch):
    lines = read_accident_lines(spark, sf001)
    names = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    # made-up upload times; the last file is not listed
    times = {name: f"2024-01-0{1 + i % 3} 23:59:59" for i, name in enumerate(names[:-1])}
    uploads = spark.createDataFrame(list(times.items()), "file_name string, uploaded_at string")
    uploads = uploads.withColumn("uploaded_at", F.col("uploaded_at").cast("timestamp"))
    inc = IncrementalReports(spark, f"{scratch}/state")
    inc.update(lines.filter(F.col("file_name") < names[len(names) // 2]))
    inc.update(lines)
    got = inc.refreshes(uploads).collect()
    assert len({(r["refresh"], r["report"], r["key"]) for r in got}) == len(got)
    taken = []
    for refresh in sorted({*(t[:10] for t in times.values()), "unlogged"}):
        new = [n for n in names if times.get(n, "unlogged")[:10] == refresh]
        taken += new
        touched = {(r["report"], r["key"]) for r in R.all_reports_long(parse_accidents(lines.filter(F.col("file_name").isin(new)))).collect()}
        full = R.all_reports_long(parse_accidents(lines.filter(F.col("file_name").isin(taken)))).collect()
        expected = {(r["report"], r["key"], str(r["value_long"]), str(r["value_double"])) for r in full if (r["report"], r["key"]) in touched}
        assert {(r["report"], r["key"], str(r["value_long"]), str(r["value_double"])) for r in got if r["refresh"] == refresh} == expected


def test_only_new_files_are_read(spark, sf001):
    lines = read_accident_lines(spark, sf001)
    files = lines.select("file_name").distinct().limit(1)
    name = files.first()[0]
    new = lines_of(lines, spark.createDataFrame([(name,)], "file_name string"), 1, 100)
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        new.explain("formatted")
    assert f"EqualTo(file_name,{name})" in plan.getvalue() or f"In(file_name, [{name}])" in plan.getvalue()
    many = lines_of(lines, spark.createDataFrame([(name,)], "file_name string"), 10**6, 100)
    assert new.count() == many.count() == lines.filter(F.col("file_name") == name).count()
