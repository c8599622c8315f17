"""Operators without a SQL statement, checked against straightforward Python versions."""

from __future__ import annotations

import math
import os
import re
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from airfall.functions.csv_fields import HEADER
from airfall.operators import quality as Q
from airfall.operators import reports as R
from airfall.operators.clusters import connected_components, same_accident_clusters
from airfall.operators.ingest import parse_accidents
from airfall.operators.records import reassemble_records
from airfall.operators.sketches import approx_distinct_by, approx_percentiles_by, heavy_hitters
from airfall.operators.terms import term_frequencies
from airfall.sources.line_files import read_line_files
from airfall.sources.tables import read_accident_lines
from tests.test_fixtures import lines_df


def py_reassemble(rows):
    """Sequential rule: per file in line order; headers close records; odd quotes continue."""
    by_file = defaultdict(list)
    for f, n, v in rows:
        by_file[f].append((n, v))
    out = []
    for f, items in by_file.items():
        items.sort()
        cur = None
        for n, v in items:
            if v.startswith(HEADER):
                if cur:
                    out.append(cur)
                cur = None
                continue
            if cur is None:
                cur = [f, n, n, v]
            else:
                cur[2] = n
                cur[3] += "\n" + v
            if cur[3].count('"') % 2 == 0:
                out.append(cur)
                cur = None
        if cur:
            out.append(cur)
    return sorted(tuple(r) for r in out)


@pytest.mark.parametrize("folder,chunk", [("sf0.01", 3), ("sf0.01", 64), ("sf0.01", 1 << 16), ("odd", 5)])
def test_reassembly_matches_sequential_rule(spark, data_root, folder, chunk):
    lines = read_accident_lines(spark, f"{data_root}/{folder}")
    expected = py_reassemble([tuple(r) for r in lines.collect()])
    got = sorted(tuple(r) for r in reassemble_records(lines, chunk).collect())
    assert got == expected


def test_reassembly_odd_cases(spark):
    # Invented lines: an open record closed by a header, an unclosed record at file end.
    rows = [("a", 1, 'x,"open'), ("a", 2, "more"), ("a", 3, HEADER), ("a", 4, 'y,"again'),
            ("a", 5, "tail"), ("b", 1, "z"), ("b", 2, '"'), ("b", 3, 'q"'), ("b", 4, '"unclosed')]
    df = spark.createDataFrame(rows, "file_name string, line_no long, value string")
    for chunk in (1, 2, 100):
        got = sorted(tuple(r) for r in reassemble_records(df, chunk).collect())
        assert got == py_reassemble(rows)


def py_components(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_connected_components_long_chain(spark):
    n = 200
    edges = [(i, i + 1) for i in range(0, n - 1, 2)] + [(i + 1, i + 2) for i in range(0, n - 2, 2)]
    edges += [(1000, 1001)]
    nodes = list(range(n)) + [1000, 1001, 2000]
    got = {r.id: r.component for r in connected_components(
        spark.createDataFrame([(x,) for x in nodes], "id long"),
        spark.createDataFrame(edges, "src long, dst long"),
    ).collect()}
    assert got == py_components(edges, nodes)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clusters_match_union_find(spark, data_root, folder):
    typed = parse_accidents(read_accident_lines(spark, f"{data_root}/{folder}"))
    rows = [r for r in typed.filter("n_fields >= 13").select(
        "file_name", "line_no", "registration", "year", "date_raw", "location").collect()]
    ids = [(r.file_name, r.line_no) for r in rows]
    by_key = defaultdict(list)
    for r in rows:
        if r.registration and r.year is not None:
            by_key[("reg", r.registration, r.year)].append((r.file_name, r.line_no))
        if r.date_raw and r.location:
            by_key[("at", r.date_raw, r.location)].append((r.file_name, r.line_no))
    pairs = [(g[0], x) for g in by_key.values() for x in g[1:]]
    comp = py_components(pairs, ids)
    sizes = Counter(comp.values())
    expected = sorted((f, n, *comp[(f, n)], sizes[comp[(f, n)]]) for f, n in ids if sizes[comp[(f, n)]] >= 2)
    got = sorted(tuple(r) for r in same_accident_clusters(typed).collect())
    assert got == expected


def test_only_rows_that_two_keys_tie_together_are_linked(spark, monkeypatch):
    # Invented accidents: 50 alone, two of one aircraft and year, and one at the place of the second.
    rows = [("a", i, 13, f"R{i}", "1990", f"01/{i}/1990", "Here") for i in range(50)]
    rows += [("b", 1, 13, "X", "1991", "d1", "There"), ("b", 2, 13, "X", "1991", "d2", "There"), ("b", 3, 13, "Y", "1991", "d2", "There")]
    links = []

    def counted(nodes, edges):
        links.append(edges.count())
        return connected_components(nodes, edges)

    monkeypatch.setattr("airfall.operators.clusters.connected_components", counted)
    typed = spark.createDataFrame(rows, "file_name string, line_no long, n_fields int, registration string, year string, date_raw string, location string")
    assert sorted(tuple(r) for r in same_accident_clusters(typed).collect()) == [("b", n, "b", 1, 3) for n in (1, 2, 3)]
    assert links == [1]


def py_terms(summaries):
    rec, occ = Counter(), Counter()
    for s in summaries:
        terms = re.findall(r"[^\W_]+", s.casefold())
        occ.update(terms)
        rec.update(set(terms))
    return sorted((t, rec[t], occ[t]) for t in occ)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_term_frequencies_match_python(spark, data_root, folder):
    typed = parse_accidents(read_accident_lines(spark, f"{data_root}/{folder}"))
    # Invented summaries that need full case folding.
    extra = parse_accidents(lines_df(spark, [
        "1/1/2000,,,,,,T,,,1,1,0,STRASSE Straße straße",
        "1/1/2000,,,,,,T,,,1,1,0,ΟΔΟΣ οδος ΣΟΦΟΣ x_y",
        "1/1/2000,,,,,,T,,,1,1,0,Ǆemal ǅemal ǆemal 12ab",
    ], "extra.csv"))
    both = typed.unionByName(extra)
    summaries = [r[0] for r in both.filter("summary is not null").select("summary").collect()]
    got = sorted(tuple(r) for r in term_frequencies(both).collect())
    assert got == py_terms(summaries)


def fold(v):
    return unicodedata.normalize("NFC", v).casefold().strip()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_spelling_variants_match_python(spark, data_root, folder):
    typed = parse_accidents(read_accident_lines(spark, f"{data_root}/{folder}"))
    rows = typed.select("operator", "aircraft_type").collect()
    groups = defaultdict(lambda: [set(), 0])
    for r in rows:
        for field, v in (("operator", r.operator), ("aircraft_type", r.aircraft_type)):
            if v is None or fold(v) == "":
                continue
            g = groups[(field, fold(v))]
            g[0].add(v)
            g[1] += 1
    expected = sorted(
        (f, k, sorted(s, key=lambda x: x.encode("utf-8")), n) for (f, k), (s, n) in groups.items() if len(s) >= 2
    )
    got = sorted((r.field, r.folded, list(r.spellings), r.rows) for r in Q.spelling_variants(typed).collect())
    assert got == expected
    assert any(len({unicodedata.normalize("NFC", s) for s in g[2]}) < len(g[2]) for g in got)


def test_folded_operator_totals_keep_the_sum(spark, sf001):
    typed = parse_accidents(read_accident_lines(spark, sf001))
    report = R.OPERATOR_FATALITIES.compute(typed)
    folded = Q.folded_totals(report, "operator", "fatalities", "operator_folded")
    assert folded.agg(F.sum("fatalities")).first()[0] == report.agg(F.sum("fatalities")).first()[0]
    keys = [r[0] for r in folded.collect()]
    assert len(keys) == len(set(keys)) and all(k == fold(k) for k in keys)


def test_heavy_hitters_against_exact_counts(spark, sf001):
    typed = parse_accidents(read_accident_lines(spark, sf001)).filter("n_fields >= 11")
    n = typed.count()
    exact = {r[0]: r[1] for r in typed.groupBy("operator").count().collect()}
    got = {r.operator: r.rows for r in heavy_hitters(typed.repartition(5), "operator", 0.01, 0.0005).collect()}
    for op, c in exact.items():
        if c >= 0.01 * n:
            assert op in got
    for op, est in got.items():
        assert exact[op] >= 0.009 * n
        assert abs(est - exact[op]) <= 0.001 * n


def test_heavy_hitters_with_tiny_summaries(spark):
    # Invented stream: one value on a third of the rows, many singletons.
    rows = [("hot",)] * 3000 + [(f"v{i}",) for i in range(6000)] + [("warm",)] * 900
    df = spark.createDataFrame(rows, "operator string").repartition(7)
    got = {r.operator: r.rows for r in heavy_hitters(df, "operator", 0.05, 0.01).collect()}
    assert set(got) == {"hot", "warm"}
    assert abs(got["hot"] - 3000) <= 0.01 * len(rows)


def test_approx_distinct_and_percentiles(spark, sf001):
    typed = parse_accidents(read_accident_lines(spark, sf001))
    rows = typed.filter((F.col("n_fields") >= 13) & F.col("year").isNotNull())
    exact = {r[0]: r[1] for r in rows.groupBy("year").agg(F.countDistinct("operator")).collect()}
    est = {r[0]: r[1] for r in approx_distinct_by(rows, "year", "operator", "operators").collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[y] - exact[y]) <= 0.05 * exact[y] for y in exact)

    counted = typed.filter(R.YEARLY_FATALITIES.accepted())
    values = defaultdict(list)
    for r in counted.select("year", "fatalities").collect():
        values[r.year].append(r.fatalities)
    got = {r.year: (r.p50, r.p90) for r in approx_percentiles_by(counted, "year", "fatalities", {"p50": 0.5, "p90": 0.9}).collect()}
    assert got.keys() == values.keys()
    for y, vs in values.items():
        vs.sort()
        n = len(vs)
        for p, v in zip((0.5, 0.9), got[y]):
            target = math.ceil(p * n)
            positions = [i + 1 for i, x in enumerate(vs) if x == v]
            assert positions and min(abs(pos - target) for pos in positions) <= max(1, 0.01 * n)


def test_line_files_numbering_across_blocks(spark, scratch):
    # Invented files: blank lines, a long file split into many blocks, odd names.
    os.makedirs(f"{scratch}/in/sub dir")
    files = {
        "a.csv": ["x1", "", "x3", ""],
        "sub dir/b+c.csv": [f"line {i} " + "z" * (i % 50) for i in range(3000)],
    }
    for name, lines in files.items():
        with open(f"{scratch}/in/{name}", "w", newline="") as fh:
            fh.write("".join(line + "\n" for line in lines))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = sorted(tuple(r) for r in read_line_files(spark, f"{scratch}/in").collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    expected = sorted((name, i + 1, v) for name, lines in files.items() for i, v in enumerate(lines))
    assert got == expected
