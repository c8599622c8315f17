"""Word combinations, worst periods and load files against plain Python."""

from __future__ import annotations

import datetime
import glob
import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow.parquet as pq

from airfall.operators.periods import worst_periods
from airfall.operators.terms import term_combinations
from airfall.plans import quality
from airfall.sinks.load_files import read_load_files

ACCIDENT = "operator string, accident_date date, fatalities long"


def plain_combinations(summaries):
    """Every allowed set, counted summary by summary."""
    rows = [set(s.lower().split()) for s in summaries]
    singles = Counter(t for r in rows for t in r)
    allowed = {t for t, n in singles.items() if n * 100 <= 30 * len(rows)}
    sets = Counter(c for r in rows for k in range(2, len(r) + 1) for c in combinations(sorted(r & allowed), k))
    return {
        " ".join(c): (len(c), n, n / len(rows) / math.prod(singles[t] / len(rows) for t in c))
        for c, n in sets.items() if n * 100 >= 2 * len(rows)
    }


def test_term_combinations_match_python(spark):
    rng = random.Random(5)
    # made-up words; "the" is in most summaries, every tenth summary is empty
    words = [f"w{i}" for i in range(25)]
    summaries = [" ".join(["the", *rng.choices(words, range(25, 0, -1), k=6)]) if i % 10 else "" for i in range(300)]
    summaries[::30] = ["Engine FIRE"] * 10
    typed = spark.createDataFrame([(s,) for s in [*summaries, None]], "summary string")
    expected = plain_combinations(summaries)
    got = {r["terms"]: (r["size"], r["records"], r["lift"]) for r in term_combinations(typed).collect()}
    assert got.keys() == expected.keys() and "engine fire" in got and any(v[0] > 2 for v in got.values())
    assert min(v[1] for v in got.values()) == 6  # exactly 2 percent
    for terms, (size, records, lift) in expected.items():
        assert got[terms][:2] == (size, records) and math.isclose(got[terms][2], lift, rel_tol=1e-9)
    assert term_combinations(typed.limit(0)).count() == 0


def plain_worst(rows):
    by_operator = defaultdict(list)
    for operator, date, dead in rows:
        if operator is not None:
            by_operator[operator].append((date, dead or 0))
    for operator, own in by_operator.items():
        spans = [[(d, n) for d, n in own if 0 <= (d - start).days < 365] for start in sorted({d for d, _ in own})]
        worst = max(spans, key=len)
        yield operator, min(worst)[0], max(worst)[0], len(worst), sum(n for _, n in worst), len(own)


def test_worst_periods_match_python(spark):
    rng = random.Random(3)
    first = datetime.date(1960, 2, 29)
    rows = [(rng.choice(["A", "A", "b", "É", None]), first + datetime.timedelta(rng.randrange(4000)), rng.choice([None, 0, 7])) for _ in range(300)]
    rows += [("edge", datetime.date(2001, 1, 1), 1), ("edge", datetime.date(2001, 12, 31), 2), ("edge", datetime.date(2002, 1, 1), 4)]
    rows += [("same day", first, None)] * 3
    got = [tuple(r) for r in worst_periods(spark.createDataFrame(rows, ACCIDENT)).collect()]
    assert sorted(got) == sorted(plain_worst(rows))
    assert worst_periods(spark.createDataFrame([], ACCIDENT)).count() == 0


def test_load_files_are_sorted_and_replaced(spark, data_root, scratch):
    quality.accident_store_load(spark, f"{data_root}/sf0.001", scratch)
    cells = quality.accident_store_load(spark, f"{data_root}/odd", scratch)
    accidents = quality.curated_accidents(spark, f"{data_root}/odd").collect()
    expected = {
        (f"{a['accident_date']}|{a['file_name']}|{a['line_no']}", name, str(value))
        for a in accidents for name, value in a.asDict().items() if name not in ("file_name", "line_no") and value is not None
    }
    rows = cells.collect()
    assert len(rows) == len(expected) and {(r["row_key"], r["qualifier"], r["value"]) for r in rows} == expected
    spans = []
    for file in glob.glob(f"{scratch}/1/*.parquet"):
        keys = [(r["row_key"].encode(), r["qualifier"].encode()) for r in pq.read_table(file).to_pylist()]
        assert keys == sorted(keys)
        spans += [(keys[0][0], keys[-1][0])] if keys else []
    spans.sort()
    assert all(last < following for (_, last), (following, _) in zip(spans, spans[1:]))
    middle = sorted(str(a["accident_date"]) for a in accidents)[len(accidents) // 2]
    later = read_load_files(spark, scratch, first=middle)
    assert {r["row_key"] for r in later.collect()} == {k for k, _, _ in expected if k >= middle}
