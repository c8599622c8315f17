"""The clean accident table and the terms of aircraft types against plain Python."""

from __future__ import annotations

import datetime
import random
import re
import unicodedata
from collections import Counter
from fractions import Fraction

import pytest

from airfall.functions.csv_fields import HEADER
from airfall.functions.text import casefold_terms
from airfall.operators.curation import CURATED_COLUMNS, read_curated, write_curated
from airfall.operators.ingest import parse_accidents
from airfall.operators.terms import distinctive_terms
from airfall.plans import quality
from airfall.sources.tables import read_accident_lines


def pieces(text):
    return re.findall(r',((?:[^,"]|"[^"]*"?)*)', "," + text)


def field(piece):
    return piece[1:-1].replace('""', '"') if len(piece) >= 2 and piece[0] == piece[-1] == '"' else piece


def plain_records(lines):
    odd, full = (lambda v: v.count('"') % 2 == 1), (lambda v: len(pieces(v)) >= 13)
    text, records, taken = {(f, n): v for f, n, v in lines}, [], set()
    for file, number, value in sorted(lines):
        if (file, number) in taken or value.startswith(HEADER):
            continue
        last = number
        if odd(value) and full(value):
            after = number + 1
            while (file, after) in text and not full(text[file, after]) and not odd(text[file, after]):
                after += 1
            if (file, after) in text and odd(text[file, after]) and not full(text[file, after]):
                last = after
        taken |= {(file, n) for n in range(number, last + 1)}
        records.append((file, number, "\n".join(text[file, n] for n in range(number, last + 1))))
    return records


def plain_curated(lines):
    clean, seen, rejected = [], set(), 0
    for file, number, text in plain_records(lines):
        found = [field(p) for p in pieces(text)]
        parts = re.sub("/+$", "", found[0]).split("/")
        try:
            shaped = len(parts) == 3 and all(re.fullmatch("[0-9]+", p) for p in parts) and len(parts[2]) == 4
            date = datetime.date(*(int(parts[i]) for i in (2, 0, 1))) if shaped else None
        except ValueError:
            date = None
        if len(found) < 13 or text.count('"') % 2 or date is None:
            rejected += 1
        elif text not in seen:
            seen.add(text)
            name = lambda i: unicodedata.normalize("NFC", found[i]).strip() or None
            number_of = lambda i: int(found[i]) if re.fullmatch("[+-]?[0-9]+", found[i]) else None
            clean.append((file, number, date, found[2] or None, name(3), name(6), found[7] or None, *map(number_of, (9, 10, 11)), found[12] or None))
    return clean, rejected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whole_table_is_curated(spark, data_root, scratch, folder):
    lines = read_accident_lines(spark, f"{data_root}/{folder}")
    expected, rejected = plain_curated({tuple(r) for r in lines.select("file_name", "line_no", "value").collect()})
    found = quality.curated_accidents(spark, f"{data_root}/{folder}", f"{scratch}/out")
    assert found.columns == list(CURATED_COLUMNS)
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, expected))
    assert read_curated(spark, f"{scratch}/out")[1].count() == rejected > 0


def test_broken_records_and_a_second_run(spark, scratch):
    start, plain = "1/2/1990,,X, Café ,,,T,,,1,2,3,", "3/4/1991,,,,,,,,,,,,end"
    # made-up lines: records broken in different ways
    kinds = [f'{start}"open', "more", 'close"', "", plain, HEADER, f'{start}"a ""b"" c"', 'stray"quote', "1/2/1990,short", "13/13/1990,,,,,,,,,,,,x"]
    rng = random.Random(5)
    lines = [(f"f{f}", n, rng.choice(kinds)) for f in range(3) for n in range(1, 120)]
    for rows in (lines, lines[:200], []):
        write_curated(spark.createDataFrame(rows, "file_name string, line_no long, value string"), f"{scratch}/out")
        clean, quarantine = read_curated(spark, f"{scratch}/out")
        expected, rejected = plain_curated(rows)
        assert sorted(map(repr, map(tuple, clean.collect()))) == sorted(map(repr, expected))
        assert quarantine.count() == rejected


def test_distinctive_terms(spark, sf001):
    typed = parse_accidents(read_accident_lines(spark, sf001))
    rows = [(r[0], set(casefold_terms(r[1] or ""))) for r in typed.where("n_fields >= 13 AND aircraft_type <> ''").select("aircraft_type", "summary").collect()]
    of_type, of_term, of_both = Counter(t for t, _ in rows), Counter(w for _, ws in rows for w in ws), Counter((t, w) for t, ws in rows for w in ws)
    lifts = {}
    for (kind, word), n in of_both.items():
        if n >= 10:
            lifts.setdefault(kind, {})[word] = Fraction(n, of_type[kind]) / Fraction(of_term[word], len(rows))
    expected = {}
    for kind, words in lifts.items():
        for word, lift in words.items():
            rank = 1 + sum(other > lift for other in words.values())
            if rank <= 10:
                expected[kind, word] = (of_both[kind, word], rank, float(lift))
    found = {(r["aircraft_type"], r["term"]): r for r in quality.type_distinctive_terms(spark, sf001).collect()}
    assert {k: (r["records"], r["rank"]) for k, r in found.items()} == {k: v[:2] for k, v in expected.items()}
    assert all(abs(r["lift"] - expected[k][2]) < 1e-9 for k, r in found.items())
    assert distinctive_terms(typed.limit(0)).count() == 0
