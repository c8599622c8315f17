"""Reports straight from folders of raw CSV files."""

from __future__ import annotations

import os

from airfall.plans.reports import all_reports_long, reports_from_csv_files
from airfall.sources.line_files import read_all_lines
from airfall.sources.tables import read_accident_lines


def as_set(df):
    return {tuple(map(str, r)) for r in df.collect()}


def test_csv_files_give_the_reports_of_the_table(spark, sf0001, scratch):
    values = [r["value"] for r in read_accident_lines(spark, sf0001).collect()]
    os.makedirs(f"{scratch}/in/deep/er")
    for i, (path, ending) in enumerate([("a.csv", "\n"), ("deep/b.csv", "\r\n"), ("deep/er/c.txt", "\r")]):
        with open(f"{scratch}/in/{path}", "w", encoding="utf-8", newline="") as out:
            out.write("".join(v + ending for v in values[i::3]))
    got = as_set(reports_from_csv_files(spark, f"{scratch}/in", f"{scratch}/out"))
    assert got == as_set(all_reports_long(spark, sf0001, f"{scratch}/expected"))
    assert sorted(os.listdir(f"{scratch}/out")) == sorted(os.listdir(f"{scratch}/expected"))


def test_every_file_is_read_whatever_its_name(spark, scratch):
    paths = ["a.csv", "_b.csv", ".c.csv", "_old/d.csv", "_old/_e.csv", "x/.y/z/f.csv", "_k=1/g.csv", "_k=1/_h.csv", "_metadata_x/i.csv", "x/_metadata.csv", "x/j k%20.csv", "_l m%20#.csv"]
    for path in paths:
        os.makedirs(os.path.dirname(f"{scratch}/in/{path}"), exist_ok=True)
        with open(f"{scratch}/in/{path}", "wb") as out:
            out.write(b"\xef\xbb\xbf" + f"1 {path}\r\n2 {path}\r3 é {path}\n\n4 {path}".encode())
    os.makedirs(f"{scratch}/in/_temporary/0")
    for path in ("_SUCCESS", "_empty.csv", "_temporary/0/part.csv"):
        with open(f"{scratch}/in/{path}", "w", encoding="utf-8") as out:
            out.write("unfinished" if "part" in path else "")
    expected = sorted(line for p in paths for line in (f"1 {p}", f"2 {p}", f"3 é {p}", "", f"4 {p}"))
    assert sorted(r["value"] for r in read_all_lines(spark, f"{scratch}/in").collect()) == expected
    only_hidden = read_all_lines(spark, f"{scratch}/in/_old").collect()
    assert len(only_hidden) == 10
