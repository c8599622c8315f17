"""Text sinks, keyed-store snapshots, publishing from executors and cell text."""

from __future__ import annotations

import glob
import math
import os
import random
import struct

import pytest
from pyspark.sql import functions as F

from airfall.functions.text import java_double_text
from airfall.operators import reports as R
from airfall.operators.cells import publish_cells, publish_changes, report_cells_of
from airfall.operators.ingest import parse_accidents
from airfall.sources.store import KeyedStore, current_cells
from tests.test_fixtures import GOLDEN, lines_df


def read_lines(folder):
    files = sorted(glob.glob(os.path.join(folder, "part-*")))
    out = []
    for f in files:
        with open(f, encoding="utf-8") as fh:
            out.extend(fh.read().splitlines())
    return files, out


def test_report_cells(spark):
    typed = parse_accidents(lines_df(spark, GOLDEN))
    cells = report_cells_of(R.TYPE_ACCIDENT_COUNTS, R.TYPE_ACCIDENT_COUNTS.compute(typed)).collect()
    assert len(cells) == 4
    assert ("AccidentsByFlightType", "DC-3", "Count", "count", "4") in [tuple(c) for c in cells]


def _cells(spark, pairs):
    """Cells of a made-up table ``T`` for store tests."""
    return spark.createDataFrame(
        [("T", k, "F", "q", v) for k, v in pairs],
        "table_name string, row_key string, family string, qualifier string, value string",
    )


def test_store_upsert_keeps_old_cells_and_is_idempotent(spark, scratch):
    store = KeyedStore(spark, f"{scratch}/store")
    store.upsert(_cells(spark, [("a", "1"), ("b", "2")]))
    state = {r.row_key: r.value for r in store.upsert(_cells(spark, [("b", "5"), ("c", "7")])).collect()}
    assert state == {"a": "1", "b": "5", "c": "7"}
    again = {r.row_key: r.value for r in store.upsert(_cells(spark, [("b", "5"), ("c", "7")])).collect()}
    assert again == state
    assert store.versions() == [0, 1, 2]
    assert {tuple(r) for r in store.tables().collect()} == {("T", "F")}


def test_store_retention_removes_only_its_own_snapshots(spark, scratch):
    KeyedStore(spark, f"{scratch}/store").upsert(_cells(spark, [("a", "1")]))
    store = KeyedStore(spark, f"{scratch}/store", keep=2)
    for i in range(4):
        store.upsert(_cells(spark, [("b", str(i))]))
    assert store.versions() == [0, 3, 4]
    assert {r.row_key: r.value for r in store.cells().collect()} == {"a": "1", "b": "3"}


def test_store_reader_ignores_uncommitted_snapshot(spark, scratch):
    store = KeyedStore(spark, f"{scratch}/store")
    store.upsert(_cells(spark, [("a", "1")]))
    os.makedirs(f"{scratch}/store/v=000000000009/cells")
    assert store.versions() == [0]
    assert [r.value for r in store.cells().collect()] == ["1"]


def test_current_cells_takes_newest_version(spark):
    # A made-up export: two versions of one cell, a repeated export row, a key with a trailing space.
    export = spark.createDataFrame(
        [("T", "a", "F", "q", "1", 1), ("T", "a", "F", "q", "2", 5), ("T", "a", "F", "q", "2", 5), ("T", "a ", "F", "q", "9", 2)],
        "table_name string, row_key string, family string, qualifier string, value string, t long",
    ).withColumn("written_at", F.timestamp_seconds("t")).drop("t")
    got = {(r.row_key, r.value) for r in current_cells(export).collect()}
    assert got == {("a", "2"), ("a ", "9")}


def test_publish_changes(spark):
    old = _cells(spark, [("a", "1"), ("b", "0.50"), ("z", "3")])
    new = _cells(spark, [("a", "1"), ("b", "0.5"), ("c", "7")])
    got = {(r.row_key, r.change, r.old_value, r.new_value) for r in publish_changes(old, new).collect()}
    assert got == {("b", "replaced", "0.50", "0.5"), ("c", "added", None, "7")}


class FlakyClient:
    """Test client: stores puts in a folder and fails with an I/O error on row key ``b``."""

    def __init__(self, folder):
        self.folder = folder

    def ensure_table(self, table, family):
        pass

    def put(self, table, row_key, family, qualifier, value):
        if row_key == "b":
            raise OSError("write refused")
        with open(os.path.join(self.folder, row_key), "w") as fh:
            fh.write(value)

    def close(self):
        pass


class FlakyBatchClient(FlakyClient):
    """Test client with batched puts; a batch holding row key ``b`` fails as a whole."""

    def put_many(self, rows):
        if any(r[1] == "b" for r in rows):
            raise OSError("batch refused")
        for r in rows:
            self.put(*r)


def test_batched_publish_falls_back_to_single_puts(spark, scratch):
    folder = scratch
    cells = _cells(spark, [("a", "1"), ("b", "2"), ("c", "3"), ("d", "4")]).repartition(2, "row_key")
    result = publish_cells(cells, lambda: FlakyBatchClient(folder)).collect()
    assert {r.row_key: r.status for r in result} == {"a": "stored", "b": "failed", "c": "stored", "d": "stored"}
    assert sorted(os.listdir(folder)) == ["a", "c", "d"]


def test_publish_reports_failed_cells_and_continues(spark, scratch):
    folder = scratch
    result = publish_cells(_cells(spark, [("a", "1"), ("b", "2"), ("c", "3")]).repartition(1),
                           lambda: FlakyClient(folder)).collect()
    status = {r.row_key: r.status for r in result}
    assert status == {"a": "stored", "b": "failed", "c": "stored"}
    assert sorted(os.listdir(folder)) == ["a", "c"]


@pytest.mark.parametrize(
    "value,text",
    [(0.25, "0.25"), (1e-4, "1.0E-4"), (float("nan"), "NaN"), (float("inf"), "Infinity"),
     (1.0, "1.0"), (1e7, "1.0E7"), (9999999.0, "9999999.0"), (0.001, "0.001"), (123456789.0, "1.23456789E8")],
)
def test_java_double_text(value, text):
    assert java_double_text(value) == text


def test_java_double_text_round_trips():
    rng = random.Random(7)
    for _ in range(2000):
        v = struct.unpack("d", struct.pack("Q", rng.getrandbits(64)))[0]
        if math.isnan(v) or math.isinf(v):
            continue
        t = java_double_text(v)
        assert float(t) == v
        mag = abs(v)
        if mag != 0 and (mag < 1e-3 or mag >= 1e7):
            assert "E" in t
        else:
            assert "E" not in t and "." in t


def test_directory_client_writes_under_file_uri(spark, scratch):
    from airfall.sinks.cell_files import DirectoryCellClient, local_path

    assert local_path("file:///a/b") == "/a/b" and local_path("file:/a/b") == "/a/b"
    folder = f"file:{scratch}/cells"
    result = publish_cells(_cells(spark, [("a", "1"), ("b", "2")]).repartition(1),
                           lambda: DirectoryCellClient(folder)).collect()
    assert {r.status for r in result} == {"stored"}
    assert os.listdir(f"{scratch}/cells") == ["part-00000.jsonl"]


def test_published_ratio_job_writes_store_and_tuples(spark, sf0001, scratch):
    from airfall.plans import reports as P

    report = {r.year: r.ratio for r in P.yearly_fatality_ratio(spark, sf0001, out_dir=f"{scratch}/run").collect()}
    cells = KeyedStore(spark, f"{scratch}/run/store").cells().collect()
    assert {c.row_key: c.value for c in cells} == {y: java_double_text(v) for y, v in report.items()}
    assert {(c.table_name, c.family, c.qualifier) for c in cells} == {("FatalitiesRatioByYear", "Ratio", "ratio")}
    _, lines = read_lines(f"{scratch}/run/tuples")
    assert sorted(lines) == sorted(f"({y},{java_double_text(v)})" for y, v in report.items())
