"""Streaming jobs over feed files landing in waves, with restarts, against batch results."""

from __future__ import annotations

import glob
import math
import os
import re

import pytest
from pyspark.sql import functions as F

from airfall.operators import reports as R
from airfall.operators.ingest import parse_lines
from airfall.sources.feed import feed_files_stream
from airfall.sources.store import KeyedStore
from airfall.sources.tables import read_feed
from airfall.streaming import feed as S


def land(spark, df, folder, parts, tag):
    """Write ``df`` as ``parts`` Parquet files and move them into ``folder``."""
    tmp = f"{folder}-{tag}-tmp"
    df.repartition(parts).write.parquet(tmp)
    for i, f in enumerate(sorted(glob.glob(f"{tmp}/part-*.parquet"))):
        os.replace(f, f"{folder}/{tag}-{i:03d}.parquet")


@pytest.fixture(scope="module")
def waves(spark, sf001, tmp_path_factory):
    """The feed in scrambled order, split into two waves of several files each."""
    root = str(tmp_path_factory.mktemp("feed"))
    feed = read_feed(spark, sf001).withColumn("_r", F.rand(11))
    first, second = feed.filter("_r < 0.5").drop("_r"), feed.filter("_r >= 0.5").drop("_r")
    os.makedirs(f"{root}/landing")
    return root, first, second


def run_waves(spark, root, first, second, start):
    land(spark, first, f"{root}/landing", 3, "a")
    q = start(feed_files_stream(spark, f"{root}/landing", max_files_per_trigger=1))
    q.awaitTermination()
    land(spark, second, f"{root}/landing", 3, "b")
    q = start(feed_files_stream(spark, f"{root}/landing", max_files_per_trigger=1))
    q.awaitTermination()
    assert q.exception() is None


@pytest.fixture(scope="module")
def feed_state(spark, waves):
    root, first, second = waves
    store = KeyedStore(spark, f"{root}/store")
    p = S.FeedReports(spark, f"{root}/state", store=store, compact_every=2)
    run_waves(spark, root, first, second, lambda s: p.start(s, f"{root}/ckpt"))
    return p


def batch_latest(spark, sf001):
    feed = read_feed(spark, sf001)
    keyed = feed.filter(F.col("key").isNotNull()).groupBy("key").agg(F.max_by(F.struct("*"), "offset").alias("m")).select("m.*")
    unkeyed = feed.filter(F.col("key").isNull() & F.col("value").isNotNull())
    current = keyed.filter(F.col("value").isNotNull()).unionByName(unkeyed)
    return parse_lines(current, keep=("key", "partition", "offset", "timestamp"))


def rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()),
                  key=lambda t: tuple((x is None, "" if x is None else x) for x in t))


def test_latest_reports(spark, sf001, feed_state):
    cols = ["key", "partition", "offset", "raw_line", "n_fields", "aircraft_type", "aboard", "fatalities", "year"]
    assert rows(feed_state.latest_reports(), cols) == rows(batch_latest(spark, sf001), cols)


@pytest.mark.parametrize("name,spec", [
    ("type_counts", R.TYPE_ACCIDENT_COUNTS),
    ("operator_fatalities", R.OPERATOR_FATALITIES),
    ("monthly_counts", R.MONTHLY_ACCIDENT_COUNTS),
    ("yearly_ratio", R.YEARLY_FATALITY_RATIO),
])
def test_running_aggregates(spark, sf001, feed_state, name, spec):
    expected = spec.compute(batch_latest(spark, sf001)).collect()
    got = getattr(feed_state, name)().collect()
    e = {r[0]: r[1] for r in expected}
    g = {r[0]: r[1] for r in got}
    assert e.keys() == g.keys()
    for k, v in e.items():
        if isinstance(v, float):
            assert (math.isnan(v) and math.isnan(g[k])) or math.isclose(v, g[k], rel_tol=1e-12)
        else:
            assert g[k] == v


def test_store_holds_final_counts(spark, sf001, feed_state):
    counts = {r[0]: str(r[1]) for r in R.TYPE_ACCIDENT_COUNTS.compute(batch_latest(spark, sf001)).collect()}
    cells = {r.row_key: r.value for r in feed_state.store.cells().collect()}
    for k, v in counts.items():
        assert cells[k] == v
    assert all(v == "0" for k, v in cells.items() if k not in counts)


def test_replaying_a_batch_changes_nothing(spark, sf001, feed_state):
    before = rows(feed_state.latest_reports(), ["key", "partition", "offset"])
    counts = rows(feed_state.type_counts(), ["aircraft_type", "accidents"])
    feed_state.process(read_feed(spark, sf001).limit(200), 999)
    assert rows(feed_state.latest_reports(), ["key", "partition", "offset"]) == before
    assert rows(feed_state.type_counts(), ["aircraft_type", "accidents"]) == counts


def test_ingest_and_quarantine(spark, sf001, waves, tmp_path_factory):
    _, first, second = waves
    root = str(tmp_path_factory.mktemp("ingest"))
    os.makedirs(f"{root}/landing")
    run_waves(spark, root, first, second,
              lambda s: S.start_feed_ingest(s, f"{root}/typed", f"{root}/q", f"{root}/ckpt")[0])
    feed = read_feed(spark, sf001)
    got = spark.read.parquet(f"{root}/typed")
    assert got.count() == feed.filter("value is not null").count()
    assert got.select("partition", "offset").distinct().count() == got.count()
    expected = S.parse_messages(feed)
    assert got.exceptAll(expected.select(*got.columns)).count() == 0


def test_rejects_rule(spark, sf001):
    feed = read_feed(spark, sf001)
    got = {(r.partition, r.offset): r.reason for r in S.rejected_messages(feed).collect()}
    for r in feed.filter("value is not null").select("partition", "offset", "value").collect():
        n = len(re.findall(r',((?:[^,"]|"[^"]*"?)*)', "," + r.value))
        reason = "too_few_fields" if n < 13 else ("unbalanced_quotes" if r.value.count('"') % 2 else None)
        assert got.get((r.partition, r.offset)) == reason


def test_dedup_keeps_first_delivery(spark, sf001, waves, tmp_path_factory):
    _, first, second = waves
    root = str(tmp_path_factory.mktemp("dedup"))
    os.makedirs(f"{root}/landing")
    run_waves(spark, root, first, second,
              lambda s: S.start_feed_dedup(spark, s, f"{root}/table", f"{root}/ckpt"))
    feed = read_feed(spark, sf001)
    keyed = (feed.filter("key is not null")
             .withColumn("vk", F.coalesce("value", F.lit("\u0000null")))
             .groupBy("key", "vk").agg(F.min(F.struct("partition", "offset")).alias("m"))
             .select("m.partition", "m.offset"))
    expected = keyed.unionByName(feed.filter("key is null").select("partition", "offset"))
    got = S.read_dedup(spark, f"{root}/table")
    assert rows(got, ["partition", "offset"]) == rows(expected, ["partition", "offset"])


def test_windowed_arrivals_emit_closed_hours(spark, sf001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("windows"))
    q = S.start_windowed_arrivals(feed_files_stream(spark, sf001, "accident_feed.parquet"),
                                  f"{root}/hours", f"{root}/ckpt", lateness="3 hours")
    q.awaitTermination()
    got = {(r.window_start, r.reports) for r in spark.read.parquet(f"{root}/hours").collect()}
    feed = read_feed(spark, sf001).filter("value is not null")
    watermark = feed.agg(F.max("timestamp") - F.expr("INTERVAL 3 HOURS")).first()[0]
    expected = {
        (r.w.start, r.n)
        for r in feed.groupBy(F.window("timestamp", "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("n")).collect()
        if r.w.end <= watermark
    }
    assert got == expected and len(got) > 0
