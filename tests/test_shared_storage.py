"""Tables of many files, and files that Spark splits differently from read to read."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from airfall.plans import feed
from airfall.plans.reports import all_reports_long
from airfall.sources.line_files import read_line_files
from airfall.sources.store import KeyedStore
from airfall.sources.tables import read_accident_lines, read_feed


def test_feed_table_as_one_file_or_many(spark, sf0001, scratch):
    read_feed(spark, sf0001).repartition(3).write.parquet(f"{scratch}/accident_feed.parquet")
    one, many = (sorted(map(str, feed.feed_latest_reports(spark, d).collect())) for d in (sf0001, scratch))
    assert one and one == many


def test_numbered_lines_survive_a_change_of_cores(spark, scratch):
    lines = [f"line {i}" for i in range(50_000)]
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/a.csv", "w") as out:
        out.write("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    try:
        numbered = read_line_files(spark, f"{scratch}/in")
        spark.conf.set("spark.sql.files.maxPartitionBytes", "33k")
        got = {r["line_no"]: r["value"] for r in numbered.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == dict(enumerate(lines, 1))


def test_all_reports_are_published_as_their_jobs_do(spark, sf0001, scratch):
    all_reports_long(spark, sf0001, f"{scratch}/out")
    store = KeyedStore(spark, f"{scratch}/out/store")
    assert {r[0] for r in store.cells().select("table_name").distinct().collect()} == {"AccidentsByFlightType", "FatalitiesRatioByYear"}


def test_empty_reports_still_create_their_tables(spark, sf0001, scratch):
    read_accident_lines(spark, sf0001).limit(0).write.parquet(f"{scratch}/accident_lines.parquet")
    all_reports_long(spark, scratch, f"{scratch}/out")
    assert KeyedStore(spark, f"{scratch}/out/store").tables().distinct().count() == 2


def test_feed_reports_resume_in_their_run_folder(spark, sf0001, scratch):
    feed_rows = read_feed(spark, sf0001)
    middle = feed_rows.approxQuantile("offset", [0.5], 0)[0]
    table, run = f"{scratch}/accident_feed.parquet", f"{scratch}/run"
    feed_rows.where(F.col("offset") < middle).write.parquet(table)
    feed.feed_latest_reports(spark, scratch, run).collect()
    feed_rows.where(F.col("offset") >= middle).write.mode("append").parquet(table)
    resumed = sorted(map(str, feed.feed_latest_reports(spark, scratch, run).collect()))
    assert resumed == sorted(map(str, feed.feed_latest_reports(spark, sf0001).collect()))
