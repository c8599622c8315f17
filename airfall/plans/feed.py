"""Jobs over the accident-report topic, run as Structured Streaming queries.

Each job reads the topic from its start, runs until everything available is
processed (``availableNow``) and returns the resulting table.  Their state
and checkpoints live in a run folder under the session's checkpoint folder,
so the same job with the same folder resumes after a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airfall.functions.dates import mmddyyyy_to_date, utc_date, utc_year_month
from airfall.operators import reports as R
from airfall.operators.sketches import approx_percentiles_by
from airfall.plans.reports import typed_accidents
from airfall.session import checkpoint_root, new_run_dir
from airfall.sources.feed import feed_table_stream
from airfall.sources.store import KeyedStore, current_cells
from airfall.sources.tables import CELL_KEY, read_store_export
from airfall.streaming import feed as S
from airfall.streaming.history import ReportHistory

LATE_DAYS = 30


def _await(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def feed_ingest_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Every message with a value as a typed row, appended by a restartable stream."""
    run = run_dir or new_run_dir(spark, "feed-ingest")
    _await(S.start_feed_ingest(feed_table_stream(spark, tables_dir), f"{run}/typed",
                               f"{run}/quarantine", f"{run}/checkpoints"))
    return spark.read.parquet(f"{run}/typed")


def feed_rejected_messages(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Messages whose payload is not a complete record, from the quarantine table."""
    run = run_dir or new_run_dir(spark, "feed-ingest")
    _await(S.start_feed_ingest(feed_table_stream(spark, tables_dir), f"{run}/typed",
                               f"{run}/quarantine", f"{run}/checkpoints"))
    return spark.read.parquet(f"{run}/quarantine")


def feed_dedup_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Each delivered report version once."""
    checkpoint_root(spark)
    run = run_dir or new_run_dir(spark, "feed-dedup")
    _await(S.start_feed_dedup(spark, feed_table_stream(spark, tables_dir), f"{run}/table", f"{run}/checkpoints"))
    return S.read_dedup(spark, f"{run}/table")


def run_feed_reports(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                     publish: bool = False, seed_store: bool = False) -> S.FeedReports:
    """Run the current-report stream over the whole topic and return it for reading.

    With ``publish`` type counts go to a keyed store after every batch; with
    ``seed_store`` that store starts from the current cells of the store export.
    """
    checkpoint_root(spark)
    run = run_dir or new_run_dir(spark, "feed")
    store = None
    if publish or seed_store:
        store = KeyedStore(spark, f"{run}/store", keep=3)
    if seed_store:
        store.seed(current_cells(read_store_export(spark, tables_dir)).select(*CELL_KEY, "value"))
    reports = S.FeedReports(spark, f"{run}/state", store=store)
    _await(reports.start(feed_table_stream(spark, tables_dir), f"{run}/checkpoints"))
    return reports


def feed_latest_reports(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """The current version of every report, corrections applied and deletes removed."""
    return run_feed_reports(spark, tables_dir, run_dir).latest_reports()


def feed_report_history(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Every version of each report with the span in which it held, and how its fatalities were revised."""
    checkpoint_root(spark)
    run = run_dir or new_run_dir(spark, "feed-history")
    history = ReportHistory(spark, f"{run}/state")
    _await(history.start(feed_table_stream(spark, tables_dir), f"{run}/checkpoints"))
    return history.versions()


def feed_type_counts_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Accidents per aircraft type over the current reports, published to the store per batch."""
    return run_feed_reports(spark, tables_dir, run_dir, publish=True).type_counts()


def feed_store_publish_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed store after the streaming type counts were published into it."""
    reports = run_feed_reports(spark, tables_dir, seed_store=True)
    return reports.store.cells()


def feed_yearly_ratio_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Fatality ratio per accident year over the current reports."""
    return run_feed_reports(spark, tables_dir, run_dir).yearly_ratio()


def feed_operator_fatalities_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Fatalities per exact operator over the current reports."""
    return run_feed_reports(spark, tables_dir, run_dir).operator_fatalities()


def feed_monthly_counts_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Accidents per accident year-month over the current reports."""
    return run_feed_reports(spark, tables_dir, run_dir).monthly_counts()


def _dated_reports(reports: DataFrame) -> DataFrame:
    accident = mmddyyyy_to_date(F.col("date_raw"))
    return reports.select(
        utc_year_month(F.col("timestamp")).alias("arrival_month"),
        F.datediff(utc_date(F.col("timestamp")), accident).cast("long").alias("delay_days"),
    ).filter(F.col("delay_days").isNotNull())


def late_reports(reports: DataFrame, late_days: int = LATE_DAYS) -> DataFrame:
    """Per arrival month: current reports with a real date, how many are late, and the share."""
    late = F.col("delay_days") > late_days
    return (
        _dated_reports(reports)
        .groupBy("arrival_month")
        .agg(F.count(F.lit(1)).alias("reports"), F.count_if(late).alias("late"))
        .withColumn("late_share", F.col("late") / F.col("reports"))
    )


def feed_late_reports(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Share of current reports arriving more than 30 days after the accident, per arrival month."""
    return late_reports(run_feed_reports(spark, tables_dir, run_dir).latest_reports())


def feed_arrival_delay_percentiles(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Estimated median and 95th percentile arrival delay in days, per arrival month."""
    dated = _dated_reports(run_feed_reports(spark, tables_dir, run_dir).latest_reports())
    return approx_percentiles_by(dated, "arrival_month", "delay_days", {"p50_days": 0.5, "p95_days": 0.95})


def feed_windowed_arrivals(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Reports per closed hour of message time, behind a three-hour lateness watermark."""
    run = run_dir or new_run_dir(spark, "feed-windows")
    _await(S.start_windowed_arrivals(feed_table_stream(spark, tables_dir), f"{run}/hours", f"{run}/checkpoints"))
    return spark.read.parquet(f"{run}/hours")


def combined_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accidents per type over the archived files plus the current feed reports."""
    files = R.TYPE_ACCIDENT_COUNTS.compute(typed_accidents(spark, tables_dir)).withColumnRenamed(
        "accidents", "file_accidents"
    )
    feed = run_feed_reports(spark, tables_dir).type_counts().withColumnRenamed("accidents", "feed_accidents")
    joined = files.join(feed, "aircraft_type", "full")
    return joined.select(
        "aircraft_type",
        F.coalesce("file_accidents", F.lit(0)).alias("file_accidents"),
        F.coalesce("feed_accidents", F.lit(0)).alias("feed_accidents"),
    ).withColumn("accidents", F.col("file_accidents") + F.col("feed_accidents"))
