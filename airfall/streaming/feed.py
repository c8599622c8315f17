"""Streaming jobs over the accident-report topic.

Messages carry one accident record each (a 13-field CSV line), keyed by a
report id.  The same message can be delivered twice, a later message with the
same key corrects the report, and a NULL value deletes it.

* :func:`start_feed_ingest` appends every typed message to a table and
  quarantines incomplete payloads, through Spark's exactly-once file sink.
* :func:`start_feed_dedup` keeps each delivered report version once.
* :class:`FeedReports` maintains the current reports and the report aggregates
  over them, and publishes changed type counts to the keyed store after each
  batch.
* :func:`start_windowed_arrivals` counts arrivals per hour of message time
  behind a lateness watermark.

All jobs keep their progress in a checkpoint folder, so a stopped query
resumes where it stopped.  Sources are streaming DataFrames with the topic
columns ``topic, partition, offset, key, value, timestamp`` (see
:mod:`airfall.sources.feed`).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from airfall.functions.csv_fields import quote_count, split_toggle
from airfall.operators import reports as R
from airfall.operators.cells import report_cells_of
from airfall.operators.ingest import parse_lines
from airfall.sources.store import KeyedStore
from airfall.sources.tables import FEED_SCHEMA
from airfall.streaming.batch_table import BatchTable

MESSAGE_COLUMNS = ("partition", "offset", "key", "timestamp")

FEED_TYPED_COLUMNS = (
    "partition", "offset", "key", "timestamp", "raw_line", "n_fields", "date_raw", "operator",
    "aircraft_type", "aboard", "fatalities", "ground", "summary", "year", "year_month",
)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Typed rows for messages with a value; the value is parsed as one line, line breaks included."""
    typed = parse_lines(messages.filter(F.col("value").isNotNull()), keep=MESSAGE_COLUMNS)
    return typed.select(*FEED_TYPED_COLUMNS)


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Messages whose value has under 13 fields or an odd number of quotes, with the reason."""
    value = F.col("value")
    reason = F.when(F.size(split_toggle(value)) < 13, F.lit("too_few_fields")).when(
        quote_count(value) % 2 == 1, F.lit("unbalanced_quotes")
    )
    return (
        messages.filter(value.isNotNull())
        .select(*MESSAGE_COLUMNS, "value", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def _start_file_sink(df: DataFrame, path: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    return (
        df.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**trigger)
        .start()
    )


def start_feed_ingest(
    messages: DataFrame, typed_path: str, quarantine_path: str, checkpoint_dir: str,
    trigger: dict | None = None,
) -> list[StreamingQuery]:
    """Append typed messages to ``typed_path`` and rejects to ``quarantine_path``.

    Two queries over the same source, each with its own checkpoint; the file
    sink commits each batch exactly once, so restarts neither lose nor repeat
    a message.
    """
    trig = trigger or {"availableNow": True}
    return [
        _start_file_sink(parse_messages(messages), typed_path, f"{checkpoint_dir}/typed", trig),
        _start_file_sink(rejected_messages(messages), quarantine_path, f"{checkpoint_dir}/quarantine", trig),
    ]


def newest_per_report(rows: DataFrame) -> DataFrame:
    """Of each report the row with the largest offset."""
    others = [c for c in rows.columns if c != "report_id"]
    return rows.groupBy("report_id").agg(F.max_by(F.struct(*others), "offset").alias("newest")).select("report_id", "newest.*")


def _first_deliveries(rows: DataFrame) -> DataFrame:
    """Of each key and value the row with the smallest position; all rows without a key."""
    position = F.struct("partition", "offset")
    others = [c for c in rows.columns if c not in ("key", "value")]
    # messages without a key are told apart by their position
    apart = F.when(F.col("key").isNull(), position)
    first = rows.groupBy("key", "value", apart.alias("apart")).agg(F.min_by(F.struct(*others), position).alias("first"))
    return first.select("key", "value", "first.*")


def dedup_table(spark: SparkSession, table_path: str, compact_every: int = 50) -> BatchTable:
    """The deliveries that :func:`start_feed_dedup` keeps; ``rows`` reads them."""
    schema = StructType([f for f in StructType.fromDDL(FEED_SCHEMA) if f.name != "topic"])
    return BatchTable(spark, table_path, schema, _first_deliveries, compact_every)


def _start(messages: DataFrame, each_batch: Callable[[DataFrame, int], None], checkpoint: str, trigger: dict | None) -> StreamingQuery:
    return (
        messages.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def start_feed_dedup(
    spark: SparkSession, messages: DataFrame, table_path: str, checkpoint_dir: str, trigger: dict | None = None,
) -> StreamingQuery:
    """Keep each (key, value) delivery once: the one with the smallest (partition, offset).

    The result does not depend on batch boundaries or on the order of arrival.
    Messages without a key are all kept.
    """
    table = dedup_table(spark, table_path)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        table.append(_first_deliveries(batch.drop("topic")), batch_id)
        table.compact(batch_id)

    return _start(messages, each_batch, f"{checkpoint_dir}/progress", trigger)


def read_dedup(spark: SparkSession, table_path: str) -> DataFrame:
    """The kept deliveries written by :func:`start_feed_dedup`."""
    return dedup_table(spark, table_path).rows().select("partition", "offset", "key", "value", "timestamp")


def report_versions(batch: DataFrame) -> DataFrame:
    """One row per message: report id, whether it has a value, and the parsed payload.

    Messages without a key are reports of their own.
    """
    report_id = F.coalesce(F.concat(F.lit("k:"), "key"), F.concat_ws(":", F.lit("p"), "partition", "offset"))
    usable = batch.filter(F.col("key").isNotNull() | F.col("value").isNotNull())
    typed = parse_lines(
        usable.withColumn("report_id", report_id).withColumn("value_present", F.col("value").isNotNull())
        .withColumn("value", F.coalesce(F.col("value"), F.lit(""))),
        keep=("report_id", "value_present", *MESSAGE_COLUMNS),
    )
    return typed.drop("time_raw", "location", "flight_no", "route", "registration", "cn_in")


class FeedReports:
    """Current feed reports, maintained batch by batch, and the reports over them.

    Each batch adds its newest version of every report; deletes stay as rows
    without a value.  With a store, the counts of all aircraft types that a batch
    may have changed are published after it.
    """

    def __init__(self, spark: SparkSession, state_dir: str, store: KeyedStore | None = None, compact_every: int = 50):
        self.store = store
        schema = report_versions(spark.createDataFrame([], FEED_SCHEMA)).schema
        self.table = BatchTable(spark, f"{state_dir.rstrip('/')}/reports", schema, newest_per_report, compact_every)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Take in one batch of messages; replaying a batch leaves the same state."""
        versions = report_versions(batch)
        self.table.append(newest_per_report(versions), batch_id)
        if self.store is not None:
            previous = self.table.rows(before=batch_id).join(versions.select("report_id"), "report_id", "left_semi")
            self._publish(self._touched_types(versions, previous))
        self.table.compact(batch_id)

    @staticmethod
    def _touched_types(arrived: DataFrame, previous: DataFrame) -> DataFrame:
        """Types whose count the batch may have changed.

        ``arrived`` holds every message of the batch and ``previous`` the
        earlier versions of the batch's reports.  On a topic read in offset
        order each arriving version is current for a moment, so every type it
        counts under is touched, even when a later message of the same batch
        replaces it.
        """
        counted = F.col("value_present") & R.TYPE_ACCIDENT_COUNTS.accepted()
        return (
            previous.filter(counted).select("aircraft_type")
            .unionByName(arrived.filter(counted).select("aircraft_type"))
            .distinct()
        )

    def _publish(self, touched: DataFrame) -> None:
        """Write the current count of every touched type (0 when none remains).

        Totals are written, not increments, so a replayed batch publishes the same.
        """
        totals = self.type_counts().withColumnRenamed("accidents", "_n")
        current = touched.join(totals, "aircraft_type", "left").select(
            "aircraft_type", F.coalesce("_n", F.lit(0)).alias("accidents")
        )
        self.store.upsert(report_cells_of(R.TYPE_ACCIDENT_COUNTS, current))

    def start(self, messages: DataFrame, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
        """Run :meth:`process` for every batch of ``messages``."""
        return _start(messages, self.process, checkpoint_dir, trigger)

    # -- readers --
    def latest_reports(self) -> DataFrame:
        """Current reports: the largest offset per key (or per unkeyed message), deletes removed."""
        return self.table.rows().filter(F.col("value_present")).select(
            "key", "partition", "offset", "timestamp", "raw_line", "n_fields", "date_raw",
            "operator", "aircraft_type", "aboard", "fatalities", "year", "year_month",
        )

    def _report(self, spec: R.ReportSpec) -> DataFrame:
        return spec.compute(self.table.rows().filter(F.col("value_present")))

    def type_counts(self) -> DataFrame:
        """``(aircraft_type, accidents)`` over the current reports."""
        return self._report(R.TYPE_ACCIDENT_COUNTS)

    def yearly_ratio(self) -> DataFrame:
        """``(year, ratio)``: summed fatalities over summed people aboard of the current reports."""
        return self._report(R.YEARLY_FATALITY_RATIO)

    def operator_fatalities(self) -> DataFrame:
        """``(operator, fatalities)`` over the current reports."""
        return self._report(R.OPERATOR_FATALITIES)

    def monthly_counts(self) -> DataFrame:
        """``(year_month, accidents)`` over the current reports."""
        return self._report(R.MONTHLY_ACCIDENT_COUNTS)


def start_windowed_arrivals(
    messages: DataFrame, path: str, checkpoint_dir: str, lateness: str = "3 hours",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Reports (messages with a value) per hour of message time, emitted once the hour closes.

    The watermark trails the largest message time by ``lateness``; messages
    older than that are dropped from the counts, which keeps state bounded.
    """
    counts = (
        messages.filter(F.col("value").isNotNull())
        .withWatermark("timestamp", lateness)
        .groupBy(F.window("timestamp", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("reports"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "reports")
    )
    return _start_file_sink(counts, path, checkpoint_dir, trigger or {"availableNow": True})
