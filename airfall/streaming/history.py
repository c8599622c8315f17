"""Every version of each feed report with the span in which it held.

A version begins with a message whose value differs from the message before it
and ends with the next correction or delete.  Each batch rebuilds the versions of
the reports it touches from a narrow log of their messages, which closes old
versions and adds new ones.  So late and repeated messages give the same history
as if they had come in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from airfall.operators.ingest import parse_lines
from airfall.streaming.batch_table import BatchTable

_MESSAGES = "key string, partition int, offset long, timestamp timestamp, digest string, aboard long, fatalities long"
VERSION_SCHEMA = (
    "key string, version long, partition int, from_offset long, from_time timestamp, to_offset long, ended_by string, "
    "aboard long, fatalities long, fatalities_change long"
)


def _keyed_messages(batch: DataFrame) -> DataFrame:
    """Messages with a key: a digest of the value, null for deletes, and the parsed measures."""
    keyed = batch.where("key IS NOT NULL").withColumn("digest", F.sha2("value", 256))
    typed = parse_lines(keyed.withColumn("value", F.coalesce("value", F.lit(""))), keep=("key", "partition", "offset", "timestamp", "digest"))
    return typed.select("key", "partition", "offset", "timestamp", "digest", "aboard", "fatalities")


def report_history(messages: DataFrame) -> DataFrame:
    """One row per version of each key, from all its messages."""
    ordered = Window.partitionBy("key").orderBy("offset")
    starts = F.col("digest").isNotNull() & ~F.lag("digest").over(ordered).eqNullSafe(F.col("digest"))
    changes = messages.withColumn("starts", starts).where("starts OR digest IS NULL")
    ended = changes.withColumns(
        {
            "to_offset": F.lead("offset").over(ordered),
            "ended_by": F.when(F.lead("starts").over(ordered), "correction").when(~F.lead("starts").over(ordered), "delete"),
        }
    ).where("starts")
    return ended.select(
        "key", F.row_number().over(ordered).cast("long").alias("version"), "partition", F.col("offset").alias("from_offset"),
        F.col("timestamp").alias("from_time"), "to_offset", "ended_by", "aboard", "fatalities",
        (F.col("fatalities") - F.lag("fatalities").over(ordered)).alias("fatalities_change"),
    )


def _newest_histories(rows: DataFrame) -> DataFrame:
    """The versions that the last batch touching each key wrote."""
    newest = rows.groupBy("key").agg(F.max("batch").alias("batch"))
    return rows.join(newest, ["key", "batch"], "left_semi")


class ReportHistory:
    """The history table and the message log it is rebuilt from, under ``state_dir``."""

    def __init__(self, spark: SparkSession, state_dir: str, compact_every: int = 50):
        root = state_dir.rstrip("/")
        self.messages = BatchTable(spark, f"{root}/messages", StructType.fromDDL(_MESSAGES), lambda rows: rows, compact_every)
        self.history = BatchTable(spark, f"{root}/history", StructType.fromDDL(VERSION_SCHEMA), _newest_histories, compact_every)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one batch of messages into the history; replaying a batch leaves the same table."""
        self.messages.append(_keyed_messages(batch), batch_id)
        touched = batch.select("key").where("key IS NOT NULL").distinct()
        known = self.messages.rows(before=batch_id + 1).join(touched, "key", "left_semi")
        self.history.append(report_history(known), batch_id)
        self.messages.compact(batch_id)
        self.history.compact(batch_id)

    def start(self, messages: DataFrame, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
        """Run :meth:`process` for every batch of ``messages``."""
        return (
            messages.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint_dir)
            .trigger(**(trigger or {"availableNow": True})).start()
        )

    def versions(self) -> DataFrame:
        """All versions of all reports."""
        return self.history.rows().drop("batch")
