"""Streaming sources of accident-report messages.

Every source yields the topic columns ``topic, partition, offset, key,
value, timestamp`` with ``key`` and ``value`` as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airfall.sources.tables import FEED_COLUMNS, FEED_SCHEMA, table_path


def feed_files_stream(
    spark: SparkSession, folder: str, pattern: str | None = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Messages from Parquet files landing in ``folder`` (files whose name matches ``pattern``, if any)."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder).select(*FEED_COLUMNS)


def feed_table_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``accident_feed`` table of a table folder, one file or a folder of files, as a stream from its start."""
    # the star lets Spark take a single file as well as a folder
    return feed_files_stream(spark, f"{table_path(tables_dir, 'accident_feed')}*", pattern=None)


def kafka_feed_stream(spark: SparkSession, bootstrap_servers: str, topic: str) -> DataFrame:
    """Messages of a Kafka topic from the earliest offset (needs the Spark Kafka connector)."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .load()
    )
    return raw.select(
        "topic",
        "partition",
        "offset",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "timestamp",
    )
