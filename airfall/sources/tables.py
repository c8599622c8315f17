"""Readers for the accident tables.

``accident_lines`` holds raw CSV lines with their file and line number,
``accident_feed`` the messages of the accident topic and ``store_cells`` an
export of the keyed result store.  Each reader selects only the columns the
jobs use, so Parquet scans prune everything else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINES_COLUMNS = ("file_name", "line_no", "value")
FEED_COLUMNS = ("topic", "partition", "offset", "key", "value", "timestamp")
CELL_KEY = ("table_name", "row_key", "family", "qualifier")
CELL_COLUMNS = (*CELL_KEY, "value", "written_at")

FEED_SCHEMA = (
    "topic string, partition int, offset bigint, key string, value string, timestamp timestamp"
)


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_accident_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(file_name, line_no, value)``: one row per physical line of the uploaded files."""
    return spark.read.parquet(table_path(tables_dir, "accident_lines")).select(*LINES_COLUMNS)


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The accident topic as a static table of messages."""
    return spark.read.parquet(table_path(tables_dir, "accident_feed")).select(*FEED_COLUMNS)


def read_store_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed result store export: one row per cell version."""
    return spark.read.parquet(table_path(tables_dir, "store_cells")).select(*CELL_COLUMNS)
