"""Cells as sorted load files, so that a span of row keys is found in few of them.

Files hold separate ranges of row keys, each in the order of its keys.  Their
statistics let a reader skip all files, and all parts of files, outside the span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airfall.session import finished_folders
from airfall.sources.store import CELL_SCHEMA


def write_load_files(cells: DataFrame, folder: str) -> None:
    """Write ``cells`` as the newest version under ``folder``; readers then no longer see earlier ones.

    ``cells`` is read twice, once to find the ranges, so it should be a stored table.
    """
    version = max(finished_folders(cells.sparkSession, folder), default=-1) + 1
    cells.repartitionByRange("row_key").sortWithinPartitions("row_key", "qualifier").write.parquet(f"{folder}/{version}")


def read_load_files(spark: SparkSession, folder: str, first: str | None = None, before: str | None = None) -> DataFrame:
    """The newest cells that were written completely, with row keys from ``first`` up to, but without, ``before``."""
    versions = finished_folders(spark, folder)
    cells = spark.read.schema(CELL_SCHEMA).parquet(versions[max(versions)])
    if first is not None:
        cells = cells.where(F.col("row_key") >= first)
    return cells if before is None else cells.where(F.col("row_key") < before)
