"""Jobs around the keyed result store: current state, publishing and change previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airfall.operators import reports as R
from airfall.operators.cells import publish_changes as _changes
from airfall.operators.cells import PUBLISHED_SPECS, cells_of_long, publish_cells
from airfall.plans.reports import typed_accidents
from airfall.session import checkpoint_root, new_run_dir
from airfall.sinks.cell_files import DirectoryCellClient
from airfall.sources.store import KeyedStore, current_cells
from airfall.sources.tables import CELL_KEY, read_store_export


def current_store_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest version of every cell of the store export."""
    return current_cells(read_store_export(spark, tables_dir))


def report_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type counts and yearly ratios as keyed-store cells with their text values.

    Both reports come from one scan and one aggregation of the lines.
    """
    return cells_of_long(R.all_reports_long(typed_accidents(spark, tables_dir), PUBLISHED_SPECS))


def store_after_publish(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Publish this run's cells into a store seeded from the export; returns the new state.

    The new state is a new snapshot, so readers see the old or the new state.
    """
    checkpoint_root(spark)
    store = KeyedStore(spark, store_dir or new_run_dir(spark, "store"))
    store.seed(current_store_cells(spark, tables_dir).select(*CELL_KEY, "value"))
    return store.upsert(report_cells(spark, tables_dir).checkpoint())


def publish_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells this run would add or replace in the store, with old and new text."""
    old = current_store_cells(spark, tables_dir)
    return _changes(old, report_cells(spark, tables_dir))


def publish_to_keyed_store(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Publish type-count and ratio cells from the executors; one status row per cell."""
    checkpoint_root(spark)
    folder = target or new_run_dir(spark, "published")
    result = publish_cells(report_cells(spark, tables_dir), lambda: DirectoryCellClient(folder))
    return result.checkpoint()
