"""The keyed result store as a folder of versioned Parquet snapshots.

A cell is ``(table_name, row_key, family, qualifier) -> value``.  Each publish
writes a complete new snapshot ``v=<n>`` next to the old ones; a snapshot
counts once its cell data carries Spark's ``_SUCCESS`` marker.  Readers take
the newest committed snapshot, so they see either the old or the new state,
never a mix.  One writer at a time is assumed.

Keys of this run replace the old values of the same cells; cells without a
new value survive unchanged.  The upsert is a left-anti join plus a union,
shuffled on the cell key, so its cost grows with the store, not with the
accident data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airfall.sources.tables import CELL_KEY

CELL_SCHEMA = "table_name string, row_key string, family string, qualifier string, value string"
TABLE_SCHEMA = "table_name string, family string"


class KeyedStore:
    """Versioned snapshots of keyed cells under ``root``."""

    def __init__(self, spark: SparkSession, root: str, keep: int | None = None):
        """``keep``: how many newest snapshots to retain; older snapshots that this
        object committed are removed after each publish (others are never touched)."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.keep = keep
        self._own: list[int] = []

    # -- file system helpers (Hadoop FileSystem, so any shared storage works) --
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def versions(self) -> list[int]:
        """Committed snapshot numbers, ascending."""
        fs, root = self._fs_path(self.root)
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith("v=") and name[2:].isdigit():
                fs2, marker = self._fs_path(f"{self.root}/{name}/cells/_SUCCESS")
                if fs2.exists(marker):
                    found.append(int(name[2:]))
        return sorted(found)

    def _snapshot(self, version: int) -> str:
        return f"{self.root}/v={version:012d}"

    # -- reading --
    def cells(self) -> DataFrame:
        """Current cells: the newest committed snapshot (empty before the first publish)."""
        versions = self.versions()
        if not versions:
            return self.spark.createDataFrame([], CELL_SCHEMA)
        return self.spark.read.parquet(f"{self._snapshot(versions[-1])}/cells")

    def tables(self) -> DataFrame:
        """Declared ``(table_name, family)`` pairs of the newest snapshot."""
        versions = self.versions()
        if not versions:
            return self.spark.createDataFrame([], TABLE_SCHEMA)
        return self.spark.read.parquet(f"{self._snapshot(versions[-1])}/tables")

    # -- writing --
    def _commit(self, cells: DataFrame, tables: DataFrame) -> DataFrame:
        versions = self.versions()
        version = (versions[-1] + 1) if versions else 0
        target = self._snapshot(version)
        tables.distinct().coalesce(1).write.mode("errorifexists").parquet(f"{target}/tables")
        cells.write.mode("errorifexists").parquet(f"{target}/cells")
        self._own.append(version)
        self._prune(versions + [version])
        return self.spark.read.parquet(f"{target}/cells")

    def _prune(self, versions: list[int]) -> None:
        if not self.keep:
            return
        retained = set(sorted(versions)[-self.keep:])
        for v in [v for v in self._own if v not in retained]:
            fs, path = self._fs_path(self._snapshot(v))
            fs.delete(path, True)
            self._own.remove(v)

    def seed(self, cells: DataFrame) -> DataFrame:
        """Write ``cells`` as the first state of an empty store (a no-op when one exists)."""
        if self.versions():
            return self.cells()
        tables = cells.select("table_name", "family")
        return self._commit(cells.select(*CELL_KEY, "value"), tables)

    def upsert(self, new_cells: DataFrame, tables: list[tuple[str, str]] | None = None) -> DataFrame:
        """Create the tables of ``new_cells`` if absent and publish them; returns the new state.

        Publishing the same cells twice leaves the same state.
        """
        new = new_cells.select(*CELL_KEY, "value").dropDuplicates(list(CELL_KEY))
        state = upsert_cells(self.cells(), new)
        declared = self.tables().unionByName(new.select("table_name", "family"))
        if tables:
            declared = declared.unionByName(self.spark.createDataFrame(tables, TABLE_SCHEMA))
        return self._commit(state, declared)


def upsert_cells(old: DataFrame, new: DataFrame) -> DataFrame:
    """Cells of ``old`` not replaced by ``new``, plus all of ``new``."""
    key = list(CELL_KEY)
    kept = old.select(*key, "value").join(new.select(*key), on=key, how="left_anti")
    return kept.unionByName(new.select(*key, "value"))


def current_cells(export: DataFrame) -> DataFrame:
    """Newest version of every cell of a store export (repeated export rows count once)."""
    return export.groupBy(*CELL_KEY).agg(
        F.max_by("value", "written_at").alias("value"), F.max("written_at").alias("written_at")
    )
