"""Reports kept up to date as new accident files arrive, without rescanning old files.

Uploaded files do not change once written; new files are added.  Each update
parses only the lines of files it has not seen, aggregates them per (file,
report, key) and commits those partial aggregates, together with one marker
row per file, as one new Parquet folder.  A folder counts once Spark's
``_SUCCESS`` marker is in it, so a failed update leaves nothing behind that
readers or the next update would see.  A report is the sum of the partials
of its key: a small aggregation whose size grows with files times keys, not
with lines.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airfall.functions.text import ratio
from airfall.operators import reports as R
from airfall.operators.ingest import parse_accidents

PARTIAL_SCHEMA = "file_name string, report string, key string, a long, b long"
# Largest total length of new file names sent to every task instead of shuffled.
MAX_BROADCAST_BYTES = 32 << 20
# New files named in the filter itself, so that storage skips the row groups of all others.
MAX_NAMED_FILES = 1000
# Refresh of files without an upload date; sorts behind all dates.
UNLOGGED = "unlogged"


class IncrementalReports:
    """Per-file partial aggregates of all eight reports under ``state_dir``."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")

    def _fs(self, path: str):
        sc = self.spark.sparkContext
        p = sc._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(sc._jsc.hadoopConfiguration()), p

    def committed(self) -> list[str]:
        """Committed update folders, oldest first."""
        fs, root = self._fs(self.state_dir)
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith("update="):
                marker_fs, marker = self._fs(f"{self.state_dir}/{name}/_SUCCESS")
                if marker_fs.exists(marker):
                    found.append(f"{self.state_dir}/{name}")
        return sorted(found)

    def partials(self) -> DataFrame:
        """All committed partial rows (marker rows have a NULL report)."""
        folders = self.committed()
        if not folders:
            return self.spark.createDataFrame([], PARTIAL_SCHEMA)
        return self.spark.read.schema(PARTIAL_SCHEMA).parquet(*folders)

    def update(self, lines: DataFrame) -> int:
        """Add the files of ``lines`` not seen before; returns how many were added."""
        known = self.partials().filter(F.col("report").isNull()).select("file_name")
        new_files = lines.select("file_name").distinct().join(known, "file_name", "left_anti").cache()
        count, size = new_files.agg(F.count(F.lit(1)), F.sum(F.octet_length("file_name"))).first()
        if count == 0:
            new_files.unpersist()
            return 0
        partial = per_file_partials(parse_accidents(lines_of(lines, new_files, count, size)))
        markers = new_files.select(
            "file_name",
            F.lit(None).cast("string").alias("report"),
            F.lit(None).cast("string").alias("key"),
            F.lit(None).cast("long").alias("a"),
            F.lit(None).cast("long").alias("b"),
        )
        partial.unionByName(markers).write.parquet(f"{self.state_dir}/update={uuid.uuid4().hex}")
        new_files.unpersist()
        return count

    def report(self, spec: R.ReportSpec) -> DataFrame:
        """The report over every file added so far; equal to ``spec.compute`` on all their lines."""
        rows = (
            self.partials()
            .filter(F.col("report") == spec.name)
            .groupBy(F.col("key").alias(spec.key))
            .agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
        )
        if spec.aggregate == "ratio":
            return rows.select(spec.key, ratio(F.col("a"), F.col("b")).alias(spec.value_name))
        return rows.select(spec.key, F.col("a").alias(spec.value_name))

    def refreshes(self, uploads: DataFrame) -> DataFrame:
        """``(refresh, report, key, value_long, value_double)``: all reports as each day's files came in.

        ``uploads`` has one row per file: ``file_name`` and ``uploaded_at``.  A
        refresh is a UTC date and takes the files of that day; files that are
        not listed come last, as ``unlogged``.  A key has a row in each refresh
        whose files hold a line counted for it, with the report's value over
        all files up to then.
        """
        day = F.date_from_unix_date(F.floor(F.unix_seconds("uploaded_at") / 86_400).cast("int"))
        days = uploads.select("file_name", day.cast("string").alias("day"))
        added = (
            self.partials()
            .filter(F.col("report").isNotNull())
            .join(days, "file_name", "left")
            .groupBy(F.coalesce("day", F.lit(UNLOGGED)).alias("refresh"), "report", "key")
            .agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
        )
        so_far = Window.partitionBy("report", "key").orderBy("refresh").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        sums = added.withColumns({c: F.sum(c).over(so_far) for c in ("a", "b")})
        return sums.select("refresh", "report", "key", *R.long_values())


def lines_of(lines: DataFrame, files: DataFrame, count: int, size: int) -> DataFrame:
    """The rows of ``lines`` in ``files``, which holds ``count`` names of ``size`` bytes together."""
    if count <= MAX_NAMED_FILES:
        return lines.filter(F.col("file_name").isin([r["file_name"] for r in files.collect()]))
    return lines.join(F.broadcast(files) if size <= MAX_BROADCAST_BYTES else files, "file_name", "left_semi")


def per_file_partials(typed: DataFrame) -> DataFrame:
    """``(file_name, report, key, a, b)``: counts or sums of every report per file and key.

    For counts ``a`` is the number of rows; for sums the sum; for the ratio
    ``a`` and ``b`` are the summed numerator and denominator.
    """
    entries = R.report_entries()
    exploded = typed.select("file_name", F.explode(F.array(*entries)).alias("e")).filter(F.col("e").isNotNull())
    return exploded.groupBy("file_name", F.col("e.report").alias("report"), F.col("e.key").alias("key")).agg(
        F.sum("e.a").alias("a"), F.sum("e.b").alias("b")
    )
