"""Raw accident CSV files as ``(file_name, line_no, value)`` rows.

Spark's text reader splits large files into blocks read by different tasks
and does not number lines.  Line numbers are rebuilt from the block each row
came from (``_metadata.file_block_start``) and the row's position inside its
task: rows of one block are consecutive within a task, so the position in
the block is the row id minus the block's first row id, and a small per-block
prefix sum of line counts gives the offset of each block in its file.
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airfall.session import stage
from airfall.sinks.cell_files import local_path


def _normalized_path(path) -> F.Column:
    """A path or URI without its scheme and with a single leading slash, %-escapes decoded."""
    no_scheme = F.regexp_replace(path, r"^[a-zA-Z][a-zA-Z0-9+.-]*:/*", "/")
    return F.url_decode(F.replace(no_scheme, F.lit("+"), F.lit("%2B")))


def _normalized_root(root: str) -> str:
    return "/" + re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:/*", "", root).lstrip("/").rstrip("/")


def text_reader(spark: SparkSession):
    """Text reader options for accident files: lines end at ``\\n`` only, folders are searched."""
    return spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")


def raw_text_rows(df: DataFrame) -> DataFrame:
    """Select what :func:`number_lines` needs from a text-source DataFrame."""
    return df.select(
        "value",
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block"),
    )


# Largest per-block table sent to every task instead of shuffling the lines.
MAX_BROADCAST_BLOCKS = 1_000_000


def number_lines(raw: DataFrame, root: str, staging: str | None = None) -> DataFrame:
    """``(file_name, line_no, value)`` from :func:`raw_text_rows` output.

    ``file_name`` is the path relative to ``root``; ``line_no`` is 1-based.
    The input is read once and staged with its row ids.  Both the lines per
    block and the numbers come from that copy: how Spark splits files depends on
    the cores it has at the time, so two reads of the files need not agree.  The
    block table is broadcast while its counted size is under
    ``MAX_BROADCAST_BLOCKS``, so the lines themselves are never shuffled.
    Both tables are written under ``staging`` when given.
    """
    ids = stage(raw.withColumn("rid", F.monotonically_increasing_id()), "raw-lines", staging)
    blocks = stage(
        ids.groupBy("file_path", "block").agg(F.count(F.lit(1)).alias("n"), F.min("rid").alias("first_rid")),
        "line-blocks",
        staging,
    )
    earlier = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        "file_path", "block", "first_rid", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    )
    prefix = _normalized_root(root)
    relative = F.substring(_normalized_path(F.col("file_path")), len(prefix) + 2, 1 << 30)
    side = F.broadcast(offsets) if blocks.count() <= MAX_BROADCAST_BLOCKS else offsets
    return ids.join(side, ["file_path", "block"]).select(
        relative.alias("file_name"),
        (F.col("before") + F.col("rid") - F.col("first_rid") + 1).alias("line_no"),
        "value",
    )


def read_line_files(spark: SparkSession, root: str) -> DataFrame:
    """All text files under ``root`` as numbered lines."""
    return number_lines(raw_text_rows(text_reader(spark).text(root)), root)


def passed_over_files(spark: SparkSession, root: str) -> list[str]:
    """Files below ``root`` that Spark's readers leave out because they, or a folder above them, begin with ``_`` or ``.``.

    Empty files and what Spark itself writes beside its output (``_SUCCESS``,
    ``_temporary``) are not listed.  Storage lists whole levels at a time, so only
    the files found cost a call each.
    """
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path
    fs = path(root).getFileSystem(sc._jsc.hadoopConfiguration())
    found, level = set(), root.rstrip("/")
    while len(fs.globStatus(path(f"{level}/*")) or ()):
        for entry in fs.globStatus(path(f"{level}/[_.]*")):
            name = entry.getPath().getName()
            if name in ("_SUCCESS", "_temporary") or (name.startswith("_") and "=" in name):
                continue
            if entry.isDirectory() and name.startswith(("_metadata", "_common_metadata")):
                continue  # Spark looks into these
            files = fs.listFiles(entry.getPath(), True)
            while files.hasNext():
                file = files.next()
                if file.getLen():
                    found.add(file.getPath().toString())
        level += "/*"
    return sorted(found)


def _file_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for uri in batch.column(0).to_pylist():
            storage, path = FileSystem.from_uri(local_path(uri))
            with storage.open_input_stream(path) as source:
                # latin-1 keeps every byte; all three line ends become \n
                lines = io.TextIOWrapper(source, encoding="latin-1")
                for i, some in enumerate(batched(lines, 10_000)):
                    values = [line.removesuffix("\n").encode("latin-1") for line in some]
                    if i == 0:
                        values[0] = values[0].removeprefix(b"\xef\xbb\xbf")
                    yield pa.RecordBatch.from_arrays([pa.array(values, pa.binary())], ["value"])


def read_all_lines(spark: SparkSession, root: str) -> DataFrame:
    """``(value)``: every line of every file at any depth below ``root``; lines end at LF, CR LF or CR.

    Spark reads all files but those of :func:`passed_over_files`.  These are read
    by tasks of their own, one file at a time, through Arrow's file systems.
    """
    hidden = passed_over_files(spark, root)
    # a schema of its own: without one, a folder that holds only such files is an error
    lines = spark.read.schema("value string").option("recursiveFileLookup", "true").text(root)
    if not hidden:
        return lines
    files = spark.createDataFrame([(f,) for f in hidden], "file string").repartition(min(len(hidden), 10_000))
    return lines.union(files.mapInArrow(_file_lines, "value binary").select(F.col("value").cast("string")))
