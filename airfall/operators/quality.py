"""Data-quality views over the raw lines and the typed accident table.

They point at what silently changes report numbers: repeated lines, names
that differ only in spelling, dates that are not real, impossible measures
and damaged files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airfall.functions.csv_fields import is_header, split_toggle
from airfall.functions.dates import date_parts, is_real_date
from airfall.functions.text import fold_name
from airfall.session import stage


# Largest number of candidate hashes sent to every task instead of shuffled.
MAX_BROADCAST_CANDIDATES = 2_000_000


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Record lines occurring two or more times, with their count and first occurrence.

    Header lines and lines of only commas and white space are not records.
    Two passes keep the shuffle small: first only a 64-bit hash and the
    length of each line are shuffled to find values that may repeat; then
    only lines with such a hash are grouped by their exact text.  Hash
    collisions only add candidates, never merge different lines.  The
    candidate set is broadcast when its counted size is under
    ``MAX_BROADCAST_CANDIDATES``, else joined by a shuffle.  Aggregations
    combine map-side, so a line repeated on a third of all rows is one
    partial row per task.
    """
    records = lines.filter(~is_header(F.col("value")) & ~F.col("value").rlike(r"(?U)\A[,\s]*\z"))
    hashed = records.select(
        "file_name", "line_no", "value",
        F.xxhash64("value").alias("_h"), F.length("value").alias("_len"),
    )
    candidates = stage(
        hashed.groupBy("_h", "_len").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= 2).drop("_n"),
        "duplicate-candidates",
    )
    side = F.broadcast(candidates) if candidates.count() <= MAX_BROADCAST_CANDIDATES else candidates
    repeated = hashed.join(side, ["_h", "_len"], "left_semi")
    first = F.min(F.struct("file_name", "line_no"))
    return (
        repeated.groupBy("value")
        .agg(F.count(F.lit(1)).alias("copies"), first.alias("first"))
        .filter(F.col("copies") >= 2)
        .select("value", "copies", F.col("first.file_name").alias("first_file"),
                F.col("first.line_no").alias("first_line_no"))
    )


def spelling_variants(typed: DataFrame) -> DataFrame:
    """Operator and aircraft-type names that fold to the same text but are spelled differently.

    Folding is NFC, full case folding and trimming of Unicode white space.
    Exact names are counted first on the JVM, so the Python fold runs once
    per distinct name, not once per row.
    """
    names = typed.select(
        F.explode(
            F.array(
                F.struct(F.lit("operator").alias("field"), F.col("operator").alias("value")),
                F.struct(F.lit("aircraft_type").alias("field"), F.col("aircraft_type").alias("value")),
            )
        ).alias("n")
    ).select("n.field", "n.value").filter(F.col("value").isNotNull())
    exact = names.groupBy("field", "value").agg(F.count(F.lit(1)).alias("rows"))
    folded = exact.withColumn("folded", fold_name(F.col("value"))).filter(F.col("folded") != "")
    return (
        folded.groupBy("field", "folded")
        .agg(F.array_sort(F.collect_list("value")).alias("spellings"), F.sum("rows").alias("rows"))
        .filter(F.size("spellings") >= 2)
    )


def folded_totals(report: DataFrame, key: str, value: str, folded_name: str) -> DataFrame:
    """Sums of a keyed report after folding its keys, with the number of spellings merged."""
    return (
        report.withColumn(folded_name, fold_name(F.col(key)))
        .groupBy(folded_name)
        .agg(F.sum(value).alias(value), F.count(F.lit(1)).alias("spellings"))
    )


def implausible_dates(typed: DataFrame) -> DataFrame:
    """Rows whose date gives a year but is not an existing Gregorian ``M/D/YYYY`` date."""
    dated = typed.filter(F.col("year").isNotNull()).select(
        "file_name", "line_no", "date_raw", "year", "year_month", date_parts(F.col("date_raw")).alias("_parts")
    )
    return dated.filter(~is_real_date(F.col("_parts"))).drop("_parts")


def fatalities_over_aboard(typed: DataFrame) -> DataFrame:
    """Rows with nobody aboard or more fatalities than people aboard."""
    both = F.col("aboard").isNotNull() & F.col("fatalities").isNotNull()
    odd = (F.col("aboard") == 0) | (F.col("fatalities") > F.col("aboard"))
    return typed.filter(both & odd).select(
        "file_name",
        "line_no",
        "year",
        "operator",
        "aboard",
        "fatalities",
        F.when(F.col("aboard") == 0, F.lit("nobody_aboard"))
        .otherwise(F.lit("more_fatalities_than_aboard"))
        .alias("issue"),
    )


def file_line_audit(lines: DataFrame) -> DataFrame:
    """Per file: header, blank, short (under 13 fields) and record lines, and the largest line number."""
    header = is_header(F.col("value"))
    blank = ~header & (F.col("value") == "")
    short = ~header & ~blank & (F.size(split_toggle(F.col("value"))) < 13)
    classified = lines.select(
        "file_name",
        "line_no",
        F.when(header, "header").when(blank, "blank").when(short, "short").otherwise("record").alias("kind"),
    )
    kind = F.col("kind")
    return classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(kind == "header").alias("header_lines"),
        F.count_if(kind == "blank").alias("blank_lines"),
        F.count_if(kind == "short").alias("short_lines"),
        F.count_if(kind == "record").alias("record_lines"),
        F.max("line_no").alias("max_line_no"),
    )
