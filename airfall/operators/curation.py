"""The clean accident table: broken records mended, repeats removed, unusable records set aside.

A summary that held a line break left a full line with an unclosed quote and short
lines up to the one that closes it.  Only such odd or short lines are looked at
together, without their text, so mending moves a small share of the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airfall.functions.csv_fields import is_header, quote_count, split_toggle
from airfall.functions.dates import date_parts, real_date
from airfall.functions.text import clean_name
from airfall.operators.ingest import parse_lines
from airfall.session import finished_folders, stage

FULL_RECORD = 13
CURATED_COLUMNS = (
    "file_name", "line_no", "accident_date", "location", "operator", "aircraft_type", "registration", "aboard", "fatalities", "ground", "summary",
)
#: Both tables in one, so that they are written and replaced together.
_WRITTEN = (
    "file_name string, line_no long, accident_date date, location string, operator string, aircraft_type string, registration string, "
    "aboard long, fatalities long, ground long, summary string, raw_line string, reason string, part string"
)


def mended_records(lines: DataFrame) -> DataFrame:
    """``(file_name, line_no, value)`` per record, numbered by its first line; headers are dropped.

    A full line with an odd number of quotes is joined with the lines after it up
    to the next one with an odd number, if those are all short.  Any other line is
    a record by itself.
    """
    record = lines.where(~is_header(F.col("value"))).select("file_name", "line_no", "value")
    short, odd = F.size(split_toggle(F.col("value"))) < FULL_RECORD, quote_count(F.col("value")) % 2 == 1
    loose = record.where(short | odd)
    in_file = Window.partitionBy("file_name").orderBy("line_no")
    marked = loose.select("file_name", "line_no", short.alias("short"), odd.alias("odd"))
    counted = marked.withColumn("shorts", F.sum(F.col("short").cast("long")).over(in_file.rowsBetween(Window.unboundedPreceding, 0))).where("odd")
    spans = counted.withColumns({"last": F.lead("line_no").over(in_file), "shorts_after": F.lead("shorts").over(in_file)}).where(
        # every line in between is short, none is missing
        "NOT short AND shorts_after - shorts = last - line_no"
    )
    members = stage(spans.select("file_name", F.col("line_no").alias("first"), F.explode(F.expr("sequence(line_no, last)")).alias("line_no")), "mended-lines")
    parts = F.array_sort(F.collect_list(F.struct("line_no", "value")))
    mended = loose.join(members, ["file_name", "line_no"]).groupBy("file_name", "first").agg(F.array_join(F.transform(parts, lambda p: p["value"]), "\n").alias("value"))
    return (
        record.where(~(short | odd))
        .unionByName(loose.join(members, ["file_name", "line_no"], "left_anti"))
        .unionByName(mended.withColumnRenamed("first", "line_no"))
    )


def judged_records(lines: DataFrame) -> DataFrame:
    """Typed records with their ``accident_date`` and the ``reason`` why one is unusable, else null."""
    typed = parse_lines(mended_records(lines)).withColumn("parts", date_parts(F.col("date_raw"))).withColumn("accident_date", real_date(F.col("parts")))
    reason = (
        F.when(F.col("n_fields") < FULL_RECORD, "too_few_fields")
        .when(quote_count(F.col("raw_line")) % 2 == 1, "unbalanced_quotes")
        .when(F.col("accident_date").isNull(), "not_a_date")
    )
    return typed.drop("parts").withColumn("reason", reason)


def curate_accidents(judged: DataFrame) -> DataFrame:
    """Usable records, each text once (where it occurs first), with clean names and nulls for empty text."""
    place, text = F.struct("file_name", "line_no"), [c for c in CURATED_COLUMNS if c not in ("file_name", "line_no")]
    once = (
        judged.where("reason IS NULL").groupBy(F.sha2("raw_line", 256).alias("print"))
        .agg(F.min(place).alias("place"), F.first(F.struct(*text)).alias("record")).select("place.*", "record.*")
    )
    names = {name: clean_name(F.col(name)) for name in ("operator", "aircraft_type")}
    return once.withColumns(names).select(
        *(F.nullif(F.col(c), F.lit("")).alias(c) if once.schema[c].dataType.simpleString() == "string" and c != "file_name" else c for c in CURATED_COLUMNS)
    )


def write_curated(lines: DataFrame, folder: str) -> None:
    """Write the clean table and the quarantine of all other records in one step, as the newest version under ``folder``."""
    judged = judged_records(lines)
    clean = curate_accidents(judged).withColumn("part", F.lit("accidents"))
    quarantine = judged.where("reason IS NOT NULL").select("file_name", "line_no", "raw_line", "reason", F.lit("quarantine").alias("part"))
    version = max(finished_folders(lines.sparkSession, folder), default=-1) + 1
    clean.unionByName(quarantine, allowMissingColumns=True).write.partitionBy("part").parquet(f"{folder}/{version}")


def read_curated(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The newest clean table and quarantine that were written completely."""
    versions = finished_folders(spark, folder)
    rows = spark.read.schema(_WRITTEN).parquet(versions[max(versions)])
    return rows.where("part = 'accidents'").select(*CURATED_COLUMNS), rows.where("part = 'quarantine'").select("file_name", "line_no", "raw_line", "reason")


def accident_cells(accidents: DataFrame) -> DataFrame:
    """Clean accidents as store cells with row keys that begin with the date; nulls have no cell."""
    row_key = F.concat_ws("|", F.date_format("accident_date", "yyyy-MM-dd"), "file_name", F.col("line_no").cast("string"))
    named = [F.struct(F.lit(c).alias("qualifier"), F.col(c).cast("string").alias("value")) for c in CURATED_COLUMNS if c not in ("file_name", "line_no")]
    return accidents.select(row_key.alias("row_key"), F.explode(F.array(*named)).alias("cell")).where("cell.value IS NOT NULL").select(
        F.lit("Accidents").alias("table_name"), "row_key", F.lit("Accident").alias("family"), "cell.qualifier", "cell.value"
    )
