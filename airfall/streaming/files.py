"""Continuous ingest of accident CSV files landing in a folder.

Spark's file stream source remembers which files it has taken, in the
query's checkpoint, so each file is picked up once and a restarted query
resumes with the files it has not seen.  Every batch numbers the lines of its
files, parses them like the batch ingest and writes them into a folder named
after the batch id, so a batch replayed after a failure replaces its own
output instead of adding to it.  Each batch's small staging table is removed
once its output is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from airfall.operators.ingest import parse_accidents
from airfall.session import remove_own
from airfall.sources.line_files import number_lines, raw_text_rows

STREAM_COLUMNS = (
    "file_name", "line_no", "raw_line", "n_fields", "date_raw", "operator", "aircraft_type",
    "aboard", "fatalities", "summary", "year", "year_month",
)


def start_line_files_ingest(
    spark: SparkSession,
    landing_dir: str,
    table_path: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Stream files under ``landing_dir`` into the typed accident table at ``table_path``."""
    reader = spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = raw_text_rows(reader.text(landing_dir))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        staging = f"{checkpoint_dir.rstrip('/')}/staging/batch={batch_id}"
        typed = parse_accidents(number_lines(batch, landing_dir, staging)).select(*STREAM_COLUMNS)
        typed.write.mode("overwrite").parquet(f"{table_path}/batch={batch_id}")
        remove_own(spark, staging)

    return (
        stream.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_stream_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The typed rows written so far."""
    return spark.read.parquet(table_path).select(*STREAM_COLUMNS)
