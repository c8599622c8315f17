"""Jobs that inspect the raw lines and the typed table: duplicates, spellings, dates, files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airfall.operators import quality as Q
from airfall.operators import reports as R
from airfall.operators.clusters import same_accident_clusters as _clusters
from airfall.operators.records import reassemble_records
from airfall.operators.sketches import approx_distinct_by, approx_percentiles_by, heavy_hitters
from airfall.operators.curation import accident_cells, read_curated, write_curated
from airfall.operators.periods import worst_periods
from airfall.operators.terms import distinctive_terms, term_combinations, term_frequencies
from airfall.plans.reports import typed_accidents
from airfall.session import checkpoint_root, new_run_dir
from airfall.sinks.load_files import read_load_files, write_load_files
from airfall.sources.tables import read_accident_lines


def duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record lines that occur more than once, with their first occurrence."""
    return Q.duplicate_lines(read_accident_lines(spark, tables_dir))


def key_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operator and type names that differ only by case, end white space or Unicode composition."""
    return Q.spelling_variants(typed_accidents(spark, tables_dir))


def operator_fatalities_folded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fatalities per operator with spelling variants merged."""
    report = R.OPERATOR_FATALITIES.compute(typed_accidents(spark, tables_dir))
    return Q.folded_totals(report, "operator", "fatalities", "operator_folded")


def implausible_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose date gives a year but is not a real calendar date."""
    return Q.implausible_dates(typed_accidents(spark, tables_dir))


def fatalities_over_aboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with nobody aboard or more fatalities than people aboard."""
    return Q.fatalities_over_aboard(typed_accidents(spark, tables_dir))


def file_line_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: header, blank, short and record line counts."""
    return Q.file_line_audit(read_accident_lines(spark, tables_dir))


def reassembled_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One text per logical record, rejoining summaries broken across lines."""
    checkpoint_root(spark)
    return reassemble_records(read_accident_lines(spark, tables_dir))


def same_accident_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows linked through shared registration and year, or shared date and place."""
    checkpoint_root(spark)
    return _clusters(typed_accidents(spark, tables_dir))


def summary_term_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folded words of accident summaries: rows using each and total occurrences."""
    return term_frequencies(typed_accidents(spark, tables_dir))


def type_distinctive_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that mark each aircraft type's accident summaries, to see what its crashes have in common."""
    checkpoint_root(spark)
    return distinctive_terms(typed_accidents(spark, tables_dir))


def factor_combinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that keep occurring together in accident summaries, to see which factors combine in crashes."""
    checkpoint_root(spark)
    return term_combinations(typed_accidents(spark, tables_dir))


def curated_accidents(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The clean accident table for analysts; all other records go to a quarantine table beside it.

    A later run with the same ``out_dir`` replaces both for readers at once.
    """
    folder = out_dir or new_run_dir(spark, "curated-accidents")
    write_curated(read_accident_lines(spark, tables_dir), folder)
    return read_curated(spark, folder)[0]


def operator_worst_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each operator the 365 days with the most accidents, to see when its safety was worst."""
    return worst_periods(curated_accidents(spark, tables_dir))


def accident_store_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """All clean accidents as load files for the keyed store, sorted by date to look up accidents and spans of dates.

    A later run with the same ``out_dir`` replaces the files for readers.
    """
    folder = out_dir or new_run_dir(spark, "accident-load-files")
    write_load_files(accident_cells(curated_accidents(spark, tables_dir)), folder)
    return read_load_files(spark, folder)


def approx_distinct_operators_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct operators per year (rows of 13+ fields with a year)."""
    rows = typed_accidents(spark, tables_dir).filter(
        (F.col("n_fields") >= 13) & F.col("year").isNotNull()
    )
    return approx_distinct_by(rows, "year", "operator", "operators")


def approx_fatality_percentiles_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median and 90th percentile of fatalities per accident, per year."""
    rows = typed_accidents(spark, tables_dir).filter(R.YEARLY_FATALITIES.accepted())
    return approx_percentiles_by(rows, "year", "fatalities", {"p50": 0.5, "p90": 0.9})


def approx_heavy_hitter_operators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operators on at least 1% of records (11+ fields), with estimated row counts."""
    checkpoint_root(spark)
    rows = typed_accidents(spark, tables_dir).filter(F.col("n_fields") >= 11)
    return heavy_hitters(rows, "operator", share=0.01, max_error=0.0005)
