"""End-to-end report jobs over a folder of accident tables.

Every job takes the Spark session and the folder that holds the Parquet tables
and returns the result as a DataFrame.  Jobs whose result also goes to files
or to the keyed store write it under a fresh run folder inside the session's
shared checkpoint folder; pass ``out_dir`` to choose the folder yourself.

Results that feed several sinks are checkpointed once (reliably, in the
shared folder) so that the sinks read the same rows and a lost executor does
not force the whole scan to run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airfall.operators import reports as R
from airfall.plans import compat as C
from airfall.operators.cells import PUBLISHED, to_cells, value_text
from airfall.operators.incremental import IncrementalReports
from airfall.operators.ingest import drop_headers, parse_accidents, parse_lines
from airfall.session import checkpoint_root, new_run_dir
from airfall.sinks.text import write_tsv, write_tuples
from airfall.sources.line_files import read_all_lines
from airfall.sources.store import KeyedStore
from airfall.sources.tables import read_accident_lines, table_path


def typed_accidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed accident table of all non-header lines (lazy)."""
    return parse_accidents(read_accident_lines(spark, tables_dir))


def ingest_accident_lines(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse every line of every file into the typed accident table and write it.

    The table is written as Parquet with ``overwrite``, so a rerun replaces
    the earlier output.  The written table is returned.
    """
    out = out_dir or new_run_dir(spark, "accidents")
    typed_accidents(spark, tables_dir).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def _sorted_tsv_job(
    spark: SparkSession, tables_dir: str, spec: R.ReportSpec, out_dir: str | None
) -> DataFrame:
    checkpoint_root(spark)
    report = spec.compute(typed_accidents(spark, tables_dir)).orderBy(spec.key).checkpoint()
    write_tsv(report, spec.key, spec.value_name, out_dir or new_run_dir(spark, spec.name))
    return report


def monthly_accident_counts(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, compat: bool = False
) -> DataFrame:
    """Accidents per year-month, written as key-sorted ``year_month<TAB>accidents`` text.

    ``compat=True`` runs the exact legacy job instead (see :mod:`airfall.plans.compat`).
    """
    if compat:
        return C.monthly_accident_counts_compat(spark, tables_dir, out_dir)
    return _sorted_tsv_job(spark, tables_dir, R.MONTHLY_ACCIDENT_COUNTS, out_dir)


def yearly_fatalities(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, compat: bool = False
) -> DataFrame:
    """Fatalities per year, written as key-sorted ``year<TAB>fatalities`` text (``compat``: legacy job)."""
    if compat:
        return C.yearly_fatalities_compat(spark, tables_dir, out_dir)
    return _sorted_tsv_job(spark, tables_dir, R.YEARLY_FATALITIES, out_dir)


def operator_fatalities(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, compat: bool = False
) -> DataFrame:
    """Fatalities per exact operator, written as key-sorted text (``compat``: legacy job)."""
    if compat:
        return C.operator_fatalities_compat(spark, tables_dir, out_dir)
    return _sorted_tsv_job(spark, tables_dir, R.OPERATOR_FATALITIES, out_dir)


def yearly_people_aboard(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, compat: bool = False
) -> DataFrame:
    """People aboard per year, written as key-sorted ``year<TAB>aboard`` text (``compat``: legacy job)."""
    if compat:
        return C.yearly_people_aboard_compat(spark, tables_dir, out_dir)
    return _sorted_tsv_job(spark, tables_dir, R.YEARLY_PEOPLE_ABOARD, out_dir)


def yearly_accident_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accidents per year (dates with at least three parts)."""
    return R.YEARLY_ACCIDENT_COUNTS.compute(typed_accidents(spark, tables_dir))


def type_fatalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fatalities per exact aircraft type."""
    return R.TYPE_FATALITIES.compute(typed_accidents(spark, tables_dir))


def _published_job(
    spark: SparkSession,
    tables_dir: str,
    spec: R.ReportSpec,
    out_dir: str | None,
    store_dir: str | None,
) -> DataFrame:
    checkpoint_root(spark)
    # The value's text is computed once and kept with the report for both sinks.
    report = spec.compute(typed_accidents(spark, tables_dir)).withColumn("_text", value_text(spec)).checkpoint()
    run = out_dir or new_run_dir(spark, spec.name)
    store = KeyedStore(spark, store_dir or f"{run}/store")
    table, family, qualifier = PUBLISHED[spec.name]
    # the text goes first: it fails on an existing folder, before the store has changed
    write_tuples(report.select(spec.key, F.col("_text").alias(spec.value_name)),
                 spec.key, spec.value_name, f"{run}/tuples")
    store.upsert(to_cells(report, spec.key, F.col("_text"), table, family, qualifier), [(table, family)])
    return report.drop("_text")


def type_accident_counts(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, store_dir: str | None = None,
    compat: bool = False,
) -> DataFrame:
    """Accidents per exact aircraft type; published to the store and written as tuples.

    ``compat=True`` returns the legacy counts (header counted, quotes kept) without publishing.
    """
    if compat:
        return C.type_accident_counts_compat(spark, tables_dir)
    return _published_job(spark, tables_dir, R.TYPE_ACCIDENT_COUNTS, out_dir, store_dir)


def yearly_fatality_ratio(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, store_dir: str | None = None,
    compat: bool = False,
) -> DataFrame:
    """Ratio of summed fatalities to summed people aboard per year; published and written.

    ``compat=True`` runs the legacy job instead, which writes tuples but does not publish.
    """
    if compat:
        return C.yearly_fatality_ratio_compat(spark, tables_dir, out_dir)
    return _published_job(spark, tables_dir, R.YEARLY_FATALITY_RATIO, out_dir, store_dir)


def report_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-header line each report leaves out, with the first reason."""
    return R.report_rejects(typed_accidents(spark, tables_dir))


def all_reports_long(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """All eight reports from one scan as one long table; each also written and published as its job does."""
    return _all_reports(spark, typed_accidents(spark, tables_dir), out_dir)


def reports_from_csv_files(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """:func:`all_reports_long` straight from raw CSV files, at any depth below ``folder``.

    Lines end at LF, CR LF or CR, also inside quotes.  Files and folders whose
    names begin with ``_`` or ``.`` are read too.
    """
    return _all_reports(spark, parse_lines(drop_headers(read_all_lines(spark, folder)), keep=()), out_dir)


def refresh_reports_from_new_files(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """All eight reports as they stood after each day's uploads.

    Counts of files that an earlier call with the same ``state_dir`` took are
    kept there, so a call parses new files only, and none is counted twice.
    """
    reports = IncrementalReports(spark, state_dir or new_run_dir(spark, "refreshed-reports"))
    reports.update(read_accident_lines(spark, tables_dir))
    return reports.refreshes(spark.read.parquet(table_path(tables_dir, "file_uploads")))


def _all_reports(spark: SparkSession, typed: DataFrame, out_dir: str | None) -> DataFrame:
    checkpoint_root(spark)
    long = R.all_reports_long(typed).checkpoint()
    run = out_dir or new_run_dir(spark, "all_reports")
    for spec in R.REPORTS:
        rows = long.filter(F.col("report") == spec.name).select(
            F.col("key").alias(spec.key),
            F.col("value_double" if spec.aggregate == "ratio" else "value_long").alias(spec.value_name),
        )
        if spec.name in PUBLISHED:
            text = rows.withColumn(spec.value_name, value_text(spec))
            write_tuples(text, spec.key, spec.value_name, f"{run}/{spec.name}")
            KeyedStore(spark, f"{run}/store").upsert(to_cells(text, spec.key, F.col(spec.value_name), *PUBLISHED[spec.name]), [PUBLISHED[spec.name][:2]])
        else:
            write_tsv(rows, spec.key, spec.value_name, f"{run}/{spec.name}")
    return long


def acceptance_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report: lines counted, rejected per reason, or header; they add up to all lines."""
    lines = R.header_flag(read_accident_lines(spark, tables_dir))
    return R.acceptance_reconciliation(parse_lines(lines, keep=("is_header",)))


def yearly_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accidents, fatalities, aboard and ratio per year, each under its own report's rule."""
    return R.yearly_overview(typed_accidents(spark, tables_dir))


def type_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accident count and fatalities per aircraft type."""
    return R.type_overview(typed_accidents(spark, tables_dir))


def fatalities_by_year_and_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accidents and fatalities per year and aircraft type."""
    return R.fatalities_by_year_and_type(typed_accidents(spark, tables_dir))


def top_operators_by_fatalities(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Operators ranked by fatalities; every operator with rank at most ``k`` (ties kept)."""
    checkpoint_root(spark)
    report = R.OPERATOR_FATALITIES.compute(typed_accidents(spark, tables_dir)).checkpoint()
    return R.top_by_value(report, "operator", "fatalities", k)


def operator_fatality_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exact operator: accidents, fatalities, people aboard and fatalities per person aboard."""
    return R.fatality_ratio_by(typed_accidents(spark, tables_dir), R.OPERATOR_FATALITY_RATIO)


def type_fatality_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exact aircraft type: accidents, fatalities, people aboard and fatalities per person aboard."""
    return R.fatality_ratio_by(typed_accidents(spark, tables_dir), R.TYPE_FATALITY_RATIO)


def yearly_survivors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year: accidents, people aboard, survivors and the share of people aboard who survived."""
    return R.yearly_survivors(typed_accidents(spark, tables_dir))
