"""The eight accident reports, their reject lists and combined views.

Each report is described as data (:class:`ReportSpec`): its key, its measure,
the minimum number of fields and the pieces it needs.  One reject-reason
expression is built from that description; a row is counted exactly when the
reason is NULL.  The same expression lists the rows a report leaves out, so
counted plus rejected rows always add up to the typed rows.

The reports are single-key aggregations.  Spark plans them as a partial
(map-side) aggregate, one exchange on the key and a final aggregate, so a hot
key (one operator on a third of all rows) is combined before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airfall.functions.csv_fields import is_header
from airfall.functions.text import ratio

# Reject reasons, in the order in which they are checked.
REASONS = ("too_few_fields", "missing_key", "bad_date", "missing_measure", "bad_measure")


@dataclass(frozen=True)
class ReportSpec:
    """How one report selects rows and what it computes.

    ``key`` is the group column.  ``key_kind`` is ``"date"`` when the key is
    cut from the date, ``"text"`` when the key text must be non-empty, and
    ``"any"`` when every value (the empty string too) is a group.  ``measures``
    are the typed measure columns the report needs; ``aggregate`` is
    ``"count"``, ``"sum"`` or ``"ratio"``.
    """

    name: str
    key: str
    key_kind: str
    min_fields: int
    measures: tuple[str, ...]
    aggregate: str
    value_name: str

    def reason(self) -> Column:
        """First reason why a typed row is not counted, or NULL when it is counted."""
        checks: list[tuple[Column, str]] = []
        n_fields = F.col("n_fields")
        if self.min_fields > 1:
            checks.append((n_fields < self.min_fields, "too_few_fields"))
        if self.key_kind == "date":
            date = F.coalesce(F.col("date_raw"), F.lit(""))
            checks.append((date == "", "missing_key"))
            checks.append((F.col(self.key).isNull(), "bad_date"))
        elif self.key_kind == "text":
            checks.append((F.coalesce(F.col(self.key), F.lit("")) == "", "missing_key"))
        if self.measures:
            raw = [F.coalesce(F.col(f"{m}_raw"), F.lit("")) for m in self.measures]
            missing = raw[0] == ""
            for piece in raw[1:]:
                missing = missing | (piece == "")
            checks.append((missing, "missing_measure"))
            bad = F.col(self.measures[0]).isNull()
            for m in self.measures[1:]:
                bad = bad | F.col(m).isNull()
            checks.append((bad, "bad_measure"))
        if not checks:
            return F.lit(None).cast("string")
        expr = F.when(checks[0][0], F.lit(checks[0][1]))
        for cond, label in checks[1:]:
            expr = expr.when(cond, F.lit(label))
        return expr

    def accepted(self) -> Column:
        """True for a typed row this report counts."""
        return self.reason().isNull()

    def aggregations(self, accepted: Column | None = None) -> list[Column]:
        """Aggregate columns; with ``accepted`` given, only those rows contribute."""
        def only(c: Column) -> Column:
            return c if accepted is None else F.when(accepted, c)

        if self.aggregate == "count":
            counted = F.count(F.lit(1)) if accepted is None else F.count_if(accepted)
            return [counted.alias(self.value_name)]
        if self.aggregate == "sum":
            return [F.sum(only(F.col(self.measures[0]))).alias(self.value_name)]
        num, den = self.measures
        return [
            ratio(F.sum(only(F.col(num))), F.sum(only(F.col(den)))).alias(self.value_name)
        ]

    def compute(self, typed: DataFrame) -> DataFrame:
        """The report: one row per key with at least one counted row."""
        return (
            typed.filter(self.accepted())
            .groupBy(self.key)
            .agg(*self.aggregations())
        )


# The eight reports over the typed accident table.
MONTHLY_ACCIDENT_COUNTS = ReportSpec(
    "monthly_accident_counts", "year_month", "date", 1, (), "count", "accidents"
)
YEARLY_ACCIDENT_COUNTS = ReportSpec(
    "yearly_accident_counts", "year", "date", 1, (), "count", "accidents"
)
TYPE_ACCIDENT_COUNTS = ReportSpec(
    "type_accident_counts", "aircraft_type", "text", 13, (), "count", "accidents"
)
YEARLY_FATALITIES = ReportSpec(
    "yearly_fatalities", "year", "date", 13, ("fatalities",), "sum", "fatalities"
)
OPERATOR_FATALITIES = ReportSpec(
    "operator_fatalities", "operator", "any", 11, ("fatalities",), "sum", "fatalities"
)
YEARLY_PEOPLE_ABOARD = ReportSpec(
    "yearly_people_aboard", "year", "date", 13, ("aboard",), "sum", "aboard"
)
YEARLY_FATALITY_RATIO = ReportSpec(
    "yearly_fatality_ratio", "year", "date", 11, ("fatalities", "aboard"), "ratio", "ratio"
)
TYPE_FATALITIES = ReportSpec(
    "type_fatalities", "aircraft_type", "text", 13, ("fatalities",), "sum", "fatalities"
)

REPORTS: tuple[ReportSpec, ...] = (
    MONTHLY_ACCIDENT_COUNTS,
    YEARLY_ACCIDENT_COUNTS,
    TYPE_ACCIDENT_COUNTS,
    YEARLY_FATALITIES,
    OPERATOR_FATALITIES,
    YEARLY_PEOPLE_ABOARD,
    YEARLY_FATALITY_RATIO,
    TYPE_FATALITIES,
)


# Ratio reports by operator and by aircraft type, under the measure rule of
# the yearly ratio; they are not part of the eight historical reports.
OPERATOR_FATALITY_RATIO = ReportSpec(
    "operator_fatality_ratio", "operator", "any", 11, ("fatalities", "aboard"), "ratio", "ratio"
)
TYPE_FATALITY_RATIO = ReportSpec(
    "type_fatality_ratio", "aircraft_type", "text", 13, ("fatalities", "aboard"), "ratio", "ratio"
)


def fatality_ratio_by(typed: DataFrame, spec: ReportSpec) -> DataFrame:
    """Accidents, summed fatalities, summed people aboard and their ratio per key of ``spec``."""
    return (
        typed.filter(spec.accepted())
        .groupBy(spec.key)
        .agg(
            F.count(F.lit(1)).alias("accidents"),
            F.sum("fatalities").alias("fatalities"),
            F.sum("aboard").alias("aboard"),
        )
        .withColumn("ratio", ratio(F.col("fatalities"), F.col("aboard")))
    )


def accidents_by_month(typed: DataFrame) -> DataFrame:
    """``(year_month, accidents)``."""
    return MONTHLY_ACCIDENT_COUNTS.compute(typed)


def accidents_by_year(typed: DataFrame) -> DataFrame:
    """``(year, accidents)``."""
    return YEARLY_ACCIDENT_COUNTS.compute(typed)


def accidents_by_type(typed: DataFrame) -> DataFrame:
    """``(aircraft_type, accidents)``."""
    return TYPE_ACCIDENT_COUNTS.compute(typed)


def fatalities_by_year(typed: DataFrame) -> DataFrame:
    """``(year, fatalities)``."""
    return YEARLY_FATALITIES.compute(typed)


def fatalities_by_operator(typed: DataFrame) -> DataFrame:
    """``(operator, fatalities)``; the empty operator is a group of its own."""
    return OPERATOR_FATALITIES.compute(typed)


def aboard_by_year(typed: DataFrame) -> DataFrame:
    """``(year, aboard)``; people on the ground are not included."""
    return YEARLY_PEOPLE_ABOARD.compute(typed)


def fatality_ratio_by_year(typed: DataFrame) -> DataFrame:
    """``(year, ratio)``: a ratio of sums over rows with both measures."""
    return YEARLY_FATALITY_RATIO.compute(typed)


def fatalities_by_type(typed: DataFrame) -> DataFrame:
    """``(aircraft_type, fatalities)``."""
    return TYPE_FATALITIES.compute(typed)


def complete_records(typed: DataFrame, min_fields: int, required: tuple[str, ...] = ()) -> DataFrame:
    """Rows with at least ``min_fields`` fields whose ``required`` columns are present and not empty."""
    cond = F.col("n_fields") >= min_fields
    for c in required:
        cond = cond & F.col(c).isNotNull() & (F.col(c).cast("string") != "")
    return typed.filter(cond)


def rejected_records(typed: DataFrame, spec: ReportSpec) -> DataFrame:
    """``(raw_line, reason)`` for every typed row that ``spec`` does not count."""
    return typed.select("raw_line", spec.reason().alias("reason")).filter(F.col("reason").isNotNull())


def order_by_key(report: DataFrame, key: str) -> DataFrame:
    """The report in ascending byte order of its key (string keys compare as UTF-8 bytes)."""
    return report.orderBy(F.col(key).asc())


def report_rejects(typed: DataFrame) -> DataFrame:
    """``(report, file_name, line_no, raw_line, reason)`` for every row a report leaves out.

    One pass over the typed rows: each row expands into its eight
    (report, reason) pairs and only those with a reason are kept.
    """
    pairs = F.array(
        *(F.struct(F.lit(s.name).alias("report"), s.reason().alias("reason")) for s in REPORTS)
    )
    return (
        typed.select("file_name", "line_no", "raw_line", F.explode(pairs).alias("r"))
        .filter(F.col("r.reason").isNotNull())
        .select(F.col("r.report").alias("report"), "file_name", "line_no", "raw_line",
                F.col("r.reason").alias("reason"))
    )


def acceptance_reconciliation(typed_all: DataFrame) -> DataFrame:
    """``(report, outcome, lines)``: counted, each reject reason, and header lines per report.

    ``typed_all`` is the typed table parsed from all lines (headers included)
    with an ``is_header`` flag, so a single scan serves every report.
    """
    outcomes = F.array(
        *(
            F.struct(
                F.lit(s.name).alias("report"),
                F.when(F.col("is_header"), F.lit("header"))
                .otherwise(F.coalesce(s.reason(), F.lit("counted")))
                .alias("outcome"),
            )
            for s in REPORTS
        )
    )
    return (
        typed_all.select(F.explode(outcomes).alias("o"))
        .groupBy(F.col("o.report").alias("report"), F.col("o.outcome").alias("outcome"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def yearly_survivors(typed: DataFrame) -> DataFrame:
    """Per year: accidents, people aboard, survivors and the survival rate.

    Rows are those the yearly ratio counts (11+ fields, a year, both
    measures).  A row's survivors are ``aboard - fatalities``, never below
    zero (deaths on the ground are a separate column and never counted here).
    The rate is survivors over people aboard, NaN when nobody was aboard.
    """
    survivors = F.greatest(F.col("aboard") - F.col("fatalities"), F.lit(0))
    return (
        typed.filter(YEARLY_FATALITY_RATIO.accepted())
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("accidents"),
            F.sum("aboard").alias("aboard"),
            F.sum(survivors).alias("survivors"),
        )
        .withColumn("survival_rate", ratio(F.col("survivors"), F.col("aboard")))
    )


def report_entries(specs: tuple[ReportSpec, ...] = REPORTS) -> list[Column]:
    """Per report, a struct ``(report, key, a, b)`` for rows it counts, else NULL.

    ``a`` is 1 for counts, the measure for sums and the numerator for the
    ratio; ``b`` is the ratio's denominator.  Summing ``a`` and ``b`` per
    (report, key) gives every report.
    """
    entries = []
    for s in specs:
        if s.aggregate == "count":
            a, b = F.lit(1).cast("long"), F.lit(None).cast("long")
        elif s.aggregate == "sum":
            a, b = F.col(s.measures[0]), F.lit(None).cast("long")
        else:
            a, b = F.col(s.measures[0]), F.col(s.measures[1])
        entries.append(
            F.when(
                s.accepted(),
                F.struct(F.lit(s.name).alias("report"), F.col(s.key).alias("key"), a.alias("a"), b.alias("b")),
            )
        )
    return entries


def all_reports_long(typed: DataFrame, specs: tuple[ReportSpec, ...] = REPORTS) -> DataFrame:
    """Reports (all eight by default) as ``(report, key, value_long, value_double)`` from one scan.

    Each typed row is expanded into one entry per report that counts it; one
    aggregation on ``(report, key)`` then computes every report together.
    """
    entries = report_entries(specs)
    exploded = typed.select(F.explode(F.array(*entries)).alias("e")).filter(F.col("e").isNotNull())
    agg = exploded.groupBy(F.col("e.report").alias("report"), F.col("e.key").alias("key")).agg(
        F.sum("e.a").alias("a"), F.sum("e.b").alias("b")
    )
    return agg.select("report", "key", *long_values(specs))


def long_values(specs: tuple[ReportSpec, ...] = REPORTS) -> list[Column]:
    """``value_long`` and ``value_double`` of a report from its summed :func:`report_entries`."""
    ratio_names = [s.name for s in specs if s.aggregate == "ratio"] or [""]
    is_ratio = F.col("report").isin(*ratio_names)
    return [
        F.when(~is_ratio, F.col("a")).alias("value_long"),
        F.when(is_ratio, ratio(F.col("a"), F.col("b"))).alias("value_double"),
    ]


def _present(spec: ReportSpec, value: Column) -> Column:
    """``value`` when the report has a row for the group, else NULL."""
    return F.when(F.count_if(spec.accepted()) > 0, value)


def yearly_overview(typed: DataFrame) -> DataFrame:
    """One row per year of any yearly report: accidents, fatalities, aboard and ratio.

    A single aggregation on ``year``; each column keeps its own report's rule
    through conditional aggregates.
    """
    specs = (YEARLY_ACCIDENT_COUNTS, YEARLY_FATALITIES, YEARLY_PEOPLE_ABOARD, YEARLY_FATALITY_RATIO)
    any_counted = specs[0].accepted()
    for s in specs[1:]:
        any_counted = any_counted | s.accepted()
    cols = []
    for s in specs:
        (agg,) = s.aggregations(s.accepted())
        name = "accidents" if s is YEARLY_ACCIDENT_COUNTS else s.value_name
        cols.append(_present(s, agg).alias(name))
    return typed.filter(any_counted).groupBy("year").agg(*cols)


def type_overview(typed: DataFrame) -> DataFrame:
    """One row per aircraft type with its accident count and fatalities (NULL when none)."""
    (fat,) = TYPE_FATALITIES.aggregations(TYPE_FATALITIES.accepted())
    return (
        typed.filter(TYPE_ACCIDENT_COUNTS.accepted())
        .groupBy("aircraft_type")
        .agg(
            F.count(F.lit(1)).alias("accidents"),
            _present(TYPE_FATALITIES, fat).alias("fatalities"),
        )
    )


def fatalities_by_year_and_type(typed: DataFrame) -> DataFrame:
    """Accidents and fatalities per (year, aircraft type) over rows type_fatalities counts."""
    return (
        typed.filter(TYPE_FATALITIES.accepted() & F.col("year").isNotNull())
        .groupBy("year", "aircraft_type")
        .agg(F.count(F.lit(1)).alias("accidents"), F.sum("fatalities").alias("fatalities"))
    )


def top_by_value(report: DataFrame, key: str, value: str, k: int) -> DataFrame:
    """Rows whose rank (1 + number of keys with a strictly larger value) is at most ``k``.

    The distinct values are ranked, at most ``k`` of them, and joined back.  So
    ties at the boundary stay together, and however many keys share a value,
    they never meet in one task.
    """
    sizes = report.filter(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_keys"))
    largest = Window.orderBy(F.col(value).desc())
    larger = F.coalesce(F.sum("_keys").over(largest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranks = (
        sizes.orderBy(F.col(value).desc())
        .limit(k)
        .select(value, (larger + 1).cast("int").alias("rank"))
        .filter(F.col("rank") <= k)
    )
    return report.join(F.broadcast(ranks), value).select(key, value, "rank")


def header_flag(lines: DataFrame) -> DataFrame:
    """Lines with an ``is_header`` column."""
    return lines.withColumn("is_header", is_header(F.col("value")))

