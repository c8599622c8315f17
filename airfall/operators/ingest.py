"""Ingest: raw accident CSV lines to a typed accident table.

The typed table keeps the raw pieces next to the typed values, so every report
can apply its own acceptance rule and explain each row it leaves out.

The tokenizer is a regular expression over the whole line.  It is placed
behind an ``explode(array(...))`` generator: Catalyst cannot push filters on
the fields through a generator, so later filters reuse the one tokenized array
instead of inlining a fresh copy of the regex into every predicate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airfall.functions.csv_fields import (
    FIELD_NAMES,
    dequote,
    is_header,
    split_toggle,
    strict_long,
)
from airfall.functions.dates import date_parts, year_month_of, year_of

# Columns of the typed accident table after the pass-through columns.
TYPED_COLUMNS = (
    "raw_line",
    "n_fields",
    "date_raw",
    "time_raw",
    "location",
    "operator",
    "flight_no",
    "route",
    "aircraft_type",
    "registration",
    "cn_in",
    "aboard",
    "fatalities",
    "ground",
    "summary",
    "aboard_raw",
    "fatalities_raw",
    "year",
    "year_month",
)


def drop_headers(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """Drop every line that starts with the full header, wherever it occurs."""
    return lines.filter(~is_header(F.col(line_col)))


def with_tokens(df: DataFrame, tokens: Column, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns plus a ``tokens`` array column computed exactly once."""
    return df.select(*keep, F.explode(F.array(tokens)).alias("tokens"))


def parse_lines(
    lines: DataFrame, keep: Sequence[str] = ("file_name", "line_no"), line_col: str = "value"
) -> DataFrame:
    """Typed accident columns for each line, with the ``keep`` columns in front.

    The line is cut at commas with an even number of quotes to their left.
    Pieces lose one pair of enclosing quotes with inner quotes undoubled.
    Missing pieces are NULL and extra pieces are dropped.  Measures are 64-bit
    integers only when the piece is a signed run of ASCII digits.  Year and
    year-month are cut from the date text without any calendar check.
    Header lines are not removed here; see :func:`drop_headers`.
    """
    tokenized = with_tokens(
        lines.select(*keep, F.col(line_col).alias("raw_line")),
        split_toggle(F.col("raw_line")),
        (*keep, "raw_line"),
    )
    fields = tokenized.select(
        *keep,
        "raw_line",
        F.size("tokens").cast("int").alias("n_fields"),
        *(dequote(F.get("tokens", i)).alias(name) for i, name in enumerate(FIELD_NAMES)),
    )
    typed = with_periods(with_measures(fields))
    return typed.select(*keep, *TYPED_COLUMNS)


def with_measures(df: DataFrame) -> DataFrame:
    """Add ``aboard``, ``fatalities`` and ``ground`` typed from their raw pieces.

    A measure is a 64-bit integer only when its piece is an optional sign
    followed by ASCII digits; anything else (empty, ``?``, `` 1``) is NULL.
    """
    return df.withColumns(
        {
            "aboard": strict_long(F.col("aboard_raw")),
            "fatalities": strict_long(F.col("fatalities_raw")),
            "ground": strict_long(F.col("ground_raw")),
        }
    )


def with_periods(df: DataFrame, date_col: str = "date_raw") -> DataFrame:
    """Add the text keys ``year`` and ``year_month`` cut from the date text.

    Trailing slashes are removed and the date is split on ``/``; with three or
    more parts the year is part 3 and the year-month is ``year + '-' + part 1``,
    without padding or calendar checks.  Fewer parts give NULL for both.
    """
    parted = df.withColumn("_date_parts", date_parts(F.col(date_col)))
    return parted.withColumns(
        {
            "year": year_of(F.col("_date_parts")),
            "year_month": year_month_of(F.col("_date_parts")),
        }
    ).drop("_date_parts")


def parse_accidents(lines: DataFrame) -> DataFrame:
    """The typed accident table: one row per non-header line of ``(file_name, line_no, value)``.

    Blank lines are kept (as one empty field), so that nothing disappears
    before the reports decide what they count.
    """
    return parse_lines(drop_headers(lines))
