"""Date expressions for the text dates of accident records.

Record dates are kept as text.  Reports key on pieces cut from the text, with
no calendar check and no padding, so ``5/45/60`` gives year ``60``.  Separate
expressions test whether a date is a real calendar date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_parts(date_raw: Column) -> Column:
    """Slash-separated parts after trailing slashes are removed.

    This equals a Java ``split("/")``, which drops trailing empty parts.
    """
    return F.split(F.regexp_replace(date_raw, r"/+\z", ""), "/")


def year_of(parts: Column) -> Column:
    """Third part when there are at least three, else NULL."""
    return F.when(F.size(parts) >= 3, F.get(parts, 2))


def year_month_of(parts: Column) -> Column:
    """``year + '-' + month`` (third and first part) when there are at least three parts."""
    return F.when(F.size(parts) >= 3, F.concat(F.get(parts, 2), F.lit("-"), F.get(parts, 0)))


def _is_leap(year: Column) -> Column:
    return ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)


def _days_in_month(year: Column, month: Column) -> Column:
    return (
        F.when(month.isin(1, 3, 5, 7, 8, 10, 12), 31)
        .when(month.isin(4, 6, 9, 11), 30)
        .when(month == 2, F.when(_is_leap(year), 29).otherwise(28))
    )


def _real_date(parts: Column, month_digits: str, day_digits: str) -> Column:
    m_txt, d_txt, y_txt = F.get(parts, 0), F.get(parts, 1), F.get(parts, 2)
    shape = (
        (F.size(parts) == 3)
        & m_txt.rlike(rf"\A[0-9]{month_digits}\z")
        & d_txt.rlike(rf"\A[0-9]{day_digits}\z")
        & y_txt.rlike(r"\A[0-9]{4}\z")
    )
    year, month, day = y_txt.try_cast("int"), m_txt.try_cast("int"), d_txt.try_cast("int")
    ok = shape & month.between(1, 12) & (day >= 1) & (day <= _days_in_month(year, month))
    return F.coalesce(ok, F.lit(False))


def is_real_date(parts: Column) -> Column:
    """True for an existing Gregorian ``M/D/YYYY`` date (month and day of any digit count).

    ``parts`` is the :func:`date_parts` column; pass it as a column of its own
    projection so the split is computed once.
    """
    return _real_date(parts, "+", "+")


def real_date(parts: Column) -> Column:
    """The date of parts that passed :func:`is_real_date`, else NULL."""
    year, month, day = (F.get(parts, i).try_cast("int") for i in (2, 0, 1))
    return F.when(is_real_date(parts), F.make_date(year, month, day))


def is_real_mmddyyyy(date_raw: Column) -> Column:
    """True for an existing Gregorian date written exactly as ``MM/dd/yyyy``."""
    return (F.length(date_raw) == 10) & _real_date(F.split(date_raw, "/"), "{2}", "{2}")


def mmddyyyy_to_date(date_raw: Column) -> Column:
    """The date of an ``MM/dd/yyyy`` text that passed :func:`is_real_mmddyyyy`, else NULL."""
    parts = F.split(date_raw, "/")
    return F.when(
        is_real_mmddyyyy(date_raw),
        F.make_date(F.get(parts, 2).cast("int"), F.get(parts, 0).cast("int"), F.get(parts, 1).cast("int")),
    )


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_year_month(ts: Column) -> Column:
    """``yyyy-MM`` of a timestamp in UTC."""
    return F.date_format(utc_date(ts), "yyyy-MM")
