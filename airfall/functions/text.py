"""Numeric and Unicode text helpers.

Most are JVM-side expressions.  Two need Python because Spark has no built-in
for them: Unicode NFC normalisation with full case folding, and the shortest
round-trip decimal text of a double.  Both are Arrow-batched pandas UDFs and
are meant to run on aggregated, small columns (distinct names, report values),
never on every input row.
"""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double with IEEE results for a zero denominator.

    ``x / 0`` gives NaN for ``x = 0``, +Infinity for ``x > 0`` and -Infinity
    for ``x < 0`` instead of an error or NULL.
    """
    num = numerator.cast("double")
    den = denominator.cast("double")
    by_zero = (
        F.when(num == 0, F.lit(float("nan")))
        .when(num > 0, F.lit(float("inf")))
        .otherwise(F.lit(float("-inf")))
    )
    return F.when(den != 0, num / den).when(num.isNotNull() & den.isNotNull(), by_zero)


def java_double_text(value: float) -> str:
    """Text of a double in the style of ``java.lang.Double.toString``.

    Digits are the shortest decimal that reads back as the same double.  From
    0.001 up to below 10^7 the number is written plainly with at least one
    fractional digit; otherwise as ``d.ddddE±n``.  NaN and infinities are
    ``NaN``, ``Infinity`` and ``-Infinity``.
    """
    if value != value:
        return "NaN"
    if value in (float("inf"), float("-inf")):
        return "Infinity" if value > 0 else "-Infinity"
    if value == 0:
        return "-0.0" if str(value).startswith("-") else "0.0"
    sign = "-" if value < 0 else ""
    mag = abs(value)
    digits, exponent = _shortest_digits(mag)
    if 1e-3 <= mag < 1e7:
        point = exponent + 1
        if point <= 0:
            text = "0." + "0" * (-point) + digits
        elif point >= len(digits):
            text = digits + "0" * (point - len(digits)) + ".0"
        else:
            text = digits[:point] + "." + digits[point:]
        return sign + text
    mantissa = digits[0] + "." + (digits[1:] or "0")
    return f"{sign}{mantissa}E{exponent}"


def _shortest_digits(mag: float) -> tuple[str, int]:
    """Significant digits and decimal exponent of the shortest round-trip text of ``mag > 0``."""
    mantissa, _, exp = repr(mag).partition("e")
    int_part, _, frac_part = mantissa.partition(".")
    digits = int_part + frac_part
    point = len(int_part) + (int(exp) if exp else 0)
    stripped = digits.lstrip("0")
    point -= len(digits) - len(stripped)
    return stripped.rstrip("0") or "0", point - 1


@F.pandas_udf(T.StringType())
def double_text(values: pd.Series) -> pd.Series:
    """Column version of :func:`java_double_text`.

    Arrow hands NULL doubles to pandas as NaN, so callers guard NULL inputs
    with ``when(col.isNotNull(), double_text(col))``.
    """
    return values.map(lambda v: java_double_text(float(v)))


def fold_text(value: str) -> str:
    """NFC, full Unicode case folding, then Unicode white space trimmed at both ends."""
    return unicodedata.normalize("NFC", value).casefold().strip()


@F.pandas_udf(T.StringType())
def fold_name(values: pd.Series) -> pd.Series:
    """Column version of :func:`fold_text` for names (NULL stays NULL)."""
    return values.map(lambda v: None if v is None else fold_text(v))


@F.pandas_udf(T.StringType())
def _composed_name(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if v is None else unicodedata.normalize("NFC", v).strip())


def clean_name(name: Column) -> Column:
    """A name in Unicode NFC without white space at its ends; only names beyond ASCII go through Python."""
    wide = name.rlike("[^\\x00-\\x7F]")
    plain = F.regexp_replace(name, r"\A[\x09-\x0D\x1C-\x20]+|[\x09-\x0D\x1C-\x20]+\z", "")
    return F.when(wide, _composed_name(F.when(wide, name))).otherwise(plain)


# Characters whose full case folding differs from their lower case, plus the
# capital sigma, whose lower case depends on its position in a word.  Rows
# free of them are lower-cased by the JVM with the same result as folding.
_SPECIAL_FOLD = sorted(
    {chr(c) for c in range(sys.maxunicode + 1) if 0xD800 > c or c > 0xDFFF
     if chr(c).casefold() != chr(c).lower()} | {"Σ"}
)


def special_fold_class() -> str:
    """Java regex character class matching any character listed in ``_SPECIAL_FOLD``.

    Consecutive code points are merged into ranges, which keeps the class short.
    """
    points = [ord(c) for c in _SPECIAL_FOLD]
    ranges: list[list[int]] = []
    for p in points:
        if ranges and p == ranges[-1][1] + 1:
            ranges[-1][1] = p
        else:
            ranges.append([p, p])
    parts = (f"\\x{{{a:X}}}" if a == b else f"\\x{{{a:X}}}-\\x{{{b:X}}}" for a, b in ranges)
    return "[" + "".join(parts) + "]"


def needs_full_folding(text: Column) -> Column:
    """True when ``text`` holds a character whose full case folding differs from its lower case.

    Pure-ASCII text is ruled out first by one cheap range test.
    """
    return text.rlike("[^\\x00-\\x7F]") & text.rlike(special_fold_class())


# A term is a maximal run of Unicode letters and digits.
TERM_PATTERN = r"[\p{L}\p{N}]+"
_PY_TERM = re.compile(r"[^\W_]+")


def casefold_terms(text: str) -> list[str]:
    """Terms of a text after full case folding, in order of occurrence."""
    return _PY_TERM.findall(text.casefold())


@F.pandas_udf(T.ArrayType(T.StringType()))
def casefold_terms_udf(values: pd.Series) -> pd.Series:
    """Column version of :func:`casefold_terms` (NULL stays NULL)."""
    return values.map(lambda v: None if v is None else casefold_terms(v))
