"""Column expressions that cut raw accident CSV lines into fields.

Everything here is a plain Spark ``Column`` built from JVM-side functions, so it
runs inside whole-stage code generation and never leaves the JVM.

Three ways of cutting a line are supported, because historical jobs disagreed:

* **toggle** -- cut at a comma that has an even number of double quotes to its
  left.  This is the standard reading of a quoted CSV line and the default.
* **lookahead** -- cut at a comma that has an even number of double quotes
  between it and the end of the line.
* **plain** -- cut at every comma and ignore quotes.

Toggle and lookahead agree whenever a line's quotes are balanced.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 13-column header of the accident CSV files, in file order.
HEADER = (
    "Date,Time,Location,Operator,Flight #,Route,Type,Registration,cn/In,"
    "Aboard,Fatalities,Ground,Summary"
)

# Our column name for each of the 13 header fields, in the same order.
FIELD_NAMES = (
    "date_raw",
    "time_raw",
    "location",
    "operator",
    "flight_no",
    "route",
    "aircraft_type",
    "registration",
    "cn_in",
    "aboard_raw",
    "fatalities_raw",
    "ground_raw",
    "summary",
)

# One match per field of ``',' + line``.  A field is a run of pieces that are
# either text without commas and quotes, or a quoted chunk that may stay open
# to the end of the line.  Possessive quantifiers keep the regex linear on very
# long lines.  A comma only ends a field outside a quoted chunk, which is
# exactly "an even number of quotes to its left".
_TOGGLE_FIELD = ',((?:[^,"]++|"[^"]*+"?)*+)'

_STRICT_INT = r"\A[+-]?[0-9]+\z"


def is_header(line: Column) -> Column:
    """True when the line starts with the full 13-column header."""
    return line.startswith(HEADER)


def quote_count(text: Column) -> Column:
    """Number of double quote characters in ``text``."""
    return F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))


def split_toggle(line: Column) -> Column:
    """Fields of a line, cutting at commas with an even number of quotes to the left.

    Quotes stay in the pieces.  An empty line gives one empty field.
    """
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_TOGGLE_FIELD), 1)


def split_lookahead_prepared(line: Column) -> Column:
    """Input for :func:`split_toggle` that yields lookahead semantics.

    With an odd number of quotes, "even to the right" equals "odd to the left",
    so one extra quote in front turns the lookahead cut into the toggle cut.
    The extra quote is removed again by :func:`finish_lookahead`.
    """
    return F.when(quote_count(line) % 2 == 1, F.concat(F.lit('"'), line)).otherwise(line)


def finish_lookahead(tokens: Column, line: Column) -> Column:
    """Remove the quote that :func:`split_lookahead_prepared` put in front."""
    first = F.substring(F.get(tokens, 0), 2, 1 << 30)
    rest = F.slice(tokens, 2, F.size(tokens) - 1)
    return F.when(quote_count(line) % 2 == 1, F.concat(F.array(first), rest)).otherwise(tokens)


def first_plain_field(line: Column) -> Column:
    """Text before the first comma, or the whole line when it has none."""
    return F.substring_index(line, ",", 1)


def dequote(piece: Column) -> Column:
    """Strip one pair of enclosing double quotes and undouble inner quotes.

    Only a piece that both starts and ends with a quote (and has at least two
    characters) is changed; nothing is trimmed or case-folded.
    """
    quoted = (F.length(piece) >= 2) & piece.startswith('"') & piece.endswith('"')
    inner = F.substring(piece, F.lit(2), F.length(piece) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(piece)


def is_strict_int(piece: Column) -> Column:
    """True when the piece is an optional sign followed by ASCII digits only."""
    return piece.rlike(_STRICT_INT)


def strict_long(piece: Column) -> Column:
    """The piece as a 64-bit integer when it is a signed run of ASCII digits, else NULL."""
    return F.when(is_strict_int(piece), piece.try_cast("long"))


def strict_int32(piece: Column) -> Column:
    """The piece as a 32-bit integer under the same rule, else NULL (overflow included)."""
    return F.when(is_strict_int(piece), piece.try_cast("int"))
