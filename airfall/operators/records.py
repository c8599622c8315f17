"""Rejoin records whose quoted summary was broken across physical lines.

Within a file, a header line closes any open record and is dropped.  A line
starts a record; while the record's total number of double quotes is odd the
next line is appended after a line feed.  Equivalently: counting quote parity
from the last header, a line starts a record exactly when the parity before
it is even, and a record is complete once the parity is even again.

That turns the sequential rule into prefix sums.  A single window over a
whole file would put a file in one task, so files are cut into chunks of
``chunk_lines`` line numbers: windows run per chunk, a small per-chunk table
carries parity and the last header position across chunks, and only lines
of multi-line records are grouped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airfall.functions.csv_fields import is_header, quote_count
from airfall.session import cut

CHUNK_LINES = 1 << 16

_UNBOUNDED = Window.unboundedPreceding


def _chunk_window():
    return Window.partitionBy("file_name", "chunk").orderBy("line_no")


def _carry_window():
    return Window.partitionBy("file_name").orderBy("chunk").rowsBetween(_UNBOUNDED, -1)


def _parity(c):
    return F.pmod(c, F.lit(2))


def line_states(lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Per line: ``h`` (header), ``q`` (quote parity), ``start`` and ``closes``.

    ``start`` marks the first line of a record; ``closes`` is true when the
    record is complete after this line.
    """
    header = is_header(F.col("value"))
    base = lines.select(
        "file_name",
        "line_no",
        "value",
        header.cast("int").alias("h"),
        F.when(header, 0).otherwise(_parity(quote_count(F.col("value")))).alias("q"),
        F.floor(F.col("line_no") / F.lit(chunk_lines)).alias("chunk"),
    )
    running = _chunk_window().rowsBetween(_UNBOUNDED, Window.currentRow)
    local = base.select(
        "*",
        _parity(F.sum("q").over(running)).alias("lp"),
        F.sum("h").over(running).alias("lh"),
    ).select(
        "*",
        F.last(F.when(F.col("h") == 1, F.col("lp")), ignorenulls=True).over(running).alias("lhp"),
    )
    chunks = local.groupBy("file_name", "chunk").agg(
        _parity(F.sum("q")).alias("cq"),
        F.max_by(F.col("lp"), F.when(F.col("h") == 1, F.col("line_no"))).alias("chp"),
        F.sum("h").alias("ch"),
    )
    carry = _carry_window()
    c_before = _parity(F.coalesce(F.sum("cq").over(carry), F.lit(0)))
    carried = chunks.select(
        "file_name", "chunk", c_before.alias("c_before"), "cq", "chp", "ch"
    ).select(
        "file_name",
        "chunk",
        "c_before",
        F.coalesce(
            F.last(F.when(F.col("ch") > 0, _parity(F.col("c_before") + F.col("chp"))), ignorenulls=True).over(carry),
            F.lit(0),
        ).alias("hdr_before"),
    )
    joined = local.join(carried, ["file_name", "chunk"])
    c_now = _parity(F.col("c_before") + F.col("lp"))
    c_header = F.when(F.col("lh") > 0, _parity(F.col("c_before") + F.col("lhp"))).otherwise(F.col("hdr_before"))
    since_header = _parity(c_now + c_header)
    before = _parity(since_header + F.col("q"))
    return joined.select(
        "file_name",
        "line_no",
        "value",
        "chunk",
        "h",
        ((F.col("h") == 0) & (before == 0)).alias("start"),
        (since_header == 0).alias("closes"),
    )


def reassemble_records(lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """``(file_name, first_line_no, last_line_no, text)``: one row per logical record."""
    states = cut(line_states(lines, chunk_lines).filter(F.col("h") == 0))
    single = states.filter(F.col("start") & F.col("closes")).select(
        "file_name",
        F.col("line_no").alias("first_line_no"),
        F.col("line_no").alias("last_line_no"),
        F.col("value").alias("text"),
    )
    multi = states.filter(~(F.col("start") & F.col("closes")))
    running = _chunk_window().rowsBetween(_UNBOUNDED, Window.currentRow)
    with_local = multi.select(
        "*", F.last(F.when(F.col("start"), F.col("line_no")), ignorenulls=True).over(running).alias("local_first")
    )
    starts = multi.groupBy("file_name", "chunk").agg(
        F.max(F.when(F.col("start"), F.col("line_no"))).alias("chunk_last_start")
    )
    carried = starts.select(
        "file_name",
        "chunk",
        F.max("chunk_last_start").over(_carry_window()).alias("start_before"),
    )
    owned = with_local.join(carried, ["file_name", "chunk"]).select(
        "file_name",
        "line_no",
        "value",
        F.coalesce("local_first", "start_before").alias("first_line_no"),
    )
    lines_of = F.array_sort(F.collect_list(F.struct("line_no", "value")))
    grouped = owned.groupBy("file_name", "first_line_no").agg(lines_of.alias("parts")).select(
        "file_name",
        "first_line_no",
        F.element_at("parts", -1)["line_no"].alias("last_line_no"),
        F.array_join(F.transform("parts", lambda p: p["value"]), "\n").alias("text"),
    )
    return single.unionByName(grouped)
