"""Word counts over accident summaries.

Terms are maximal runs of Unicode letters and digits after full case folding.
The JVM lower-cases and cuts every summary; only summaries holding a
character whose full case folding differs from its lower case (such as
``ß`` or a final sigma) are cut again in Python, so the Python path handles
a small share of rows while the result equals full case folding everywhere.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations
from math import prod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airfall.functions.text import TERM_PATTERN, casefold_terms_udf, needs_full_folding
from airfall.session import stage


def summary_terms(typed: DataFrame, *keep: str) -> DataFrame:
    """``(terms)`` per row with a non-null summary: its folded terms in order, after the ``keep`` columns."""
    summary = F.col("summary")
    special = needs_full_folding(summary)
    rows = typed.filter(summary.isNotNull()).select(*keep, "summary", special.alias("special"))
    folded_in_python = casefold_terms_udf(F.when(F.col("special"), summary))
    jvm_terms = F.regexp_extract_all(F.lower(summary), F.lit(TERM_PATTERN), 0)
    return rows.select(*keep, F.when(F.col("special"), folded_in_python).otherwise(jvm_terms).alias("terms"))


def term_frequencies(typed: DataFrame) -> DataFrame:
    """``(term, records, occurrences)`` over all summaries.

    Each row contributes one occurrence entry per term and one record entry
    per distinct term; a single aggregation with map-side combining sums both.
    """
    terms = summary_terms(typed)
    entries = F.concat(
        F.transform("terms", lambda t: F.struct(t.alias("term"), F.lit(1).alias("occ"), F.lit(0).alias("rec"))),
        F.transform(F.array_distinct("terms"),
                    lambda t: F.struct(t.alias("term"), F.lit(0).alias("occ"), F.lit(1).alias("rec"))),
    )
    return (
        terms.select(F.explode(entries).alias("e"))
        .groupBy(F.col("e.term").alias("term"))
        .agg(F.sum("e.rec").cast("long").alias("records"), F.sum("e.occ").cast("long").alias("occurrences"))
    )


def _fraction_digits(part: str, whole: str) -> F.Column:
    """``part / whole`` as digits that order and tie exactly, for numbers up to 2**40."""
    digits, rest = [f"{part} DIV {whole}"], f"({part} % {whole})"
    for _ in range(4):
        digits.append(f"({rest} * 1048576L) DIV {whole}")
        rest = f"(({rest} * 1048576L) % {whole})"
    return F.expr(f"array({', '.join(digits)})")


def distinctive_terms(typed: DataFrame, least: int = 10, top: int = 10) -> DataFrame:
    """``(aircraft_type, term, records, lift, rank)``: terms that a type's summaries use more than others do.

    Lift is the share of the type's rows with the term over the share of all
    rows.  Terms in ``least`` or more rows of a type compete, and equal lifts
    share a rank, compared as exact fractions.  Rows without 13 fields or a type
    do not count.  Counts are combined before every shuffle, so a type on most
    rows is no hot spot.
    """
    rows = typed.filter("n_fields >= 13 AND aircraft_type <> ''").withColumn("summary", F.coalesce("summary", F.lit("")))
    # the null term counts a type's rows
    each = F.explode(F.concat(F.array(F.lit(None).cast("string")), F.array_distinct("terms")))
    counts = summary_terms(rows, "aircraft_type").select("aircraft_type", each.alias("term")).groupBy("aircraft_type", "term")
    counts = stage(counts.agg(F.count(F.lit(1)).alias("records")), "type-terms")
    types = counts.filter("term IS NULL").select("aircraft_type", F.col("records").alias("type_records"))
    everywhere = counts.filter("term IS NOT NULL").groupBy("term").agg(F.sum("records").alias("term_records"))
    total = types.agg(F.sum("type_records")).first()[0] or 0
    competing = counts.filter((F.col("records") >= least) & F.col("term").isNotNull()).join(everywhere, "term").join(types, "aircraft_type")
    # within a type, lifts compare like the type's share of the term's rows
    order = Window.partitionBy("aircraft_type").orderBy(F.desc("share"))
    lift = (F.col("records") / F.col("type_records")) / (F.col("term_records") / F.lit(total))
    return (
        competing.withColumn("share", _fraction_digits("records", "term_records")).withColumn("rank", F.rank().over(order))
        .filter(F.col("rank") <= top).select("aircraft_type", "term", "records", lift.alias("lift"), "rank")
    )


def _counted_sets(terms: list[str], sets: np.ndarray):
    """Counts, for each row of term numbers in ``sets``, the summaries of a task that hold all of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, names = np.zeros(len(sets), np.int64), pa.array(terms)
        for batch in batches:
            held = np.zeros((len(terms), len(batch)), bool)
            held[pc.index_in(batch.column(0).flatten(), names).to_numpy(), pc.list_parent_indices(batch.column(0)).to_numpy()] = True
            # one bit a summary
            bits = np.packbits(held, axis=1)
            for first in range(0, len(sets), 1000):
                together = np.bitwise_and.reduce(bits[sets[first : first + 1000]], axis=1)
                counts[first : first + 1000] += np.bitwise_count(together).sum(1, dtype=np.int64)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["number", "n"])

    return run


def _larger_sets(sets: set[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """Sets of one more term whose smaller sets are all in ``sets``."""
    ends = defaultdict(list)
    for terms in sorted(sets):
        ends[terms[:-1]].append(terms[-1])
    joined = (start + pair for start, last in ends.items() for pair in combinations(last, 2))
    return [terms for terms in joined if all(part in sets for part in combinations(terms, len(terms) - 1))]


def term_combinations(typed: DataFrame, least_percent: int = 2, most_percent: int = 30) -> DataFrame:
    """``(terms, size, records, lift)``: sets of two or more terms that at least ``least_percent`` of summaries hold together.

    Terms in more than ``most_percent`` of the summaries are left out.  Lift is the
    set's share of all summaries over the share expected if its terms were
    independent.  Both limits are compared as whole numbers.

    Each pass over the summaries counts the sets of one size, and only counts are
    shuffled.  How many sets there are depends on the length of summaries, not on
    their number: 30 terms a summary allow 1,500 single terms at 2 percent.
    """
    summaries = stage(summary_terms(typed).select(F.array_distinct("terms").alias("terms")), "summary-terms")
    total = summaries.count()
    single = summaries.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    common = single.where((F.col("n") * 100 >= total * least_percent) & (F.col("n") * 100 <= total * most_percent))
    shares = {row["term"]: row["n"] / total for row in common.collect()}
    terms = sorted(shares, key=str.encode)
    found, sets = [], list(combinations(range(len(terms)), 2))
    if sets:
        summaries = stage(summaries.select(F.array_intersect("terms", F.array(*map(F.lit, terms))).alias("terms")), "common-terms")
    while sets:
        counts = summaries.mapInArrow(_counted_sets(terms, np.array(sets)), "number long, n long").groupBy("number").agg(F.sum("n").alias("n"))
        kept = {sets[row["number"]]: row["n"] for row in counts.where(F.col("n") * 100 >= total * least_percent).collect()}
        for members, n in kept.items():
            names = [terms[i] for i in members]
            found.append((" ".join(names), len(names), n, n / total / prod(shares[t] for t in names)))
        sets = _larger_sets(set(kept))
    return typed.sparkSession.createDataFrame(found, "terms string, size int, records long, lift double")
