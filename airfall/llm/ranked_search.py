"""Ranked search for many queries at once over a K2-treap of terms and documents.

Every task builds, for the documents it reads, a grid of terms by documents whose
cells hold what a term adds to a document's score.  The grid is kept as a
compressed quadtree: only filled quadrants are stored, each with the largest
value inside.  A query follows the paths of its terms' rows down together.  The
sum of their quadrants' maxima bounds the score of every document of a range, so
the ranges that promise most are halved first, and those that cannot reach the
best scores found are never opened.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airfall.llm.decontamination import normal_words
from airfall.session import stage

#: Query texts searched in one pass; longer query tables take one pass for each such part.
PART_BYTES = 4_000_000
#: Cells of one grid (term and document), which bounds a task's memory to about 200 MB.
GRID_CELLS = 4_000_000
#: Ranges opened in one step at most.
_MOST_RANGES = 4096
#: Scores count in billionths of a term's weight.
_UNIT = 1_000_000_000


def _interleave(rows: np.ndarray, columns: np.ndarray, height: int) -> np.ndarray:
    """Places in a quadtree of ``height`` levels: two bits a level, row before column."""
    codes = np.zeros(len(rows), np.int64)
    for bit in range(height):
        codes |= (columns >> bit & 1) << (2 * bit) | (rows >> bit & 1) << (2 * bit + 1)
    return codes


class Treap:
    """A grid of positive integers as a quadtree that stores filled quadrants and their maxima."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, shape: tuple[int, int]):
        self.height = (max(2, *shape) - 1).bit_length()
        codes = _interleave(rows, columns, self.height)
        order = np.argsort(codes)
        codes, maxima = codes[order], values[order]
        #: Per level from the top: the maxima of filled quadrants, which of its four parts each has filled, and where its parts begin one level down.
        self.maxima, self.filled, self.below = [maxima], [], []
        for _ in range(self.height):
            parents = codes >> 2
            begins = np.flatnonzero(np.concatenate([[True], parents[1:] != parents[:-1]])[: len(codes)])
            self.filled.insert(0, np.bitwise_or.reduceat(1 << (codes & 3), begins).astype(np.uint8) if len(begins) else np.empty(0, np.uint8))
            self.below.insert(0, begins.astype(np.int32))
            maxima = np.maximum.reduceat(maxima, begins) if len(begins) else maxima
            self.maxima.insert(0, maxima)
            codes = parents[begins]

    def part(self, level: int, cells: np.ndarray, quadrants: np.ndarray) -> np.ndarray:
        """The given quadrant of each cell, as its number one level down; -1 where it or the cell is empty."""
        filled = self.filled[level][cells]
        before = _ONES[filled & ((1 << quadrants) - 1)]
        return np.where((cells >= 0) & (filled >> quadrants & 1 > 0), self.below[level][cells] + before, -1)

    def best(self, rows: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Columns and sums over ``rows`` of the ``k`` largest sums above ``floor``; equal sums by ascending column."""
        columns, sums = np.empty(0, np.int64), np.empty(0, np.int64)
        if not len(self.maxima[0]) or not len(rows):
            return columns, sums
        # waiting ranges: level, first column, bound, and the quadrant on each row's path
        waiting = [(0, np.zeros(1, np.int64), np.full(1, self.maxima[0][0] * len(rows)), np.zeros((1, len(rows)), np.int64))]
        step, lowest = 4 * k, floor
        while waiting:
            waiting.sort(key=lambda group: group[2][0])
            level, firsts, bounds, cells = waiting.pop()
            last = columns[-1] if len(columns) == k else -1
            open_ = (bounds > floor) | (bounds == floor) & (firsts < last)
            firsts, bounds, cells = firsts[open_], bounds[open_], cells[open_]
            if len(firsts) > step:
                waiting.append((level, firsts[step:], bounds[step:], cells[step:]))
                firsts, cells = firsts[:step], cells[:step]
            if not len(firsts):
                continue
            step = min(2 * step, _MOST_RANGES)
            bit = self.height - level - 1
            halves = 2 * (rows >> bit & 1)
            cells = np.concatenate([self.part(level, cells, halves), self.part(level, cells, halves + 1)])
            firsts = np.concatenate([firsts, firsts + (1 << bit)])
            bounds = np.where(cells >= 0, self.maxima[level + 1][cells], 0).sum(axis=1)
            order = np.lexsort((firsts, -bounds))
            order = order[: np.count_nonzero(bounds >= max(floor, 1))]
            if not len(order):
                continue
            if bit:
                waiting.append((level + 1, firsts[order], bounds[order], cells[order]))
                continue
            columns, sums = np.concatenate([columns, firsts[order]]), np.concatenate([sums, bounds[order]])
            order = np.lexsort((columns, -sums))
            order = order[sums[order] > lowest][:k]
            columns, sums = columns[order], sums[order]
            if len(columns) == k:
                floor = max(floor, int(sums[-1]))
        return columns, sums


_ONES = np.array([i.bit_count() for i in range(16)])


def _term_counts(numbers: dict[bytes, int]):
    """(id, words, terms, counts): a text's length in words, and how often it has each numbered term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                ids, texts = batch.column(0).slice(at, 500), batch.column(1).slice(at, 500).to_pylist()
                sizes, terms, counts, ends = [], [], [], [0]
                for text in texts:
                    words = normal_words(text)
                    for word, count in Counter(words).items():
                        if (number := numbers.get(word)) is not None:
                            terms.append(number)
                            counts.append(count)
                    sizes.append(len(words))
                    ends.append(len(terms))
                ends = pa.array(ends, pa.int32())
                lists = (pa.ListArray.from_arrays(ends, pa.array(values, pa.int32())) for values in (terms, counts))
                yield pa.RecordBatch.from_arrays([ids, pa.array(sizes, pa.int64()), *lists], ["id", "words", "terms", "counts"])

    return run


def _rank(queries: list[np.ndarray], weights: np.ndarray, documents: int, words: int, k: int):
    """(query, id, score): the best documents of all that a task reads, for each query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in queries]

        def search(held: list[pa.RecordBatch]) -> None:
            rows = pa.Table.from_batches(held).combine_chunks().sort_by("id")
            ids, sizes = rows["id"].to_numpy(), pc.list_value_length(rows["terms"]).to_numpy()
            columns = np.repeat(np.arange(len(ids)), sizes)
            terms, counts = (pc.list_flatten(rows[name]).to_numpy().astype(np.int64) for name in ("terms", "counts"))
            lengths = 100 - 90 + 90 * rows["words"].to_numpy() * documents // words
            values = weights[terms] * (_UNIT * counts // (1000 * counts + 8 * lengths[columns]))
            some = values > 0
            treap = Treap(terms[some], columns[some], values[some], (len(weights), len(ids)))
            for number, query in enumerate(queries):
                known, scores = best[number]
                found, sums = treap.best(query, k, int(scores[-1]) - 1 if len(scores) == k else 0)
                known, scores = np.concatenate([known, ids[found]]), np.concatenate([scores, sums])
                order = np.lexsort((known, -scores))[:k]
                best[number] = known[order], scores[order]

        held, cells = [], 0
        for batch in batches:
            held.append(batch)
            cells += len(batch["terms"].flatten())
            if cells >= GRID_CELLS:
                search(held)
                held, cells = [], 0
        if held:
            search(held)
        numbers = np.repeat(np.arange(len(queries), dtype=np.int32), [len(ids) for ids, _ in best])
        if len(numbers):
            yield pa.RecordBatch.from_arrays([pa.array(numbers), *(pa.array(np.concatenate(c)) for c in zip(*best))], ["query", "id", "score"])

    return run


def rank_documents(
    documents: DataFrame, queries: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    query_column: str = "item_id", query_text_column: str = "text", *, k: int = 10,
) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` documents that fit each row of ``queries`` best.

    Terms are lower-cased (A-Z) runs of letters, digits and characters beyond
    ASCII.  With N documents that have terms, L terms in all of them, n terms in a
    document and df documents that hold a term tf times, a term of the query
    weighs floor(1000 ln((2N + 2) / (2 df + 1))) and adds that weight times
    10^9 tf // (1000 tf + 8 m), where m = 10 + 90 n N // L.  All but the logarithm
    is exact.  Equal scores are ranked by id; documents without a term of the
    query are not ranked.  Null texts have no terms.  Each row of ``queries`` is
    ranked on its own, repeated ones too.  Ids of documents are unique bigints;
    other columns are ignored.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id IS NOT NULL")
    items = queries.select(F.col(query_column).alias("query_id"), F.col(query_text_column).alias("text")).where("text IS NOT NULL")
    parts = int((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES) + 1
    found = None
    for part in range(parts):
        ranked = _rank_part(texts, items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part), k)
        found = ranked if found is None else found.union(ranked)
    return found


def _rank_part(texts: DataFrame, items: DataFrame, k: int) -> DataFrame:
    spark = texts.sparkSession
    asked = items.collect()
    numbers: dict[bytes, int] = {}
    rows = [np.array(sorted({numbers.setdefault(word, len(numbers)) for word in normal_words(row["text"])}), np.int64) for row in asked]
    counted = stage(texts.mapInArrow(_term_counts(numbers), "id long, words long, terms array<int>, counts array<int>"), "term-counts")
    documents, words = counted.where("words > 0").agg(F.count("*"), F.coalesce(F.sum("words"), F.lit(0))).first()
    holding = np.zeros(len(numbers), np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[row["term"]] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)

    found = counted.where("size(terms) > 0").mapInArrow(_rank(rows, weights, documents, words, k), "query int, id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = spark.createDataFrame([(i, row["query_id"]) for i, row in enumerate(asked)], f"query int, query_id {items.schema['query_id'].dataType.simpleString()}")
    return ranked.join(names, "query").select("query_id", "rank", "id", "score")
