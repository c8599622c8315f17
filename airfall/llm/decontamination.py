"""Benchmark passages inside documents, found with one Aho-Corasick automaton.

Benchmark texts are normalised to lower-case words, which are numbered, and cut
into windows of consecutive words.  All windows go into one automaton over word
numbers, which reads every document once.  Matches are mapped back to character
offsets of the original text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airfall.llm.batches import keep_texts

_SEPARATORS = bytes(c for c in range(128) if not (48 <= c <= 57 or 65 <= c <= 90 or 97 <= c <= 122))
_NORMAL = bytes(32 if c in _SEPARATORS else c + 32 if 65 <= c <= 90 else c for c in range(256))
_WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
#: Benchmark texts that one automaton holds, in about 50 times the memory; a larger benchmark takes one pass for each such part.
PART_BYTES = 8_000_000


def normal_words(text: str | None) -> list[bytes]:
    """Lower-cased (A-Z) runs of letters, digits and characters beyond ASCII."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_NORMAL).split()


class WindowIndex:
    """Benchmark windows as an automaton over word numbers, with (number of words, item ids) per window.

    It is sent as its texts and built once in each worker process.
    """

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        self._items, self._window = items, window
        self._numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = defaultdict(set)
        for item_id, text in items:
            words = [self._numbers.setdefault(word, len(self._numbers) + 1) for word in normal_words(text)]
            for i in range(max(len(words) - window, 0) + 1 if words else 0):
                owners[tuple(words[i : i + window])] |= {item_id} - {None}
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for key, ids in owners.items():
            self._automaton.add_word(key, (len(key), frozenset(ids)))
        if owners:
            self._automaton.make_automaton()

    def __reduce__(self):
        return WindowIndex, (self._items, self._window)

    def hit_words(self, words: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """Numbers of the words inside any window, and the items whose windows occur."""
        found: set[str] = set()
        if not words or not self._numbers:
            return np.empty(0, np.int64), found
        edges = None
        for last, (count, ids) in self._automaton.iter(tuple(map(self._numbers.get, words, repeat(0)))):
            if edges is None:
                edges = np.zeros(len(words) + 1, np.int64)
            edges[last + 1 - count] += 1
            edges[last + 1] -= 1
            found |= ids
        return (np.empty(0, np.int64) if edges is None else np.flatnonzero(np.cumsum(edges[:-1]))), found


def character_spans(text: str, words: np.ndarray) -> list[tuple[int, int]]:
    """Offsets (begin, end) in the original text of each run of the given word numbers."""
    if not len(words):
        return []
    places = [m.span() for m in _WORD.finditer(text)]
    runs = np.split(words, np.flatnonzero(np.diff(words) > 1) + 1)
    return [(places[run[0]][0], places[run[-1]][1]) for run in runs]


def _scan(index: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = index.value
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = normal_words(text)
                hits, found = windows.hit_words(words)
                spans = [{"begin": a, "end": b} for a, b in character_spans(text, hits)] if len(hits) else []
                rows.append((doc_id, len(words), hits.tolist(), sorted(found), spans))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _ARROW)], ["id", "n_words", "hits", "items", "spans"])

    return run


_ARROW = (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.string()), pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())])))


def _indexes(benchmark: DataFrame, item_column: str, item_text_column: str, window: int) -> list[Broadcast]:
    """The benchmark's windows in parts of bounded size."""
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), F.col(item_text_column).alias("text")).where("text IS NOT NULL")
    parts = int((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES) + 1
    own = ([tuple(r) for r in items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()] for part in range(parts))
    return [benchmark.sparkSession.sparkContext.broadcast(WindowIndex(texts, window)) for texts in own]


def keep_uncontaminated(
    documents: DataFrame, benchmark: DataFrame, text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text", *, window: int = 10,
) -> DataFrame:
    """``documents``, with all columns, that hold no ``window`` of a benchmark text; see ``benchmark_hits``."""
    for index in _indexes(benchmark, item_column, item_text_column, window):
        documents = keep_texts(documents, text_column, _scan(index), lambda found: pc.equal(pc.list_value_length(found["hits"]), 0))
    return documents


def benchmark_hits(
    documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    item_column: str = "item_id", item_text_column: str = "text", *, window: int = 10,
) -> DataFrame:
    """Per document: id, n_words, hits (word numbers), items (item ids as strings) and spans.

    A word is hit when it lies inside any occurrence of ``window`` consecutive
    words of a benchmark text; a shorter text is one window.  ``spans`` are the
    hit runs as character offsets of the original text.  Null and empty texts
    have no words, and items without words match nothing.  Words of an item
    without an id are hit, but the item is not listed.  Other columns are ignored.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    schema = "id long, n_words long, hits array<long>, items array<string>, spans array<struct<begin: long, end: long>>"
    scanned = [texts.mapInArrow(_scan(index), schema) for index in _indexes(benchmark, item_column, item_text_column, window)]
    found = reduce(DataFrame.union, scanned)
    if len(scanned) == 1:
        return found
    return found.groupBy("id").agg(
        F.first("n_words").alias("n_words"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("hits")))).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("spans")))).alias("spans"),
    )

