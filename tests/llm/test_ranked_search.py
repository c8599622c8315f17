"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from airfall.llm import jobs, ranked_search
from airfall.llm.ranked_search import Treap, rank_documents

_TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
_LOWER = {c: c + 32 for c in range(65, 91)}


def plain_ranking(documents, queries, k=10):
    terms = {i: Counter(_TERM.findall((text or "").translate(_LOWER))) for i, text in documents}
    sizes = {i: sum(found.values()) for i, found in terms.items()}
    n, total = sum(size > 0 for size in sizes.values()), sum(sizes.values())
    held = Counter(term for found in terms.values() for term in found)
    rows = []
    for query_id, text in queries:
        scores = Counter()
        for term in set(_TERM.findall((text or "").translate(_LOWER))):
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * held[term] + 1)))
            for i, found in terms.items():
                if term in found:
                    m = 100 - 90 + 90 * sizes[i] * n // total
                    scores[i] += weight * (1_000_000_000 * found[term] // (1000 * found[term] + 8 * m))
        best = sorted((-score, i) for i, score in scores.items() if score > 0)[:k]
        rows += [(query_id, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    return sorted(rows)


@pytest.mark.parametrize("floor", [0, 40])
def test_treap_finds_the_largest_sums(floor):
    rng = np.random.default_rng(floor)
    grid = rng.integers(1, 30, (13, 70)) * (rng.random((13, 70)) < 0.4)
    rows, columns = np.nonzero(grid)
    treap = Treap(rows, columns, grid[rows, columns], grid.shape)
    for k in (1, 5, 100):
        own = rng.choice(13, 6, replace=False)
        sums = grid[own].sum(axis=0)
        expected = [i for i in np.lexsort((np.arange(70), -sums)) if sums[i] > floor][:k]
        found, values = treap.best(own, k, floor)
        assert found.tolist() == expected and values.tolist() == sums[expected].tolist()


@pytest.mark.parametrize("grid_cells", [4_000_000, 150])
def test_odd_rows_ties_and_copies(spark, monkeypatch, grid_cells):
    monkeypatch.setattr(ranked_search, "GRID_CELLS", grid_cells)
    rng = random.Random(4)
    words = ["Ab", "cd", "éf", "x1", "the", "日本", "g", "h", "i", "j2"]
    texts = [rng.choice([" ", "-", "\n"]).join(rng.choices(words, range(1, 11), k=rng.randint(0, 25))) for _ in range(300)]
    texts += [texts[7]] * 30 + [None, "", "...", "the " * 50_000]
    documents = list(enumerate(texts))
    rng.shuffle(documents)
    queries = [(1, "ab AB cd"), (2, None), (3, ""), (4, "unseen"), (5, "the g h i, j2!"), (5, "éf x1"), (None, "日本"), (7, texts[7])]
    table = spark.createDataFrame([(i, t, 5, "x") for i, t in documents], "doc_id long, text string, words int, query string")
    asked = spark.createDataFrame(queries, "item_id long, text string")
    key = lambda row: (row[0] is None, *(x or 0 for x in row))
    found = rank_documents(table, asked).collect()
    assert sorted(map(tuple, found), key=key) == sorted(
        (row for query in queries for row in plain_ranking(documents, [query])), key=key
    )
    assert rank_documents(table.limit(0), asked).count() == rank_documents(table, asked.limit(0)).count() == 0


def test_query_texts_are_searched_in_parts(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "PART_BYTES", 20)
    documents, queries = [(i, f"w{i % 7} w{i % 5} common") for i in range(60)], [(i, f"w{i} common other words") for i in range(8)]
    found = rank_documents(spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(queries, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == plain_ranking(documents, queries)


def test_whole_table(spark, sf001):
    documents, queries = (spark.read.parquet(f"{sf001}/{name}.parquet").select(i, "text").collect() for name, i in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert sorted(map(tuple, jobs.benchmark_search(spark, sf001).collect())) == plain_ranking(documents, queries)
