"""Nearest neighbours against comparing everything with everything."""

from __future__ import annotations

import numpy as np

from airfall.llm import jobs, nearest_neighbours as search


def exact(rows, queries, k):
    usable = {i: np.array(v, float) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    near = lambda q: sorted((float(np.sqrt(((v - usable[q]) ** 2).sum())), i) for i, v in usable.items() if i != q and len(v) == len(usable[q]))
    return {q: near(q)[:k] for q in queries if q in usable}


def test_chi_square_quantile():
    assert abs(search.chi_square_quantile(0.95, 8) - 15.507) < 0.001


def test_odd_rows_ties_and_copies(spark):
    rng = np.random.default_rng(1)
    vectors = [rng.standard_normal(6).tolist() for _ in range(60)]
    vectors += [vectors[3]] * 40 + [[0.0] * 6, None, [float("nan")] * 6, [float("inf")] + [1.0] * 5, [1.0, None], [], [1.0, 2.0], [1.0, 3.0]]
    rows = [(i, v) for i, v in enumerate(vectors)] + [(None, vectors[0])]
    table = spark.createDataFrame([(i, v, 1, 2) for i, v in rows], "vec_id long, embedding array<double>, cell int, id int")
    got = {}
    for r in search.nearest_neighbours(table, table.where("vec_id % 3 = 0"), k=5, certainty=0.999999).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], round(r["distance"], 9), r["id"]))
    expected = exact(rows, range(0, len(vectors), 3), 5)
    assert {q: sorted(found) for q, found in got.items()} == {q: [(n, round(d, 9), i) for n, (d, i) in enumerate(near, 1)] for q, near in expected.items() if near}
    assert search.nearest_neighbours(table.limit(0), table).count() == search.nearest_neighbours(table, table.limit(0)).count() == 0


def test_many_cells_and_parts_keep_the_recall(spark, monkeypatch):
    monkeypatch.setattr(search, "CELL_VECTORS", 100)
    rng = np.random.default_rng(2)
    # made-up groups of vectors; one group holds a third of them
    centres = rng.standard_normal((20, 24)) * 2
    vectors = [(centres[0 if i % 3 == 0 else i % 20] + 0.3 * rng.standard_normal(24)).astype(np.float32).tolist() for i in range(3000)]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    found = search.nearest_neighbours(table, table.where("vec_id % 50 = 0")).collect()
    expected = exact(list(enumerate(vectors)), range(0, 3000, 50), 10)
    assert len(found) == 600
    right = sum(r["id"] in {i for _, i in expected[r["query_id"]]} for r in found)
    assert right >= 0.93 * len(found)


def test_recall_on_the_whole_table(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").select("vec_id", "embedding").collect()]
    expected = exact(rows, [i for i, _ in rows if i % 100 == 0], 10)
    found = jobs.nearest_vectors(spark, sf001).collect()
    assert {r["query_id"] for r in found} == set(expected)
    assert sum(r["vec_id"] in {i for _, i in expected[r["query_id"]]} for r in found) >= 0.93 * sum(map(len, expected.values()))
