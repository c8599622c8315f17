"""Benchmark hits against a plain search for every window in every document."""

from __future__ import annotations

import hashlib
import random
import re

from airfall.llm import decontamination, jobs

_WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words_of(text):
    return _WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def plain_hits(documents, items, window=10):
    rows = []
    for doc_id, text in documents:
        words, hit, found = words_of(text), set(), set()
        for item_id, item in items:
            own = words_of(item)
            keys = {tuple(own[i : i + window]) for i in range(max(len(own) - window, 0) + 1)} if own else set()
            for key in keys:
                for at in range(len(words) - len(key) + 1):
                    if tuple(words[at : at + len(key)]) == key:
                        hit |= set(range(at, at + len(key)))
                        found |= {str(item_id)} if item_id is not None else set()
        rows.append((doc_id, len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)))
    return sorted(rows)


def test_registered_job_on_odd_rows(spark, scratch, monkeypatch):
    rng = random.Random(8)
    some = lambda n: " ".join(rng.choices(["One", "two", "drei", "é", "5", "日本"], k=n))
    items = [(1, some(30)), (2, some(12)), (2, some(11)), (10, "zwei, DREI"), (None, some(14)), (4, None), (5, ""), (6, "..."), (7, some(10)), (7, some(10))]
    texts = [some(60), f"{some(9)} {items[0][1][20:]} x", items[1][1].upper().replace(" ", " - "), None, "", "zwei drei", "a zwei-drei b", items[4][1], some(20_000), f"{items[0][1]} {items[8][1]}"]
    spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, item string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    expected = plain_hits(list(enumerate(texts)), items)
    assert any(row[-1] for row in expected) and not all(row[-1] for row in expected)
    assert sorted(tuple(r)[:6] for r in jobs.benchmark_contamination(spark, scratch).collect()) == expected
    monkeypatch.setattr(decontamination, "PART_BYTES", 100)
    assert sorted(tuple(r)[:6] for r in jobs.benchmark_contamination(spark, scratch).collect()) == expected


def test_no_benchmark_and_no_documents(spark):
    documents, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert [len(r["hits"]) for r in decontamination.benchmark_hits(documents, items.limit(0)).collect()] == [0]
    assert decontamination.benchmark_hits(documents.limit(0), items).count() == 0
