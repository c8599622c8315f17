"""Fill-in-the-middle texts against a plain Python version."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from airfall.llm import jobs
from airfall.llm.fill_in_middle import fill_in_middle, restore_texts


def plain_transform(doc_id, text, share=100, spm_share=50):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    a, b, c, d = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    first, second = sorted((a % (len(lines) + 1), b % (len(lines) + 1)))
    if not text or re.search("<[PSM]>", text) or c % 100 >= share:
        return len(lines), "plain", None, None, text
    prefix, middle, suffix = ("".join(x) for x in (lines[:first], lines[first:second], lines[second:]))
    if d % 100 < spm_share:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("share, spm_share", [(100, 50), (40, 100), (0, 0)])
def test_every_text_is_rearranged_and_restored(spark, share, spm_share):
    rng = random.Random(9)
    texts = ["".join(rng.choices(["a", "é", "日本", "\n", "\n\n", " <", "P>", "\r\n", "😀"], k=rng.randint(0, 30))) for _ in range(400)]
    texts += [None, "", "\n", "\n\n\n", "x", "a<P>b\nc", "<M>", "long line " * 60_000, "line\n" * 100_000]
    rows = list(enumerate(texts)) + [(5, texts[5]), (None, "a\nb")]
    table = spark.createDataFrame([(i, t, "id") for i, t in rows], "doc_id long, text string, output string")
    found = restore_texts(fill_in_middle(table, share=share, spm_share=spm_share)).collect()
    expected = [(i, *plain_transform("" if i is None else i, t, share, spm_share), t or "") for i, t in rows]
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert restore_texts(fill_in_middle(empty)).count() == 0


def test_markers_that_could_be_confused_are_refused(spark):
    with pytest.raises(ValueError, match="markers"):
        fill_in_middle(spark.createDataFrame([], "doc_id long, text string"), markers=("<a<", "<b", "<c"))


def test_whole_table(spark, sf0001):
    documents = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    digest = lambda text: hashlib.sha256((text or "").encode()).hexdigest()
    expected = {(i, *(found := plain_transform(i, text))[:4], digest(found[4]), digest(text)) for i, text in documents.items()}
    found = jobs.middle_filling_texts(spark, sf0001)
    assert {tuple(r) for r in found.collect()} == expected
    assert found.where(F.col("form") != "plain").count() > 0
