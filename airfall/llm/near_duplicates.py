"""Near-duplicate documents by circulant MinHash and exact Jaccard similarity.

Two permutations give a whole signature: the first scatters the shingle hashes,
the second, circularly shifted by k places, orders them for coordinate k.
Signatures are cut into bands; documents that agree on a band are candidates.
Candidates are gathered by connected groups and compared exactly on their full
shingle sets.

Copies with equal sets are folded into one representative first.  A large
candidate group is split into blocks of bounded size, and each pair of blocks is
compared in a task of its own, so no task holds an unbounded group and no pair
of documents becomes a row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airfall.llm.components import connected_components
from airfall.llm.shingles import mix, shingle_hashes, utf8_slices, word_hashes
from airfall.session import stage

_SECOND_FACTORS = (0x85EBCA6B, 0xC2B2AE35)
#: Shingles of one block of a candidate group: 32 MB of hashes.
BLOCK_SHINGLES = 4_000_000


def signatures(hashes: np.ndarray, begins: np.ndarray, size: int) -> np.ndarray:
    """(texts, size) signature coordinates; texts without shingles get zeros."""
    filled = np.diff(begins) > 0
    out = np.zeros((len(filled), size), np.uint32)
    if not filled.any():
        return out
    scattered = (mix(hashes) >> np.uint64(32)).astype(np.uint32)
    first, second = _SECOND_FACTORS
    shifted = scattered * np.uint32(first)
    for k in range(size):
        # (x + k) * first, then the rest of the second permutation
        order = shifted + np.uint32(k * first & 0xFFFFFFFF)
        order ^= order >> np.uint32(15)
        order *= np.uint32(second)
        out[filled, k] = np.minimum.reduceat(order, begins[:-1][filled])
    return out


def _sketch(width: int, bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        band_salts = mix(np.arange(1, bands + 1, dtype=np.uint64))
        factors = mix(np.arange(101, rows + 101, dtype=np.uint64)) | np.uint64(1)
        for batch in batches:
            for first, data, offsets in utf8_slices(batch.column(1)):
                hashes, begins = shingle_hashes(*word_hashes(data, offsets), width)
                coordinates = signatures(hashes, begins, bands * rows).reshape(-1, bands, rows)
                keys = mix((coordinates.astype(np.uint64) * factors).sum(2, dtype=np.uint64) + band_salts)
                sets = [np.unique(hashes[a:b]) for a, b in zip(begins[:-1], begins[1:])]
                prints = [(int(s.sum(dtype=np.uint64)), int(mix(s).sum(dtype=np.uint64))) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(sets)),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(np.array(prints, np.uint64)[:, 0].view(np.int64)),
                        pa.array(np.array(prints, np.uint64)[:, 1].view(np.int64)),
                        pa.FixedSizeListArray.from_arrays(keys.view(np.int64).ravel(), bands).cast(pa.list_(pa.int64())),
                    ],
                    ["id", "n_shingles", "print_a", "print_b", "bands"],
                )

    return run


def linked_sets(ids: np.ndarray, sets: list[np.ndarray], percent: int, split: int) -> list[tuple[int, int]]:
    """Edges that connect the sets just as all links between them would.

    Links have 100 * |intersection| >= percent * |union|.  One query finds the
    overlaps of a set with all others through an inverted index.  After the
    first sets have been queried, only those outside the largest cluster still
    need a query, so thousands of near copies cost a few queries, not pairs.
    With ``split`` > 0 the sets before and after that index are two blocks whose
    own links are found elsewhere; links within them may be repeated here.
    """
    sizes = np.array([len(s) for s in sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    tokens = np.concatenate(sets)
    order = np.argsort(tokens, kind="stable")
    tokens, owners = tokens[order], owners[order]
    root = np.arange(len(sets))
    edges = []

    def query(i: int) -> None:
        lows, highs = np.searchsorted(tokens, sets[i]), np.searchsorted(tokens, sets[i], "right")
        counts = highs - lows
        at = np.repeat(lows - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())
        shared = np.bincount(owners[at], minlength=len(sets))
        for j in np.flatnonzero((100 * shared >= percent * (sizes + sizes[i] - shared)) & (root != root[i])):
            if root[j] != root[i]:
                root[root == root[j]] = root[i]
                edges.append((int(ids[i]), int(ids[j])))

    asked = np.zeros(len(sets), bool)
    for i in dict.fromkeys([0, split, len(sets) // 2, len(sets) - 1]):
        query(i)
        asked[i] = True
    outside = root != np.bincount(root).argmax()
    for i in np.flatnonzero(outside & ~asked):
        query(i)
    return edges


def _verify(width: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("side", "ascending"), ("id", "ascending")])
        sets = []
        for _, data, offsets in utf8_slices(table["text"]):
            hashes, begins = shingle_hashes(*word_hashes(data, offsets), width)
            sets += [np.unique(hashes[a:b]) for a, b in zip(begins[:-1], begins[1:])]
        split = int(np.count_nonzero(table["side"].to_numpy() == 0)) % len(sets)
        edges = linked_sets(table["id"].to_numpy(), sets, percent, split)
        return pa.table({"a": pa.array([a for a, _ in edges], pa.int64()), "b": pa.array([b for _, b in edges], pa.int64())})

    return run


def near_duplicates(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", *,
    width: int = 5, percent: int = 80, bands: int = 20, rows: int = 5,
) -> DataFrame:
    """(id, n_shingles, component_id, kept) for every document.

    Documents are linked when the Jaccard similarity of their distinct
    ``width``-word shingles is at least ``percent`` / 100.  ``component_id`` is
    the smallest id reachable by links, itself included, and ``kept`` marks that
    document.  Null, empty and blank texts have no shingles and stay alone; a
    text of fewer than ``width`` words is one shingle.  Ids are unique bigints;
    other columns are ignored.  With the default bands a pair at the threshold
    of 0.8 is missed with probability 0.0004, one at 0.85 with 0.00001.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    schema = "id long, n_shingles long, print_a long, print_b long, bands array<long>"
    sketches = stage(texts.mapInArrow(_sketch(width, bands, rows), schema), "sketches")

    filled = sketches.where("n_shingles > 0")
    same_set = ["n_shingles", "print_a", "print_b"]
    classes = stage(filled.groupBy(*same_set).agg(F.min("id").alias("representative")), "classes")
    members = filled.select("id", *same_set).join(classes, same_set).where("id <> representative")

    representatives = filled.join(classes.select(F.col("representative").alias("id")), "id", "left_semi")
    keyed = representatives.select("id", F.explode("bands").alias("band"))
    hubs = keyed.groupBy("band").agg(F.min("id").alias("hub"), F.count("*").alias("n")).where("n > 1")
    candidates = keyed.join(hubs, "band").select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct()
    groups = stage(connected_components(candidates), "groups")

    sized = groups.join(sketches.select("id", "n_shingles"), "id")
    totals = sized.groupBy("component").agg(F.sum("n_shingles").alias("total"))
    blocks = F.ceil(F.col("total") / F.lit(BLOCK_SHINGLES)).cast("int")
    placed = (
        groups.join(totals, "component")
        .withColumn("blocks", blocks)
        .withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
        # one block meets itself; of several, each meets every other, which covers its own pairs too
        .withColumn("other", F.explode(F.expr("CASE WHEN blocks = 1 THEN array(0) ELSE array_except(sequence(0, blocks - 1), array(block)) END")))
        .select(
            "id", "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
            (F.col("block") > F.col("other")).cast("int").alias("side"),
        )
    )
    links = (
        placed.join(texts, "id")
        .groupBy("component", "low", "high")
        .applyInArrow(_verify(width, percent), "a long, b long")
    )
    edges = stage(links.union(members.select(F.col("id"), F.col("representative"))), "links")
    found = connected_components(edges)
    component = F.coalesce("component", "id")
    return sketches.select("id", "n_shingles").join(found, "id", "left").select(
        "id", "n_shingles", component.alias("component_id"), (component == F.col("id")).alias("kept")
    )
