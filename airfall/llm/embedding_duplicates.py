"""Near-duplicate embeddings by random-hyperplane hashing and exact cosine.

In each of several tables a vector's key is the sign pattern of its projections
on random directions.  Vectors that share a key are compared exactly, in double
precision.  Equal vectors are folded into one first, with their number.

A bucket is compared as a matrix product inside one task.  A large bucket is cut
into blocks, and each pair of blocks is a task of its own.  Tasks return one row
per vector: how many links it has there, and a neighbour that keeps its cluster
connected.  A pair that shares keys in several tables counts only in the first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airfall.llm.batches import group_starts, whole_groups
from airfall.llm.components import connected_components
from airfall.session import stage

#: Vectors of one block of a bucket.
BLOCK_VECTORS = 1024
_BUCKET = ["label_key", "dimension", "table", "code", "low", "high"]


def hash_size(largest: int, threshold: float, missed: float) -> tuple[int, int]:
    """(bits of a key, tables) for labels of up to ``largest`` vectors.

    Keys grow with the label, so that buckets do not.  The number of tables keeps
    the chance that a pair at the threshold shares no key.
    """
    bits = min(max(8, (largest // BLOCK_VECTORS).bit_length()), 30)
    same_key = (1 - math.acos(min(threshold, 1)) / math.pi) ** bits
    return bits, 1 if same_key == 1 else math.ceil(math.log(missed) / math.log(1 - same_key))


def _hash(tables: int, bits: int, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["dimension"].to_numpy()
            codes = np.zeros((len(lengths), tables), np.int32)
            for n in np.unique(lengths):
                own = np.flatnonzero(lengths == n)
                vectors = pc.list_flatten(batch["vector"].take(pa.array(own))).to_numpy(zero_copy_only=False).reshape(-1, n)
                planes = np.random.default_rng([seed, n]).standard_normal((n, tables * bits))
                signs = (vectors.astype(np.float64) @ planes > 0).reshape(-1, tables, bits)
                codes[own] = signs @ (1 << np.arange(bits))
            codes = pa.FixedSizeListArray.from_arrays(codes.ravel(), tables).cast(pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, codes], [*batch.schema.names, "codes"])

    return run


def _bucket_links(bucket: dict[str, np.ndarray], table: int, within: bool, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Per vector of one bucket: its links found here first, and an id that its cluster shares."""
    vectors, codes, ids, copies = (bucket[c] for c in ("vector", "codes", "id", "copies"))
    # scaled by the largest component first, as squares of extreme values leave the range of doubles
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    first, second = (np.flatnonzero(bucket["side"] == side) for side in (0, 1))
    if within:
        second = first
    links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
    similar = vectors[first] @ vectors[second].T >= threshold
    if within:
        similar = np.triu(similar, 1)
    for row in np.flatnonzero(similar.any(axis=1)):
        i, near = first[row], second[similar[row]]
        near = near[~(codes[near, :table] == codes[i, :table]).any(axis=1)]
        links[i] += copies[near].sum()
        links[near] += copies[i]
        for other in np.unique(root[near]):
            root[root == other] = root[i]
    return links, ids[root]


def _links(threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, _BUCKET):
            rows = rows.combine_chunks()
            columns = {c: rows[c].to_numpy() for c in ("id", "copies", "side", "table", "low", "high", "dimension")}
            codes = pc.list_flatten(rows["codes"]).to_numpy().reshape(len(rows), -1)
            values = pc.list_flatten(rows["vector"]).to_numpy().astype(np.float64)
            at = np.concatenate([[0], np.cumsum(columns["dimension"])])
            bounds = [*group_starts(rows, _BUCKET), len(rows)]
            ids, links, shared = [], [], []
            for a, b in zip(bounds[:-1], bounds[1:]):
                if b - a > 1:
                    bucket = {c: columns[c][a:b] for c in ("id", "copies", "side")}
                    bucket |= {"codes": codes[a:b], "vector": values[at[a] : at[b]].reshape(b - a, -1)}
                    counts, roots = _bucket_links(bucket, columns["table"][a], columns["low"][a] == columns["high"][a], threshold)
                    found = counts > 0
                    ids.append(bucket["id"][found])
                    links.append(counts[found])
                    shared.append(roots[found])
            if ids:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (ids, links, shared)], ["id", "links", "shared"])

    return run


def near_duplicate_embeddings(
    embeddings: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label", *,
    threshold: float = 0.98, missed: float = 1e-6, seed: int = 7,
) -> DataFrame:
    """(id, n_links, component_id, kept) for every vector.

    Two vectors are linked when their labels are equal and their cosine is at
    least ``threshold``.  ``n_links`` counts a vector's direct links,
    ``component_id`` is the smallest id reachable by links, itself included, and
    ``kept`` marks that vector.  Vectors that are null, empty, zero or hold a
    null or non-finite component, vectors of unequal length, and rows without a
    label are linked with nothing.  Ids are unique bigints; other columns are
    ignored.  A pair at the threshold is missed with probability ``missed`` at
    most, and none is reported below it.
    """
    rows = embeddings.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"),
        F.xxhash64(F.col(label_column).cast("string")).alias("label_key"), F.col(label_column).isNotNull().alias("labelled"),
    )
    usable = rows.where("labelled AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf')) AND exists(vector, x -> x <> 0)")
    largest = usable.groupBy("label_key").count().agg(F.max("count")).first()[0] or 0
    bits, tables = hash_size(largest, threshold, missed)
    same = ["label_key", "vector"]
    classes = usable.groupBy(*same).agg(F.min("id").alias("id"), F.count("*").alias("copies")).withColumn("dimension", F.size("vector"))
    hashed = stage(
        classes.mapInArrow(_hash(tables, bits, seed), "label_key long, vector array<double>, id long, copies long, dimension int, codes array<int>"),
        "hashed-vectors",
    )
    members = usable.join(hashed.select(*same, F.col("id").alias("representative"), "copies"), same).select("id", "representative", "copies")
    members = stage(members, "vector-copies")

    bucket = ["label_key", "dimension", "table", "code"]
    keyed = hashed.select("*", F.posexplode("codes").alias("table", "code"))
    large = keyed.groupBy(*bucket).count().where(F.col("count") > 1)
    placed = (
        keyed.join(large, bucket)
        .withColumn("blocks", F.ceil(F.col("count") / F.lit(BLOCK_VECTORS)).cast("int"))
        .withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
        .withColumn("side", (F.col("block") > F.col("other")).cast("int"))
        .select(*_BUCKET, "side", "id", "copies", "codes", "vector")
    )
    found = stage(
        placed.repartition(*_BUCKET).sortWithinPartitions(*_BUCKET).mapInArrow(_links(threshold), "id long, links long, shared long"),
        "vector-links",
    )
    edges = found.select(F.col("id").alias("a"), F.col("shared").alias("b")).union(members.where("id <> representative").select("id", "representative"))
    groups = connected_components(edges)
    others = found.groupBy(F.col("id").alias("representative")).agg(F.sum("links").alias("links"))
    counted = members.join(others, "representative", "left").select("id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    component = F.coalesce("component", "id")
    return rows.select("id").join(counted, "id", "left").join(groups, "id", "left").select(
        "id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        component.alias("component_id"), (component == F.col("id")).alias("kept"),
    )
