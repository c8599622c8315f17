"""Approximate nearest neighbours: stable projections, kd-trees and a chi-square stopping test.

Vectors are projected on a few random directions.  A squared distance after
projection is the squared distance before it times a chi-square variable, so the
projected distance says how likely a vector is among the nearest.  A coarse
kd-tree over the projections, fitted on a sample, deals all vectors to cells.
Within a cell a finer kd-tree yields vectors by projected distance.  Their true
distances are taken until the next one can hardly be near enough.

A query searches its own cell first.  The distance found there bounds the search,
and the same test leaves few other cells to visit.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airfall.llm.batches import group_starts
from airfall.session import stage

#: Vectors of one cell; a cell with more (many alike) is cut into parts of this size.
CELL_VECTORS = 8192
#: Cells at most, and sampled vectors for each, from which the coarse tree is fitted.
MOST_CELLS, SAMPLE_PER_CELL = 4096, 64
_LEAF_VECTORS = 32
_GROUP = ["dimension", "cell", "part"]


def chi_square_quantile(share: float, degrees: int) -> float:
    """The value that a chi-square variable with an even number of ``degrees`` stays below with chance ``share``."""
    above = lambda x: math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(degrees // 2))
    low, high = 0.0, 1e4
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if above(middle) > 1 - share else (low, middle)
    return high


def project(vectors: np.ndarray, directions: int, seed: int) -> np.ndarray:
    """Coordinates of the rows on random directions, drawn anew for each length of vector."""
    n = vectors.shape[1]
    return vectors @ np.random.default_rng([seed, n]).standard_normal((n, directions))


class Cells:
    """A complete kd-tree whose leaves are numbered cells with axis-parallel borders."""

    def __init__(self, sample: np.ndarray, depth: int):
        self.depth, directions = depth, sample.shape[1]
        self.axis, self.border = np.zeros(2**depth, np.int64), np.zeros(2**depth)
        boxes = np.empty((2 ** (depth + 1), 2, directions))
        boxes[1] = [[-np.inf] * directions, [np.inf] * directions]
        members = {1: sample}
        for node in range(1, 2**depth):
            own = members.pop(node)
            if len(own):
                self.axis[node] = axis = int(np.ptp(own, axis=0).argmax())
                self.border[node] = np.median(own[:, axis])
            axis, border = self.axis[node], self.border[node]
            right = own[:, axis] > border
            members[2 * node], members[2 * node + 1] = own[~right], own[right]
            boxes[2 * node], boxes[2 * node + 1] = boxes[node], boxes[node]
            boxes[2 * node, 1, axis] = min(border, boxes[node, 1, axis])
            boxes[2 * node + 1, 0, axis] = max(border, boxes[node, 0, axis])
        self.lower, self.upper = boxes[2**depth :].transpose(1, 0, 2)

    def of(self, places: np.ndarray) -> np.ndarray:
        """The cell of each row of projected coordinates."""
        node = np.ones(len(places), np.int64)
        for _ in range(self.depth):
            node = 2 * node + (places[np.arange(len(places)), self.axis[node]] > self.border[node])
        return node - 2**self.depth


def squared_gaps(place: np.ndarray, lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squared distance of a point to each box."""
    return (np.maximum(0, np.maximum(lower - place, place - upper)) ** 2).sum(axis=1)


class Tree:
    """Vectors of a cell in the leaves of a kd-tree over their projections."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, places: np.ndarray):
        leaves, todo = [], [np.arange(len(ids))]
        while todo:
            own = todo.pop()
            spread = np.ptp(places[own], axis=0)
            if len(own) <= _LEAF_VECTORS or not spread.any():
                leaves.append(own)
                continue
            values = places[own, spread.argmax()]
            half = np.argpartition(values, len(own) // 2)
            todo += [own[half[: len(own) // 2]], own[half[len(own) // 2 :]]]
        order = np.concatenate(leaves)
        self.ids, self.vectors = ids[order], vectors[order]
        sizes = np.array([len(leaf) for leaf in leaves])
        self.ends = np.cumsum(sizes)
        self.begins = self.ends - sizes
        self.lower = np.minimum.reduceat(places[order], self.begins)
        self.upper = np.maximum.reduceat(places[order], self.begins)

    def nearest(self, vector: np.ndarray, place: np.ndarray, k: int, bound: float, quantile: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``k`` nearest vectors found, none much beyond ``bound``; ties by id."""
        gaps = squared_gaps(place, self.lower, self.upper)
        order = np.argsort(gaps, kind="stable")
        gaps = gaps[order]
        ids, distances = np.empty(0, np.int64), np.empty(0)
        at, step = 0, 2 + k // _LEAF_VECTORS
        while at < len(order):
            end = min(at + step, int(np.searchsorted(gaps, quantile * bound**2, "right")))
            if end <= at:
                break
            rows = np.concatenate([np.arange(self.begins[leaf], self.ends[leaf]) for leaf in order[at:end]])
            ids = np.concatenate([ids, self.ids[rows]])
            distances = np.concatenate([distances, np.sqrt(((self.vectors[rows] - vector) ** 2).sum(axis=1))])
            best = np.lexsort((ids, distances))[:k]
            ids, distances = ids[best], distances[best]
            if len(ids) == k:
                bound = min(bound, distances[-1])
            at, step = end, 2 * step
        return ids, distances


def _matrix(vectors: pa.Array, n: int) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, n)


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, vectors) for each length of vector in the batch."""
    lengths = batch["dimension"].to_numpy()
    for n in np.unique(lengths):
        rows = np.flatnonzero(lengths == n)
        yield rows, _matrix(batch["vector"].take(pa.array(rows)), n)


def _places(directions: int, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, vectors in _by_length(batch):
                yield pa.RecordBatch.from_arrays([pa.array(list(project(vectors, directions, seed)), pa.list_(pa.float64()))], ["place"])

    return run


def _with_cells(cells: Cells, directions: int, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.zeros(len(batch), np.int32)
            for rows, vectors in _by_length(batch):
                found[rows] = cells.of(project(vectors, directions, seed))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], [*batch.schema.names, "cell"])

    return run


def _cells_in_reach(cells: Cells, directions: int, seed: int, quantile: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds, reach = batch["bound"].to_numpy(), [None] * len(batch)
            for rows, vectors in _by_length(batch):
                for row, place in zip(rows, project(vectors, directions, seed)):
                    reach[row] = np.flatnonzero(squared_gaps(place, cells.lower, cells.upper) <= quantile * bounds[row] ** 2)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(reach, pa.list_(pa.int32()))], [*batch.schema.names, "cells"])

    return run


def _search(k: int, directions: int, seed: int, quantile: float):
    """Nearest vectors within each group; the partition is sorted so that a group's vectors come before its queries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held, tree = None, [], None
        for batch in batches:
            starts = [*group_starts(pa.Table.from_batches([batch]), [*_GROUP, "is_query"]), len(batch)]
            found = []
            for a, b in zip(starts[:-1], starts[1:]):
                rows = batch.slice(a, b - a)
                here = tuple(rows[name][0].as_py() for name in _GROUP)
                ids, vectors = rows["id"].to_numpy(), _matrix(rows["vector"], here[0])
                if here != group:
                    group, held, tree = here, [], None
                if not rows["is_query"][0].as_py():
                    held.append((ids, vectors))
                    continue
                if tree is None and held:
                    all_vectors = np.concatenate([v for _, v in held])
                    tree = Tree(np.concatenate([i for i, _ in held]), all_vectors, project(all_vectors, directions, seed))
                    held = []
                if tree is not None:
                    for query, vector, place, bound in zip(ids, vectors, project(vectors, directions, seed), rows["bound"].to_numpy()):
                        near, distances = tree.nearest(vector, place, k, bound, quantile)
                        found.append((np.full(len(near), query), near, distances))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["first", "neighbour", "distance"])

    return run


def nearest_neighbours(
    embeddings: DataFrame, queries: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", *,
    k: int = 10, directions: int = 8, certainty: float = 0.95, seed: int = 11,
) -> DataFrame:
    """(query_id, rank, id, distance): the ``k`` nearest rows of ``embeddings`` found for each row of ``queries``.

    Distance is Euclidean, in double precision; equal distances are ranked by id,
    and a row is no neighbour of its own id.  Each true neighbour is found with a
    chance of at least ``certainty``.  Null ids, and vectors that are null, empty,
    zero or hold a null or non-finite component, take no part.  Vectors of another
    length than the query's are no neighbours.  Ids are unique bigints; other
    columns are ignored.  ``directions`` is even.
    """
    def usable(table: DataFrame) -> DataFrame:
        rows = table.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
        real = "id IS NOT NULL AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf')) AND exists(vector, x -> x <> 0)"
        return rows.where(real).withColumn("dimension", F.size("vector"))

    # of equal vectors only the first ids can be among the nearest, whatever the query
    copies = Window.partitionBy("vector").orderBy("id")
    vectors = stage(usable(embeddings).withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy"), "search-vectors")
    asked = stage(usable(queries), "search-queries")
    firsts = asked.groupBy("vector").agg(F.min("id").alias("first"))
    members = asked.join(firsts, "vector").select("id", "first")
    asked = firsts.select(F.col("first").alias("id"), "vector", F.size("vector").alias("dimension"))

    kept = vectors.count()
    depth = min(MOST_CELLS, max(1, kept // CELL_VECTORS)).bit_length() - 1
    share = min(1, SAMPLE_PER_CELL * 2**depth / max(1, kept))
    sample = vectors.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    places = sample.mapInArrow(_places(directions, seed), "place array<double>").toArrow() if depth else pa.table({"place": pa.array([], pa.list_(pa.float64()))})
    cells = Cells(_matrix(places["place"].combine_chunks(), directions), depth)

    quantile = chi_square_quantile(certainty, directions)
    row = f"id long, vector {vectors.schema['vector'].dataType.simpleString()}, dimension int"
    placed = vectors.mapInArrow(_with_cells(cells, directions, seed), f"{row}, cell int")
    parts = stage(placed.groupBy("dimension", "cell").agg(F.ceil(F.count("*") / F.lit(2 * CELL_VECTORS)).cast("int").alias("parts")), "search-cells")
    dealt = placed.join(parts, ["dimension", "cell"]).withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))

    def search(asking: DataFrame) -> DataFrame:
        rows = dealt.select(*_GROUP, F.lit(0).alias("is_query"), "id", "vector", F.lit(0.0).alias("bound")).union(
            asking.select(*_GROUP, F.lit(1), "id", "vector", "bound")
        )
        return rows.repartition(*_GROUP).sortWithinPartitions(*_GROUP, "is_query").mapInArrow(
            _search(k + 1, directions, seed, quantile), "first long, neighbour long, distance double"
        )

    unbounded = F.lit(float("inf"))
    home = asked.mapInArrow(_with_cells(cells, directions, seed), f"{row}, cell int")
    near = stage(search(home.withColumn("part", F.lit(0)).withColumn("bound", unbounded)), "search-own-cells")
    bounds = near.groupBy(F.col("first").alias("id")).agg(F.when(F.count("*") > k, F.max("distance")).otherwise(unbounded).alias("bound"))
    reach = (
        home.join(bounds, "id", "left").select("id", "vector", "dimension", F.col("cell").alias("own"), F.coalesce("bound", unbounded).alias("bound"))
        .mapInArrow(_cells_in_reach(cells, directions, seed, quantile), f"{row}, own int, bound double, cells array<int>")
        .withColumn("cell", F.explode("cells")).join(parts, ["dimension", "cell"])
        .withColumn("part", F.explode(F.expr("sequence(0, parts - 1)"))).where("cell <> own OR part > 0")
    )
    ranked = Window.partitionBy("query_id").orderBy("distance", "id")
    return (
        near.union(search(reach)).join(members, "first").where("id <> neighbour")
        .select(F.col("id").alias("query_id"), F.col("neighbour").alias("id"), "distance")
        .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "id", "distance")
    )
