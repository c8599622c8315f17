"""Connected components of a graph given as an edge table, by repeated contraction.

Each round points every node to its first neighbour, or to itself if it comes
first, and replaces edges by edges between those.  Odd rounds order nodes by id,
which collapses stars around a smallest id at once.  Even rounds order them by a
hash, so chains in id order shrink geometrically too.  No node's neighbours are
ever gathered: only minima move, which Spark combines before shuffling.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airfall.session import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every node of ``edges`` (two bigint columns a, b).

    ``component`` is the smallest id reachable, itself included.  Loops,
    repeated edges and either direction are fine; rows with a null end are
    ignored; no edges give an empty table.  Every round is written to the
    session's checkpoint folder, so a lost executor costs one round at most.
    """
    edges = edges.where("a IS NOT NULL AND b IS NOT NULL")
    linked = stage(edges.where("a <> b").select("a", "b").distinct(), "edges")
    nodes = linked.select(F.explode(F.array("a", "b")).alias("id")).union(edges.where("a = b").select("a")).distinct()
    labels = nodes.select("id", F.col("id").alias("label"))
    for order in cycle([F.col, F.xxhash64]):
        if linked.isEmpty():
            break
        both = linked.union(linked.select("b", "a")).withColumnRenamed("a", "node")
        first = both.groupBy("node").agg(F.min_by("b", order("b")).alias("first"))
        parents = stage(
            first.select("node", F.when(order("first") < order("node"), F.col("first")).otherwise(F.col("node")).alias("parent")), "parents"
        )
        labels = labels.join(parents, labels["label"] == parents["node"], "left").select(
            "id", F.coalesce("parent", "label").alias("label")
        )
        at_a, at_b = (parents.select(F.col("node").alias(c), F.col("parent").alias(f"p{c}")) for c in "ab")
        linked = stage(
            linked.join(at_a, "a").join(at_b, "b").where("pa <> pb")
            .select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b")).distinct(),
            "edges",
        )
    labels = stage(labels, "labels")
    smallest = labels.groupBy("label").agg(F.min("id").alias("component"))
    return labels.join(smallest, "label").select("id", "component")
