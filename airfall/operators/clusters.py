"""Clusters of record lines that describe the same accident or aircraft.

Two rows are linked when they share a key; clusters are the connected
components of those links.  Rows are never paired with each other: rows of one
aircraft and year are one node, and the nodes at one place and date each link
to the first of them.  So only rows that two keys tie together reach the graph,
and a key shared by a third of all rows is just one node or one star.

Components are found by min-label propagation with pointer jumping, each
round a few joins and one aggregation, checkpointed so lineage stays short.
Labels only decrease and always name a node of the same component, so the
loop stops at the exact components; it runs until nothing changes, which an
unchanged sum of all labels shows without a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airfall.session import cut, stage


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, component)`` for long node ids; ``component`` is the smallest id in the component.

    ``nodes`` has column ``id``; ``edges`` has ``src`` and ``dst`` (undirected).
    """
    both = cut(
        edges.select("src", "dst")
        .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        .filter(F.col("src") != F.col("dst"))
        .distinct()
    )
    labels = cut(
        nodes.select("id", F.col("id").alias("label"))
        .unionByName(both.select(F.col("dst").alias("id"), F.col("src").alias("label")))
        .groupBy("id")
        .agg(F.min("label").alias("label"))
    )
    def label_sum(df: DataFrame):
        return df.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]

    total = label_sum(labels)
    while True:
        pushed = both.join(labels.withColumnRenamed("id", "src"), "src").select(
            F.col("dst").alias("id"), "label"
        )
        spread = labels.unionByName(pushed).groupBy("id").agg(F.min("label").alias("label"))
        parent = spread.select(F.col("id").alias("label"), F.col("label").alias("grand"))
        jumped = cut(
            spread.join(parent, "label", "left")
            .select("id", F.least("label", F.coalesce("grand", "label")).alias("label"))
        )
        # Labels never grow, so an unchanged sum means no label changed.
        new_total = label_sum(jumped)
        labels = jumped
        if new_total == total:
            return labels.select("id", F.col("label").alias("component"))
        total = new_total


def _with_group(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """``rows`` with the columns of their ``key``'s group; rows without that key take no part in the join."""
    found = rows.filter(F.col(key).isNotNull()).join(groups, key, "left")
    return found.unionByName(rows.filter(F.col(key).isNull()), allowMissingColumns=True)


def same_accident_clusters(typed: DataFrame) -> DataFrame:
    """Rows of 13+ fields in clusters of two or more, with the cluster's first row and size.

    Links: the same non-empty registration and year, or the same non-empty
    date text and location text.
    """
    rows = stage(typed.filter(F.col("n_fields") >= 13).select(
        "file_name",
        "line_no",
        F.when(
            (F.col("registration") != "") & F.col("year").isNotNull(),
            F.concat_ws("\u0001", "registration", "year"),
        ).alias("aircraft"),
        F.when(
            (F.col("date_raw") != "") & (F.col("location") != ""),
            F.concat_ws("\u0001", "date_raw", "location"),
        ).alias("place"),
        F.monotonically_increasing_id().alias("row"),
    ).filter(F.col("aircraft").isNotNull() | F.col("place").isNotNull()), "cluster-rows")
    # a node is all rows of one aircraft and year, or one row without those
    aircraft = rows.filter(F.col("aircraft").isNotNull()).groupBy("aircraft").agg(
        F.min("row").alias("first_row"), F.count(F.lit(1)).alias("n")
    ).filter(F.col("n") >= 2).drop("n")
    placed = stage(_with_group(rows, aircraft, "aircraft").select(
        "file_name", "line_no", "place", F.coalesce("first_row", "row").alias("node")
    ), "cluster-nodes")
    # only places with several nodes link anything
    at_places = placed.filter(F.col("place").isNotNull()).select("place", "node")
    places = at_places.groupBy("place").agg(F.min("node").alias("src"), F.max("node").alias("last")).filter(
        F.col("src") < F.col("last")
    ).drop("last")
    edges = stage(at_places.join(places, "place").filter(F.col("src") != F.col("node")).select(
        "src", F.col("node").alias("dst")
    ).distinct(), "cluster-links")
    comps = connected_components(edges.select(F.col("src").alias("id")), edges)
    member = stage(placed.join(comps.withColumnRenamed("id", "node"), "node", "left").select(
        "file_name", "line_no", F.coalesce("component", "node").alias("component")
    ), "cluster-members")
    stats = member.groupBy("component").agg(
        F.min(F.struct("file_name", "line_no")).alias("first"), F.count(F.lit(1)).alias("cluster_size")
    ).filter(F.col("cluster_size") >= 2)
    return member.join(stats, "component").select(
        "file_name",
        "line_no",
        F.col("first.file_name").alias("cluster_file"),
        F.col("first.line_no").alias("cluster_line_no"),
        "cluster_size",
    )
