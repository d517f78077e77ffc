"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portmeter.llm.storage import written


def connected_components(edges: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of ``edges`` (long columns ``a``, ``b``); a component is named by its smallest node.

    Each round takes the smallest label among a node's neighbours and then the
    label of that label, so paths shorten by more than half.  Only the number of
    changed labels reaches the driver.
    """
    links = written(edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a != b").distinct(), "links")
    labels = written(links.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "labels")
    while True:
        near = links.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(near, F.col("a") == F.col("node")).select("node", "component", F.least("component", "near").alias("next"))
        far = labels.select(F.col("node").alias("next"), F.col("component").alias("far"))
        moved = written(lower.join(far, "next").select("node", F.col("component").alias("was"), F.least("next", "far").alias("component")), "labels")
        labels = moved.select("node", "component")
        if moved.where("was != component").isEmpty():
            return labels


def joined_components(parts: DataFrame, edges: DataFrame) -> DataFrame:
    """``parts`` (``node``, ``component``) after further ``edges`` (``a``, ``b``), which may bring new nodes.

    Only links between different components are followed, each component counting as one node.
    """
    nodes = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    placed = written(nodes.join(parts, "node", "left").select("node", F.coalesce("component", "node").alias("component")), "labels")
    for side in ("a", "b"):
        edges = edges.join(placed.select(F.col("node").alias(side), F.col("component").alias(f"part_{side}")), side)
    between = edges.select(F.col("part_a").alias("a"), F.col("part_b").alias("b")).where("a != b").distinct()
    merged = connected_components(between).select(F.col("node").alias("component"), F.col("component").alias("into"))
    every = parts.unionByName(placed.join(parts, "node", "left_anti"))
    return written(every.join(merged, "component", "left").select("node", F.coalesce("into", "component").alias("component")), "labels")
