"""Connected components of a link table, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.llm.common import checkpointed


def _smallest(pairs: DataFrame) -> DataFrame:
    """(u, m): the smallest node among each ``u`` and its neighbours."""
    return pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node: (node, component), the smallest reachable.

    ``links`` has two columns of one orderable type, a row per undirected
    link; self-links, repeats and nulls are allowed and add nothing. Nodes
    without a link to another node are not returned.

    Every round hangs larger neighbours on each node's smallest one (large
    star), then smaller ones (small star), until no link changes. Each is a
    minimum per node, combined before the shuffle, and a join back, which
    adaptive execution splits where a node has very many links.
    """
    a, b = links.columns
    edges = checkpointed(
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .where("u > v")
        .distinct()
    )
    seen = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (
            both.join(_smallest(both), "u")
            .where("v > u and v > m")
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
            .distinct()
        )
        small = (
            large.join(_smallest(large), "u")
            .select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
            .where("u > v")
            .distinct()
        )
        edges = checkpointed(small)
        state = edges.agg(
            F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
        ).first()
        if state == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select(F.col("v"), F.col("v")).distinct()
            )
        seen = state
