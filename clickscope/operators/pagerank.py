"""PageRank of pages over the weighted graph of in-session page moves.

The graph is an edge DataFrame and every iteration is a join and a grouped
sum, so it scales with the number of pages and moves like any other
aggregation. Lineage is cut with reliable checkpoints, which survive the loss
of an executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-13,
    max_iterations: int = 400,
    check_every: int = 10,
) -> DataFrame:
    """Stationary PageRank of a weighted graph.

    ``edges`` holds (src, dst, weight). A node without out-edges spreads its
    rank evenly over all nodes. Because that spread equals the teleport
    distribution, the ranks are the normalised solution of
    ``x = (1 - d) / N + d * A x``, so each iteration needs only a join and a
    grouped sum, with no global term. Every ``check_every`` iterations the
    ranks are checkpointed and compared with the previous checkpoint; the
    loop stops when their L1 distance is below ``tolerance``. Ranks that have not
    settled after ``max_iterations`` raise an error.
    """
    edges = edges.groupBy("src", "dst").agg(F.sum("weight").cast("double").alias("w")).checkpoint()
    out_weight = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    links = (
        edges.join(out_weight, "src")
        .select("src", "dst", (F.col("w") / F.col("out_w")).alias("share"))
        .checkpoint()
    )
    nodes = (
        edges.select(F.col("src").alias("node"))
        .union(edges.select(F.col("dst").alias("node")))
        .distinct()
        .checkpoint()
    )
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node").alias("page_id"), F.lit(0.0).alias("rank"))
    base = F.lit((1.0 - damping) / n)
    ranks = nodes.select("node", base.alias("x"))
    previous = None
    for i in range(1, max_iterations + 1):
        inflow = (
            ranks.select(F.col("node").alias("src"), "x")
            .join(links, "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("x") * F.col("share")).alias("inflow"))
        )
        ranks = nodes.join(inflow, "node", "left").select(
            "node", (base + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("x")
        )
        if i % check_every == 0 or i == max_iterations:
            ranks = ranks.checkpoint()
            if previous is not None:
                change = (
                    ranks.join(previous.withColumnRenamed("x", "px"), "node")
                    .agg(F.sum(F.abs(F.col("x") - F.col("px"))))
                    .first()[0]
                )
                if change is not None and change < tolerance:
                    break
            if i == max_iterations:
                raise RuntimeError(f"page ranks did not settle in {max_iterations} iterations")
            previous = ranks
    total = ranks.agg(F.sum("x")).scalar()
    return ranks.select(F.col("node").alias("page_id"), (F.col("x") / total).alias("rank"))


def page_transition_rank(transitions: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of pages, edges weighted by the number of moves."""
    edges = transitions.groupBy(
        F.col("from_page").alias("src"), F.col("to_page").alias("dst")
    ).agg(F.sum("moves").alias("weight"))
    return page_rank(edges, damping=damping)
