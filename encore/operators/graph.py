"""PageRank over a weighted edge list, by distributed power iteration.

Edges and ranks are DataFrames: each iteration joins the (cached) normalised
edges with the current ranks and sums contributions per target, which is
one shuffle of edge-sized data. Rank held by nodes without out-edges is
spread evenly over all nodes. Each iteration's ranks are checkpointed, which
keeps the plan from growing with the iteration count and means a lost
executor recomputes at most one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` (computing it once) and release the memory used to do so."""
    cached = df.cache()
    stored = cached.checkpoint()
    cached.unpersist()
    return stored


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-10,
    max_iter: int = 300,
) -> DataFrame:
    """Ranks (node, rank) summing to 1 for a graph given as (src, dst, weight) rows.

    Solves r(v) = (1 - d)/N + d * (D/N + sum_u r(u) w(u, v) / W(u)), where W(u)
    is u's total out-weight and D the rank of nodes without out-edges. Stops
    when the L1 change between iterations falls below ``tol``.
    """
    spark = edges.sparkSession
    w = edges.groupBy("src", "dst").agg(F.sum("weight").alias("w"))
    out_w = w.groupBy("src").agg(F.sum("w").alias("out_w"))
    nodes = (
        w.select(F.col("src").alias("node"))
        .union(w.select(F.col("dst").alias("node")))
        .distinct()
        .join(out_w.select(F.col("src").alias("node"), F.lit(True).alias("has_out")), "node", "left")
        .select("node", F.coalesce("has_out", F.lit(False)).alias("has_out"))
    )
    nodes = _materialize(nodes)
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "node string, rank double")
    links = _materialize(w.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")))

    ranks = nodes.select("node", "has_out", F.lit(1.0 / n).alias("rank"))
    dangling = ranks.where(~F.col("has_out")).agg(F.sum("rank")).first()[0] or 0.0
    for _ in range(max_iter):
        contrib = (
            links.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
            .groupBy("dst")
            .agg(F.sum(F.col("p") * F.col("rank")).alias("c"))
        )
        base = (1.0 - damping) / n + damping * dangling / n
        new = (
            ranks.join(contrib, ranks.node == contrib.dst, "left")
            .select(
                "node",
                "has_out",
                (F.lit(base) + damping * F.coalesce("c", F.lit(0.0))).alias("rank"),
                F.col("rank").alias("old"),
            )
        )
        new = _materialize(new)
        stats = new.agg(
            F.sum(F.abs(F.col("rank") - F.col("old"))).alias("delta"),
            F.sum(F.when(~F.col("has_out"), F.col("rank")).otherwise(0.0)).alias("dangling"),
        ).first()
        ranks = new.select("node", "has_out", "rank")
        dangling = stats["dangling"] or 0.0
        if stats["delta"] < tol:
            break
    return ranks.select("node", "rank")
