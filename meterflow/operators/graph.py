"""Damped random-walk centrality (PageRank) over a weighted edge list.

Power iteration as DataFrame joins: each step joins the edge list (split
into transition probabilities w(u, v) / W(u)) with the current ranks and sums
per target node. Rank mass of nodes without outgoing edges is spread evenly
over all nodes. Every ``check_every`` steps the ranks are checkpointed to
the shared folder (cutting lineage, surviving lost executors) and the L1
change is measured; iteration stops below ``tolerance``. Ranks that have not
settled after ``max_iterations`` steps are an error, never a result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.session import bounded_broadcast, materialize


def pagerank(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    weight: str = "weight",
    damping: float = 0.85,
    tolerance: float = 1e-9,
    max_iterations: int = 300,
    check_every: int = 10,
) -> DataFrame:
    """Ranks of every node that appears in ``edges``: columns node, rank (sums to 1)."""
    e = edges.groupBy(F.col(src).alias("src"), F.col(dst).alias("dst")).agg(F.sum(weight).cast("double").alias("w"))
    out_w = e.groupBy("src").agg(F.sum("w").alias("_out"))
    trans = e.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("_out")).alias("p"))
    trans = materialize(trans)
    nodes = (
        trans.select(F.col("src").alias("node"))
        .union(trans.select(F.col("dst").alias("node")))
        .distinct()
        .join(out_w.select(F.col("src").alias("node"), F.lit(False).alias("dangling")), "node", "left")
        .fillna(True, ["dangling"])
    )
    nodes = materialize(nodes)
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    ranks = nodes.select("node", F.lit(1.0 / n).alias("rank"))
    base = (1.0 - damping) / n
    # Ranks sum to 1, so the dangling mass is 1 minus everything that flowed
    # along edges. Computing it from this step's inflow keeps ONE reference to
    # the previous ranks per step; the plan grows linearly and is cut by the
    # periodic checkpoint. The total is a window over the node set only.
    everything = Window.partitionBy()
    zeros = nodes.select("node", F.lit(0.0).alias("_in"))
    for step in range(1, max_iterations + 1):
        small = bounded_broadcast(ranks.select(F.col("node").alias("src"), "rank"), n)
        # Every node gets a zero row so nodes without inflow keep their place;
        # one aggregation (one shuffle) yields each node's inflow.
        inflow = trans.join(small, "src").select(F.col("dst").alias("node"), (F.col("p") * F.col("rank")).alias("_in"))
        flowed = inflow.unionByName(zeros).groupBy("node").agg(F.sum("_in").alias("_in"))
        dangling = F.lit(1.0) - F.sum("_in").over(everything)
        new = flowed.select("node", (F.lit(base) + damping * F.col("_in") + damping * dangling / n).alias("rank"))
        if step % check_every == 0:
            new = materialize(new)
            change = new.alias("a").join(ranks.alias("b"), "node").agg(
                F.sum(F.abs(F.col("a.rank") - F.col("b.rank")))
            ).first()[0]
            ranks = new
            if change < tolerance:
                return ranks.select("node", "rank")
        else:
            ranks = new
    raise RuntimeError(f"ranks still change by more than {tolerance} after {max_iterations} steps")
