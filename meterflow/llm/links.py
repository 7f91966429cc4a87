"""Connected components of a large graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.storage import scratch, stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node of each node's component: columns node and root.

    ``edges`` has a and b, in either order, repeated or not. Each step takes
    the smallest root among the neighbours and then the root of that root, so
    the number of steps grows with the logarithm of the longest path. Every
    step is stored; it runs until nothing changes.
    """
    with scratch(edges.sparkSession) as keep:
        both = edges.select("a", "b").union(edges.select("b", "a"))
        both = keep(both.where("a != b").distinct())
        step = keep(
            both.groupBy(F.col("a").alias("node"))
            .agg(F.min("b").alias("root"))
            .select("node", F.least("root", "node").alias("root"), F.lit(True).alias("moved"))
        )
        while not step.where("moved").isEmpty():
            roots = step.select("node", "root")
            near = (
                both.join(roots.withColumnRenamed("node", "b"), "b")
                .groupBy(F.col("a").alias("node"))
                .agg(F.min("root").alias("near"))
            )
            above = roots.select(F.col("node").alias("near"), F.col("root").alias("above"))
            step = keep(
                roots.join(near, "node")
                .select("node", F.col("root").alias("was"), F.least("root", "near").alias("near"))
                .join(above, "near")
                .select("node", F.least("near", "above").alias("root"), "was")
                .select("node", "root", (F.col("was") != F.col("root")).alias("moved"))
            )
        return stored(step.select("node", "root"), "components")
