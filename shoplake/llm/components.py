"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import drop_staged, stage


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for all nodes of ``links (a, b)``; a component is
    named by its smallest node.

    Every node is tied to the smallest neighbour it knows, larger neighbours
    first and smaller ones next, until all links lead to the smallest node of
    their component.  The number of links never grows, no list of neighbours
    is gathered, and each round is written to the shared folder.
    """
    now = stage(links.select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u"))
                .where("u != v").distinct(), "component-links")
    while True:
        # larger neighbours of a node go to its smallest neighbour or itself
        ways = now.unionByName(now.select(F.col("u").alias("v"), F.col("v").alias("u")))  # v sees u
        least = ways.groupBy("v").agg(F.least(F.min("u"), F.col("v")).alias("m"))
        large = (ways.where("u > v").join(least, "v").select(F.col("u").alias("v"), F.col("m").alias("u"))
                 .where("u != v").distinct())
        # smaller neighbours of a node, and the node, go to the smallest
        low = large.groupBy("v").agg(F.min("u").alias("m"))
        small = (large.join(low, "v").select(F.explode(F.array("u", "v")).alias("v"), F.col("m").alias("u"))
                 .where("u != v").distinct())
        then = stage(small, "component-links")
        done = then.count() == now.count() and then.join(now, ["u", "v"], "left_anti").isEmpty()
        drop_staged(links.sparkSession, now)
        now = then
        if done:
            return now.select(F.col("v").alias("node"), F.col("u").alias("component")).unionByName(
                now.select(F.col("u").alias("node"), F.col("u").alias("component")).distinct())
