"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its lowest reachable node, for all nodes of ``links`` (``a``, ``b``).

    Each round links every node's higher neighbours, then all its neighbours, to
    the lowest one near it, which at least halves long chains.  Links stay spread
    over the cluster, and each round's are written to the checkpoint folder.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        # Higher neighbours of a node now point at its lowest neighbour.
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small_low = large.groupBy("a").agg(F.min("b").alias("low"))
        onward = large.join(small_low, "a")
        small = onward.select("a", F.col("low").alias("b")).unionByName(onward.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))).distinct().checkpoint()
        # Done once every node has one link, to a node that has none itself.
        several = small.groupBy("a").count().where("count > 1").limit(1).count()
        chained = several or small.join(small.select(F.col("b").alias("a")).distinct(), "a", "left_semi").limit(1).count()
        links = small
        if not chained:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
