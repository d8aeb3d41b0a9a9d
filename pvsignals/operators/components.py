"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..session import checkpointed


def _nearest_lower(links: DataFrame, only_lower: bool) -> DataFrame:
    """One step of star contraction on rows (a, b) with a > b, each link once.

    Each node's neighbours are moved to the smallest of them: all larger ones in one kind of
    step, the smaller ones and the node itself in the other.  Both keep the components.
    """
    if only_lower:
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        moved = moved.unionByName(least.select("a", F.col("least").alias("b")))
    else:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        larger = links.select(F.col("b").alias("centre"), F.col("a").alias("other"))
        moved = (larger.join(least.withColumnRenamed("a", "centre"), "centre")
                 .select(F.col("other").alias("a"), F.col("least").alias("b")))
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Node and the smallest node of its component, for every node that a link touches.

    ``links`` has two columns ``a`` and ``b`` of one orderable type.  Links to a row itself
    and repeated ones don't matter.  Each round contracts the links towards the smallest
    nodes, so the number of rounds grows with the logarithm of the longest chain, and a
    node with very many links costs one aggregate, not one task's memory.
    """
    links = checkpointed(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                         .where("a <> b").distinct())
    state = None
    while True:
        found = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(found) == state or not found[0]:
            break
        state = tuple(found)
        links = checkpointed(_nearest_lower(_nearest_lower(links, False), True))
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
