"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.storage import stored


def _to_smallest(pairs: DataFrame, only_larger: bool) -> DataFrame:
    """Link every neighbour of a node (or only the larger ones) to the node's smallest neighbour."""
    least = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    linked = pairs.join(least, "a")
    if only_larger:
        linked = linked.where("b > a")
    else:
        linked = linked.unionByName(least.select("a", F.col("a").alias("b"), "least"))
    return linked.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``: the smallest node it is connected to.

    A hub's neighbours are never gathered in one place: each step is an
    aggregation and a join, and the number of steps grows with the logarithm of
    the number of nodes.
    """
    pairs = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        outward = stored(_to_smallest(both, only_larger=True), "links")
        inward = stored(_to_smallest(outward, only_larger=False), "links")
        # Done when every node has one link, to a node that has none itself.
        if (
            inward.groupBy("a").count().where("count > 1").isEmpty()
            and inward.join(inward.select(F.col("a").alias("b")), "b", "left_semi").isEmpty()
        ):
            return inward.select(F.col("a").alias("node"), F.col("b").alias("component"))
        pairs = inward
