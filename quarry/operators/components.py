"""Connected components of links between rows of the same group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_root


def components(links: DataFrame) -> DataFrame:
    """``group_key, node, root`` for every linked node, from links ``group_key, a, b``.

    ``root`` is the smallest node that a chain of links reaches, the node itself included. The number
    of rounds grows with the logarithm of the longest chain. Each ends in a checkpoint, so a
    lost executor repeats one round at most.
    """
    checkpoint_root(links.sparkSession)
    links = links.where("a != b").select("group_key", F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, before, state = links.distinct().checkpoint(), None, ()
    while state != before:
        links, before = _shortened(links).checkpoint(), state
        # Whole rows are compared by count and sum of hashes, whatever their order.
        state = tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("group_key", "a", "b").cast("decimal(38,0)"))).first())
    roots = links.select("group_key", F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select("group_key", F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def _shortened(links: DataFrame) -> DataFrame:
    """The same components with shorter chains; ``a`` is the larger node of each link."""
    node = ["group_key", "a"]
    both = links.unionByName(links.select("group_key", F.col("b").alias("a"), F.col("a").alias("b")))
    # First every node ties its larger neighbours to the smallest node that it knows, itself included.
    smallest = both.groupBy(*node).agg(F.least(F.min("b"), F.col("a")).alias("root"))
    links = both.where("b > a").join(smallest, node).select("group_key", F.col("b").alias("a"), F.col("root").alias("b")).distinct()
    # Then it does so with itself and its smaller neighbours.
    smallest = links.groupBy(*node).agg(F.min("b").alias("root"))
    lower = links.join(smallest, node).select("group_key", F.col("b").alias("a"), F.col("root").alias("b"))
    return lower.unionByName(smallest.withColumnRenamed("root", "b")).where("a != b").distinct()
