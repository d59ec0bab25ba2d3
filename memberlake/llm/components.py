"""Connected components of a graph given by its links, without gathering any component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlake.tables import freeze


# A node is looked up apart from the others if it has more than this part of all links. At most
# twice as many nodes as its inverse can have that many, so that they always fit into a broadcast.
HUB = 1 / 5000


def _hang(links: DataFrame, largest: bool, total: int) -> DataFrame:
    """Hang each node's neighbours (those above it, or those below it and itself) on the
    smallest of its neighbours and itself."""
    if largest:
        links = links.union(links.select("low", "high"))
    lowest = links.groupBy("high").agg(F.least("high", F.min("low")).alias("root"), F.count("*").alias("links"))
    lowest = lowest.select(F.col("high").alias("node"), "root", "links")
    same = F.col("high") == F.col("node")
    if largest:
        # The links of a large node stay where they are; only the others are brought together.
        hubs = F.broadcast(lowest.filter(F.col("links") > total * HUB))
        joined = links.join(hubs, same, "left_anti").join(lowest, same).union(links.join(hubs, same))
    else:  # no node has many links to smaller ones once the first step has hung them on the smallest
        joined = links.join(lowest, same)
    if largest:
        joined = joined.filter("low > high")
        return joined.select(F.col("low").alias("high"), F.col("root").alias("low"))
    below = joined.select(F.col("low").alias("high"), F.col("root").alias("low")).filter("high <> low")
    return below.union(lowest.select("node", "root").filter("node <> root"))


def components(links: DataFrame) -> DataFrame:
    """The smallest node of the component of every linked node but that smallest one itself.

    ``links`` has two columns of node numbers. Two steps in turn make the components flatter
    until each is a star around its smallest node; the number of turns grows with the logarithm
    of a component's length. Returns columns ``node`` and ``component``.
    """
    links = links.toDF("high", "low")
    links = links.select(F.greatest("high", "low").alias("high"), F.least("high", "low").alias("low"))
    links, before = freeze(links.filter("high <> low").distinct(), "links"), None
    while True:
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if seen == before or not seen[0]:
            return links.toDF("node", "component")
        links, before = freeze(_hang(_hang(links, True, seen[0]), False, seen[0]).distinct(), "links"), seen
