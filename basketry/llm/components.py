"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.tables import saved

#: The links of one node are spread over so many groups when they meet its smallest neighbour.
SPREAD = 16


def _hung(links: DataFrame) -> DataFrame:
    """Links without repeats or loops, each from the larger node to the smaller."""
    return (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .where("a <> b").distinct())


def _with_lowest(links: DataFrame) -> DataFrame:
    """Links with ``low``, the smallest neighbour of ``a``; a node with most of the links fills no single task."""
    low = links.groupBy("a").agg(F.min("b").alias("low")).withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return links.withColumn("group", F.pmod(F.xxhash64("b"), F.lit(SPREAD)).cast("int")).join(low, ["a", "group"]).drop("group")


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each node: columns ``node`` and ``component``.

    ``links`` has two long columns ``a`` and ``b``.  Rounds of two steps hang
    every node on a smaller one: first each node's larger neighbours move to
    its smallest neighbour, then its smaller ones do.  All trees are stars
    after a number of rounds logarithmic in the size of the largest component.
    Only sums of the links reach the driver.  Nodes without links are absent;
    a component's smallest node is absent too, since it hangs on no other.
    """
    links = saved(_hung(links))
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        outer = _with_lowest(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
        inner = _with_lowest(outer).select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        links = saved(_hung(inner))
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
