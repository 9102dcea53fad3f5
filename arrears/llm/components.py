"""Connected components of a link table, computed with joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.llm.corpus import saved

# A node is heavy with more than one in so many links.
HEAVY = 1_000

def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links (a, b)`` is connected to.

    Returns ``node, component`` for every node that has a link.  Each pass
    points larger neighbours, then smaller ones, at the smallest neighbour of
    a node (alternating large and small stars), which halves the depth of
    chains.  Minima are aggregated before they are shuffled, and the links of
    nodes with many of them meet these minima in several tasks.  Links from a node to itself and missing
    nodes are ignored.
    """
    edges = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                               F.least("a", "b").alias("b")).distinct(), "links")
    before = _digest(edges)
    while True:
        total = before[0]
        edges = saved(_small_star(_large_star(edges, total), total), "links")
        after = _digest(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _with_least(links: DataFrame, total: int) -> DataFrame:
    """Add ``least``, the smallest ``near`` of each ``node``, to ``links (node, near)``.

    A node with over a thousandth of all ``total`` links is split: its links are
    dealt into parts, and each part gets a copy of the minimum.  There are at most
    a thousand such nodes.
    """
    part = max(1, total // HEAVY)
    least = links.groupBy("node").agg(F.min("near").alias("least"), F.ceil(F.count("*") / part).cast("int").alias("parts"))
    heavy = least.where("parts > 1").select("node", "parts")
    dealt = (links.join(F.broadcast(heavy), "node", "left")
             .withColumn("part", F.pmod(F.xxhash64("near"), F.coalesce("parts", F.lit(1))).cast("int")).drop("parts"))
    return dealt.join(least.select("node", "least", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")), ["node", "part"])


def _large_star(edges: DataFrame, total: int) -> DataFrame:
    both = edges.union(edges.select("b", "a")).toDF("node", "near")
    return (_with_least(both, 2 * total).where("near > node")
            .select(F.col("near").alias("a"), F.least("least", "node").alias("b")).where("a <> b").distinct())


def _small_star(edges: DataFrame, total: int) -> DataFrame:
    pointed = _with_least(edges.toDF("node", "near"), total)
    # The smallest neighbour takes the others and the node itself.
    return pointed.select(F.when(F.col("near") == F.col("least"), F.col("node")).otherwise(F.col("near")).alias("a"),
                          F.col("least").alias("b")).distinct()


def _digest(edges: DataFrame) -> tuple:
    """Count and hash sum of the links: equal when a pass changed nothing."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
