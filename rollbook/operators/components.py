"""Connected components of a graph given as a table of links.

Every round hangs each node's neighbours on the smallest one, first among its
larger neighbours, then among its smaller ones.  That halves long chains
instead of walking them link by link, so the number of rounds grows with the
logarithm of a component's size.  A node with millions of links is no burden on
one task: minima are taken before the shuffle, and the joins can be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.sources.scratch import saved


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node with a link to another one; root is the smallest node of its component.

    ``links`` has two columns of one orderable type.  Direction, repeated links,
    links of a node to itself and nulls do not matter.
    """
    one, other = links.columns
    current = saved(links.select(F.greatest(one, other).alias("a"), F.least(one, other).alias("b"))
                    .where(F.col(one).isNotNull() & F.col(other).isNotNull() & (F.col(one) != F.col(other))).distinct(), "links")
    seen = None
    while True:
        # The links form stars once a round leaves them unchanged.
        mark = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen or not mark[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        seen = mark
        current = saved(_small_star(_large_star(current)), "links")
