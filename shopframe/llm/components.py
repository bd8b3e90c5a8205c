"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopframe.llm.durable import keep


def _nearest_smaller(links: DataFrame) -> DataFrame:
    """Every node's smallest neighbour, itself included."""
    return links.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))


def _large_star(links: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours on its smallest one."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return (both.join(_nearest_smaller(both), "a").where("b > a")
            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the smallest of them."""
    lows = _nearest_smaller(links)
    return (links.join(lows, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(lows.select("a", F.col("low").alias("b"))).where("a <> b").distinct())


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node.

    ``links`` has two columns of comparable, non-null node ids; direction,
    repeats and self-links do not matter.  Returns ``node`` and
    ``component`` for nodes with a link that are not themselves the smallest
    of their component.  Alternating star contraction: each round is a few
    shuffles of the links and the number of rounds grows with the logarithm
    of the graph, not with its longest path.
    """
    a, b = links.columns
    links = keep(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                 .where("a <> b").distinct())
    state = None
    while True:
        new = links.agg(F.count("*"), F.expr("sum(cast(xxhash64(a, b) as decimal(20)))")).first()
        if new == state or new[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = new
        links = keep(_small_star(_large_star(links)))
