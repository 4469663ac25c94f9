"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.frames import saved


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Give every linked node the smallest node that it can reach.

    A distributed union-find: links are rewired towards smaller nodes until each
    component is a star around its smallest node.  Every round alternates two
    steps, one that points a node's larger neighbours at the smallest one and
    one that points its smaller neighbours there, so long chains shrink by a
    factor each round.  Minima are aggregated before they are joined back, so a
    node with very many links is no bottleneck.

    Returns ``node`` and ``root`` for every node that has a link to another one;
    the root's own row included.  Null nodes and links of a node to itself
    are ignored.  No links give no rows.
    """
    x, y = F.col(f"`{a}`"), F.col(f"`{b}`")
    stars = saved(
        links.where(x != y).select(F.greatest(x, y).alias("hi"), F.least(x, y).alias("lo")).distinct(),
        "links",
    )
    before = None
    while (now := _state(stars)) != before:
        before = now
        stars = saved(_point_smaller(_point_larger(stars)), "links")
    root = stars.select(F.col("hi").alias("node"), F.col("lo").alias("root"))
    return root.unionByName(stars.select(F.col("lo").alias("node"), F.col("lo").alias("root")).distinct())


def _state(stars: DataFrame) -> tuple:
    """A count and a checksum; both stay the same once nothing is rewired."""
    total = F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))
    return tuple(stars.agg(F.count("*"), total).first())


def _point_larger(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = links.select(F.col("hi").alias("n"), F.col("lo").alias("v")).unionByName(
        links.select(F.col("lo").alias("n"), F.col("hi").alias("v"))
    )
    least = both.groupBy("n").agg(F.min("v").alias("m"))
    return (
        both.where("v > n").join(least, "n")
        .select(F.col("v").alias("hi"), F.least("m", "n").alias("lo")).distinct()
    )


def _point_smaller(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of these."""
    least = links.groupBy("hi").agg(F.min("lo").alias("m"))
    others = links.join(least, "hi").where("lo > m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return least.select("hi", F.col("m").alias("lo")).unionByName(others).distinct()
