"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.store import saved


def _to_smallest(links: DataFrame) -> DataFrame:
    """Per node `a`, the smallest node among itself and its neighbours `b`."""
    return links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))


def _large_star(links: DataFrame) -> DataFrame:
    """Ties every larger neighbour of a node to the node's smallest neighbour."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return (
        both.join(_to_smallest(both), "a")
        .where("b > a")
        .select(F.col("b").alias("a"), F.col("low").alias("b"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Ties a node and its smaller neighbours to the smallest of them."""
    low = _to_smallest(links)
    return (
        links.join(low, "a")
        .select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        .where("a <> b")
        .distinct()
    )


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    `links` has two integer columns `a` and `b`. Alternating star steps
    shorten all paths until each component is a star around its smallest
    node, in a number of steps that grows with the logarithm of its size.
    Links of a node to itself, repeated links and links with a null end add
    nothing; without links the result is empty. Returns `node`, `component`.
    """
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), (F.col("a") + F.col("b")).alias("s"))
    links = saved(ordered.where("a <> b and s is not null").select("a", "b").distinct(), "links")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
        links = saved(_small_star(_large_star(links)), "links")
