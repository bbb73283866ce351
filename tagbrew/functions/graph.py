"""Connected components of a table of links."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Link neighbours of each node to the smallest of them: the larger ones, or the smaller ones."""
    pairs = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    if large:
        pairs = pairs.unionAll(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    joined = pairs.join(least, "u")
    if large:
        return joined.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()
    moved = joined.where("v != m").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return moved.unionAll(least.select(F.col("u").alias("a"), F.col("m").alias("b"))).distinct()


def components(links: DataFrame, keep: Callable[[DataFrame], DataFrame] = lambda df: df.checkpoint()) -> DataFrame:
    """``(node, root)`` for every node of the links ``a``-``b``; the root is the component's smallest node.

    Alternates large and small stars until nothing changes, which takes few rounds even for
    long chains. ``keep`` stores the links of every round, so lineage stays short. Links from a
    node to itself are ignored.
    """
    links, before = keep(links.where("a != b").select("a", "b").distinct()), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        links = keep(_star(_star(links, large=True), large=False))
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(
        links.select(F.col("b").alias("node"), F.col("b").alias("root"))
    ).distinct()
