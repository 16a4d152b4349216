"""Connected components of a link table that may be larger than any machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import staged


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it is linked with, over any number of links) of every linked node.

    ``links`` has the whole-number columns ``a`` and ``b``.  Each round hangs every node's larger neighbours,
    then its smaller ones, below the smallest node known near it, until nothing moves (Kiveris et al., 2014).
    The number of rounds grows with the logarithm of the longest chain; each round is written down.
    """
    def star(edges: DataFrame, larger: bool) -> DataFrame:
        near = edges.union(edges.select("b", "a")) if larger else edges
        least = near.groupBy(F.col("a").alias("hub")).agg(F.min("b").alias("least"))
        least = least.withColumn("least", F.least("hub", "least"))
        near = near.join(least, near["a"] == least["hub"])
        if larger:
            return near.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return near.select("b", "least").union(least.select("hub", "least")).toDF("a", "b")

    def tidy(edges: DataFrame) -> DataFrame:
        return edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def state(edges: DataFrame):
        return edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    edges = staged(tidy(links.select("a", "b")), "links")
    before, after = None, state(edges)
    while before != after:
        edges = staged(tidy(star(tidy(star(edges, True)), False)), "links")
        before, after = after, state(edges)
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(edges.select("b", "b").distinct()))
