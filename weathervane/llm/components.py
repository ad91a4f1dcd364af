"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weathervane.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Maps each node of ``edges`` (a, b) to the smallest node it is connected to.

    Returns (node, component), without nodes that are their own component. Each
    round first moves every node's larger neighbours to its smallest neighbour,
    then its smaller ones; the edges never grow in number, and after a few
    rounds every component is a star around its smallest node.
    """
    down = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct()
    down, before = stored(down, "components"), None
    while (now := down.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()) != before:
        before = now
        both = down.union(down.select("v", "u"))
        lowest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
        larger = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        lowest = larger.groupBy("u").agg(F.min("v").alias("low"))
        smaller = larger.join(lowest, "u").where("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        down = stored(smaller.union(lowest.select("u", F.col("low").alias("v"))).distinct(), "components")
    return down.select(F.col("u").alias("node"), F.col("v").alias("component"))
