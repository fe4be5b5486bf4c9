"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoprank.sources.tables import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b): component is the
    smallest node that can be reached.

    Alternates two steps until nothing changes. In the first, every node links
    its larger neighbours to its smallest one; in the second, its smaller
    neighbours and itself. Each step keeps the components, and the links
    shrink to stars around the smallest nodes in about log(n) rounds. Every
    round is written to the shared checkpoint folder, so that a lost executor
    costs one round and plans stay short. The joins are never broadcast: the files
    of links are many times smaller than the links in the driver's memory.
    """
    both = F.array(F.struct(F.col("a").alias("u"), F.col("b").alias("v")),
                   F.struct(F.col("b").alias("u"), F.col("a").alias("v")))
    edges, before = materialize(links.where("a <> b").select("a", "b").distinct(), "components"), None
    while True:
        around = edges.select(F.inline(both))
        lowest = around.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = (around.where("v > u").join(lowest.hint("merge"), "u")
                 .select(F.col("v").alias("a"), F.col("m").alias("b")).distinct())
        # now a > b: each node joins itself and its smaller neighbours to the smallest of them
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(lowest.hint("merge"), "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(lowest.select("a", F.col("m").alias("b"))).distinct())
        edges = materialize(small, "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(edges.select("b", "b")).distinct())
