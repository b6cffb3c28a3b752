"""Connected components of a table of links, in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhist.llm.common import stage


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every end of ``links`` (``a, b``); a component is named by its smallest node.

    Each round hangs a node's larger neighbours on its smallest one, then its smaller
    ones, until every node hangs on the smallest of its component.  The rounds grow with
    the logarithm of the longest chain.  Only smallest neighbours are gathered, never a list.
    """
    edges = stage(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                  "links")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        large = both.join(low, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        large = stage(large, "links")
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        hung = large.join(low, "a")
        small = stage(hung.select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                                    F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
                      .select("e.*").filter("a <> b").distinct(), "links")
        done = small.count() == edges.count() and small.join(edges, ["a", "b"], "left_anti").isEmpty()
        edges = small
        if done:
            break
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
