"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.llm.staging import keeping_last, staged


@keeping_last
def components(links: DataFrame) -> DataFrame:
    """node and root (the smallest node reachable) for every node of links (a, b) but the roots themselves.

    A distributed union-find: every node in turn hangs its larger, then its
    smaller neighbours under the smallest node it knows, until all links form
    stars.  The number of passes grows with the logarithm of the longest path.
    Nodes that no link names have no row.
    """
    edges = staged(links.where("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), "links")
    while True:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least")).select(
            "node", F.least("node", "least").alias("least"))
        large = both.join(least, "node").where(F.col("root") > F.col("node")).select(
            F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        large = staged(large, "large_stars")
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        joined = large.join(least, "node")
        small = joined.where(F.col("root") > F.col("least")).select(
            F.col("root").alias("node"), F.col("least").alias("root")).unionByName(
            least.select("node", F.col("least").alias("root"))).distinct()
        edges = staged(small, "small_stars")
        tied = edges.groupBy("node").count().where("count > 1").select("node")
        if edges.select(F.col("root").alias("node")).unionByName(tied).join(edges, "node", "left_semi").isEmpty():
            return edges
