"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.session import work_root


def connected_components(links: DataFrame) -> DataFrame:
    """node and component, its smallest reachable node, for every node of the links (a, b).

    Alternates two steps until nothing changes: each node hands its larger neighbours to its
    smallest one, then its smaller neighbours. The number of rounds grows with the logarithm
    of the longest path. Links from a node to itself are ignored.
    """
    work_root(links.sparkSession)
    low, high = F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")
    edges, before = links.select(high, low).where("high > low").distinct().checkpoint(), None
    while True:
        both = edges.union(edges.select("low", "high")).toDF("node", "next")
        least = both.groupBy("node").agg(F.min("next").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        large = both.join(least, "node").where("next > node").select(F.col("next").alias("high"), F.col("least").alias("low")).distinct()
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high").select(F.explode(F.array("high", "low")).alias("high"), F.col("least").alias("low"))
        edges = small.distinct().checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("component"))
        before = state
