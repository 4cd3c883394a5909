"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.session import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``node, component``.

    ``edges`` has two columns of numbers, in any order and with repeats; edges with a null end are
    ignored.  Every node's neighbours are tied to their smallest node again and again, first those
    larger than the node, then the others, until all edges are stars.  That takes few turns even for
    long chains.
    """
    a, b = edges.columns
    links = checkpointed(edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                         .where(f"`{a}` != `{b}`").distinct())
    state = None
    while True:
        new = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if new == state or new[0] == 0:
            return (links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("component"))
                    .unionByName(links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()))
        state = new
        ways = links.select(F.col("high").alias("node"), F.col("low").alias("other")).union(links.select("low", "high"))
        least = ways.groupBy("node").agg(F.min("other").alias("least"))
        stars = (ways.where("other > node").join(least, "node")
                 .select(F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct())
        least = stars.groupBy("high").agg(F.min("low").alias("least"))
        tied = stars.join(least, "high")
        links = checkpointed(tied.where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
                             .union(least.select("high", "least")).distinct())
