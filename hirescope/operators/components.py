"""Connected components of a graph that no single task needs to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.session import shared_folder


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared folder, where lost executors do not matter."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, its smallest reachable id, of every linked id.

    ``links`` has the columns ``a`` and ``b``. Links are turned in alternation
    towards each id's smallest larger-side and smaller-side neighbour until
    every id is linked to its component's smallest id alone, which takes a
    number of steps that grows with the logarithm of the longest path.
    Each step is checkpointed.
    """
    links = links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().transform(checkpointed)
    while True:
        # Every neighbour that is larger than an id moves to the id's smallest neighbour.
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = links.select(F.col("b").alias("a"), F.col("a").alias("up"))
        stars = larger.join(smallest, "a").select(F.col("up").alias("a"), F.col("low").alias("b")).distinct()
        # Every smaller neighbour, and the id itself, moves to its smallest neighbour.
        lowest = stars.groupBy("a").agg(F.min("b").alias("low"))
        moved = stars.join(lowest, "a")
        moved = moved.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b")).union(lowest.select("a", F.col("low").alias("b")))
        following = moved.distinct().transform(checkpointed)
        links = following
        # Settled once every id has one link, and none that others link to has its own.
        ends = links.select(F.col("a").alias("id"), F.lit(1).alias("own"), F.lit(0).alias("others"))
        ends = ends.union(links.select("b", F.lit(0), F.lit(1))).groupBy("id").agg(F.sum("own").alias("own"), F.sum("others").alias("others"))
        if ends.where("own > 1 OR own = 1 AND others > 0").isEmpty():
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
