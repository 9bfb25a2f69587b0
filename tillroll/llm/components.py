"""Connected components of a graph given as a table of links, by joins and aggregations alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of `links` (a, b), two columns of one type; root is the smallest node reachable.

    Each round links every node's larger neighbours, then its smaller ones, to the smallest node it knows
    (large-star and small-star steps).  Components shrink to stars in a logarithmic number of rounds.  The
    smallest neighbour is an aggregate, so a hub costs one row for each task before the shuffle.  Links to
    oneself and repeated links change nothing.
    """
    pairs = checkpointed(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    before = None
    while (now := pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b")
        pairs = checkpointed(smaller.unionByName(least.select("a", F.col("m").alias("b"))).distinct())
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(pairs.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
