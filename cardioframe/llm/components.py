"""Connected components of a distributed table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardioframe.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (a, b) can reach: columns node, component.

    Every round points the larger neighbours of each node at its smallest neighbour and then
    does the same with the smaller ones, so trees flatten to stars in few rounds. Nodes
    without a link to another node are left out.
    """
    checkpoint_root(links.sparkSession)
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        low = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(low, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
        pairs = smaller.unionByName(low.select("a", F.col("least").alias("b"))).distinct().checkpoint()
        now = pairs.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first()
        if now == state:
            break
        state = now
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
