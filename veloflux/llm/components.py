"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veloflux.session import shared_dir


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a, b); component is its smallest reachable node.

    Alternates two steps until nothing changes: every node's larger
    neighbours are linked to its smallest neighbour, then its smaller ones. The graph
    turns into stars around the smallest nodes in a logarithmic number of rounds.
    """
    shared_dir(links.sparkSession)
    low, high = F.least("a", "b"), F.greatest("a", "b")
    links = links.where("a <> b").select(low.alias("a"), high.alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("m").alias("a"), "b").distinct()
        least = larger.groupBy("b").agg(F.min("a").alias("m"))
        smaller = larger.join(least, "b").select("m", F.explode(F.array("a", "b")).alias("b"))
        links = smaller.where("m <> b").select(F.col("m").alias("a"), "b").distinct().checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    stars = links.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return stars.unionAll(links.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())
