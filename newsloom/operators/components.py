"""Connected components of a link table, computed with joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.sources.storage import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node.

    ``links`` has the columns ``a`` and ``b`` of one type that can be ordered; direction,
    repeats, loops and nulls do not matter. Returns one row ``(node, component)`` per node
    with a link to another one.
    Each round hangs every node's larger neighbours, then its smaller ones, on the smallest
    node it sees, which turns each component into a star in about log(size) rounds. Minima
    combine before the shuffle and the joins can be split, so a node with very many links
    does not land in one task.
    """
    stars = cut_lineage(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    digest = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % F.lit(1 << 40)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == digest or not state[0]:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
        digest = state
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        stars = cut_lineage(least.select("a", F.col("least").alias("b")).union(smaller).distinct())
