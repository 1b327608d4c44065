"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

LINKS_PER_TASK = 250_000


def components(links: DataFrame) -> DataFrame:
    """Component of every linked node: ``node`` and ``component``, the smallest node it reaches.

    ``links`` has columns ``a`` and ``b``; order, repeats and loops do not
    matter. Each round hangs a node's larger neighbours below its smallest
    one, then its smaller neighbours too, until every component is a star
    around its smallest node. The number of rounds grows with the logarithm of
    the longest chain. Links stay in tables throughout: minima are aggregated
    before the shuffle, and a node with very many links is only ever joined,
    so adaptive execution can split it. Every round ends in a checkpoint. The
    number of tasks follows the number of links: what fits one task is not
    shuffled, so a small graph does not leave thousands of tiny files.
    """
    edges = (links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .distinct().checkpoint())
    state = None
    while True:
        summary = edges.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if summary == state or not summary[0]:
            break
        state = summary
        both = edges.union(edges.select("v", "u")).coalesce(1 + summary[0] // LINKS_PER_TASK)
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        edges = (large.join(least, "u").select(F.explode(F.array(
            F.struct(F.col("u"), F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
                 .select("e.*").where("u != v").distinct().checkpoint())
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.union(stars.select("component", "component").distinct())
