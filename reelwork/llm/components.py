"""Connected components of a graph given by its links, as joins and groupings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwork.session import checkpointed, shared_dir, used_once


def components(links: DataFrame) -> DataFrame:
    """(id, class_id) for every end of the links (a, b): class_id is the least id that links lead to.

    Each round hangs the neighbours of every node on its least neighbour, first the
    larger ones, then the smaller ones, until nothing changes; the number of rounds grows with
    the logarithm of the longest chain. A round moves one row for each link, and nodes
    with very many neighbours are only ever aggregated or joined to one row.
    """
    shared_dir(links.sparkSession)  # sets the folder of checkpoints
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().transform(checkpointed)
    mark = None
    while True:
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        pairs = small.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b"))).where("a <> b").distinct().transform(checkpointed)
        now = used_once(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))).collect()
        if now == mark:
            break
        mark = now
    stars = pairs.groupBy("a").agg(F.min("b").alias("b"))
    return stars.select(F.col("a").alias("id"), F.col("b").alias("class_id")).union(stars.select("b", "b").distinct())
