"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.common import settled

#: Links that a task keeps in one file, about.
FILE_LINKS = 500_000


def components(links: DataFrame) -> DataFrame:
    """id and component, the smallest id it reaches, for each id in ``links`` (a, b).

    Each round points every id's neighbours at its smallest neighbour, first the greater
    ones and then the smaller ones, until all point at their component's smallest id. The
    number of rounds grows with the logarithm of the longest path. Only sums per id are
    gathered, so an id may have any number of links.

    A round writes as many files as its links or the cores need, not one for each partition of a shuffle.
    """
    edges = settled(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    files = max(edges.sparkSession.sparkContext.defaultParallelism, edges.count() // FILE_LINKS)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        # Greater neighbours go to the smallest neighbour.
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        # Smaller neighbours and the id itself go to the smallest of them.
        lowest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(lowest, "a")
        moved = small.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(lowest.select("a", F.col("least").alias("b")))
        after = settled(moved.where("a <> b").distinct().coalesce(files))
        # Done when no id both points and is pointed at, and none points twice.
        ids = after.groupBy("a").count()
        open_ends = ids.where("count > 1").select("a").unionByName(after.select(F.col("b").alias("a")).distinct().join(ids.select("a"), "a"))
        edges = after
        if open_ends.isEmpty():
            break
    tops = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(tops)
