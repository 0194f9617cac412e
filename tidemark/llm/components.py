"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import stored


def _least_neighbour(links: DataFrame) -> DataFrame:
    """Add to each link (a, b) the least of a and all its neighbours."""
    least = links.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("least"))
    return links.join(least, links["a"] == least["of"]).select("a", "b", F.least("a", "least").alias("least"))


def components(links: DataFrame) -> DataFrame:
    """node and root (the component's least node) of every linked node.

    ``links``: a, b (long). Each pass links the larger neighbours of every
    node to its least neighbour, then the smaller ones, until only stars
    around the least nodes are left; the number of passes grows with the
    logarithm of the longest path. Each pass is stored, so a lost executor
    repeats one pass at most.
    """
    current = stored(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    while True:
        mark = tuple(current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if mark == seen or not mark[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                current.select("b", "b").distinct()
            )
        seen = mark
        both = current.union(current.select("b", "a"))
        larger = _least_neighbour(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.filter("a != b").distinct()
        smaller = _least_neighbour(larger)
        smaller = smaller.select(F.col("b").alias("a"), F.col("least").alias("b")).union(smaller.select("a", "least"))
        current = stored(smaller.filter("a != b").distinct(), "links")
