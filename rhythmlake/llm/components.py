"""Connected components of a graph that is stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable vertex (``root``) of each ``vertex`` that isn't itself the smallest.

    ``links`` has columns ``a`` and ``b``. In turns, each vertex hands its
    larger neighbours and its smaller ones to the smallest it knows, until all
    links point to a root; the number of turns grows with the logarithm of the
    longest path. Links stay spread over the cluster, those of a vertex with very
    many neighbours too, as only minima are gathered by vertex.
    """
    high, low = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = links.select(high, low).where("a != b").distinct().checkpoint()
    state = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        links = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        links = links.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))))
        links = links.select("col.*").where("a != b").distinct().checkpoint()
        before, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("vertex"), F.col("b").alias("root"))
