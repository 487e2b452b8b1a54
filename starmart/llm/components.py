"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import stored


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("right").alias("left"), F.col("left").alias("right")))


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (its smallest node) for all nodes of ``links``.

    ``links`` has columns ``left`` and ``right`` of one type. The links are rewired by turns: each
    node's larger neighbours to its smallest neighbour, then its smaller ones. The number of turns
    grows with the logarithm of the graph's size. Minima are aggregated before the join, so a node
    with very many neighbours is combined in each partition first. Each turn is stored, which
    cuts the lineage. NULL ends and links from a node to itself are left out.
    """
    links = stored(links.where("left <> right").select(
        F.greatest("left", "right").alias("left"), F.least("left", "right").alias("right")).distinct())
    size, before = links.count(), None
    while size:
        # Larger neighbours go to the smallest node of the neighbourhood, the centre included.
        both = _both_ways(links)
        least = both.groupBy("left").agg(F.min("right").alias("least")).select(
            "left", F.least("left", "least").alias("least"))
        large = both.where("right > left").join(least, "left").select(
            F.col("right").alias("left"), F.col("least").alias("right")).distinct()
        # Then each node and its smaller neighbours go to the smallest of them.
        least = large.groupBy("left").agg(F.min("right").alias("least"))
        small = large.join(least, "left")
        links = stored(small.select(F.col("right").alias("left"), F.col("least").alias("right")).unionByName(
            least.select("left", F.col("least").alias("right"))).where("left <> right").distinct())
        row = links.agg(F.count("*"), F.sum(F.xxhash64("left", "right").cast("decimal(38,0)"))).first()
        if row == before:
            break
        before = row
    return links.select(F.col("left").alias("node"), F.col("right").alias("component")).unionByName(
        links.select(F.col("right").alias("node"), F.col("right").alias("component")).distinct())
