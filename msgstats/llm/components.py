"""Connected components of links that may outgrow any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgstats.llm.shared import stored


def components(links: DataFrame) -> DataFrame:
    """For links (a, b), every node that has one with the smallest node it reaches: node, root.

    Alternates two steps until nothing changes: each node hands its larger neighbours
    on to the smallest one, then its smaller ones. A node's smallest neighbour comes from
    an aggregate, so a node with very many links is never gathered anywhere. Every round
    is stored, which cuts lineage.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = stored(links.distinct(), "links")
    before = None
    while True:
        links = _hand_on(links.union(links.select("b", "a")), larger=True)
        links = stored(_hand_on(links, larger=False), "links")
        # Sums of all links tell whether the set changed; both must stay the same.
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before = state


def _hand_on(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's neighbours b (only the larger or only the smaller ones) to its smallest."""
    least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    met = links.join(least, "a")
    if larger:
        met = met.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        met = met.where("b < a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return met.where("a != b").distinct()
