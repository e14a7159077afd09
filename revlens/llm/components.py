"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.batches import saved


def _smallest(links: DataFrame) -> DataFrame:
    """Each node with the smallest of itself and its neighbours."""
    return links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of the links (``a``, ``b``); a component is named by its smallest node.

    Alternating large-star and small-star rounds: each node hands its larger,
    then its smaller neighbours to the smallest node around it, until every
    node hangs on its component's smallest. No round makes more links than
    twice the ones before it, and each is saved, so lineage stays short.
    """
    links = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = links.union(links.select("b", "a").toDF("a", "b"))
        links = both.join(_smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = links.where("a <> b").distinct()
        near = links.join(_smallest(links), "a")
        links = near.select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                              F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l")).select("l.*")
        links = saved(links.where("a <> b").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        state = now
