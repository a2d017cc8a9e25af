"""Connected components of a large graph, by repeatedly pulling links towards the smallest node."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.rows import saved


def _towards_least(links: DataFrame) -> DataFrame:
    """Links every neighbour of a node (column ``a``), and the node itself, to the least of them."""
    least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    neighbours = links.join(least, "a")
    return neighbours.select("a", "b", "least")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for every node that has a
    link to another. ``links`` has the columns ``a`` and ``b`` of an orderable type.

    Each pass first links the larger neighbours of every node to its smallest neighbour, then
    gathers the smaller ones there too. A pass never makes more links than it was given, and
    the number of passes grows with the logarithm of the longest chain."""
    links = saved(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _towards_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        small = _towards_least(large)
        links = saved(small.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                      .unionByName(small.select("a", F.col("least").alias("b"))).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.toDF("node", "root")
        before = now
