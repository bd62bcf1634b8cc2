"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexrel.llm.storage import saved


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b); component is the smallest node.

    Alternates two steps until the links no longer change: every node's larger neighbours
    are linked to its smallest neighbour, then its smaller neighbours are. The number of
    links never grows, and a node with very many links is only ever joined to one value.
    """
    links = _downward(links.select("a", "b"))
    state = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = _downward(_to_smallest(both).filter("a < b").select(F.col("b").alias("a"), "least"))
        links = _downward(_to_smallest(links).select("b", "least").union(_least(links)))
        links = saved(links, "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        state = now


def _downward(links: DataFrame) -> DataFrame:
    """Distinct links from the larger node `a` to the smaller node `b`."""
    a, b = links.columns
    return (
        links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a > b").distinct()
    )


def _least(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))


def _to_smallest(links: DataFrame) -> DataFrame:
    """Each link (a, b) with the smallest of `a` and its neighbours."""
    return links.join(_least(links), "a")
