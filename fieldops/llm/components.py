"""Connected components of a graph of links, as Spark jobs.

Every step replaces links by links to smaller neighbours until each node links straight to the
smallest node of its component (alternating "large star" and "small star" steps).  Nodes with
very many links are reduced by map-side minima first; no node's links are gathered in one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldops.session import stage


def _point_to_smallest(links: DataFrame, large: bool) -> DataFrame:
    """One star step over distinct links (a, b) with a > b."""
    both = links.select("a", "b")
    if large:
        both = both.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    moved = both.join(smallest, "a")
    if large:
        moved = moved.where("b > a")
    moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not large:
        moved = moved.unionByName(smallest.select("a", F.col("m").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node that has a link, from links (a, b).

    ``component`` is the smallest node that can be reached.  Self-links and nulls are ignored;
    a table without links gives an empty result.
    """
    current = stage(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                 F.least("a", "b").alias("b")).distinct())
    mark = None
    while True:
        found = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == mark or not found[0]:
            break
        mark = found
        current = stage(_point_to_smallest(_point_to_smallest(current, True), False))
    return (current.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(current.select(F.col("b").alias("node"), F.col("b").alias("component"))
                         .distinct()))
