"""Connected components of a table of links, by alternating star contractions.

Every step is a grouped minimum and a join over the links that are left, so
no component is ever gathered in one task or on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialmetrics.llm.common import saved


def _with_least(edges: DataFrame) -> DataFrame:
    """``edges`` (a, b) with the least node linked to ``a``, itself included, as ``m``."""
    least = edges.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    return edges.join(least, "a")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every node to the least neighbour of each smaller node next to it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return _with_least(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node's smaller neighbours, and itself, to the least of them; every edge has a > b."""
    least = _with_least(edges)
    ends = least.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
    return ends.where("a > b").distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """The linked nodes of ``links`` (a, b) as ``node`` with ``root``, the least node of the component.

    Links to itself, repeated and reversed links are allowed; links with a null
    end are ignored. Nodes without links are absent. Each step is written to
    the checkpoint folder; their number grows with the logarithm of the size.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = saved(edges, "links")
    before, now = None, _state(edges)
    while now != before:
        edges = saved(_small_star(_large_star(edges)), "links")
        before, now = now, _state(edges)
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return nodes.unionByName(nodes.select(F.col("root").alias("node"), "root")).distinct()
