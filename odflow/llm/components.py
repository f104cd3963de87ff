"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odflow.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node with an edge; a component's name is its smallest node.

    ``edges`` has two columns ``a`` and ``b`` of whole numbers. In every round
    each node joins the neighbour that comes first in a hashed order, and the
    edges between the joined groups go on to the next round. Groups at least
    halve in two rounds, whatever the graph's shape. Minima are taken before
    the shuffle, so a node with very many edges sends few rows.
    """
    links = stored(edges.where("a <> b").select("a", "b").distinct(), "links")
    groups = None
    while not links.isEmpty():
        order = lambda c: F.struct(F.xxhash64(c).alias("h"), F.col(c).alias("node"))
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy("a").agg(F.min(order("b")).alias("best"))
        joined = stored(first.select("a", F.least("best", order("a"))["node"].alias("to")), "joined")
        if groups is None:
            groups = joined.select(F.col("a").alias("node"), F.col("to").alias("root"))
        else:
            moved = joined.select(F.col("a").alias("root"), "to")
            groups = groups.join(moved, "root", "left").select("node", F.coalesce("to", "root").alias("root"))
        left = joined.withColumnRenamed("to", "x")
        right = joined.select(F.col("a").alias("b"), F.col("to").alias("y"))
        links = links.join(left, "a").join(right, "b").where("x <> y")
        links = stored(links.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
    if groups is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    groups = stored(groups, "groups")
    names = groups.groupBy("root").agg(F.min("node").alias("component"))
    return groups.join(names, "root").select("node", "component")
