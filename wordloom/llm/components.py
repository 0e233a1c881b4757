"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.llm.scratch import written


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` of every node named in ``links (a, b)``; the component is its smallest node.

    Alternating large-star and small-star steps: each step links the neighbours of a node to the
    smallest node around it, until every component is a star around its smallest node. That takes a
    number of steps that grows with the logarithm of the graph. A node with very many links is never
    gathered in one place: its smallest neighbour is an aggregate, joined back to its links. Links of
    a node to itself or to null are ignored.
    """
    edges = written(
        links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .where("a is not null and b is not null and a <> b")
        .distinct(),
        "components",
    )
    before = None
    while True:
        edges = written(_small_star(_large_star(edges)), "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    stars = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return stars.union(edges.select("low", "low").distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the smallest node around it."""
    around = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).union(edges.select("low", "high"))
    least = around.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    larger = around.where("other > node").join(least, "node")
    return larger.select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.select("high", F.col("least").alias("low"))).distinct()
