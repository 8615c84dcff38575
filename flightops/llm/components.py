"""Connected components of a large, sparse graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightops.llm.stage import stored


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours of every node to the least one of them.

    With `larger`, only neighbours above the node move; else those up to it.
    The least neighbour comes from an aggregate, so that a node with very many
    neighbours is joined in splittable parts, never gathered as a group.
    """
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    moved = both.join(least, "a")
    if larger:
        links = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        links = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            moved.select("a", F.col("least").alias("b")))
    return links.where("a <> b").distinct()


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node with a smaller neighbour has only that one, which has none itself."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("below"), F.lit(0).alias("above")).union(
        edges.select("b", F.lit(0), F.lit(1)))
    nodes = ends.groupBy("node").agg(F.sum("below").alias("below"), F.max("above").alias("above"))
    return nodes.where("below > 1 or below = 1 and above = 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """`node` and `component` (the least node it reaches) of every node with an edge.

    `edges` has the long columns a and b.  Alternates large-star and small-star
    steps, which end in one star per component after few rounds even for long
    chains.  Edges from a node to itself and repeated edges change nothing.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = stored(edges, "edges")
    while not _are_stars(edges):
        edges = stored(_stars(_stars(edges, True), False), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
