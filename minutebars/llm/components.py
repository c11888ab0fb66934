"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutebars.session import materialize


def _toward_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Connect neighbours of every node to the smallest node among them and itself.

    With ``larger_only`` each node moves its larger neighbours, else its smaller
    ones and itself.  The smallest neighbour comes from a partly aggregated
    minimum, so a node with very many edges is never gathered in one task.
    """
    if larger_only:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        moved = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = down.groupBy("a").agg(F.min("b").alias("low"))
        moved = (down.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(least.select("a", F.col("low").alias("b"))))
    return moved.where("a <> b").distinct()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Give every node that has an edge the smallest node it can reach, as ``node`` and ``component``.

    Alternates large-star and small-star steps until the edges are stars around
    the smallest nodes, which takes about the square of the logarithm of the
    longest path in steps.  Every step is a written table, so a lost executor
    costs one step.  Null ends, loops and repeated edges add nothing.
    """
    current = materialize(
        edges.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a <> b").distinct(), "edges")
    mark = None
    while True:
        following = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if following == mark or not following[0]:
            break
        mark = following
        current = materialize(_toward_smallest(_toward_smallest(current, True), False), "stars")
    return (current.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(current.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct())
