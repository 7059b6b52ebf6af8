"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coordmill.llm.tables import stored


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (longs a, b) with the smallest node it reaches.

    Alternates two star steps until nothing changes: every node first ties its
    larger neighbours to the smallest node it knows, then ties itself and its
    smaller neighbours to it.  Rounds grow with the logarithm of the longest
    path, and a node with very many neighbours is handled by partial minima
    and a join, never gathered.  Returns (node, component), nodes with an edge only.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a != b").distinct(), "edges")
    before = _state(edges)
    while before[0]:
        both = edges.union(edges.select("b", "a").toDF("a", "b"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = (both.join(least, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(least, "a")
                 .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                           F.struct(F.col("b").alias("a"),
                                                    F.col("low").alias("b")))).alias("e"))
                 .select("e.a", "e.b").where("a != b").distinct())
        edges = stored(small, "edges")
        now = _state(edges)
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b")).distinct()
