"""Connected components of an edge table, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from permitwise.llm.stages import stage


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of an (a, b) edge table; the component is its smallest node.

    Alternates two steps until nothing changes: each node hands its smallest
    neighbour to its larger neighbours, then to its smaller ones. The number of
    passes grows with the logarithm of the graph's size.
    """
    now = stage(pairs_down(edges), "edges")
    mark = fingerprint(now)
    while True:
        both = now.union(now.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("low", "a"))
        larger = both.filter("b > a").join(nearest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        down = pairs_down(larger)
        lowest = down.groupBy("a").agg(F.min("b").alias("low"))
        smaller = down.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        now = stage(pairs_down(smaller.union(lowest.select("a", "low"))), "edges")
        if (new := fingerprint(now)) == mark:
            break
        mark = new
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(now.select("b", "b").distinct())


def pairs_down(edges: DataFrame) -> DataFrame:
    """Distinct edges as (larger, smaller) node."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()


def fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
