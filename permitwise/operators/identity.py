"""Which identifiers belong together, over any number of steps.

Pairs are redirected in turns: the greater neighbours of each identifier to its
least one, then each identifier and its lesser neighbours to the least of them.
In the end every identifier points to the least of its group. Rounds grow with
the logarithm of the longest chain, and no task holds a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from permitwise.session import checkpoint_root


def to_least(pairs: DataFrame, keep: str) -> tuple[DataFrame, DataFrame]:
    """Each identifier's neighbours that ``keep`` holds for, and each identifier itself, with the least of them all."""
    least = pairs.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    moved = pairs.join(least, "a").filter(keep).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved, least.select("a", F.col("m").alias("b"))


def least_of_group(pairs: DataFrame) -> DataFrame:
    """(a, b) for each identifier ``a`` that is connected to lesser ones, with the least of them as ``b``."""
    checkpoint_root(pairs.sparkSession)
    now = pairs.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        either = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = to_least(either, "b > a")[0].distinct()
        moved, own = to_least(large, "b <> m")
        now = moved.unionByName(own).filter("a <> b").distinct().checkpoint()
        before, state = state, now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now
