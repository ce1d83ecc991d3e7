"""Exact quantiles of a large numeric column.

A sketch brackets each wanted rank on its own. Rows below each bracket are
counted, and only the distinct values inside it are ranked, so a task ranks a
few hundred-thousandths of the rows however far apart the ranks lie. A bracket
that misses its rank is widened and tried again. The result is the same as
linear interpolation between order statistics.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SKETCH_ACCURACY = 100_000


def brackets(values: DataFrame, ranks: list[int], n: int, accuracy: int, margin: float) -> list[tuple[int, float, float, int, int]]:
    """(rank, low, high, rows below low, rows inside) for every 0-based rank of column ``v``."""
    at = [q for k in ranks for q in (max(0.0, k / n - margin), min(1.0, (k + 1) / n + margin))]
    bounds = values.agg(F.percentile_approx("v", at, accuracy).alias("q")).first().q
    sides = list(zip(ranks, bounds[::2], bounds[1::2]))
    counts = values.agg(*[c for _, lo, hi in sides for c in (F.count_if(F.col("v") < lo), F.count_if(F.col("v").between(lo, hi)))]).first()
    return [(*side, counts[2 * i], counts[2 * i + 1]) for i, side in enumerate(sides)]


def values_at(values: DataFrame, ranks: list[int], n: int, accuracy: int) -> dict[int, float]:
    """Exact values at the given 0-based ranks of column ``v`` (no nulls)."""
    out: dict[int, float] = {}
    margin = 2 / accuracy
    while pending := [k for k in ranks if k not in out]:
        found = [b for b in brackets(values, pending, n, accuracy, margin) if b[3] <= b[0] < b[3] + b[4]]
        margin *= 8
        if not found:
            continue
        wanted = F.array(*[F.struct(F.lit(k).cast("long").alias("k"), F.lit(lo).alias("lo"), F.lit(hi).alias("hi"), F.lit(below).cast("long").alias("below")) for k, lo, hi, below, _ in found])
        inside = values.select("v", F.explode(F.filter(wanted, lambda b: F.col("v").between(b["lo"], b["hi"]))).alias("b"))
        upto = F.sum("c").over(Window.partitionBy("k").orderBy("v")) + F.col("below")
        ranked = inside.groupBy("b.k", "b.below", "v").agg(F.count("*").alias("c")).withColumn("upto", upto)
        out |= {r.k: float(r.v) for r in ranked.filter("k >= upto - c and k < upto").collect()}
    return out


def exact_quantiles(df: DataFrame, col: str | Column, qs: list[float], accuracy: int = SKETCH_ACCURACY) -> list[float | None]:
    """Exact linearly interpolated quantiles of a numeric column (nulls and NaN ignored)."""
    c = F.col(col) if isinstance(col, str) else col
    # The passes below all read this one column; keep it instead of recomputing its lineage.
    values = df.select(c.cast("double").alias("v")).filter(F.col("v").isNotNull() & ~F.isnan("v")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = values.count()
        if n == 0:
            return [None for _ in qs]
        pos = [(n - 1) * q for q in qs]
        ranks = sorted({int(math.floor(p)) for p in pos} | {int(math.ceil(p)) for p in pos})
        kth = values_at(values, ranks, n, accuracy)
    finally:
        values.unpersist()
    out = []
    for p in pos:
        a, b = kth[int(math.floor(p))], kth[int(math.ceil(p))]
        out.append(a + (p - math.floor(p)) * (b - a))
    return out
