"""Exact top-k search by inner product, in three phases with one uniform threshold.

The components of a vector are cut into ``SLICES`` slices, each with a list of
local scores. Phase one gathers, for every query, the vectors that lead a slice
and takes the k-th best of their full scores as a floor. A vector can only reach
the floor if one of its local scores reaches the floor divided by the number of
slices, which is the cutoff that phase two hands out. It collects the entries at
or above the cutoff and drops those whose upper bound stays below the floor.
Phase three resolves the missing local scores of the rest exactly.

Queries meet candidates in blocks. Equal vectors are scored once and stand for
the k + 1 smallest ids among them, as no further copy can be in a result.

Components are scaled to integers with floor(256 * x). Vectors that are null or
hold a null or non-finite component take no part; shorter vectors count as
padded with zeros. Ties go to the smaller vec_id, repeated rows of a query's own
id are never its results, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from permitwise.llm.stages import stage
from permitwise.sources.tables import read_table

SLICES = 2
QUERY_BLOCK = 2048
VECTOR_BLOCK = 8192
CHUNK = 256
INT64 = np.iinfo(np.int64)


def integer_vectors(rows: DataFrame) -> DataFrame:
    """vec_id and the scaled components of every usable vector."""
    value = F.col("embedding").cast("array<double>")
    usable = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return rows.filter(F.col("vec_id").isNotNull() & value.isNotNull() & usable).select(
        "vec_id", F.transform(value, lambda x: F.floor(x * 256).cast("long")).alias("v")
    )


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of integer rows; beyond 64 bits they stay at the largest or smallest value."""
    bound = float(np.abs(a.astype(float)).max(initial=0)) * float(np.abs(b.astype(float)).max(initial=0)) * a.shape[1]
    if bound < 2**53:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    if bound < 2**62:
        return a @ b.T
    return np.clip(a.astype(object) @ b.astype(object).T, INT64.min, INT64.max).astype(np.int64)


def matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of an Arrow list column, padded with zeros to ``width``."""
    lists = column.combine_chunks()
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(lists), width), np.int64)
    row = np.repeat(np.arange(len(lists)), lengths)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = lists.flatten().to_numpy()
    return out


def blocks(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]]:
    """(query rows, vector rows, floors, local scores by slice) of one block pair, some queries at a time."""
    width = max(1, pa.compute.max(pa.compute.list_value_length(table["v"])).as_py() or 0)
    vectors, asks = matrix(table["v"], width), table["asks"].to_numpy()
    query, held = np.flatnonzero(asks), np.flatnonzero(~asks)
    floors = table["floor"].to_numpy() if "floor" in table.column_names else np.zeros(len(asks), np.int64)
    cuts = np.linspace(0, width, SLICES + 1).astype(int)
    for at in range(0, len(query) if len(held) else 0, CHUNK):
        q = query[at : at + CHUNK]
        yield q, held, floors[q], [products(vectors[q, a:b], vectors[held, a:b]) for a, b in zip(cuts[:-1], cuts[1:])]


def leading(k: int):
    """Phase one: full scores of the vectors that lead a slice."""

    def gather(table: pa.Table) -> pa.Table:
        ids, copies, found = table["rep"].to_numpy(), table["copies"].to_numpy(), []
        for query, held, _, local in blocks(table):
            total, n = sum(local), min(k, len(held))
            tops = np.concatenate([np.argpartition(-x, n - 1, axis=1)[:, :n] for x in local], axis=1)
            for row, top in enumerate(tops):
                top = np.unique(top)
                found.append((np.full(len(top), ids[query[row]]), total[row, top], copies[held[top]]))
        columns = [np.concatenate([np.zeros(0, np.int64), *(f[i] for f in found)]) for i in range(3)]
        return pa.table([pa.array(c.astype(np.int64)) for c in columns], ["query", "score", "copies"])

    return gather


def reaching(table: pa.Table) -> pa.Table:
    """Phases two and three: every vector whose full score reaches its query's floor."""
    ids, found = table["rep"].to_numpy(), []
    for query, held, floor, local in blocks(table):
        cutoff = -(-floor // SLICES)[:, None]
        seen = [x >= cutoff for x in local]
        bound = sum(np.where(s, x, cutoff - 1) for s, x in zip(seen, local))
        row, column = np.nonzero(np.logical_or.reduce(seen) & (bound >= floor[:, None]))
        score = sum(x[row, column] for x in local)
        good = score >= floor[row]
        found.append((ids[query[row[good]]], ids[held[column[good]]], score[good]))
    columns = [np.concatenate([np.zeros(0, np.int64), *(f[i] for f in found)]) for i in range(3)]
    return pa.table([pa.array(c.astype(np.int64)) for c in columns], ["query", "rep", "score"])


def top_k(rows: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """query_id, rank, vec_id and score of the k best other vectors of every query."""
    keyed = integer_vectors(rows).withColumn("key", F.sha2(F.to_json("v"), 256)).withColumn("asks", is_query)
    keyed = stage(keyed.distinct(), "vectors")
    nth = F.row_number().over(Window.partitionBy("key").orderBy("vec_id"))
    smallest = stage(keyed.select("key", "vec_id").withColumn("nth", nth).filter(F.col("nth") <= k + 1), "vector-ids")
    reps = smallest.groupBy("key").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"))
    vectors = stage(keyed.join(reps.withColumnRenamed("rep", "vec_id"), ["key", "vec_id"]).select("key", F.col("vec_id").alias("rep"), "copies", "v"), "distinct-vectors")
    asked = keyed.filter("asks").select("key").distinct()
    queries = stage(vectors.join(asked, "key", "left_semi").select("rep", "copies", "v"), "query-vectors")
    held = -(-vectors.count() // VECTOR_BLOCK) or 1
    asking = -(-queries.count() // QUERY_BLOCK) or 1

    def paired(queries: DataFrame) -> DataFrame:
        """Each block of queries beside each block of vectors."""
        own = lambda n: F.pmod(F.xxhash64("rep"), F.lit(n)).cast("int")
        every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
        left = queries.withColumns({"asks": F.lit(True), "a": own(asking)}).withColumn("b", every(held))
        right = vectors.drop("key").withColumns({"asks": F.lit(False), "b": own(held)}).withColumn("a", every(asking))
        return left.unionByName(right.withColumn("floor", F.lit(0).cast("long")) if "floor" in queries.columns else right).groupBy("a", "b")

    best = Window.partitionBy("query").orderBy(F.desc("score"))
    upto = best.rowsBetween(Window.unboundedPreceding, -1)
    gathered = paired(queries).applyInArrow(leading(k + 1), "query long, score long, copies long")
    floors = (
        gathered.withColumn("before", F.coalesce(F.sum("copies").over(upto), F.lit(0)))
        .groupBy("query").agg(F.min(F.when(F.col("before") <= k, F.col("score"))).alias("low"), F.sum("copies").alias("n"))
        .select(F.col("query").alias("rep"), F.when(F.col("n") > k, F.col("low")).otherwise(F.lit(-(2**62))).alias("floor"))
    )
    scored = stage(paired(queries.join(floors, "rep")).applyInArrow(reaching, "query long, rep long, score long"), "scores")
    names = smallest.join(reps, "key").select("rep", "vec_id")
    rank = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    lists = scored.join(names, "rep").withColumn("nth", F.row_number().over(rank)).filter(F.col("nth") <= k + 1).select("query", "vec_id", "score")
    asks = keyed.filter("asks").select(F.col("vec_id").alias("query_id"), "key").distinct().join(reps.select("key", F.col("rep").alias("query")), "key")
    final = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        asks.join(lists, "query").filter("vec_id <> query_id")
        .withColumn("rank", F.row_number().over(final)).filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The 5 best matches of every fiftieth vector among all others."""
    return top_k(read_table(spark, base, "embeddings"), F.col("vec_id") % 50 == 0)
