"""Dealing documents out to training shards of near-equal size.

Documents with equal text form a group that stays in one shard. Groups are
scheduled longest first: each goes to the shard with the fewest bytes so far,
taken from a heap. Groups larger than ``1 / (shards * grain)`` of all bytes are
scheduled one by one; there can be at most ``shards * grain`` of them. Smaller
groups are first hashed into as many bundles, so that the schedule has at most
``2 * shards * grain`` entries for any corpus.

Null text counts as empty, repeated rows are separate documents of one group,
an empty table gives an empty result, and other columns are ignored.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from permitwise.llm.stages import stage
from permitwise.sources.tables import read_table

ROW_BYTES = 16
ROWS_PER_RUN = 50_000


def longest_first(sizes: Iterable[tuple[str, int]], shards: int) -> list[tuple[str, int]]:
    """(unit, shard) for every (unit, size): the largest first, each to the least-loaded shard."""
    loads = [(0, shard) for shard in range(shards)]
    out = []
    for unit, size in sorted(sizes, key=lambda x: (-x[1], x[0])):
        load, shard = loads[0]
        heapq.heapreplace(loads, (load + size, shard))
        out.append((unit, shard))
    return out


def assign_shards(docs: DataFrame, shards: int = 40, grain: int = 256) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of every document.

    ``size`` is the text's UTF-8 bytes plus a fixed 16 for the row; ``slot``
    numbers the documents of a shard from 0 without gaps.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stage(
        docs.select(
            "doc_id",
            (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.md5(text).alias("group"),
        ),
        "shard-rows",
    )
    groups = rows.groupBy("group").agg(F.sum("size").alias("bytes"))
    total, count = rows.agg(F.sum("size"), F.count("*")).first()
    large = F.col("bytes") > (total or 0) / (shards * grain)
    bundle = F.pmod(F.xxhash64("group"), F.lit(shards * grain)).cast("string")
    units = groups.groupBy(F.when(large, F.col("group")).otherwise(bundle).alias("unit")).agg(F.sum("bytes").alias("bytes"))
    schedule = spark.createDataFrame(longest_first(units.collect(), shards), "unit string, shard int")
    by_group = schedule.select(F.col("unit").alias("group"), F.col("shard").alias("_own"))
    by_bundle = schedule.select(F.col("unit").alias("_bundle"), F.col("shard").alias("_shared"))
    runs = max(1, count // (shards * ROWS_PER_RUN))
    placed = (
        rows.withColumn("_bundle", bundle)
        .join(F.broadcast(by_group), "group", "left")
        .join(F.broadcast(by_bundle), "_bundle", "left")
        .select(
            "doc_id", "size", "text_crc32",
            F.coalesce("_own", "_shared").alias("shard"),
            F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(runs)).alias("_run"),
        )
    )
    return number_slots(placed)


def number_slots(placed: DataFrame) -> DataFrame:
    """Add ``slot``: runs of a shard are numbered apart and start where the run before ends."""
    before = Window.partitionBy("shard").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("shard", "_run").agg(F.count("*").alias("_n"))
        .select("shard", "_run", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    )
    within = Window.partitionBy("shard", "_run").orderBy("doc_id", "size", "text_crc32")
    return (
        placed.withColumn("_at", F.row_number().over(within) - 1)
        .join(starts, ["shard", "_run"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("_start") + F.col("_at")).alias("slot"))
    )


def shard_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes, equal texts together."""
    placed = assign_shards(read_table(spark, base, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
