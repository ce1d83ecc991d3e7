"""CSV records with line breaks inside quoted cells, from files that many tasks read.

Spark's text reader cuts a large file into splits of whole lines. Whether a
split begins inside a quoted cell follows from the number of quote signs before
it: each split counts its own, and a running sum over the splits of a file tells
how each begins. Every split then joins its lines to records by itself. Only the
records that cross from one split to the next are put together afterwards.

A quote sign inside a cell is doubled. Line breaks are ``\\n`` or ``\\r\\n``. Empty
lines between records are skipped, and each file's first record is its header.
A file whose last cell is never closed ends with one record that holds the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WHOLE, REST, BEGUN = 0, 1, 2
RECORDS = "file string, split long, part int, header boolean, record string"


def quoted_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines in file order within each split, each with whether it holds an odd number of quote signs."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"), "value", (quotes % 2 == 1).alias("odd")
    )


def open_splits(lines: DataFrame) -> DataFrame:
    """The splits that begin or end inside a quoted cell; one row per split at most."""
    counted = lines.groupBy("file", "split").agg((F.count_if("odd") % 2).alias("n"))
    before = F.sum("n").over(Window.partitionBy("file").orderBy("split")) - F.col("n")
    return counted.withColumn("inside", before % 2 == 1).filter("inside or n = 1").select("file", "split", "inside")


def joined_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records of each split: whole ones, the rest of one begun earlier, and one that the next split ends."""
    at, inside, held, part, first = None, False, [], WHOLE, False

    def rows(records: list[str] | pa.Array, parts: np.ndarray, header: bool) -> pa.RecordBatch:
        n, heads = len(records), np.zeros(len(records), bool)
        heads[:1] = header
        return pa.RecordBatch.from_arrays(
            [pa.array([at[0]] * n, pa.string()), pa.array([at[1]] * n, pa.int64()), pa.array(parts, pa.int32()), pa.array(heads), pa.array(records, pa.string())],
            ["file", "split", "part", "header", "record"],
        )

    def left_over() -> Iterator[pa.RecordBatch]:
        if held:
            yield rows(["\n".join(held)], np.array([part or BEGUN]), first)

    for batch in batches:
        file, split = (batch[c].dictionary_encode().indices.to_numpy() for c in ("file", "split"))
        cuts = [0, *(np.flatnonzero((np.diff(file) != 0) | (np.diff(split) != 0)) + 1), len(batch)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if a == b:
                continue
            here = (batch["file"][a].as_py(), batch["split"][a].as_py())
            if here != at:
                yield from left_over()
                at, inside, held, first = here, bool(batch["inside"][a].as_py()), [], here[1] == 0
                part = REST if inside else WHOLE
            odd = batch["odd"].slice(a, b - a).to_numpy(zero_copy_only=False).astype(np.int64)
            open_before = (int(inside) + np.cumsum(odd) - odd) % 2
            starts = np.flatnonzero(open_before == 0)
            continues = bool(open_before[0])
            offsets = np.concatenate(([0] if continues else [], starts, [b - a])).astype(np.int32)
            records = pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), batch["value"].slice(a, b - a)), "\n")
            inside = bool((open_before[-1] + odd[-1]) % 2)
            parts = np.zeros(len(records), np.int64)
            if continues:
                held.append(records[0].as_py())
                if len(records) == 1 and inside:
                    continue
                records = pa.concat_arrays([pa.array(["\n".join(held)], records.type), records.slice(1)])
                parts[0], held, part = part, [], WHOLE
            if inside:
                held, records, parts = [records[-1].as_py()], records.slice(0, len(records) - 1), parts[:-1]
            if len(records):
                yield rows(records, parts, first)
                first = False
    yield from left_over()


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """``record``: the text of every record but the headers."""
    lines = quoted_lines(spark, path)
    crossing = F.broadcast(open_splits(lines))  # bounded by the number of splits; most begin and end between records
    inner = lines.join(crossing, ["file", "split"], "left").select("file", "split", "value", "odd", F.coalesce("inside", F.lit(False)).alias("inside"))
    whole = inner.mapInArrow(joined_records, RECORDS).filter(F.col("part") == WHOLE)
    pieces = lines.join(crossing, ["file", "split"]).select("file", "split", "value", "odd", "inside").mapInArrow(joined_records, RECORDS).filter(F.col("part") != WHOLE)
    order = Window.partitionBy("file").orderBy("split", "part")
    crossed = (
        pieces.withColumn("nth", F.count_if(F.col("part") == BEGUN).over(order))
        .groupBy("file", "nth").agg(F.sort_array(F.collect_list(F.struct("split", "part", "record"))).alias("pieces"), F.max("header").alias("header"))
        .select("header", F.array_join(F.col("pieces.record"), "\n").alias("record"))
    )
    records = whole.select("header", "record").unionByName(crossed).filter("not header")
    return records.select(F.regexp_replace("record", "\r$", "").alias("record")).filter("record <> ''")


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """All columns of the headed CSV files at ``path`` as text."""
    names = spark.read.option("header", True).option("multiLine", True).option("escape", '"').option("inferSchema", False).csv(path).columns
    schema = ", ".join(f"`{n.replace('`', '``')}` string" for n in names)
    return csv_records(spark, path).select(F.from_csv("record", schema, {"escape": '"', "mode": "PERMISSIVE"}).alias("r")).select("r.*")
