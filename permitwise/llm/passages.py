"""Removing passages that occur in a corpus before.

A passage is a run of at least ``min_words`` equal lower-case words, wherever
sentences and lines end. The occurrence with the smallest doc_id, and in it the
first, is kept; later ones are removed. Spans are UTF-8 byte offsets of the
original text. One or two equal words beyond a punctuation mark are left in the
text, since they are mostly chance.

Texts are first cut into paragraphs of a few dozen words, at places that their
own words decide, and equal paragraphs are grouped: later copies go as a whole.
Only first copies are looked into. There, each run of ``min_words`` words has a
shorter run in it, its seed; seeds are counted, and only runs whose seed occurs
twice are compared, so most of a corpus is never shuffled. In scripts without spaces each
character counts as a word, or in Thai, Lao, Khmer and Burmese a few of them.

Null, empty and short texts have no passages. Repeated rows of one doc_id count
as one document. Rows with a null doc_id rank first but are not reported. Other
columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from permitwise.llm.bitmap import in_bitmap, large_hash_bitmap
from permitwise.llm.stages import stage
from permitwise.llm.words import ASCII_LOWER, Words, mix, powers, split_words, text_chunks
from permitwise.sources.tables import read_table

WORD_BYTE = np.array([chr(b).isalnum() or b > 127 for b in range(256)])
UNIT_END = np.array([chr(b) in "\n.,;:!?" for b in range(256)])
CHANCE = 2
PARAGRAPH = 64
PLACE_BITS = 27


def unspaced_cuts(raw: np.ndarray) -> np.ndarray:
    """Where words begin or end inside text of scripts without spaces."""
    if not len(raw) or raw.max() < 0xE0:
        return np.zeros(0, np.int64)
    second, third = np.append(raw[1:], 0), np.append(raw[2:], [0, 0])[: len(raw)]
    ideograph = np.flatnonzero((raw >= 0xE3) & (raw <= 0xE9))
    southeast = (raw == 0xE0) & (second >= 0xB8) & (second <= 0xBB) | (raw == 0xE1) & np.isin(second, [0x80, 0x81, 0x82, 0x9E, 0x9F])
    return np.concatenate((ideograph, ideograph + 3, np.flatnonzero(southeast & (third % 4 == 0))))


def text_words(column: pa.Array) -> Iterator[tuple[Words, np.ndarray]]:
    """Words of runs of texts, and the offset of each text."""
    for row, raw, offsets in text_chunks(column):
        w = split_words(row, raw, np.union1d(offsets, unspaced_cuts(raw)), ~WORD_BYTE[raw], ASCII_LOWER)
        w.first = np.searchsorted(w.starts, offsets)
        yield w, offsets


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` words."""
    up, down = powers(len(hashes) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * up[: len(hashes)])))
    return mix((sums[size:] - sums[:-size]) * down[: len(sums) - size])


def sliding(pick: Callable, x: np.ndarray, size: int) -> np.ndarray:
    """The least or greatest of every ``size`` neighbours, a power of two."""
    step = 1
    while step < size:
        x, step = pick(x[:-step], x[step:]), step * 2
    return x


@dataclass
class Paragraphs:
    """The runs of ``size`` words of some texts, and the paragraphs that their first words lie in."""

    on: np.ndarray
    text: np.ndarray
    digest: np.ndarray
    opens: np.ndarray
    hashes: np.ndarray
    keys: np.ndarray

    @property
    def of_run(self) -> np.ndarray:
        return np.cumsum(self.opens) - 1


def paragraphs(w: Words, size: int, documents: np.ndarray) -> Paragraphs:
    """Cut texts where a run's hash is the least of ``PARAGRAPH`` neighbours; ``documents`` has a hash of each text's document."""
    text = np.repeat(np.arange(len(w.counts)), w.counts)[: len(w.hashes) - size + 1]
    on = np.flatnonzero(w.first[text + 1] - np.arange(len(text)) >= size)
    text, digest = text[on], run_hashes(w.hashes, size)[on]
    opens = np.concatenate(([True], text[1:] != text[:-1]))[: len(on)]
    if len(on) >= PARAGRAPH:
        edge = np.zeros(PARAGRAPH - 1, np.uint64)
        opens |= digest == sliding(np.maximum, np.concatenate((edge, sliding(np.minimum, digest, PARAGRAPH), edge)), PARAGRAPH)
    up, down = powers(len(on) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(digest) * up[: len(on)])))
    start = np.flatnonzero(opens)
    hashes = mix((sums[np.append(start[1:], len(on))] - sums[start]) * down[start])
    place = (on[start] - w.first[text[start]]).astype(np.uint64)
    return Paragraphs(on, text, digest, opens, hashes, mix(hashes + mix(documents[text[start] + w.row] + place)))


def seeds(w: Words, size: int, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The seed of every run of ``size`` words, and the seeds of all places that are one for a run in ``wanted``."""
    choice = 1 << (size // 2).bit_length() - 1
    short = run_hashes(w.hashes, size - choice + 1)
    least = sliding(np.minimum, short, choice)
    counts = np.zeros(len(least), bool)
    counts[wanted] = True
    edge = np.zeros(choice - 1, np.uint64)
    chosen = short == sliding(np.maximum, np.concatenate((edge, np.where(counts, least, np.uint64(0)), edge)), choice)
    return least, short[chosen]


def spans(w: Words, offsets: np.ndarray, first: np.ndarray, last: np.ndarray, text: np.ndarray) -> list[pa.Array]:
    """Places and bytes from word ``first`` to word ``last``, and the few words beside a punctuation mark at both ends."""
    marks = np.concatenate(([0], np.cumsum(UNIT_END[w.raw])))
    opens = np.concatenate(([True], marks[w.starts[1:]] > marks[w.ends[:-1]], [True]))
    opens[w.first] = True
    unit = np.flatnonzero(opens)
    skip = unit[np.searchsorted(unit, first)] - first
    cut = np.where(opens[last + 1], 0, last + 1 - unit[np.searchsorted(unit, last, "right") - 1])
    skip, cut = np.where(skip > CHANCE, 0, skip), np.where(cut > CHANCE, 0, cut)
    found = (first - w.first[text], last - w.first[text], w.starts[first] - offsets[text], w.ends[last] - offsets[text], skip, w.starts[first + skip] - w.starts[first], cut, w.ends[last] - w.ends[last - cut])
    return [pa.array(x.astype(np.int32)) for x in found]


SPAN = ("at", "last", "start", "end", "skip", "skip_bytes", "cut", "cut_bytes")


def scan_texts(docs: DataFrame, size: int, schema: str, rows: Callable[..., dict]) -> DataFrame:
    """Apply ``rows`` to the words and paragraphs of all texts that have a run of ``size`` words."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            documents = batch.column(2).to_numpy(zero_copy_only=False).view(np.uint64)
            for w, offsets in text_words(batch.column(1)):
                if len(w.hashes) >= size and len((p := paragraphs(w, size, documents)).on):
                    yield pa.RecordBatch.from_pydict(rows(w, offsets, p, batch.column(0)))

    return docs.select("doc_id", F.col("text").cast("string"), F.xxhash64("doc_id")).mapInArrow(scan, schema)


def all_paragraphs(docs: DataFrame, size: int) -> DataFrame:
    """digest, key of the place, doc_id, number of runs and span of every paragraph."""

    def rows(w: Words, offsets: np.ndarray, p: Paragraphs, ids: pa.Array) -> dict:
        start = np.flatnonzero(p.opens)
        runs = np.diff(np.append(start, len(p.on)))
        text = p.text[start]
        found = spans(w, offsets, p.on[start], p.on[start + runs - 1] + size - 1, text)
        return {"digest": p.hashes.view(np.int64), "key": p.keys.view(np.int64), "doc_id": ids.take(pa.array(text + w.row)), "runs": runs.astype(np.int32), **dict(zip(SPAN, found))}

    return scan_texts(docs, size, f"digest long, key long, doc_id {id_type(docs)}, runs int, " + ", ".join(f"{c} int" for c in SPAN), rows)


def id_type(docs: DataFrame) -> str:
    return docs.schema["doc_id"].dataType.simpleString()


def repeated_seeds(docs: DataFrame, size: int, first: Broadcast) -> DataFrame:
    """Seeds that occur at more than one place of first paragraphs."""

    def rows(w: Words, offsets: np.ndarray, p: Paragraphs, ids: pa.Array) -> dict:
        return {"seed": seeds(w, size, p.on[in_bitmap(p.keys, first.value)[p.of_run]])[1].view(np.int64)}

    return scan_texts(docs, size, "seed long", rows).groupBy("seed").agg(F.count("*").alias("n")).filter("n > 1")


def runs_of(docs: DataFrame, size: int, first: Broadcast, wanted: Broadcast) -> DataFrame:
    """digest, paragraph, doc_id and span of every run of ``size`` words in a first paragraph whose seed has a bit in ``wanted``."""

    def rows(w: Words, offsets: np.ndarray, p: Paragraphs, ids: pa.Array) -> dict:
        inside = in_bitmap(p.keys, first.value)[p.of_run]
        inside[inside] = in_bitmap(seeds(w, size, p.on[:0])[0][p.on[inside]], wanted.value)
        on, text = p.on[inside], p.text[inside]
        return {"digest": p.digest[inside].view(np.int64), "paragraph": p.hashes[p.of_run[inside]].view(np.int64), "doc_id": ids.take(pa.array(text + w.row)), **dict(zip(SPAN, spans(w, offsets, on, on + size - 1, text)))}

    return scan_texts(docs, size, f"digest long, paragraph long, doc_id {id_type(docs)}, " + ", ".join(f"{c} int" for c in SPAN), rows)


def later_copies(found: DataFrame) -> DataFrame:
    """Rows whose digest an earlier place has, with that place as ``kept``; rows without a doc_id are only kept."""
    place = F.struct("doc_id", "at")
    firsts = found.groupBy("digest").agg(F.min(place).alias("kept"), F.max(place).alias("_last")).filter("kept <> _last").drop("_last")
    return found.join(firsts, "digest").filter(F.col("doc_id").isNotNull() & ~place.eqNullSafe(F.col("kept")))


def repeated_passages(docs: DataFrame, min_words: int = 35) -> DataFrame:
    """doc_id, start, end, words and kept_doc_ids of every passage to remove."""
    context = docs.sparkSession.sparkContext
    units = stage(all_paragraphs(docs, min_words), "paragraphs")
    first = units.groupBy("digest").agg(F.min(F.struct("doc_id", "at", "key")).alias("first")).select("first.key")
    first_bits = context.broadcast(large_hash_bitmap(first, "key", PLACE_BITS))
    wanted_bits = context.broadcast(large_hash_bitmap(repeated_seeds(docs, min_words, first_bits), "seed", PLACE_BITS))
    runs = stage(later_copies(runs_of(docs, min_words, first_bits, wanted_bits)).withColumn("kept_doc_id", F.col("kept.doc_id")).drop("kept"), "repeated-runs")
    # A copied paragraph's words are kept where those of its first copy are: there, or still earlier.
    inner = runs.groupBy(F.col("paragraph").alias("digest"), F.col("doc_id").alias("first_id")).agg(F.collect_set("kept_doc_id").alias("earlier"), F.countDistinct("at").alias("n"))
    copies = later_copies(units).withColumn("first_id", F.col("kept.doc_id")).join(inner, ["digest", "first_id"], "left")
    own = F.when(F.col("n").isNull() | (F.col("n") < F.col("runs")), F.array("first_id")).otherwise(F.array().cast(f"array<{id_type(docs)}>"))
    later = runs.select("doc_id", *SPAN, F.array("kept_doc_id").alias("kept")).unionByName(copies.select("doc_id", *SPAN, F.concat(own, F.coalesce("earlier", F.array().cast(f"array<{id_type(docs)}>"))).alias("kept")))

    # ``last`` is the last word; passages that touch or overlap are one.
    in_order = Window.partitionBy("doc_id").orderBy("at", "last")
    apart = F.coalesce(F.col("at") > F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1)) + 1, F.lit(True))
    passages = (
        later.withColumn("apart", apart.cast("int")).withColumn("passage", F.sum("apart").over(in_order)).groupBy("doc_id", "passage")
        .agg(
            (F.max("last") - F.min("at") + 1).alias("words"),
            F.min(F.struct("at", "start", "skip", "skip_bytes")).alias("a"),
            F.max(F.struct("last", "end", "cut", "cut_bytes")).alias("b"),
            F.sort_array(F.array_compact(F.array_distinct(F.flatten(F.collect_set("kept"))))).alias("kept_doc_ids"),
        )
    )
    skips = F.col("words") - F.col("a.skip") >= min_words
    cuts = F.col("words") - F.when(skips, F.col("a.skip")).otherwise(0) - F.col("b.cut") >= min_words
    chance = lambda fits, name: F.when(fits, F.col(name)).otherwise(0)
    return passages.select(
        "doc_id",
        (F.col("a.start") + chance(skips, "a.skip_bytes")).alias("start"),
        (F.col("b.end") - chance(cuts, "b.cut_bytes")).alias("end"),
        (F.col("words") - chance(skips, "a.skip") - chance(cuts, "b.cut")).alias("words"),
        "kept_doc_ids",
    )


def document_passages(spark: SparkSession, base: str) -> DataFrame:
    """Passages of the documents that an earlier document, or the same one, already holds."""
    return repeated_passages(read_table(spark, base, "documents"))
