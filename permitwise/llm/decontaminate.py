"""Finding benchmark items in a corpus, also when their numbers or names were changed.

Texts are reduced to templates: numbers, names (capitalised words; those that
open a sentence are read both ways) and units after a number become typed
placeholders. Windows of template words are hashed and joined between benchmark
and documents. A match counts only where the placeholders agree: along one
alignment each value of the benchmark must stand for one value of the document
and the other way round. Windows that contradict the most frequent values are
left out, the others count.

A bitmap of the benchmark's window hashes, of fixed size, lets the scan of the
documents send only likely windows to the join. Items without a window, being
short or mostly numbers, are found where all their words and values stand in a
row; an item of one word is thus found wherever that word occurs. Null, empty
and wordless texts on either side match nothing. Repeated benchmark items and
repeated documents are reported under their own ids; other columns are ignored;
an empty table on either side gives an empty result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permitwise.llm.bitmap import hash_bitmap, in_bitmap
from permitwise.llm.words import ASCII_LOWER, Words, mix, powers, split_words, text_chunks
from permitwise.sources.tables import read_table

WINDOW = 8
LEAST_PLAIN = 5
LEAST_SURE = 3
FILTER_BITS = 24
NUMBER, UNIT, NAME = 1, 2, 3
UNITS = (
    "mm cm m km in ft yd mi mg g kg t lb oz ml l gal s sec min h hr hour hours minute minutes second seconds day days "
    "week weeks month months year years meter meters metre metres kilometer kilometers mile miles foot feet inch inches "
    "gram grams kilogram kilograms pound pounds liter liters litre litres dollar dollars cent cents euro euros percent "
    "degree degrees"
).split()
LETTER_OR_DIGIT = np.array([chr(b).isalnum() or b > 127 for b in range(256)])
DIGIT = np.array([chr(b).isdigit() and b < 128 for b in range(256)])
UPPER = np.array([chr(b).isupper() and b < 128 for b in range(256)])
SENTENCE_END = np.array([chr(b) in ".!?:\n" for b in range(256)])
DIGIT_MARK = np.array([chr(b) in ".," for b in range(256)])


def word_set(words: list[str]) -> np.ndarray:
    """Hashes of a list of words, as templates see them."""
    rows = [split_words(row, raw, at, ~LETTER_OR_DIGIT[raw], ASCII_LOWER) for row, raw, at in text_chunks(pa.array(words))]
    return np.concatenate([w.hashes for w in rows])


def words_with_numbers(row: int, raw: np.ndarray, offsets: np.ndarray) -> Words:
    """Lower-case words; a point or comma between digits belongs to the number."""
    before, after = np.concatenate(([0], raw[:-1])), np.concatenate((raw[1:], [0]))
    gap = ~LETTER_OR_DIGIT[raw] & ~(DIGIT_MARK[raw] & DIGIT[before] & DIGIT[after])
    return split_words(row, np.where(accented_capital(raw), raw + 32, raw).astype(np.uint8), offsets, gap, ASCII_LOWER)


def accented_capital(raw: np.ndarray) -> np.ndarray:
    """Second bytes of the capitals from À to Þ."""
    return (np.concatenate(([0], raw[:-1])) == 0xC3) & (raw >= 0x80) & (raw <= 0x9E)


def templates(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, kinds, capitalised sentence openings, value hashes, first word of each text) of runs of texts."""
    units = word_set(UNITS)
    for row, raw, offsets in text_chunks(column):
        accented = accented_capital(raw)
        w = words_with_numbers(row, raw, offsets)
        if not len(w.hashes):
            continue
        opens = np.zeros(len(w.hashes), bool)
        opens[w.first[:-1][w.counts > 0]] = True
        count = lambda marked, a, b: np.concatenate(([0], np.cumsum(marked)))[[b, a]]
        upto, since = count(DIGIT[raw], w.starts, w.ends)
        number = upto > since
        upto, since = count(SENTENCE_END[raw], np.concatenate(([0], w.ends[:-1])), w.starts)
        capital = UPPER[raw[w.starts]] | accented[np.minimum(w.starts + 1, len(raw) - 1)] & (raw[w.starts] == 0xC3)
        name = capital & ~number & ~opens & (upto == since)
        unit = np.isin(w.hashes, units) & np.concatenate(([False], number[:-1])) & ~opens
        kind = np.select([number, unit, name], [NUMBER, UNIT, NAME], 0)
        kept = np.flatnonzero(~(name & np.concatenate(([False], name[:-1])) & ~opens))
        values = np.add.reduceat(w.hashes, kept)
        yield row, kind[kept], (capital & (kind == 0))[kept], values, np.searchsorted(kept, w.first)


def exact_words(column: pa.Array) -> Iterator[tuple[int, Words]]:
    """(first row, words with their numbers) of runs of texts."""
    for row, raw, offsets in text_chunks(column):
        w = words_with_numbers(row, raw, offsets)
        if len(w.hashes):
            yield row, w


def template_windows(column: pa.Array, wanted: np.ndarray | None = None) -> Iterator[tuple[int, int, int, list[int]]]:
    """(row, position, hash, placeholder values) of windows with enough plain words and, if given, a bit in ``wanted``.

    A capitalised word that opens a sentence may be a name or not, so windows
    with one are given in both readings.
    """
    up, _ = powers(WINDOW + 1)
    placeholders = mix(np.arange(4, dtype=np.uint64) + np.uint64(77))
    held = lambda marked: (sums := np.concatenate(([0], np.cumsum(marked))))[WINDOW:] - sums[:-WINDOW]
    for row, kind, opening, values, first in templates(column):
        n = len(kind) - WINDOW + 1
        if n < 1:
            continue
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))[:n]
        usable = (first[text + 1] - np.arange(n) >= WINDOW) & (held(kind == 0) >= LEAST_PLAIN)
        named = np.where(opening, NAME, kind)
        for kinds, good in ((kind, usable), (named, usable & (held(opening) > 0) & (held(named == 0) >= LEAST_SURE))):
            tokens = np.where(kinds > 0, placeholders[kinds], values)
            hashes = mix(sum(tokens[i : n + i] * up[i + 1] for i in range(WINDOW)))
            for at in np.flatnonzero(good & in_bitmap(hashes, wanted) if wanted is not None else good):
                slots = values[at : at + WINDOW][kinds[at : at + WINDOW] > 0]
                yield row + int(text[at]), int(at - first[text[at]]), int(hashes[at].view(np.int64)), slots.view(np.int64).tolist()


def whole_texts(column: pa.Array) -> Iterator[tuple[int, int, int]]:
    """(row, words, hash) of every text with a word, as one run of equal words."""
    for row, w in exact_words(column):
        for text in np.flatnonzero(w.counts):
            start, size = w.first[text], int(w.counts[text])
            yield row + int(text), size, int(run_hashes(w.hashes[start : start + size], size)[0].view(np.int64))


def equal_runs(column: pa.Array, sizes: list[int], wanted: np.ndarray) -> Iterator[tuple[int, int]]:
    """(row, hash) of the runs of ``sizes`` words with a bit in ``wanted``, each once a text."""
    for row, w in exact_words(column):
        for size in sizes:
            hashes = run_hashes(w.hashes, size)
            at = np.flatnonzero(in_bitmap(hashes, wanted))
            text = np.searchsorted(w.first, at, "right") - 1
            inside = at + size <= w.first[text + 1]
            yield from sorted(set(zip((text[inside] + row).tolist(), hashes[at[inside]].view(np.int64).tolist())))


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` words."""
    up, down = powers(len(hashes) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * up[: len(hashes)])))
    return mix((sums[size:] - sums[:-size]) * down[: max(0, len(sums) - size)] + np.uint64(size))


def windows_of(texts: DataFrame, key: str, wanted: np.ndarray | None = None, sizes: list[int] | None = None) -> DataFrame:
    """One row per window of every text: key, at, window, values and size.

    Without ``wanted``, a text that has no window gets one over all its ``size``
    words; with it, runs of ``sizes`` words are compared with those.
    """
    shared = texts.sparkSession.sparkContext.broadcast(wanted)
    kind = texts.schema[key].dataType.simpleString()
    fields = pa.schema([("at", pa.int64()), ("window", pa.int64()), ("values", pa.list_(pa.int64())), ("size", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(*f, 0) for f in template_windows(batch.column(1), shared.value)]
            if shared.value is None:
                covered = {f[0] for f in found}
                found += [(row, 0, window, [], size) for row, size, window in whole_texts(batch.column(1)) if row not in covered]
            elif sizes:
                found += [(row, 0, window, [], 0) for row, window in equal_runs(batch.column(1), sizes, shared.value)]
            keys = batch.column(0).take(pa.array([f[0] for f in found], pa.int64()))
            rest = [pa.array([f[i] for f in found], fields.field(i - 1).type) for i in (1, 2, 3, 4)]
            yield pa.RecordBatch.from_arrays([keys, *rest], [key, *fields.names])

    return texts.select(key, F.col("text").cast("string")).mapInArrow(scan, f"`{key}` {kind}, at long, window long, values array<long>, size long")


def agreement(windows: list[dict]) -> Iterator[tuple[int, bool, int, list[tuple[int, int]]]]:
    """(item position, whether its values agree, positions that agree, changed values) of the windows of one alignment.

    A value stands for one value of the other side: that of the pair which most
    windows hold, or on a tie the unchanged one.
    """
    held: dict[int, list[set[tuple[int, int]]]] = {}
    for w in windows:
        held.setdefault(w["item_at"], []).append(set(zip(w["item_values"], w["values"])))
    seen = Counter(pair for sets in held.values() for pair in set().union(*sets))
    there, back = {}, {}
    for a, b in sorted(seen, key=lambda pair: (-seen[pair], pair[0] != pair[1], pair)):
        if a not in there and b not in back:
            there[a], back[b] = b, a
    agrees = {at: any(all(there.get(a) == b for a, b in pairs) for pairs in sets) for at, sets in held.items()}
    n = sum(agrees.values())
    for at, sets in held.items():
        yield at, agrees[at], n, [(a, b) for a, b in set().union(*sets) if a != b]


def judged_windows(aligned: DataFrame) -> DataFrame:
    """One row per item position of every alignment: doc_id, item_id, shift, item_at, agrees, n, changed."""
    kinds = {name: aligned.schema[name].dataType.simpleString() for name in ("doc_id", "item_id", "shift")}
    types = {"item_at": pa.int64(), "agrees": pa.bool_(), "n": pa.int64(), "changed": pa.list_(pa.list_(pa.int64()))}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(row, *judged) for row, windows in enumerate(batch.column("windows").to_pylist()) for judged in agreement(windows)]
            rows = pa.array([f[0] for f in found], pa.int64())
            rest = [pa.array([f[i] for f in found], kind) for i, kind in enumerate(types.values(), 1)]
            yield pa.RecordBatch.from_arrays([*(batch.column(name).take(rows) for name in kinds), *rest], [*kinds, *types])

    keys = ", ".join(f"`{name}` {kind}" for name, kind in kinds.items())
    return aligned.mapInArrow(scan, f"{keys}, item_at long, agrees boolean, n long, changed array<array<long>>")


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_coverage: float = 0.5) -> DataFrame:
    """doc_id, item_id and coverage of every document that holds at least ``min_coverage`` of an item's windows.

    Each window of an item counts once, however often the document repeats it.
    ``changed_values`` counts placeholders whose value differs from the benchmark's.
    """
    items = windows_of(benchmark, "item_id").withColumnRenamed("at", "item_at").withColumnRenamed("values", "item_values")
    sizes = items.groupBy("item_id").agg(F.countDistinct("item_at").alias("windows"))
    whole = [r["size"] for r in items.filter("size > 0").select("size").distinct().collect()]
    found = windows_of(docs, "doc_id", hash_bitmap(items, "window", FILTER_BITS), whole).drop("size").join(items, "window")
    window = F.struct("item_at", "item_values", "values")
    aligned = found.groupBy("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).agg(F.collect_set(window).alias("windows"))
    return (
        judged_windows(aligned)
        .groupBy("doc_id", "item_id", "item_at")
        .agg(F.bool_or("agrees").alias("agrees"), F.max_by("changed", F.struct("agrees", "n", "shift")).alias("changed"))
        .groupBy("doc_id", "item_id")
        .agg(F.count_if("agrees").alias("n"), F.size(F.array_distinct(F.flatten(F.collect_list("changed")))).alias("changed_values"))
        .join(sizes, "item_id")
        .withColumn("coverage", F.col("n") / F.col("windows"))
        .filter(F.col("coverage") >= min_coverage)
        .select("doc_id", "item_id", "coverage", "changed_values")
    )


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents that contain items of the benchmark."""
    return find_leaks(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
