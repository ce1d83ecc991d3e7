"""How far the sources of a language differ in their words.

Each source's smoothed shares p of the language's terms are compared with those
of every other source, and of the language as a whole, by (p - q)^2 / q.

A term's share follows from its count alone, so two sources need no pass over
their common terms: each keeps one bitset of terms per count, and the ones that
two bitsets have in common say how many terms have that pair of counts. Terms
that a source lacks need no bitset, as their number is what remains of the rest.

Null text, language and source count as empty. Repeated rows count each time. A
source without terms is compared like the others; a language without any term
kept gives 0 everywhere. Other columns are ignored; an empty table gives an
empty result. Sums are exact as long as a language keeps below a billion terms.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from permitwise.llm.stages import stage
from permitwise.sources.tables import read_table

MIN_DOCUMENTS = 3
TOP_TERMS = 200
SCALE = 1_000_000_000
ROWS_PER_BLOCK = 100_000
TERMS_HELD = 400_000
WORD_BITS = 64
#: ASCII letters in lower case and all bytes of other characters stay; the rest separates terms.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)).lower()


def count_terms(docs: DataFrame) -> DataFrame:
    """lang, source, term, n (occurrences) and docs (documents that hold it); the term '' counts the documents of a source."""
    schema = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.binary()), ("n", pa.int64()), ("docs", pa.int64())])

    def rows(counts: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
        for (lang, source), (found, held) in counts.items():
            terms = list(held)
            yield pa.RecordBatch.from_arrays([pa.array([x] * len(terms), t) for x, t in ((lang, pa.string()), (source, pa.string()))] + [pa.array(terms, pa.binary()), pa.array(map(found.__getitem__, terms), pa.int64()), pa.array(held.values(), pa.int64())], schema=schema)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        for batch in batches:
            for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                terms = text.as_py().translate(TERM_BYTES).split()
                found, held = counts.setdefault((lang, source), (Counter(), Counter()))
                found.update(terms)
                held.update({b"", *terms})
            if sum(len(held) for _, held in counts.values()) > TERMS_HELD:
                yield from rows(counts)
                counts = {}
        yield from rows(counts)

    keys = [F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]
    partial = docs.select(*keys, F.coalesce("text", F.lit("")).cast("binary").alias("text")).mapInArrow(count, "lang string, source string, term binary, n long, docs long")
    return partial.groupBy("lang", "source", F.col("term").cast("string").alias("term")).agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(count: str, total: str, terms: str) -> F.Column:
    """The smoothed share of a term in billionths, from 1."""
    return F.expr(f"1 + (cast({SCALE} as decimal(19, 0)) * ({count} + 1)) div ({total} + {terms})")


def distance(p: str, q: str) -> F.Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div {q}")


def joint_sums(levels: pa.Table) -> pa.Table:
    """What the terms that two sources both hold add to their sums, beside what each would add if the other lacked them.

    ``levels`` has a row per term and source of one block: place of the term,
    source, count, its share p and the source's share p0 of a term it lacks.
    """
    place, source, count, p, p0 = (levels.column(c).to_numpy() for c in ("place", "source", "n", "p", "p0"))
    names, source = np.unique(source, return_inverse=True)
    order = np.lexsort((count, source))
    place, source, count, p, p0 = (x[order] for x in (place, source, count, p, p0))
    first = np.ones(len(order), bool)
    first[1:] = (source[1:] != source[:-1]) | (count[1:] != count[:-1])
    level = np.cumsum(first) - 1
    source, p, p0 = source[first], p[first], p0[first]
    # Words of 64 terms by level: only those with a term are kept.
    key, at = np.unique(place // WORD_BITS * len(p) + level, return_inverse=True)
    bits = np.zeros(len(key), np.uint64)
    np.bitwise_or.at(bits, at, np.uint64(1) << (place % WORD_BITS).astype(np.uint64))
    column, level = key // len(p), key % len(p)
    cells: list[tuple[np.ndarray, np.ndarray]] = []
    for low, high in zip(*(np.searchsorted(column, np.unique(column), side) for side in ("left", "right"))):
        common = np.bitwise_count(bits[low:high, None] & bits[None, low:high])
        a, b = np.nonzero(common)
        a, b, n = level[low:high][a], level[low:high][b], common[a, b].astype(np.int64)
        other = source[a] != source[b]
        cells.append((a[other] * len(p) + b[other], n[other]))
    pair, at = np.unique(np.concatenate([k for k, _ in cells]), return_inverse=True)
    joint = np.zeros(len(pair), np.int64)
    np.add.at(joint, at, np.concatenate([n for _, n in cells]))
    a, b = pair // len(p), pair % len(p)

    def f(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // q

    value = joint * (f(p[a], p[b]) - f(p[a], p0[b]) - f(p0[a], p[b]) + f(p0[a], p0[b]))
    both, at = np.unique(source[a] * len(names) + source[b], return_inverse=True)
    total = np.zeros(len(both), np.int64)
    np.add.at(total, at, value)
    return pa.table({"lang": pa.array([levels.column("lang")[0].as_py()] * len(both), pa.string()), "source": pa.array(names[both // len(names)], pa.string()), "item": pa.array(names[both % len(names)], pa.string()), "value": total})


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """lang, source, part, item, value and rank: how far each source is from the others and which terms set it apart.

    Part ``pair`` sums over all terms kept, with q the other source's shares, and
    ranks all sources; part ``term`` lists the terms that the source has more of
    than its language, with q the language's shares, up to ``top_terms``. Terms in
    fewer than ``min_documents`` documents of the language aren't kept.
    """
    counts = stage(count_terms(docs), "source-terms")
    terms = stage(
        counts.filter("term <> ''")
        .groupBy("lang", "term")
        .agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("held"))
        .filter(F.col("docs") >= min_documents)
        .select("lang", "term", "lang_n", "held", F.monotonically_increasing_id().alias("place")),
        "kept-terms",
    )
    held = terms.select("lang", "term", "lang_n", "place", F.inline("held"))
    langs = terms.groupBy("lang").agg(F.sum("lang_n").alias("lang_total"), F.count(F.lit(1)).alias("terms"), F.sum(F.size("held")).alias("rows"))
    totals = held.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = counts.filter("term = ''").select("lang", "source").join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    # Without kept terms there is nothing to sum, so any share does.
    sources = stage(sources.select("lang", "source", "lang_total", "rows", F.coalesce("terms", F.lit(0)).alias("terms"), F.coalesce("total", F.lit(0)).alias("total")).withColumn("p0", F.when(F.col("terms") > 0, share("0", "total", "terms")).otherwise(1)), "term-sources")
    rows = held.join(sources, ["lang", "source"]).withColumn("p", share("n", "total", "terms"))

    q = share("lang_n", "lang_total", "terms")
    apart = rows.withColumn("q", q).filter("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), distance("p", "q").alias("value"))

    block = F.expr(f"pmod(place div {WORD_BITS}, rows div {ROWS_PER_BLOCK} + 1)")
    joint = rows.select("lang", block.alias("block"), "place", "source", "n", "p", "p0").groupBy("lang", "block").applyInArrow(joint_sums, "lang string, source string, item string, value long")
    pairs = sources.select("lang", "source", "terms", "p0").join(sources.select("lang", F.col("source").alias("item"), F.col("p0").alias("q0")), "lang").filter("source <> item")
    counted = rows.groupBy("lang", "source", "n", "p").agg(F.count(F.lit(1)).alias("k"))
    neither = pairs.withColumn("base", distance("p0", "q0"))
    own = neither.join(counted, ["lang", "source"]).select("lang", "source", "item", (F.col("k") * (distance("p", "q0") - F.col("base"))).alias("value"))
    others = neither.join(counted.withColumnRenamed("source", "item").withColumnRenamed("p", "q"), ["lang", "item"]).select("lang", "source", "item", (F.col("k") * (distance("p0", "q") - F.col("base"))).alias("value"))
    parts = neither.select("lang", "source", "item", (F.col("terms") * F.col("base")).alias("value")).unionByName(joint).unionByName(own).unionByName(others)
    between = parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = apart.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top_terms)
    return ranked.unionByName(between.withColumn("rank", F.row_number().over(order)))


def document_source_divergence(spark: SparkSession, base: str) -> DataFrame:
    """How far the sources of the documents differ within each language, and by which terms."""
    return source_divergence(read_table(spark, base, "documents"))
