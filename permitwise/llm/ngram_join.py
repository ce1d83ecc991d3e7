"""Exact Jaccard self-join of documents on word shingles.

Two sets of sizes r >= s with similarity of at least 3/4 differ in at most
(r + s) / 7 shingles. Sizes are cut into bands, and the universe of shingles is
cut by hash into more segments than sets of a band may differ in, so linked
sets agree on many whole segments. Small sets use fewer, larger segments, which
also match after one deletion; the cheaper of the two allocations is taken for
each band. Segment hashes of all sets meet in buckets. A set that shares too few
of its segments with any other has no partner and leaves; the others look up
their rarest shared segments only. Every candidate pair is verified exactly.

Copies collapse first. Near copies are then joined to a few leaders each. Where
shared segments still connect different groups, the sets outside the largest
group are compared with the others in blocks.

Texts without words (null, empty, white space) have empty sets and are linked
with nothing. Repeated rows are copies of each other. Other columns are
ignored. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import comb, exp

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permitwise.llm.bitmap import hash_bitmap, in_bitmap
from permitwise.llm.components import components
from permitwise.llm.stages import stage
from permitwise.llm.words import mix, shingles, words
from permitwise.sources.tables import read_table

SHINGLES_PER_BUCKET = 2_000_000
SHINGLES_PER_BLOB = 2_000_000
LEADERS = 4
LEADER_TURNS = 1
BLOCK = 4096
U64 = np.uint64


@cache
def band_tops() -> np.ndarray:
    """The largest set size of each band; a partner is at most one band above."""
    tops = [3]
    while tops[-1] < 1 << 40:
        tops.append(tops[-1] * 4 // 3)
    return np.array(tops)


@cache
def allocation() -> tuple[np.ndarray, np.ndarray]:
    """(segments that match as they are, segments that also match after one deletion) of each band.

    A band whose sets may differ in h shingles needs more than h units; a plain
    segment gives one and costs one key, a deletion segment gives two and costs
    a key per shingle. A segment left empty tells nothing; units beyond h + 1 let
    a set do without such segments, and the chance that they don't suffice is
    charged like a hundred keys.
    """
    plain, deletion = [], []
    for top in band_tops():
        h = int(2 * top // 7)
        options = []
        for e, d in ((h + 1 + -(-h // 6), 0), (0, -(-(h + 1) // 2))):
            size = 0.87 * top / (e + d)
            trivial = 0.0 if e + d == 1 else exp(-size) * (1 + size * (d > 0))
            spare = (e + 2 * d - h - 1) // (2 if d else 1)
            enough = sum(comb(e + d, k) * trivial**k * (1 - trivial) ** (e + d - k) for k in range(spare + 1)) if h < 200 else 1.0
            options.append((e + d * (1 + size) + 100 * (1 - enough), e, d))
        _, e, d = min(options)
        plain.append(e)
        deletion.append(d)
    return np.array(plain), np.array(deletion)


def shingle_sets(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, distinct shingles, first shingle of each text, set hash) of runs of texts; sets are sorted."""
    for w in words(column):
        hashes, first = shingles(w)
        for a, b in zip(first[:-1], first[1:]):
            hashes[a:b].sort()
        new = np.ones(len(hashes), bool)
        new[1:] = hashes[1:] != hashes[:-1]
        new[first[:-1][np.diff(first) > 0]] = True
        kept = np.flatnonzero(new)
        hashes, first = hashes[kept], np.searchsorted(kept, first)
        sums = np.concatenate((np.zeros(1, U64), np.cumsum(mix(hashes ^ U64(0x5BD1E995)))))
        yield w.row, hashes, first, mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(U64))


def document_sets(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and set_id of every document; equal sets have equal ids."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(np.diff(first), ids) for _, _, first, ids in shingle_sets(batch.column(1))]
            sizes, ids = (np.concatenate([np.zeros(0, np.int64), *(f[i].view(np.int64) for f in found)]) for i in (0, 1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), pa.array(ids)], ["doc_id", "n_shingles", "set_id"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(scan, f"doc_id {kind}, n_shingles long, set_id long")


def segment_keys(hashes: np.ndarray, first: np.ndarray, above: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, key) of the segments of every set, in its own band or the one above, and how many keys a partner shares.

    A bare segment (empty, or down to one shingle where one may be deleted) gets
    no key that it would have in common with unrelated sets. A set with so many
    of them that a partner might share nothing else is cut again by another
    hash, until one cut suits it, and has the keys of all these cuts. Linked
    sets share a key in the first cut that suits either of them. The number of
    shared keys is 0 where segments allow a deletion, as it isn't counted there.
    """
    n = np.diff(first)
    tops, (plain, deletion) = band_tops(), allocation()
    band = np.searchsorted(tops, n) + above
    takes_part = (n >= 3) & ((above == 0) | (n * 4 // 3 > tops[band - above]))
    deletes, differ = deletion[band] > 0, (n + np.minimum(tops[band], n * 4 // 3)) // 7
    agree = np.where(deletes, deletion[band] - differ // 2, plain[band] - differ)
    need = np.zeros(len(n), np.int64)
    texts, keys, cut, again = [], [], 0, takes_part
    while again.any():
        count = np.where(again, plain[band] + deletion[band], 0)
        start = np.concatenate(([0], np.cumsum(count)))
        text = np.repeat(np.arange(len(n)), n)
        used = again[text]
        text, own = text[used], hashes[used]
        drawn = mix(own + U64(cut)) if cut else own
        at = start[text] + ((drawn >> U64(32)) * count[text].astype(U64) >> U64(32)).astype(np.int64)
        mixed = mix(own ^ U64(0xA24BAED4963EE407))
        sums, held = np.zeros(start[-1], U64), np.bincount(at, minlength=start[-1])
        np.add.at(sums, at, mixed)
        of = np.repeat(np.arange(len(n)), count)
        label = mix((np.arange(start[-1]) - start[of] + (band[of] << 40) + (cut << 50)).astype(U64))
        filled, less = held > 0, deletes[text] & (held[at] > 1)
        texts += [of[filled], text[less]]
        keys += [mix(sums + label)[filled], mix(sums[at] - mixed + label[at])[less]]
        bare = np.bincount(of[held <= deletes[of]], minlength=len(n))
        if not cut:
            need = np.where(deletes, 0, np.maximum(agree - bare, 1))
        again, cut = again & (bare >= agree), cut + 1
    none = np.zeros(0, np.int64)
    return np.concatenate((none, *texts)), np.concatenate((none.view(U64), *keys)), need


def key_blobs(docs: DataFrame, buckets: int) -> DataFrame:
    """Segment keys of all sets as packed arrays per bucket: set ids with shared keys and role, run lengths, low key bits."""

    def pack(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        ids, needs, keys = (np.concatenate([p[i] for p in parts]) for i in range(3))
        bucket = (keys >> U64(32)) * U64(buckets) >> U64(32)
        order = np.argsort(bucket.astype(np.uint32), kind="stable")
        ids, needs, keys, bucket = ids[order], needs[order], keys[order].astype(np.uint32), bucket[order].astype(np.int64)
        run = np.flatnonzero(np.concatenate(([True], (ids[1:] != ids[:-1]) | (bucket[1:] != bucket[:-1]) | (needs[1:] != needs[:-1]))))
        length = np.diff(np.append(run, len(ids))).astype(np.uint32)
        rows = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1])))
        key_cuts, run_cuts = np.append(rows, len(ids)), np.append(np.searchsorted(run, rows), len(run))
        cut = lambda values, cuts: pa.array([values[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())
        return pa.RecordBatch.from_arrays(
            [pa.array(bucket[rows]), cut(ids[run], run_cuts), cut(needs[run], run_cuts), cut(length, run_cuts), cut(keys, key_cuts)],
            ["bucket", "ids", "needs", "runs", "keys"],
        )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            for _, hashes, first, ids in shingle_sets(batch.column(0)):
                for above in (0, 1):
                    text, keys, need = segment_keys(hashes, first, above)
                    order = np.argsort(text, kind="stable")
                    text = text[order]
                    parts.append((ids[text], (need[text] * 2 + above).astype(np.uint32), keys[order]))
                    held += len(keys)
                if held >= SHINGLES_PER_BLOB:
                    yield pack(parts)
                    parts, held = [], 0
        if held:
            yield pack(parts)

    return docs.select(F.col("text").cast("string")).mapInArrow(scan, "bucket long, ids binary, needs binary, runs binary, keys binary")


def starts_of(*columns: np.ndarray) -> np.ndarray:
    """Where a new combination of values begins in sorted columns."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    return np.flatnonzero(new)


def joined(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table[name].to_pylist()), kind)


def shared_segments(blobs: DataFrame, buckets: int) -> DataFrame:
    """Segments that at least two different sets have, packed by set: key, number of sets and smallest set id."""
    schema = "part long, ids binary, needs binary, keys binary, sets binary, leaders binary"

    def match(table: pa.Table) -> pa.Table:
        runs = joined(table, "runs", np.uint32)
        ids, needs = np.repeat(joined(table, "ids", np.uint64), runs), np.repeat(joined(table, "needs", np.uint32), runs)
        keys = joined(table, "keys", np.uint32)
        order = np.lexsort((needs, ids, keys))
        ids, needs, keys = ids[order], needs[order], keys[order]
        own = starts_of(keys, ids, needs)
        ids, needs, keys = ids[own], needs[own], keys[own]
        at = starts_of(keys)
        length = np.diff(np.append(at, len(keys)))
        in_band = np.add.reduceat(1 - (needs & 1), at) if len(at) else length
        different = np.maximum.reduceat(ids, at) != np.minimum.reduceat(ids, at) if len(at) else length > 0
        use = np.repeat(different & (in_band > 0), length)
        sets, leaders = np.repeat(length, length)[use].astype(np.uint32), np.repeat(ids[at], length)[use]
        full = keys[use].astype(U64) | U64(table["bucket"][0].as_py() << 32)
        ids, needs = ids[use], needs[use]
        part = (ids % U64(buckets)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        cuts = np.append(starts_of(part[order]), len(order))
        columns = [x[order] for x in (ids, needs, full, sets, leaders)]
        rows = [[x[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])] for x in columns]
        return pa.table([pa.array(part[order][cuts[:-1]], pa.int64()), *(pa.array(r, pa.binary()) for r in rows)], ["part", "ids", "needs", "keys", "sets", "leaders"])

    return blobs.groupBy("bucket").applyInArrow(match, schema)


def lookups(shared: DataFrame) -> DataFrame:
    """Sets that may have a partner, with the segments to look up.

    One row per set and role: set_id, keys (rarest first), probes (how many of
    them to look up) and leader (the set that is smallest in most of the segments).
    """
    schema = "set_id long, keys array<long>, probes int, leader long"

    def choose(table: pa.Table) -> pa.Table:
        ids, needs, keys, sets, leaders = (joined(table, c, k) for c, k in (("ids", U64), ("needs", np.uint32), ("keys", U64), ("sets", np.uint32), ("leaders", U64)))
        order = np.lexsort((sets, needs, ids))
        ids, needs, keys, leaders = ids[order], needs[order].astype(np.int64), keys[order], leaders[order]
        at = starts_of(ids, needs)
        length = np.diff(np.append(at, len(ids)))
        least = needs[at] >> 1
        skipped = np.maximum(least - 1, 0) * 3 // 4
        rows = []
        for i in np.flatnonzero(length >= least):
            a, b = at[i], at[i] + length[i]
            others, times = np.unique(leaders[a:b][leaders[a:b] != ids[a]], return_counts=True)
            leader = others[times.argmax()] if len(others) else ids[a]
            rows.append((ids[a], keys[a:b].view(np.int64), length[i] - skipped[i], leader))
        columns = list(zip(*rows)) or [[]] * 4
        signed = lambda x: pa.array(np.array(x, U64).view(np.int64))
        return pa.table(
            [signed(columns[0]), pa.array(columns[1], pa.list_(pa.int64())), pa.array(columns[2], pa.int32()), signed(columns[3])],
            ["set_id", "keys", "probes", "leader"],
        )

    return shared.groupBy("part").applyInArrow(choose, schema)


def sets_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """set_id and packed shingles of the wanted sets.

    A bitmap of fixed size tells the scan which sets to emit, so other texts are not moved.
    """
    shared = docs.sparkSession.sparkContext.broadcast(hash_bitmap(wanted, "set_id"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, hashes, first, ids in shingle_sets(batch.column(0)):
                on = np.flatnonzero(in_bitmap(ids, shared.value))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[on].view(np.int64)), pa.array([hashes[first[i] : first[i + 1]].tobytes() for i in on], pa.binary())], ["set_id", "shingles"]
                )

    found = docs.select(F.col("text").cast("string")).mapInArrow(scan, "set_id long, shingles binary")
    return found.join(wanted, "set_id", "left_semi").dropDuplicates(["set_id"])


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of sets whose intersection holds at least ``percent`` of their union."""
    side = lambda c: sets.select(F.col("set_id").alias(c), F.col("shingles").alias(f"{c}_shingles"))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for x, y in zip(batch["a_shingles"], batch["b_shingles"]):
                x, y = np.frombuffer(x.as_buffer(), U64), np.frombuffer(y.as_buffer(), U64)
                common = len(np.intersect1d(x, y, assume_unique=True))
                good.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(linked, "a long, b long")


def open_segments(found: DataFrame, links: DataFrame) -> DataFrame:
    """Looked-up segments whose sets are not all in one group of linked sets yet: one row per segment and set."""
    group = F.coalesce("component", "set_id").alias("group")
    rows = found.join(components(links).withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "set_id", group, "probes", F.posexplode("keys").alias("at", "key")
    ).withColumn("probe", F.col("at") < F.col("probes"))
    mixed = rows.groupBy("key").agg(F.min("group").alias("_low"), F.max("group").alias("_high"), F.max("probe").alias("_any"))
    return stage(rows.drop("at", "probes").join(mixed.filter("_low < _high and _any").select("key"), "key", "left_semi"), "open-segments")


def new_leaders(rows: DataFrame, turn: int) -> DataFrame:
    """Up to LEADERS pairs per set: with the sets that come first, in as many random orders, in most of its segments."""
    order = [F.min(F.struct(F.xxhash64(F.lit(turn), F.lit(i), "set_id").alias("h"), "set_id", "group")).alias(f"l{i}") for i in range(LEADERS)]
    leaders = rows.groupBy("key").agg(*order).select("key", F.posexplode(F.array(*[f"l{i}" for i in range(LEADERS)])).alias("i", "leader"))
    return (
        rows.join(leaders, "key").filter("group <> leader.group")
        .groupBy("set_id", "i", F.col("leader.set_id").alias("leader")).agg(F.count("*").alias("n"))
        .groupBy("set_id", "i").agg(F.max_by("leader", F.struct("n", "leader")).alias("leader"))
        .select(F.greatest("set_id", "leader").alias("a"), F.least("set_id", "leader").alias("b")).distinct()
    )


def remaining_links(rows: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between different groups among sets that an open segment joins, directly or over others.

    In each such cluster the sets outside its largest group are compared with
    all its sets, in blocks of about BLOCK sets a side; pairs are counted inside
    a task and only links leave it, at most one for each set and group.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    anchors = rows.groupBy("key").agg(F.min("set_id").alias("anchor"))
    cluster = components(rows.join(anchors, "key").select(F.col("set_id").alias("a"), F.col("anchor").alias("b")))
    members = stage(rows.select("set_id", "group").distinct().join(cluster.withColumnRenamed("node", "set_id"), "set_id"), "cluster-members")
    sizes = members.groupBy("component", "group").agg(F.count("*").alias("n")).groupBy("component").agg(
        F.max_by("group", "n").alias("largest"), F.ceil(F.sum("n") / BLOCK).cast("int").alias("blocks")
    )
    block = F.pmod(F.xxhash64("set_id"), F.col("blocks"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    whole = members.join(sizes, "component").join(sets, "set_id").withColumn("block", block)
    columns = ["component", "blocks", "set_id", "group", "shingles"]
    asked = whole.filter("group <> largest").select(*columns, F.lit(True).alias("asks"), F.col("block").alias("row"), every)
    asked = asked.withColumnRenamed("other", "column")
    held = whole.select(*columns, F.lit(False).alias("asks"), F.col("block").alias("column"), every).withColumnRenamed("other", "row")
    pairing = F.xxhash64("component", F.col("row").cast("int"), F.col("column").cast("int"))
    dealt = asked.unionByName(held).select(
        "set_id", "group", "shingles", "asks", pairing.alias("pairing"),
        F.when(F.col("blocks") > 1, pairing).otherwise(F.pmod("component", F.lit(4 * parts))).alias("task"),
    )

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("pairing")
        ids, groups, asks, pairing = (table[c].to_numpy() for c in ("set_id", "group", "asks", "pairing"))
        shingle_bytes, found = table["shingles"], []
        cuts = np.append(starts_of(pairing), len(pairing))
        for lo, hi in zip(cuts[:-1], cuts[1:]):
            own = [np.frombuffer(shingle_bytes[i].as_buffer(), U64) for i in range(lo, hi)]
            ask, hold = np.flatnonzero(asks[lo:hi]), np.flatnonzero(~asks[lo:hi])
            if not len(ask) or not len(hold):
                continue
            size = np.array([len(own[i]) for i in hold])
            universe, owner = np.concatenate([own[i] for i in hold]), np.repeat(np.arange(len(hold)), size)
            order = np.argsort(universe)
            universe, owner = universe[order], owner[order]
            for i in ask:
                left, right = np.searchsorted(universe, own[i], "left"), np.searchsorted(universe, own[i], "right")
                n = right - left
                at = np.repeat(left - np.concatenate(([0], np.cumsum(n)[:-1])), n) + np.arange(n.sum())
                common = np.bincount(owner[at], minlength=len(hold))
                linked = hold[(100 * common >= percent * (size + len(own[i]) - common))]
                _, first = np.unique(groups[lo + linked], return_index=True)
                found += [(ids[lo + i], ids[lo + j]) for j in linked[first] if groups[lo + j] != groups[lo + i]]
        return pa.table([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    return dealt.groupBy("task").applyInArrow(compare, "a long, b long")


def all_links(found: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that connect exactly the sets that all links would connect.

    Most sets are joined to leaders first; what open segments then still join
    across groups is compared exactly.
    """
    stars = found.filter("set_id <> leader").select(F.col("set_id").alias("a"), F.col("leader").alias("b")).distinct()
    links = stage(verified(stars, sets, percent), "links")
    for turn in range(LEADER_TURNS):
        links = links.union(stage(verified(new_leaders(open_segments(found, links), turn), sets, percent), "links"))
    return links.union(stage(remaining_links(open_segments(found, links), sets, percent), "links"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set_id and component_id of every document.

    Documents are linked from a Jaccard similarity of 0.75 of their sets of five-word shingles.
    ``component_id`` is the smallest doc_id that a document reaches over links.
    """
    percent = 75
    rows = stage(document_sets(docs), "document-sets")
    buckets = 1 + (rows.agg(F.sum("n_shingles")).first()[0] or 0) // SHINGLES_PER_BUCKET
    buckets = max(buckets, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    found = stage(lookups(shared_segments(key_blobs(docs, buckets), buckets)), "segment-lookups")
    sets = stage(sets_of(docs, found.select("set_id").union(found.select("leader")).distinct()), "candidate-sets")
    groups = components(all_links(found, sets, percent)).withColumnRenamed("node", "set_id")
    whole = rows.filter("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    whole = whole.join(groups, "set_id", "left").withColumn("group", F.coalesce("component", "set_id"))
    lowest = whole.groupBy("group").agg(F.min("first_id").alias("component_id"))
    named = whole.join(lowest, "group").select("set_id", "component_id")
    return rows.join(named, "set_id", "left").select(
        "doc_id", "n_shingles", "set_id",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """The group of linked near-duplicates that each document belongs to."""
    return near_duplicates(read_table(spark, base, "documents")).select("doc_id", "n_shingles", "component_id", "set_id")
