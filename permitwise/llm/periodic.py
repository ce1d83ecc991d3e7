"""Periodic runs: stretches of words that repeat the same short sequence three times or more.

A run is a stretch whose words equal those ``period`` words on, that no
neighbouring word extends. Every long run crosses a grid whose width grows with
the period, so each period looks at few places only. Where two places agree,
their longest common extension tells the whole run. It compares few words, up to
the next places of a difference cover, whose suffixes alone are sorted; a sparse
table over their common prefixes answers the rest in constant time.

Null and empty texts have no run and no words. Equal rows get equal results;
other columns are ignored; an empty table gives an empty result. A task holds
about ``WORDS_AT_ONCE`` words, or one longer text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_LENGTH = 24
MIN_REPEATS = 3
WORDS_AT_ONCE = 400_000
#: Every difference modulo 31 is a difference of two of these places.
CYCLE, COVER = 31, (1, 5, 11, 24, 25, 27)

RUN = "struct<start: long, length: long, period: long>"


def cover_shifts() -> np.ndarray:
    """How far to go from places (a, a + d), both modulo the cycle, until both lie in the cover."""
    inside = np.isin(np.arange(CYCLE), COVER)
    a, d, shift = np.ogrid[:CYCLE, :CYCLE, :CYCLE]
    return (inside[(a + shift) % CYCLE] & inside[(a + d + shift) % CYCLE]).argmax(axis=2)


SHIFTS = cover_shifts()


def agreement(words: np.ndarray, left: np.ndarray, right: np.ndarray, most: int | np.ndarray, way: int = 1) -> np.ndarray:
    """How many words agree from each pair of places on (way 1) or before them (way -1), up to ``most``."""
    found = np.zeros(len(left), np.int64)
    most = np.broadcast_to(most, found.shape)
    live = np.flatnonzero(most > 0)
    offset = 0 if way == 1 else -1
    while live.size:
        at, other = left[live] + offset, right[live] + offset
        fits = (at >= 0) & (other < len(words))
        fits[fits] = words[at[fits]] == words[other[fits]]
        live = live[fits]
        found[live] += 1
        live = live[found[live] < most[live]]
        offset += way
    return found


class CommonExtensions:
    """Longest common extensions in one word sequence, from sorted suffixes at the places of a difference cover.

    Suffixes are compared by blocks of ``CYCLE`` words, so the table gives whole
    blocks in common, and the words after them are compared one by one.
    """

    def __init__(self, words: np.ndarray):
        self.words = words
        places = np.flatnonzero(np.isin(np.arange(len(words)) % CYCLE, COVER))
        self.slot = np.full(len(words) + 1, -1)
        self.slot[places] = np.arange(len(places))
        levels = [self.block_names(places)]
        while levels[-1].size and levels[-1].max() + 1 < len(places):
            later = self.after(places, CYCLE << len(levels) - 1)
            key = levels[-1] * (len(places) + 1) + np.where(later < 0, 0, levels[-1][later] + 1)
            levels.append(np.unique(key, return_inverse=True)[1])
        self.rank = levels[-1]
        order = np.empty_like(self.rank)
        order[self.rank] = np.arange(len(places))
        self.table = [self.neighbours_in_common(places, order, levels)]
        while 2 << len(self.table) - 1 < len(places):
            last, half = self.table[-1], 1 << len(self.table) - 1
            self.table.append(np.minimum(last[:-half], last[half:]))

    def block_names(self, places: np.ndarray) -> np.ndarray:
        """Equal numbers for equal blocks; a block that the end cuts off equals no other."""
        name, width = np.unique(self.words, return_inverse=True)[1], 1
        while 2 * width <= CYCLE:
            key = name[: len(name) - width] * (len(self.words) + 1) + name[width:] if len(name) > width else name[:0]
            name, width = np.unique(key, return_inverse=True)[1], 2 * width
        whole = places + CYCLE <= len(self.words)
        first = places[whole]
        key = name[first] * (len(self.words) + 1) + name[first + CYCLE - width]
        named = np.unique(key, return_inverse=True)[1]
        out = np.empty(len(places), np.int64)
        out[whole] = named
        out[~whole] = np.arange((~whole).sum()) + (named.max() + 1 if named.size else 0)
        return out

    def after(self, places: np.ndarray, distance: int) -> np.ndarray:
        return self.slot[np.minimum(places + distance, len(self.words))]

    def neighbours_in_common(self, places: np.ndarray, order: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
        """Blocks that each suffix shares with the one before it in sorted order (the first: none)."""
        left, right, common = order[:-1].copy(), order[1:].copy(), np.zeros(max(len(order) - 1, 0), np.int64)
        for level in range(len(levels) - 1, -1, -1):
            names = levels[level]
            same = (left >= 0) & (right >= 0) & (names[left] == names[right])
            common[same] += 1 << level
            left[same] = self.after(places[left[same]], CYCLE << level)
            right[same] = self.after(places[right[same]], CYCLE << level)
        return np.concatenate(([0], common))

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Words in common from ``left`` and ``right`` on, where left < right."""
        shift = SHIFTS[left % CYCLE, (right - left) % CYCLE]
        found = agreement(self.words, left, right, shift)
        on = np.flatnonzero((found == shift) & (right + shift < len(self.words)))
        a, b = left[on] + shift[on], right[on] + shift[on]
        ranks = np.sort([self.rank[self.slot[a]], self.rank[self.slot[b]]], axis=0)
        low, span = ranks[0] + 1, ranks[1] - ranks[0]
        level = np.frexp(span)[1] - 1
        blocks = np.zeros(len(on), np.int64)
        for k in np.unique(level):
            here = level == k
            row = self.table[k]
            blocks[here] = np.minimum(row[low[here]], row[low[here] + span[here] - (1 << k)])
        found[on] += CYCLE * blocks + agreement(self.words, a + CYCLE * blocks, b + CYCLE * blocks, CYCLE)
        return found


def needed(period: np.ndarray | int, min_length: int) -> np.ndarray | int:
    """How many words of a run must equal the word one period on."""
    return np.maximum((MIN_REPEATS - 1) * period, min_length - period)


def grid_hits(words: np.ndarray, lengths: np.ndarray, min_length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of each period's grid that equal the word one period on, and the periods; the longest texts come first."""
    ends, hits, periods = np.cumsum(lengths + 1), [], []
    for period in range(1, int(lengths[0]) // MIN_REPEATS + 1):
        texts = np.searchsorted(-lengths, -max(MIN_REPEATS * period, min_length), side="right")
        if not texts:
            break
        end, step = ends[texts - 1], int(needed(period, min_length))
        hit = np.flatnonzero(words[: end - period : step] == words[period:end:step])
        if hit.size:
            hits.append(hit * step)
            periods.append(np.full(hit.size, period))
    if not hits:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(hits), np.concatenate(periods)


def long_extents(words: np.ndarray, at: np.ndarray, period: np.ndarray, back: np.ndarray, min_length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and periods of runs around places that agree for a whole cycle; each run once, from its first grid place."""
    common, step = CommonExtensions(words), needed(period, min_length)
    before = np.maximum(at - step, 0)
    first = (at < step) | (common(before, before + period) < at - before)
    at, period, back, before = at[first], period[first], back[first], before[first]
    # The start lies after ``low`` and not after ``high``: from there on, all words up to ``at`` agree.
    low, high = before - 1, at - back
    search = np.flatnonzero((back >= CYCLE) & (high - low > 1))
    while search.size:
        middle = (low[search] + high[search]) // 2
        agrees = common(middle, middle + period[search]) >= at[search] - middle
        high[search] = np.where(agrees, middle, high[search])
        low[search] = np.where(agrees, low[search], middle)
        search = search[high[search] - low[search] > 1]
    return high, at + common(at, at + period) + period, period


def find_runs(texts: list[np.ndarray], min_length: int = MIN_LENGTH) -> list[np.ndarray]:
    """(start, length, period) of every run of each text, by start and period; texts are arrays of word numbers from 0."""
    lengths = np.array([len(t) for t in texts], np.int64)
    order = np.argsort(-lengths, kind="stable")
    none = np.zeros((0, 3), np.int64)
    out = [none] * len(texts)
    if not len(texts) or lengths[order[0]] < min_length:
        return out
    order = order[lengths[order] >= min_length]
    # A number of its own ends every text, so that nothing agrees across texts.
    words = np.concatenate([part for k, i in enumerate(order) for part in (texts[i].astype(np.int64), [-1 - k])])
    begins = np.cumsum(lengths[order] + 1) - lengths[order] - 1
    at, period = grid_hits(words, lengths[order], min_length)
    front = agreement(words, at, at + period, CYCLE)
    back = agreement(words, at, at + period, CYCLE, way=-1)
    cut = (front == CYCLE) | (back == CYCLE)
    start, end, every = (at - back)[~cut], (at + front + period)[~cut], period[~cut]
    if cut.any():
        # Only texts with such places are sorted.
        text = np.searchsorted(begins, at[cut], side="right") - 1
        used, place = np.unique(text, return_inverse=True)
        sizes = lengths[order][used] + 1
        moved = np.cumsum(sizes) - sizes
        part = np.concatenate([words[begins[u] : begins[u] + s] for u, s in zip(used, sizes)])
        ahead = begins[used] - moved
        long_start, long_end, long_period = long_extents(part, at[cut] - ahead[place], period[cut], back[cut], min_length)
        ahead = ahead[np.searchsorted(moved, long_start, side="right") - 1]
        start, end, every = (np.concatenate(x) for x in ((start, long_start + ahead), (end, long_end + ahead), (every, long_period)))
    enough = end - start >= np.maximum(min_length, MIN_REPEATS * every)
    start, end, every = start[enough], end[enough], every[enough]
    # A stretch found with several periods has the smallest of them; the others are its multiples.
    sorted_runs = np.lexsort((every, end, start))
    start, end, every = start[sorted_runs], end[sorted_runs], every[sorted_runs]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, every = start[new], end[new], every[new]
    text = np.searchsorted(begins, start, side="right") - 1
    runs = np.stack([start - begins[text], end - start, every], axis=1)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0], text))]
    text.sort()
    for k in np.unique(text):
        out[order[k]] = runs[text == k]
    return out


def kept_words(n: int, runs: np.ndarray) -> np.ndarray:
    """Which words stay when every run keeps only its first period."""
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(edges)[:-1] == 0


class WordNumbers(dict):
    """A new number for each new word."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def periodic_runs(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """doc_id, all runs of at least ``min_length`` words and three periods, and the text with each run cut to its first period.

    Words are what ASCII white space separates, numbered from 0; the collapsed
    text joins the kept ones by one space.
    """
    out = pa.schema([("doc_id", pa.int64()), ("runs", pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))), ("collapsed", pa.string())])

    def result(keys: list, texts: list[list[bytes]]) -> pa.RecordBatch:
        numbers = WordNumbers()
        found = find_runs([np.fromiter(map(numbers.__getitem__, t), np.int64, len(t)) for t in texts], min_length)
        short = [b" ".join(compress(t, kept_words(len(t), r).tolist()) if len(r) else t) for t, r in zip(texts, found)]
        every = np.concatenate(found)
        struct = pa.StructArray.from_arrays([pa.array(every[:, c]) for c in range(3)], fields=list(out.field("runs").type.value_type))
        offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
        return pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.ListArray.from_arrays(offsets, struct), pa.array(short, pa.binary()).cast(pa.string())], schema=out)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, texts, held = [], [], 0
        for batch in batches:
            for key, text in zip(batch.column(0), batch.column(1)):
                keys.append(key.as_py())
                texts.append((text.as_py() or b"").split())
                held += len(texts[-1])
                if held >= WORDS_AT_ONCE or len(keys) >= 10_000:
                    yield result(keys, texts)
                    keys, texts, held = [], [], 0
        if keys:
            yield result(keys, texts)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).mapInArrow(search, f"doc_id long, runs array<{RUN}>, collapsed string")


def run_digests(runs: DataFrame) -> DataFrame:
    """Per document the number of runs, the one with most repeats, and checksums of all runs and of the collapsed text.

    Most repeats means the greatest length by period, compared exactly; of equal ones the first counts.
    """
    better = "r.length * best.period > best.length * r.period"
    top = f"if(size(runs) = 0, cast(null as {RUN}), reduce(slice(runs, 2, greatest(size(runs) - 1, 1)), runs[0], (best, r) -> if({better}, r, best)))"
    listed = "array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')"
    return runs.withColumn("top", F.expr(top)).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "top.start",
        "top.length",
        "top.period",
        F.expr("top.length * 1000 div top.period").alias("exponent_milli"),
        F.sha2(F.expr(listed), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
