"""Vectorised word and shingle hashes of Arrow text columns.

A word's hash is its polynomial value over the bytes modulo 2**64, read off one
running sum over the text buffer and then mixed, so no Python object is made
per word. Hashes depend on the word alone and are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
CHUNK_BYTES = 1 << 20
WHITESPACE = np.zeros(256, bool)
WHITESPACE[[0x20, *range(0x09, 0x0E)]] = True
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of BASE and of its inverse modulo 2**64."""
    if len(_powers["up"]) < n:
        n = max(n, CHUNK_BYTES + 1)
        for name, base in (("up", int(BASE)), ("down", pow(int(BASE), -1, 1 << 64))):
            table = np.full(n, base, np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


@dataclass
class Words:
    """Words of consecutive texts: ``hashes``, byte spans in ``raw`` and the first word of each text."""

    raw: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    row: int

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_chunks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of runs of whole texts of about CHUNK_BYTES; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, "right")) - 1)
        yield at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


def words(column: pa.Array, separators: np.ndarray = WHITESPACE, fold: np.ndarray = ASCII_LOWER) -> Iterator[Words]:
    """The words between separator bytes of every text, compared after ``fold`` of each byte."""
    for row, raw, offsets in text_chunks(column):
        yield split_words(row, raw, offsets, separators[raw], fold)


def split_words(row: int, raw: np.ndarray, offsets: np.ndarray, gap: np.ndarray, fold: np.ndarray) -> Words:
    """Words of ``raw`` outside the bytes marked in ``gap``; no word reaches over a text's end."""
    n = len(raw)
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    inside = ~gap
    starts = np.flatnonzero(inside & (edge[:-1] | np.concatenate(([True], gap[:-1])))) if n else np.zeros(0, np.int64)
    ends = np.flatnonzero(inside & (edge[1:] | np.concatenate((gap[1:], [True])))) + 1 if n else starts
    up, down = powers(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((fold[raw].astype(np.uint64) + np.uint64(1)) * up[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return Words(raw, hashes, starts, ends, np.searchsorted(starts, offsets), row)


def shingles(w: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every run of ``size`` words, first shingle of each text); a shorter text is one run."""
    n = np.where(w.counts >= size, w.counts - size + 1, (w.counts > 0).astype(np.int64))
    first = np.concatenate(([0], np.cumsum(n)))
    at = np.repeat(w.first[:-1] - first[:-1], n) + np.arange(first[-1])
    up, _ = powers(64)
    padded = np.concatenate((w.hashes, np.zeros(size, np.uint64)))
    left = np.repeat(w.first[1:], n) - at
    total = np.zeros(len(at), np.uint64)
    for i in range(size):
        total += np.where(left > i, padded[at + i] * up[i + 1], np.uint64(i + 1))
    return mix(total), first
