"""Segment keys of the n-gram join: unrelated sets share none, linked sets share as many as promised."""

from __future__ import annotations

import numpy as np

from permitwise.llm import ngram_join


def packed(sets):
    return np.concatenate([np.sort(s) for s in sets]), np.concatenate(([0], np.cumsum([len(s) for s in sets])))


def test_unrelated_sets_share_no_key():
    draw = np.random.default_rng(1)
    for above in (0, 1):
        for n in (*range(3, 40), 64, 100, 333, 5000):
            hashes, first = packed([draw.integers(0, 2**64, n, np.uint64) for _ in range(max(2, 4000 // n))])
            text, keys, _ = ngram_join.segment_keys(hashes, first, above)
            pairs = np.unique(np.stack([text.astype(np.uint64), keys]), axis=1)
            assert len(np.unique(pairs[1])) == pairs.shape[1]


def test_linked_sets_share_the_promised_keys():
    draw, checked = np.random.default_rng(2), 0
    for _ in range(3000):
        n = int(draw.integers(3, 150))
        whole = draw.integers(0, 2**64, n * 4 // 3 + 1, np.uint64)
        cut = int(draw.integers(0, n // 4 + 1))
        small, large = sorted((whole[:n], whole[cut : n + int(draw.integers(0, n // 3 + 1))]), key=len)
        common = len(np.intersect1d(small, large))
        if len(small) < 3 or 4 * common < 3 * (len(small) + len(large) - common):
            continue
        above = int(np.diff(np.searchsorted(ngram_join.band_tops(), [len(small), len(large)]))[0])
        (_, a, need_a), (_, b, need_b) = (ngram_join.segment_keys(*packed([s]), role) for s, role in ((small, above), (large, 0)))
        assert len(np.intersect1d(a, b)) >= max(1, need_a[0], need_b[0])
        checked += 1
    assert checked > 1000
