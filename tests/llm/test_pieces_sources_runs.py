"""Piece ids against the library, source divergence and periodic runs against plain versions; all texts are made up."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from permitwise.llm import divergence, periodic, pieces

PARTS = ["a", "b", "the", "ing", "tion", " ", "  ", "▁", "\t", "\n", "é", "执", "執", "😀", "1", "23", ".", "==", "=", "<s>", "\x00", "ß", "e", "r", "n"]


@pytest.fixture(scope="module")
def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def encoder(model_file) -> pieces.PieceEncoder:
    with open(model_file, "rb") as source:
        return pieces.PieceEncoder(source.read()).check()


def test_ids_are_those_of_the_library(encoder):
    draw = random.Random(3)
    texts = ["".join(draw.choices(PARTS, k=draw.randint(0, 40))) for _ in range(4000)]
    texts += [a + " " * n + b for n in range(40) for a in ("", "a") for b in ("", "b", "執")] + ["x" * 5000, " word" * 9000]
    for text in texts:
        ids = np.frombuffer(encoder.encode(text), "<u4").tolist()
        assert ids == encoder.model.encode(text, add_bos=True, add_eos=True)
        assert encoder.decode(encoder.encode(text)) == encoder.model.decode(ids)


def test_neighbours_fit_as_merging_says(encoder):
    draw = random.Random(4)
    known = [p for p in encoder.scores if len(p) < 6 and pieces.GAP not in p]
    for _ in range(5000):
        pair = draw.choice(known), draw.choice(known)
        assert encoder.stay_apart(pair) == (encoder.merge("".join(pair))[0] == list(pair))


def test_documents_are_encoded_with_nulls_and_extra_columns(spark, model_file):
    docs = spark.createDataFrame([(1, None, 5), (2, "", 5), (3, "a b", 5), (3, "a b", 5)], "doc_id long, text string, ids int")
    found = sorted(tuple(r) for r in pieces.encode_pieces(docs, model_file).collect())
    assert [(r[0], len(r[1]) // 4, r[2]) for r in found] == [(1, 2, ""), (2, 2, ""), (3, 4, "a b"), (3, 4, "a b")]
    assert pieces.encode_pieces(docs.limit(0), model_file).isEmpty()


def plain_divergence(rows: list[tuple], top: int) -> set[tuple]:
    """Every share and sum written out term by term."""
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in ((x or "" for x in r) for r in rows):
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        counts[lang, source].update(terms)
        held[lang].update(set(terms))
    out = set()
    for lang, documents in held.items():
        kept, sources = [t for t, n in documents.items() if n >= 3], [s for x, s in counts if x == lang]

        def shares(found: Counter, kept: list = kept) -> dict:
            return {t: 1 + 10**9 * (found[t] + 1) // (sum(found[k] for k in kept) + len(kept)) for t in kept}

        p = {s: shares(counts[lang, s]) for s in sources}
        every = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o.encode()) for o in sources if o != s]
            terms = [(-((p[s][t] - every[t]) ** 2 // every[t]), t.encode()) for t in kept if counts[lang, s][t] and p[s][t] > every[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(items)}
    return out


def test_sources_are_compared_exactly(spark, monkeypatch):
    monkeypatch.setattr(divergence, "ROWS_PER_BLOCK", 300)
    draw = random.Random(5)
    vocabulary = [w + x for w in ("Alpha", "été", "gamma", "д", "o") for x in map(chr, range(97, 123)) for _ in range(2)]
    rows = [(" ".join(draw.choices(vocabulary, [1 / (i + 1 + j) for i in range(len(vocabulary))], k=draw.choice([3, 40, 400]))), ("en", "fr", None)[j % 3], f"s{j % 5}") for j in range(90)]
    rows += [(None, "en", None), ("", "en", "empty"), ("12 3!", "xx", "a"), (None, "xx", "b"), *rows[:4]]
    docs = spark.createDataFrame([(i, *r, 1) for i, r in enumerate(rows)], "doc_id long, text string, lang string, source string, value int")
    found = [tuple(r) for r in divergence.source_divergence(docs, top_terms=20).select("lang", "source", "part", "item", "value", "rank").collect()]
    expected = plain_divergence(rows, 20)
    assert set(found) == expected and len(found) == len(expected)
    assert divergence.source_divergence(docs.limit(0)).isEmpty()


def plain_runs(words: list, min_length: int = periodic.MIN_LENGTH) -> list[tuple[int, int, int]]:
    """Every stretch of every period, each with its smallest one."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at < len(words) - period:
            start = at
            while at < len(words) - period and words[at] == words[at + period]:
                at += 1
            if at + period - start >= max(min_length, 3 * period):
                found.setdefault((start, at + period), period)
            at += 1
    return sorted((a, b - a, p) for (a, b), p in found.items())


def made_up_words(draw: random.Random) -> np.ndarray:
    words = [draw.randrange(draw.choice([1, 2, 3, 50])) for _ in range(draw.choice([0, 1, 23, 24, 60, 200, 500]))]
    for _ in range(draw.randrange(4)):
        if len(words) > 10:
            start, period = draw.randrange(len(words)), draw.randint(1, len(words) // draw.choice([3, 5, 20]) + 1)
            for at in range(start + period, min(len(words), start + period * draw.randint(1, 12))):
                words[at] = words[at - period]
    return np.array(words, np.int64)


def test_runs_are_those_of_a_plain_search():
    draw = random.Random(1)
    for _ in range(150):
        texts = [made_up_words(draw) for _ in range(draw.randint(0, 8))]
        for words, runs in zip(texts, periodic.find_runs(texts), strict=True):
            assert [tuple(r) for r in runs.tolist()] == plain_runs(words.tolist())


def test_common_extensions_equal_word_by_word_comparison():
    draw = np.random.default_rng(2)
    words = np.concatenate([np.tile(draw.integers(0, 3, 40), 12), draw.integers(0, 2, 300), [-1]])
    common = periodic.CommonExtensions(words)
    left = draw.integers(0, len(words) - 2, 500)
    right = left + 1 + draw.integers(0, len(words), 500) % (len(words) - 1 - left)
    assert np.array_equal(common(left, right), periodic.agreement(words, left, right, len(words)))


def test_documents_collapse_to_their_first_period(spark):
    rows = [(1, "x " + "a b  c " * 10 + "y", 3), (2, None, 3), (3, "", 3), (4, "w " * 3000, 3), (5, "a b c", 3), (5, "a b c", 3)]
    found = {r["doc_id"]: r for r in periodic.periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs int")).collect()}
    assert [tuple(r) for r in found[1]["runs"]] == [(1, 30, 3)] and found[1]["collapsed"] == "x a b c y"
    assert [tuple(r) for r in found[4]["runs"]] == [(0, 3000, 1)] and found[4]["collapsed"] == "w"
    assert [(found[i]["runs"], found[i]["collapsed"]) for i in (2, 3, 5)] == [([], ""), ([], ""), ([], "a b c")]
    digests = {r["doc_id"]: r for r in periodic.run_digests(periodic.periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs int"))).collect()}
    assert (digests[1]["n_runs"], digests[1]["start"], digests[1]["exponent_milli"]) == (1, 1, 10_000)
    assert (digests[2]["n_runs"], digests[2]["start"]) == (0, None)
    assert periodic.periodic_runs(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
