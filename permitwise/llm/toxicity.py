"""Toxicity scores from a small recurrent network over all windows of a text.

Texts are cut into overlapping windows of words. A word enters as the sum of a
word vector and the mean of its character trigrams' vectors. A gated recurrent
network reads each window in both directions, attention pools its states, and a
text scores as high as its worst window. The network is trained in numpy on at
most ``TRAINING_TEXTS`` labelled texts per class, for a fixed number of steps.

Null, empty and wordless texts score 0. Repeated rows are each scored; other
columns are ignored; an empty table gives an empty result. Without texts of both
labels nothing can be learned, and every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from permitwise.llm.language import fold
from permitwise.llm.words import ASCII_LOWER, mix, split_words, text_chunks
from permitwise.sources.tables import read_table

WINDOW, STRIDE = 24, 16
ROWS, WIDTH, STATES = 1 << 16, 12, 12
TRAINING_TEXTS = 1000
STEPS, TEXTS_PER_STEP, WINDOWS_PER_TEXT = 500, 64, 40
WORD_BYTE = np.array([chr(b).isalnum() or b > 127 for b in range(256)])
Model = dict[str, np.ndarray]


def text_windows(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(text of each window, windows of word numbers, word rows, trigram rows, first trigram of each word).

    Word number 0 pads short windows; the last window of a text ends with it.
    """
    for row, raw, offsets in text_chunks(column):
        w = split_words(row, raw, offsets, ~WORD_BYTE[raw], ASCII_LOWER)
        if not len(w.hashes):
            continue
        distinct, example, number = np.unique(w.hashes, return_index=True, return_inverse=True)
        length = w.ends[example] - w.starts[example] + 2
        first = np.cumsum(length) - length
        letters = np.zeros(length.sum() + 2, np.uint64)
        inner = np.arange(length.sum()) - np.repeat(first, length)
        real = (inner > 0) & (inner < np.repeat(length - 1, length))
        letters[: len(inner)][real] = ASCII_LOWER[raw[(np.repeat(w.starts[example], length) + inner - 1)[real]]]
        grams = mix(letters[:-2] | letters[1:-1] << np.uint64(8) | np.where(np.append(inner[1:], 0) > 0, letters[2:], 0).astype(np.uint64) << np.uint64(16))
        count = np.where(w.counts > 0, 1 + np.maximum(0, -(-(w.counts - WINDOW) // STRIDE)), 0)
        text = np.repeat(np.arange(len(count)), count)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
        start = w.first[text] + np.minimum(nth * STRIDE, np.maximum(0, w.counts[text] - WINDOW))
        at = start[:, None] + np.arange(WINDOW)
        inside = at < w.first[text + 1][:, None]
        windows = np.where(inside, number[np.minimum(at, len(number) - 1)] + 1, 0)
        yield text + row, windows, (distinct % np.uint64(ROWS)).astype(np.int64), (grams % np.uint64(ROWS)).astype(np.int64), first


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def new_model(seed: int = 3) -> Model:
    draw = np.random.default_rng(seed)
    some = lambda *shape: (draw.normal(size=shape) / np.sqrt(shape[0] if len(shape) > 1 else 4)).astype(np.float32)
    model = {"words": some(ROWS, WIDTH) * 25, "grams": some(ROWS, WIDTH) * 250, "attend": some(2 * STATES), "out": some(2 * STATES), "bias": np.zeros(1, np.float32)}
    for way in "fb":
        model |= {f"in_{way}": some(WIDTH, 3 * STATES), f"own_{way}": some(STATES, 3 * STATES), f"b_{way}": np.zeros(3 * STATES, np.float32)}
    return model


def summed(index: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(distinct indices, sum of the rows of each)."""
    order = np.argsort(index, kind="stable")
    at = np.flatnonzero(np.append(True, np.diff(index[order]) > 0))
    return index[order[at]], np.add.reduceat(rows[order], at)


def word_inputs(m: Model, words: np.ndarray, grams: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Input vectors of distinct words, with a zero row for padding first, and each word's number of trigrams."""
    n = np.diff(np.append(first, len(grams)))
    mean = np.add.reduceat(m["grams"][grams], first) / n[:, None]
    return np.concatenate((np.zeros((1, WIDTH), np.float32), m["words"][words] + mean)), n


def forward(m: Model, inputs: np.ndarray, windows: np.ndarray, keep: bool = False) -> tuple[np.ndarray, dict]:
    """Logit of each window; ``keep`` also gives what the backward pass needs."""
    n, s = len(windows), STATES
    states, saved = np.zeros((WINDOW, n, 2 * s), np.float32), {}
    there = (windows > 0).astype(np.float32)
    for side, way in enumerate("fb"):
        table, h, steps = inputs @ m[f"in_{way}"] + m[f"b_{way}"], np.zeros((n, s), np.float32), []
        for t in range(WINDOW) if way == "f" else reversed(range(WINDOW)):
            x, own = table[windows[:, t]], h @ m[f"own_{way}"]
            gates = sigmoid(x[:, : 2 * s] + own[:, : 2 * s])
            new = np.tanh(x[:, 2 * s :] + gates[:, :s] * own[:, 2 * s :])
            change = gates[:, s:] * there[:, t, None]
            if keep:
                steps.append((t, h, gates, new, own[:, 2 * s :]))
            h = h + change * (new - h)
            states[t, :, side * s : side * s + s] = h
        saved[way] = steps
    weight = np.where(there.T > 0, states @ m["attend"], -1e9)
    weight = np.exp(weight - weight.max(0))
    weight /= weight.sum(0)
    pooled = np.einsum("tn,tnk->nk", weight, states)
    return pooled @ m["out"] + m["bias"], {"steps": saved, "states": states, "weight": weight, "pooled": pooled, "there": there}


def gradients(m: Model, inputs: np.ndarray, windows: np.ndarray, labels: np.ndarray, grams_of: tuple) -> dict:
    """Gradient of the mean log loss; for the two tables of vectors only the rows in use, with their numbers."""
    logit, kept = forward(m, inputs, windows, keep=True)
    s, weight, states = STATES, kept["weight"], kept["states"]
    d = ((sigmoid(logit) - labels) / len(labels)).astype(np.float32)
    g = {"out": kept["pooled"].T @ d, "bias": d.sum(keepdims=True)}
    d_pooled = d[:, None] * m["out"]
    d_weight = np.einsum("nk,tnk->tn", d_pooled, states)
    d_score = weight * (d_weight - (weight * d_weight).sum(0))
    g["attend"] = np.einsum("tn,tnk->k", d_score, states)
    d_states = weight[:, :, None] * d_pooled + d_score[:, :, None] * m["attend"]
    d_inputs = np.zeros_like(inputs)
    for side, way in enumerate("fb"):
        own_w, d_h = m[f"own_{way}"], np.zeros((len(labels), s), np.float32)
        d_own_w, d_table, every = np.zeros_like(own_w), np.zeros((len(inputs), 3 * s), np.float32), []
        for t, h, gates, new, own_new in reversed(kept["steps"][way]):
            d_h = d_h + d_states[t, :, side * s : side * s + s]
            there, reset, update = kept["there"][:, t, None], gates[:, :s], gates[:, s:]
            d_new = d_h * update * there * (1 - new**2)
            d_update = d_h * (new - h) * there * update * (1 - update)
            d_reset = d_new * own_new * reset * (1 - reset)
            d_x = np.concatenate((d_reset, d_update, d_new), 1)
            d_own = np.concatenate((d_reset, d_update, d_new * reset), 1)
            every.append((windows[:, t], d_x))
            d_own_w += h.T @ d_own
            d_h = d_h * (1 - update * there) + d_own @ own_w.T
        used, total = summed(np.concatenate([e[0] for e in every]), np.concatenate([e[1] for e in every]))
        d_table[used] = total
        g |= {f"own_{way}": d_own_w, f"in_{way}": inputs.T @ d_table, f"b_{way}": d_table.sum(0)}
        d_inputs += d_table @ m[f"in_{way}"].T
    words, grams, first, n = grams_of
    return g | {"words": summed(words, d_inputs[1:]), "grams": summed(grams, np.repeat(d_inputs[1:] / n[:, None], n, axis=0))}


def train(texts: list[str], labels: list[int]) -> Model | None:
    """Fit the network; a text teaches with the window that scores highest so far, and a clean one with another."""
    labels = np.array(labels)
    if len(set(labels)) < 2:
        return None
    windows, owner, words, grams, first = [], [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for text, w, word, gram, start in text_windows(pa.array(texts)):
        windows.append(np.where(w > 0, w + sum(map(len, words)), 0))
        owner.append(text)
        first.append(start + sum(map(len, grams)))
        words.append(word)
        grams.append(gram)
    windows, owner, words, grams, first = map(np.concatenate, (windows, owner, words, grams, first))
    n, draw, m = np.diff(np.append(first, len(grams))), np.random.default_rng(5), new_model()
    mean, square = ({k: np.zeros_like(v) for k, v in m.items()} for _ in range(2))
    begins, ends = np.searchsorted(owner, np.arange(len(labels))), np.searchsorted(owner, np.arange(len(labels)), "right")
    with_words = ends > begins
    sides = [np.flatnonzero((labels == side) & with_words) for side in (0, 1)]
    if not all(map(len, sides)):
        return None

    def inputs_of(picked: np.ndarray) -> tuple[np.ndarray, np.ndarray, tuple]:
        used, local = np.unique(np.append(windows[picked].ravel(), 0), return_inverse=True)
        own = used[1:] - 1
        start = np.cumsum(n[own]) - n[own]
        gram = grams[np.repeat(first[own] - start, n[own]) + np.arange(n[own].sum())]
        inputs, counts = word_inputs(m, words[own], gram, start)
        return inputs, local[:-1].reshape(-1, WINDOW), (words[own], gram, start, counts)

    for step in range(STEPS):
        chosen = np.concatenate([draw.choice(side, TEXTS_PER_STEP // 2) for side in sides])
        seen = [draw.permutation(np.arange(begins[i], ends[i]))[:WINDOWS_PER_TEXT] for i in chosen]
        inputs, local, _ = inputs_of(np.concatenate(seen))
        logits = np.split(forward(m, inputs, local)[0], np.cumsum([len(x) for x in seen])[:-1])
        picked = np.array([x[score.argmax()] for x, score in zip(seen, logits)] + [x[0] for x in seen[: TEXTS_PER_STEP // 2]])
        inputs, local, parts = inputs_of(picked)
        scale = 1 / (1 - 0.9 ** (step + 1)) * np.sqrt(1 - 0.99 ** (step + 1))
        for k, g in gradients(m, inputs, local, labels[owner[picked]], parts).items():
            if k in ("words", "grams"):
                at, g = g
                square[k][at] += g * g
                m[k][at] -= 0.1 * g / (np.sqrt(square[k][at]) + 1e-7)
                continue
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            m[k] -= (0.01 * scale * mean[k] / (np.sqrt(square[k]) + 1e-7)).astype(np.float32)
    return m


def learn(docs: DataFrame, labels: DataFrame) -> Model | None:
    """Train on the texts that come first by a hash of doc_id, as many for either label."""
    order = Window.partitionBy("toxic").orderBy(F.xxhash64(F.lit(9), "doc_id"))
    chosen = labels.filter("toxic in (0, 1)").select("doc_id", "toxic").withColumn("n", F.row_number().over(order)).filter(F.col("n") <= TRAINING_TEXTS)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("toxic", "n").select("text", "toxic").collect()
    return train([r["text"] for r in rows], [r["toxic"] for r in rows])


def score_texts(docs: DataFrame, model: Model | None) -> DataFrame:
    """doc_id and toxicity score from 0 to 1 of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            logits = np.full(len(batch), -np.inf)
            for text, windows, words, grams, first in text_windows(batch.column(1)) if m else ():
                inputs = word_inputs(m, words, grams, first)[0]
                for a, b in pairwise([*range(0, len(windows), 2048), len(windows)]):
                    np.maximum.at(logits, text[a:b], forward(m, inputs, windows[a:b])[0])
            scores = np.where(np.isinf(logits), 0.0, sigmoid(logits))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(scan, f"doc_id {kind}, score double")


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """The toxicity of every document, learned from the labelled documents outside the held-out fold."""
    docs, labels = read_table(spark, base, "documents"), read_table(spark, base, "labels")
    scores = score_texts(docs, learn(docs, labels.filter(fold() != 1)))
    return scores.select("doc_id", (fold() == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
