"""Corpus operators against brute force, round trips and held-out accuracy, on small made-up tables."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from permitwise.llm import decontaminate, language, mixing, ngram_join, passages, sharding, tokens, top_k, toxicity, warc

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, `group` string, shard int, copies int"
FRENCH = "le la les des une dans pour avec maison ville jour nuit sans mais porte livre chemin rouge encore toujours".split()
GERMAN = "der die das und nicht haus stadt tag nacht ohne aber fenster buch strasse rot immer wieder zwischen gegen".split()


def prose(seed: int, n: int, words: list[str] = FRENCH) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(words) + str(draw.randrange(60)) * (words is not FRENCH and words is not GERMAN) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, near copies, nulls, empty, one very long text, and columns whose names operators use."""
    vocabulary = [f"w{i}" for i in range(3000)]
    draw = random.Random(1)
    texts = [" ".join(draw.choices(vocabulary, k=draw.choice([1, 4, 6, 9, 20, 80, 300]))) for _ in range(60)]
    for text in list(texts):
        words = text.split()
        for edits in (1, 2, 4):
            changed = list(words)
            for at in draw.sample(range(len(words)), min(edits, len(words))):
                changed[at] = draw.choice(vocabulary)
            texts.append(" ".join(changed))
    texts += [texts[0].upper().replace(" ", "\n "), texts[5], texts[5], None, "", "  \t", " ".join(draw.choices(vocabulary, k=30_000))]
    return [(i, t, ("fr", "de", None)[i % 3], ("src0", "src1", None)[i % 3], 1, 9, "g", 7, 3) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def shingle_set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_all_pairs(docs, rows):
    sets = {r[0]: shingle_set(r[1]) for r in rows}
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in sets:
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 75 * len(sets[a] | sets[b]):
                x, y = root(a), root(b)
                group[max(x, y)] = min(x, y)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.near_duplicates(docs).collect()}
    assert found == {i: (len(sets[i]), root(i)) for i in sets}
    assert len({root(i) for i in sets}) < len(sets)


def test_shards_are_even_and_keep_equal_texts_together(docs, rows):
    found = sharding.assign_shards(docs.union(docs.limit(3)), shards=5).collect()
    assert len(found) == len(rows) + 3
    for shard in range(5):
        assert sorted(r["slot"] for r in found if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in found)))
    by_text = {}
    for r in found:
        by_text.setdefault(r["text_crc32"], set()).add(r["shard"])
    assert max(map(len, by_text.values())) == 1
    assert all(r["size"] == len((rows[r["doc_id"]][1] or "").encode()) + 16 for r in found)


def test_longest_first_goes_to_least_loaded():
    assert longest(sharding.longest_first([("a", 7), ("b", 5), ("c", 4), ("d", 3), ("e", 1)], 2)) == [{"a", "d"}, {"b", "c", "e"}]


def longest(placed):
    return [{u for u, s in placed if s == shard} for shard in (0, 1)]


def test_shortage_goes_to_siblings_before_ancestors():
    held = {("x", "a"): 10.0, ("x", "b"): 100.0, ("y", "a"): 100.0}
    assert mixing.leaf_budgets(held, {}, 100.0, ("p", "q")) == {("x", "a"): 10.0, ("x", "b"): 40.0, ("y", "a"): 50.0}
    assert mixing.leaf_budgets(held | {("x", "b"): 5.0}, {}, 100.0, ("p", "q")) == {("x", "a"): 10.0, ("x", "b"): 5.0, ("y", "a"): 85.0}


def test_mix_takes_shortest_prefix(docs, rows):
    found = mixing.mix_sources(docs, F.lit("all"), {"lang": {"fr": 1.0, "de": 1.0, "unknown": 1.0}}, budget_share=0.5, max_epochs=1).collect()
    assert len(found) == len(rows) and {r["copies"] for r in found} == {0, 1}
    taken = sum(len((r["text"] or "").split()) for r in found if r["copies"])
    total = sum(len((r[1] or "").split()) for r in rows)
    assert 0.5 * total <= taken + 1


def test_language_of_held_out_texts(spark):
    made = [(i, prose(i, 40, (FRENCH, GERMAN)[i % 2]), ("fr", "de")[i % 2]) for i in range(80)]
    learned = language.learn_dictionaries(spark.createDataFrame(made[:40], "doc_id long, text string, lang string"))
    odd = [(100, None, None), (101, "", None), (102, "12 !!", None)]
    found = {r["doc_id"]: r for r in language.identify_language(spark.createDataFrame(made[40:] + odd, "doc_id long, text string, lang string"), learned).collect()}
    assert all(found[i]["lang_pred"] == lang for i, _, lang in made[40:])
    assert all(found[i]["lang_pred"] == "und" and found[i]["lang_rejected"] and found[i]["lang_score"] == 0 for i, _, _ in odd)


def test_changed_numbers_and_names_are_still_leaks(spark):
    item = "a train leaves the station of Bern at 9 and drives 120 km to meet Anna who waits 30 minutes near the old bridge"
    same = f"so they wrote that {item} and then went home"
    changed = same.replace("120", "75").replace("Anna", "Boris").replace("Bern", "Oslo")
    mixed = item.replace("waits 30", "waits 120")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "short one"), (10, mixed.replace("minutes", "minutes or 120 minutes"))], "item_id long, text string")
    docs = spark.createDataFrame([(1, same), (2, changed), (3, "nothing of the kind is in this text at all so leave it alone please"), (4, None), (5, "")], "doc_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["changed_values"] for r in decontaminate.find_leaks(docs, benchmark).collect()}
    assert {d for d, _ in found} == {1, 2} and found[1, 7] == 0 and found[2, 7] == 3


def leaks(spark, items, texts):
    """{(document, item): (coverage, changed values)} by place in the lists."""
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {(r["doc_id"], r["item_id"]): (r["coverage"], r["changed_values"]) for r in decontaminate.find_leaks(docs, benchmark).collect()}


def test_one_conflicting_value_leaves_the_other_windows(spark):
    item = "the farmer puts 5 apples into the old basket and then walks slowly along the river for 5 hours until the sun goes down behind the hills"
    apart = item.replace("5 apples", "3 apples").replace("5 hours", "7 hours")
    found = leaks(spark, [item, apart], [apart, item.replace("5 hours", "7 hours"), item])
    assert set(found) == {(d, i) for d in range(3) for i in range(2)}
    assert found[0, 0][1] == 2 and found[1, 0][1] == 1 and found[2, 0] == (1.0, 0) and found[2, 1][1] == 2


def test_names_that_open_sentences_may_change(spark):
    item = "Alice has 3 apples. Bob has 5. Alice gives 2 apples to Bob. How many apples does Bob have?"
    renamed = item.replace("Alice", "Carol").replace("Bob", "Dan")
    other = "Alice buys 3 pears. Bob sold 5. Alice likes 2 songs by Bob. How often did Bob sing?"
    found = leaks(spark, [item], [f"Look at this one. {renamed} Then go on.", other, f"we know that {item}"])
    assert found[0, 0] == (1.0, 2) and found[2, 0] == (1.0, 0) and (1, 0) not in found


def test_items_without_a_window_are_found_as_equal_copies(spark):
    items = ["What is 17 times 23?", "Add 4 7 12 9 31 8 5 and 6 now", "short one", "?!", None]
    texts = [f"Question: {items[0]} Answer: 391", "What is 17 times 24?", f"First {items[1].upper()} or later", items[1].replace("31", "30"), "a short", "one", None, "Short one"]
    assert leaks(spark, items, texts) == {(0, 0): (1.0, 0), (2, 1): (1.0, 0), (7, 2): (1.0, 0)}


def test_a_repeated_phrase_counts_once(spark):
    item = "at the end of the day we all went home and nobody knew why the lamp in the kitchen was still burning so brightly"
    phrase = " ".join(item.split()[:8])
    assert leaks(spark, [item], [" and then ".join([phrase] * 40), f"{phrase} {item}"]) == {(1, 0): (1.0, 0)}


def test_later_passages_are_removed_with_their_offsets(spark):
    passage = ". ".join(prose(i, 9, [f"q{j}" for j in range(50)]) for i in range(7)) + "."
    texts = {1: f"Alpha beta. {passage} End one.", 2: f"Ünlike that. {passage} End two.", 3: "Alpha beta. Not much.", 4: None, 5: ""}
    found = passages.repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert [(r["doc_id"], r["kept_doc_ids"]) for r in found] == [(2, [1])]
    assert texts[2].encode()[found[0]["start"] : found[0]["end"]].decode() == passage.rstrip(".")


def test_passages_are_found_whatever_surrounds_them(spark):
    passage = prose(5, 35, [f"q{j}" for j in range(50)])
    half = passage.index(" ", 90)
    signs = "".join(chr(0x4E00 + i * 37 % 900) for i in range(60))
    texts = {
        1: f"one two three {passage} four five", 2: f"six seven eight {passage} nine ten", 3: f"a {passage[:half]}, {passage[half + 1:]} b",
        4: f"c {' '.join(passage.split()[1:])} d", 5: f"天{signs}地", 6: f"人{signs}山", 7: " ".join(["again"] * 40),
    }
    found = passages.repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    spans = {r["doc_id"]: (texts[r["doc_id"]].encode()[r["start"] : r["end"]].decode(), r["words"], r["kept_doc_ids"]) for r in found}
    assert spans.pop(3)[1:] == (35, [1])
    assert spans == {2: (passage, 35, [1]), 6: (signs, 60, [5]), 7: (" ".join(["again"] * 39), 39, [7])}


def test_token_files_round_trip(spark, docs, rows, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    extra = [(1000 + i, t) for i, t in enumerate(["a  b", " x \n y", "end <|endoftext|> of", "tab\t z ", "é ü"])]
    given = docs.select("doc_id", "text").union(spark.createDataFrame(extra, "doc_id long, text string"))
    found = tokens.read_token_files(tokens.write_token_files(given, path, str(tmp_path))).orderBy("doc_id").collect()
    plain, start = Tokenizer.from_file(path), 0
    for r, (doc_id, text) in zip(found, [(r[0], r[1]) for r in rows] + extra, strict=True):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(r) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_words_encoded_apart_give_the_ids_of_whole_texts():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as source:
        encoder = tokens.Encoder(source.read(), 2)
    draw = random.Random(3)
    parts = [" ", " ", "a", "B1", "\n", "\t", "é", "'s", "\u0120", ".", "\u00a0", "\u3000", "<|endoftext|>", "7"]
    texts = ["", " ", "a ", " a", *("".join(draw.choices(parts, k=draw.randint(1, 14))) for _ in range(3000))]
    whole = encoder.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    for start in range(0, len(texts), 256):
        for found, expected in zip(encoder.encode(texts[start : start + 256]), whole[start:]):
            assert found.tolist() == [*expected.ids, 2]


def test_wavelet_matrix_answers_from_planes():
    ids = np.random.default_rng(0).integers(0, 300, 3000)
    packed = tokens.WaveletMatrix.from_bytes(tokens.WaveletMatrix.build(ids).to_bytes())
    assert (packed.decode() == ids).all()
    assert all(packed.access(i) == ids[i] for i in range(0, 3000, 17))
    assert all(packed.count(t, 2000) == (ids[:2000] == t).sum() for t in range(0, 600, 13))
    assert all(packed.find(t, 1) == np.flatnonzero(ids == t)[1] for t in range(0, 300, 23))


def test_archives_refer_to_the_largest_page(spark, tmp_path):
    pages = [(1, "u", "same"), (2, None, "same"), (-3, "u v", "same"), (4, "u", None), (5, "u", ""), (6, "u", "é" * 70_000)]
    manifest = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path))
    found = {r["page_id"]: (r["payload_bytes"], r["record_type"], r["refers_to"]) for r in warc.read_archives(manifest).collect()}
    assert found == {1: (4, "revisit", 2), 2: (4, "response", None), -3: (4, "revisit", 2), 4: (0, "revisit", 5), 5: (0, "response", None), 6: (140_000, "response", None)}


def test_top_k_equals_all_products(spark):
    draw = np.random.default_rng(4)
    vectors = [(i, draw.normal(size=6).round(1).tolist()) for i in range(120)]
    vectors += [(200 + i, vectors[0][1]) for i in range(9)] + [(300, None), (301, [None] * 6), (302, [float("nan")] * 6)]
    found = top_k.top_k(spark.createDataFrame(vectors, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0, 3)
    whole = {i: np.floor(np.array(v, np.float32).astype(float) * 256).astype(int) for i, v in vectors[:-3]}
    expected = []
    for q in (i for i in whole if i % 20 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:3]
        expected += [(q, rank + 1, i, -score) for rank, (score, i) in enumerate(best)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_gradients_match_differences():
    texts = ["one two three four", "five six", "one six seven"]
    _, windows, words, grams, first = next(toxicity.text_windows(pa.array(texts)))
    model = {k: v.astype(float) for k, v in toxicity.new_model().items()}
    labels = np.array([1, 0, 1])

    def loss():
        p = toxicity.sigmoid(toxicity.forward(model, toxicity.word_inputs(model, words, grams, first)[0], windows)[0])
        return -np.mean(np.where(labels == 1, np.log(p), np.log(1 - p)))

    inputs, n = toxicity.word_inputs(model, words, grams, first)
    found = toxicity.gradients(model, inputs, windows, labels, (words, grams, first, n))
    for name in ("own_f", "in_b", "attend", "out"):
        at = (1,) * model[name].ndim
        before = model[name][at]
        model[name][at] = before + 1e-3
        up = loss()
        model[name][at] = before - 1e-3
        down = loss()
        model[name][at] = before
        assert found[name][at] == pytest.approx((up - down) / 2e-3, rel=0.05, abs=1e-5)


def test_empty_tables(spark, docs, tmp_path):
    none = docs.limit(0)
    assert ngram_join.near_duplicates(none).isEmpty()
    assert sharding.assign_shards(none).isEmpty()
    assert mixing.mix_sources(none, F.lit("x")).isEmpty()
    assert language.identify_language(none, language.learn_dictionaries(none)).isEmpty()
    assert passages.repeated_passages(none).isEmpty()
    assert toxicity.score_texts(none, None).isEmpty()
    assert decontaminate.find_leaks(none, none.select(F.col("doc_id").alias("item_id"), "text")).isEmpty()
    assert top_k.top_k(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).isEmpty()
    assert tokens.read_token_files(tokens.write_token_files(none, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), str(tmp_path))).isEmpty()


def test_filter_stages_keep_document_columns(spark, docs):
    for _, step in corpus_pipeline.STAGES[:1] + corpus_pipeline.STAGES[3:4]:
        assert step(spark, docs, "").columns == docs.columns


def test_revisits_refer_to_the_largest_page_of_their_payload(spark, tmp_path):
    # Made-up pages: repeated payloads, null html, clashing column names.
    pages = [(i, f"u{i}", ("same", f"own {i}", None, "")[i % 4], "x", 0) for i in range(40)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string, digest string, original int")
    found = {tuple(r) for r in warc.read_archives(warc.write_archives(table, str(tmp_path))).select("page_id", "payload_bytes", "record_type", "refers_to").collect()}
    largest = {}
    for page_id, _, html, *_ in pages:
        largest[html or ""] = max(page_id, largest.get(html or "", 0))
    assert found == {(i, len(h or ""), *(("response", None) if largest[h or ""] == i else ("revisit", largest[h or ""]))) for i, _, h, *_ in pages}
    assert warc.read_archives(warc.write_archives(table.limit(0), str(tmp_path / "none"))).isEmpty()


def test_passages_in_copied_paragraphs_name_the_document_that_keeps_them(spark):
    # Made-up texts: 3 copies 2 as a whole, and 2 holds a passage that 1 has already.
    words = [f"q{j}" for j in range(500)]
    shared, own = prose(1, 60, words), prose(2, 400, words)
    texts = {1: f"start {shared} end", 2: f"{own} {shared}", 3: f"{own} {shared}"}
    found = {r["doc_id"]: r for r in passages.repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert {i: (r["words"], r["kept_doc_ids"]) for i, r in found.items()} == {2: (60, [1]), 3: (460, [1, 2])}
