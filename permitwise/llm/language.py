"""Language identification by compression.

Each language is a zstandard raw-content dictionary of sample text. A document
is compressed with every dictionary and belongs to the language that makes it
smallest. Text is lower-cased and cut to letters and spaces first, then read in
pieces so that the dictionary stays in reach over a whole long text. When the
two best sizes lie closer than ``min_margin`` the document is compressed again
with a thorough search for short matches, which tells short texts apart; if the
margin stays as narrow, it is rejected.

Null text and text without a letter get language ``und``, score 0 and are
rejected. Documents without a language label teach nothing. Repeated rows are
each classified; other columns are kept; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from permitwise.sources.tables import read_table

SPACES = bytes.maketrans(b"\t\n\v\f\r", b"     ")
NO_LETTERS = bytes(b for b in range(128) if not (chr(b).isalpha() or chr(b).isspace()))
PIECE_BYTES = 4096
UNKNOWN = "und"


def letters_only(text: str) -> bytes:
    return text.lower().encode("utf-8", "replace").translate(SPACES, NO_LETTERS)


def learn_dictionaries(
    labelled: DataFrame, samples: int = 400, sample_chars: int = 300, dictionary_bytes: int = 65_536
) -> dict[str, bytes]:
    """{language: dictionary} from rows of doc_id, text and lang.

    At most ``samples`` passages of ``sample_chars`` are read per language,
    picked by a hash of doc_id, so the fitted model has a fixed size.
    """
    order = F.xxhash64(F.lit(5), "doc_id")
    start = F.pmod(order, F.greatest(F.length("text") - sample_chars, F.lit(1))).cast("int") + 1
    passages = (
        labelled.filter("lang is not null and text is not null")
        .select("lang", order.alias("_o"), F.substring("text", start, F.lit(sample_chars)).alias("_t"))
        .withColumn("_n", F.row_number().over(Window.partitionBy("lang").orderBy("_o", "_t")))
        .filter(F.col("_n") <= samples)
        .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("_n", "_t"))).alias("_all"))
    )
    return {
        r["lang"]: letters_only(" ".join(x["_t"] for x in r["_all"]))[:dictionary_bytes]
        for r in sorted(passages.collect(), key=lambda r: r["lang"])
    }


Models = Mapping[str, zstandard.ZstdCompressor]
FAST = {"search_log": 3, "min_match": 4, "target_length": 8, "strategy": zstandard.STRATEGY_GREEDY}
THOROUGH = {"search_log": 6, "min_match": 3, "target_length": 64, "strategy": zstandard.STRATEGY_BTULTRA}


def compressors(dictionaries: Mapping[str, bytes], search: Mapping[str, int] = FAST) -> Models:
    settings = zstandard.ZstdCompressionParameters(
        window_log=17, chain_log=16, hash_log=16, **search, write_content_size=False, write_checksum=False, write_dict_id=False,
    )
    return {
        lang: zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
            compression_params=settings,
        )
        for lang, raw in dictionaries.items()
        if len(raw) >= 8
    }


def classify(text: str | None, models: Models, thorough: Models, min_margin: float) -> tuple[str, float, bool]:
    """(language, score from 0 to 1, rejected) of one text."""
    if not text or not models or not any(map(str.isalpha, text)):
        return UNKNOWN, 0.0, True
    raw = letters_only(text)
    pieces = [raw[i : i + PIECE_BYTES] for i in range(0, len(raw), PIECE_BYTES)]
    sizes = ranked(pieces, models)
    if margin(sizes) < min_margin:
        sizes = ranked(pieces, thorough)
    best = sizes[0][0]
    score = 1 / sum(math.exp(max(-50.0, (best - size) / 2)) for size, _ in sizes)
    return sizes[0][1], score, margin(sizes) < min_margin


def ranked(pieces: list[bytes], models: Models) -> list[tuple[int, str]]:
    return sorted((sum(len(m.compress(p)) for p in pieces), lang) for lang, m in models.items())


def margin(sizes: list[tuple[int, str]]) -> float:
    """How much larger the second-best size is than the best; 1 if there is no second."""
    return (sizes[1][0] - sizes[0][0]) / max(1, sizes[0][0]) if len(sizes) > 1 else 1.0


def identify_language(docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.001) -> DataFrame:
    """Add lang_pred, lang_score and lang_rejected to every document."""
    added = ("lang_pred", "lang_score", "lang_rejected")
    kept = docs.drop(*added)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        models, thorough = compressors(dictionaries), compressors(dictionaries, THOROUGH)
        for batch in batches:
            found = [classify(t, models, thorough, min_margin) for t in batch["text"]]
            yield batch.assign(**{c: [x[i] for x in found] for i, c in enumerate(added)})

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInPandas(predict, f"{fields}, lang_pred string, lang_score double, lang_rejected boolean")


def fold(doc_id: str | Column = "doc_id") -> Column:
    """0, 1 or 2 by a checksum of the id; fold 1 is held out of training."""
    col = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(col.cast("string")) % 3


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The predicted language of every document, learned from the labelled documents outside the held-out fold."""
    docs = read_table(spark, base, "documents")
    learned = learn_dictionaries(docs.filter(F.coalesce(fold() != 1, F.lit(True))))
    return identify_language(docs.select("doc_id", "text"), learned).select(
        "doc_id", (fold() == 1).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), F.col("lang_rejected").alias("rejected")
    )
