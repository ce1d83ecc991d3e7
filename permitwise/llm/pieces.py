"""Exact ids of merge-type SentencePiece models, found without merging whole texts.

Merging joins the best-scored neighbours first. Its result is the only cut of a
text into pieces in which every two neighbours, merged afresh on their own, stay
apart. So a text is read from the left: take the longest piece, keep it if it
fits the one before, else try shorter ones, and step back where none fits.
Places that led nowhere are remembered as bits, so that none is tried twice.

No piece reaches over the start of a gap between words or, say, from letters into
digits, so texts are encoded in such chunks, and short ones are remembered.

Null and empty texts encode as the begin and end ids. Equal rows get equal
results; other columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from permitwise.sources.tables import read_table

GAP = "▁"  # how the models write a space
REMEMBERED = 1_000_000
REMEMBERED_LENGTH = 32
ROWS_AT_ONCE = 256
START, NEVER = float("-inf"), (float("inf"), 0)


class Remembered(dict):
    """Results of a function of one argument, kept until there are too many."""

    def __init__(self, function: Callable):
        self.function = function

    def __missing__(self, key: object) -> object:
        if len(self) > REMEMBERED:
            self.clear()
        self[key] = value = self.function(key)
        return value


def chunk_pattern(pieces: Iterable[str]) -> str:
    """Matches a gap with the characters after it, as long as pieces can join them.

    Characters that meet in a piece are of one kind, and so are those that meet
    such characters; no piece reaches from one kind into another.
    """
    kinds: list[set[str]] = []
    for piece in pieces:
        signs = set(piece) - {GAP}
        if len(signs) > 1 and not any(map(signs.issubset, kinds)):
            met = [kind for kind in kinds if not kind.isdisjoint(signs)]
            kinds = [kind for kind in kinds if kind.isdisjoint(signs)] + [signs.union(*met)]
    listed = [re.escape("".join(sorted(kind))) for kind in sorted(kinds, key=len, reverse=True)]
    return f"{GAP}*(?:" + "|".join(f"[{kind}]+" for kind in [*listed, f"^{GAP}{''.join(listed)}"]) + f")|{GAP}+"


class PieceEncoder:
    """Encodes and decodes texts; ids are four little-endian bytes each."""

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        every = range(self.model.get_piece_size())
        plain = [i for i in every if not (self.model.is_unknown(i) or self.model.is_control(i) or self.model.is_unused(i) or self.model.is_byte(i))]
        ids = {self.model.id_to_piece(i): i for i in plain}
        self.scores = {piece: self.model.get_score(i) for piece, i in ids.items()}
        self.bytes = [self.model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(map(self.model.is_byte, self.bytes)) or any(GAP in piece.lstrip(GAP) for piece in ids):
            raise ValueError("the model must write unknown characters as bytes and hold no piece that reaches over a gap")
        self.automaton = ahocorasick.Automaton()
        for piece in ids:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.chunks = re.compile(chunk_pattern(ids))
        self.data = Remembered(lambda piece: b"".join(i.to_bytes(4, "little") for i in ([ids[piece]] if piece in ids else map(self.bytes.__getitem__, piece.encode()))))
        self.known = Remembered(lambda chunk: b"".join(map(self.data.__getitem__, self.cut(chunk))))
        self.made = Remembered(self.last_merge)
        self.fits = Remembered(self.stay_apart)
        self.shorter = Remembered(lambda piece: next((piece[:n] for n in range(len(piece) - 1, 1, -1) if piece[:n] in ids), piece[:1] if len(piece) > 1 else ""))

    def check(self) -> PieceEncoder:
        """Make sure that merging yields every piece of the model."""
        for piece in self.scores:
            self.made[piece]
        return self

    def merge(self, text: str) -> tuple[list[str], list[str]]:
        """Join the neighbours with the best score, the leftmost of equal ones, until none can be joined; also the state before."""
        parts, before = list(text), list(text)
        while True:
            joined = [(-self.scores[both], i) for i, both in enumerate(map(str.__add__, parts, parts[1:])) if both in self.scores]
            if not joined:
                return parts, before
            _, i = min(joined)
            before = list(parts)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def last_merge(self, piece: str) -> tuple[float, str, str]:
        """When a piece is made, as its negative score, and from which two; single characters are there from the start."""
        if len(piece) < 2:
            return START, piece, piece
        parts, halves = self.merge(piece)
        if parts != [piece] or max(self.made[half][0] for half in halves) > -self.scores[piece]:
            raise ValueError(f"the model can't make its piece {piece!r} by merges of falling score")
        left, right = halves
        return -self.scores[piece], left, right

    def stay_apart(self, pair: tuple[str, str]) -> bool:
        """Whether two neighbours stay as they are when their text is merged afresh.

        The merges at their border are replayed from the last one back: each time,
        the two pieces that then met must not have been joined earlier. Gaps of
        several spaces, whose pieces all score alike, are merged from the start.
        """
        left, right = pair
        if GAP in right:
            return self.merge(left + right)[0] == [left, right]
        limit = NEVER
        while True:
            joined = self.scores.get(left + right)
            if joined is not None and (-joined, 0) < limit:
                return False
            (a, _, left_end), (b, right_start, _) = self.made[left], self.made[right]
            if a == b == START:
                return True
            # Of equal merges the leftmost comes first: left of the border, at it, right of it.
            if a > b:
                limit, left = (a, -1), left_end
            else:
                limit, right = (b, 1), right_start

    def cut(self, text: str) -> list[str]:
        """The pieces of a text; characters without a piece stand alone."""
        longest, size = list(text), len(text)
        for end, piece in self.automaton.iter(text):
            longest[end - len(piece) + 1] = piece  # later ends are longer
        failed, pieces, at, before, piece = bytearray(size // 8 + 1), [], 0, "", longest[0]
        while at < size:
            if piece:
                end = at + len(piece)
                if not failed[end >> 3] >> (end & 7) & 1 and (not before or self.fits[before, piece]):
                    pieces.append(piece)
                    at, before = end, piece
                    piece = longest[at] if at < size else ""
                else:
                    piece = self.shorter[piece]
            else:
                failed[at >> 3] |= 1 << (at & 7)
                piece = self.shorter[pieces.pop()]
                at -= len(before)
                before = pieces[-1] if pieces else ""
        return pieces

    def encode(self, text: str) -> bytes:
        """Begin id, the text's ids and end id."""
        chunks = self.chunks.findall(self.model.normalize(text)) if text else []
        if len(max(chunks, key=len, default="")) > REMEMBERED_LENGTH:
            inner = (self.known[c] if len(c) <= REMEMBERED_LENGTH else self.known.function(c) for c in chunks)
        else:
            inner = map(self.known.__getitem__, chunks)
        return b"".join((self.model.bos_id().to_bytes(4, "little"), *inner, self.model.eos_id().to_bytes(4, "little")))

    def decode(self, ids: bytes) -> str:
        return self.model.decode(np.frombuffer(ids, "<u4").tolist())


@cache
def shared_encoder(model: bytes) -> PieceEncoder:
    """One encoder per Python worker, so that later tasks find the words of earlier ones."""
    return PieceEncoder(model)


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """doc_id, ids (binary: four little-endian bytes each, with begin and end ids) and the text decoded from them."""
    with open(model_file, "rb") as source:
        model = source.read()
    PieceEncoder(model).check()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(model)
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                rows = batch.slice(at, ROWS_AT_ONCE)
                ids = [encoder.encode(text or "") for text in rows.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(ids, pa.binary()), pa.array(map(encoder.decode, ids), pa.string())], ["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, "doc_id long, ids binary, decoded string")


def document_pieces(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """How many ids each document takes, with checksums of the ids and of the text decoded from them."""
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_pieces(read_table(spark, base, "documents"), model).select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
