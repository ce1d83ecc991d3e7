"""Token ids of a corpus in compressed files that can be searched.

Documents are encoded in ascending doc_id order and packed into files of about
``TOKENS_PER_FILE`` ids. A file holds a wavelet matrix: one bit-plane per bit of
an id, each with counts of its ones, so that single ids, numbers of occurrences
and their places are read from the planes without unpacking them all.

Null text encodes as empty; every document ends with the end id. Repeated rows
are encoded one by one; a null doc_id comes first. Other columns are ignored;
an empty table gives no files and an empty result.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from permitwise.llm.files import read_file, write_file
from permitwise.llm.stages import stage
from permitwise.session import stage_dir
from permitwise.sources.tables import read_table

TOKENS_PER_FILE = 4_000_000
CACHED_WORDS = 800_000
SPACE_BYTE = "\u0120"  # how byte-level vocabularies write a space
COUNTED_BYTES = 64


class WaveletMatrix:
    """Bit-planes of an id sequence: each level holds one bit of every id, zeros' ids sorted before ones'."""

    def __init__(self, planes: list[np.ndarray], size: int):
        self.planes, self.size = planes, size
        ones = [np.add.reduceat(np.bitwise_count(p), np.arange(0, len(p), COUNTED_BYTES), dtype=np.int64) if size else np.zeros(0, np.int64) for p in planes]
        self.counts = [np.concatenate(([0], np.cumsum(x))) for x in ones]
        self.zeros = [size - int(c[-1]) for c in self.counts]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        largest = int(ids.max(initial=0))
        planes, now = [], ids.astype(np.min_scalar_type(largest))
        for level in reversed(range(max(1, largest.bit_length()))):
            bit = now & now.dtype.type(1 << level) != 0
            planes.append(np.packbits(bit))
            now = np.concatenate((np.compress(~bit, now), np.compress(bit, now)))
        return cls(planes, len(ids))

    def ones(self, level: int, end: int) -> int:
        """Set bits of a plane before ``end``."""
        block, plane = end // (8 * COUNTED_BYTES), self.planes[level]
        rest = plane[block * COUNTED_BYTES : end // 8]
        tail = int(plane[end // 8]) >> (8 - end % 8) if end % 8 else 0
        return int(self.counts[level][block]) + int(np.bitwise_count(rest).sum()) + tail.bit_count()

    def access(self, at: int) -> int:
        """The id at a place."""
        value = 0
        for level, plane in enumerate(self.planes):
            bit = int(plane[at // 8]) >> (7 - at % 8) & 1
            before = self.ones(level, at)
            at = self.zeros[level] + before if bit else at - before
            value = value << 1 | bit
        return value

    def bounds(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` before ``end`` lie after the last level."""
        low, high = 0, end
        if token >> len(self.planes):
            return 0, 0
        for level in range(len(self.planes)):
            a, b = self.ones(level, low), self.ones(level, high)
            one = token >> (len(self.planes) - 1 - level) & 1
            low, high = (self.zeros[level] + a, self.zeros[level] + b) if one else (low - a, high - b)
        return low, high

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of ``token`` before ``end``."""
        low, high = self.bounds(token, self.size if end is None else end)
        return high - low

    def find(self, token: int, nth: int) -> int:
        """The place of the nth occurrence of ``token``, from 0."""
        low, high = self.bounds(token, self.size)
        if not 0 <= nth < high - low:
            raise IndexError("no such occurrence")
        at = low + nth
        for level in reversed(range(len(self.planes))):
            one = token >> (len(self.planes) - 1 - level) & 1
            at = self.select(level, one, at - self.zeros[level] if one else at)
        return at

    def select(self, level: int, bit: int, nth: int) -> int:
        """The place of the nth one or zero in a plane."""
        low, high = 0, self.size
        while low < high:
            middle = (low + high) // 2
            ones = self.ones(level, middle + 1)
            if (ones if bit else middle + 1 - ones) > nth:
                high = middle
            else:
                low = middle + 1
        return low

    def decode(self) -> np.ndarray:
        """All ids in order."""
        kind = np.min_scalar_type((1 << len(self.planes)) - 1).type
        now = np.zeros(self.size, kind)
        for level, plane in reversed(list(enumerate(self.planes))):
            bit = np.unpackbits(plane, count=self.size).view(bool)
            up = np.empty_like(now)
            up[np.flatnonzero(~bit)] = now[: self.zeros[level]]
            up[np.flatnonzero(bit)] = now[self.zeros[level] :] | kind(1 << len(self.planes) - 1 - level)
            now = up
        return now.astype(np.uint32)

    def to_bytes(self) -> bytes:
        packed = [zstandard.compress(p.tobytes(), 1) for p in self.planes]
        return struct.pack(f"<QI{len(packed)}Q", self.size, len(packed), *map(len, packed)) + b"".join(packed)

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        size, n = struct.unpack_from("<QI", data)
        lengths = struct.unpack_from(f"<{n}Q", data, 12)
        ends = np.cumsum((12 + 8 * n, *lengths))
        return cls([np.frombuffer(zstandard.decompress(data[a:b]), np.uint8) for a, b in zip(ends[:-1], ends[1:])], size)


class Encoder:
    """Encodes texts with a byte-level tokenizer, keeping the ids of words seen before.

    The tokenizer never joins text over a single space between two other
    characters, so texts are cut there and each distinct word is encoded once.
    New words are encoded together: each begins at an id that holds its space.
    Texts where a space touches other white space are encoded as a whole.
    """

    def __init__(self, tokenizer: str, end_id: int):
        self.tokenizer, self.end = Tokenizer.from_str(tokenizer), np.uint32(end_id).tobytes()
        vocabulary = self.tokenizer.get_vocab()
        self.opens = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens[[at for token, at in vocabulary.items() if token.startswith(SPACE_BYTE)]] = True
        self.seen: dict[str, bytes] = {}

    def ids_of(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(found.ids, np.uint32) for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, words: list[str]) -> None:
        """Keep the ids of words that follow a space."""
        (ids,) = self.ids_of([" " + " ".join(words)])
        starts = 4 * np.flatnonzero(self.opens[ids])
        data = ids.tobytes()
        self.seen.update(zip(words, map(data.__getitem__, map(slice, starts.tolist(), [*starts[1:].tolist(), len(data)])), strict=True))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.seen) > CACHED_WORDS:
            self.seen = {}
        split = [text.split(" ") for text in texts]
        heads = [words.pop(0) for words in split]
        new = set(chain.from_iterable(split)).difference(self.seen)
        odd = {word for word in new if not word or word[0].isspace() or word[-1].isspace()}
        if new := list(new - odd):
            self.learn(new)
        for i, words in enumerate(split):
            if words and (heads[i][-1:].isspace() or odd and not odd.isdisjoint(words)):
                heads[i], split[i] = texts[i], []
        return [
            np.frombuffer(b"".join((head.tobytes(), *map(self.seen.__getitem__, words), self.end)), np.uint32)
            for head, words in zip(self.ids_of(heads), split)
        ]


@cache
def shared_encoder(tokenizer: str, end_id: int) -> Encoder:
    """One encoder per Python worker, so that later tasks find the words of earlier ones."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
    return Encoder(tokenizer, end_id)


def write_token_files(docs: DataFrame, tokenizer_file: str, out: str, end_id: int = 2) -> DataFrame:
    """Write all documents' ids below ``out``; the result lists the files in order with their numbers of ids."""
    with open(tokenizer_file, encoding="utf-8") as source:
        tokenizer = source.read()

    def save(number: int, ids: list[np.ndarray], keys: list[pa.Array]) -> pa.RecordBatch:
        part = TaskContext.get().partitionId()
        path = f"{out}/part-{part:06d}-{number:05d}.tokens"
        index = pa.RecordBatch.from_arrays([pa.concat_arrays(keys), pa.array([len(x) for x in ids])], ["doc_id", "n_tokens"])
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, index.schema) as stream:
            stream.write_batch(index)
        head, every = sink.getvalue().to_pybytes(), np.concatenate(ids)
        write_file(path, struct.pack("<Q", len(head)) + head + WaveletMatrix.build(every).to_bytes())
        return pa.RecordBatch.from_pydict({"part": [part], "number": [number], "file": [path], "tokens": [len(every)]})

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, ids, keys, held, number = shared_encoder(tokenizer, end_id), [], [], 0, 0
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows = batch.slice(at, 256)
                new = encoder.encode(rows.column(1).to_pylist())
                ids, held = ids + new, held + sum(map(len, new))
                keys.append(rows.column(0))
                if held >= TOKENS_PER_FILE:
                    yield save(number, ids, keys)
                    ids, keys, held, number = [], [], 0, number + 1
        if ids:
            yield save(number, ids, keys)

    ordered = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stage(ordered.mapInArrow(pack, "part long, number long, file string, tokens long"), "token-files")


def read_token_files(files: DataFrame, doc_id_type: str = "long") -> DataFrame:
    """doc_id, start, n_tokens and the checksum of the ids of every document, read from the files."""
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, start in zip(batch["file"], batch["start"]):
                data = read_file(file)
                (head,) = struct.unpack_from("<Q", data)
                index = pa.ipc.open_stream(data[8 : 8 + head]).read_pandas()
                ids = WaveletMatrix.from_bytes(data[8 + head :]).decode().astype("<u4")
                ends = np.cumsum(index["n_tokens"].to_numpy())
                begins = ends - index["n_tokens"].to_numpy()
                yield index.assign(start=begins + start, ids_crc32=[zlib.crc32(ids[a:b].tobytes()) for a, b in zip(begins, ends)])[["doc_id", "start", "n_tokens", "ids_crc32"]]

    parts = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return placed.repartition(4 * parts, "file").mapInPandas(unpack, f"doc_id {doc_id_type}, start long, n_tokens long, ids_crc32 long")


def document_tokens(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """Where each document's token ids lie in the packed corpus, read back from the files written."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, base, "documents")
    files = write_token_files(docs, os.path.join(folder, "byte_bpe_50k.json"), stage_dir(spark, "tokens"))
    return read_token_files(files, docs.schema["doc_id"].dataType.simpleString())
