"""Web pages as WARC archives, written in a fixed order and read back.

Records are range-sorted by page_id, so the same pages give the same files.
Each record is its own gzip member; a file ends when its compressed size
reaches ``FILE_BYTES``. Of pages with equal payload the one with the largest
page_id is written as a response and the others as revisits that refer to it.
Headers and digests are made anew. Files are written under temporary names and
renamed; the manifest, written last, lists the files that count.

Null html is an empty payload. Rows that share the largest page_id of their
payload are all responses. Rows without page_id are responses where no page of
the same payload has one, else revisits. Null urls become ``urn:page:<page_id>``.
An empty table gives no files and an empty result.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from uuid import UUID

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from permitwise.llm.files import read_file, write_file
from permitwise.llm.stages import stage
from permitwise.session import stage_dir
from permitwise.sources.tables import read_table

FILE_BYTES = 64 << 20
RECORD_SPACE = 0x5741524370616765 << 64
NO_PAGE = UUID(int=1)
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_id(page_id: int | None) -> str:
    """A record's URN; the page_id is its lower half."""
    return f"<urn:uuid:{NO_PAGE if page_id is None else UUID(int=RECORD_SPACE | page_id % (1 << 64))}>"


def page_of(urn: str) -> int | None:
    value = UUID(urn.strip("<>").removeprefix("urn:uuid:")).int
    low = value % (1 << 64)
    return None if value == NO_PAGE.int else low - (1 << 64) if low >> 63 else low


def sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int | None, url: str, payload: bytes, original: int | None, date: str) -> bytes:
    """One gzip member holding a response, or a revisit if ``original`` names another page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = original is not None and original != page_id
    block = http if revisit else http + payload
    head = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": record_id(page_id), "WARC-Date": date,
        "WARC-Target-URI": "".join(url.split()), "WARC-Payload-Digest": f"sha1:{sha1(payload)}", "WARC-Block-Digest": f"sha1:{sha1(block)}",
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block)),
    }
    if revisit:
        head |= {"WARC-Refers-To": record_id(original), "WARC-Profile": SAME_PAYLOAD}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", 6, mtime=0)


def records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, block) of every record of an archive; a block that doesn't match its digest is an error."""
    with gzip.open(io.BytesIO(data)) as source:
        while source.readline():
            head = {}
            while line := source.readline().strip():
                name, _, value = line.decode().partition(": ")
                head[name] = value
            block = source.read(int(head["Content-Length"]))
            source.read(4)
            if head["WARC-Block-Digest"] != f"sha1:{sha1(block)}":
                raise ValueError(f"damaged record {head['WARC-Record-ID']}")
            yield head, block


def revisits(pages: DataFrame) -> DataFrame:
    """page_id, digest and ``original``, the largest page_id of the same payload, of pages that aren't it.

    The two sides meet under another form of the digest than the one grouped
    by, so both are exchanged and a payload with very many pages can be split.
    """
    digest = payload_digest()
    largest = pages.groupBy(digest.alias("d")).agg(F.max("page_id").alias("original"), F.count("*").alias("n")).filter("n > 1")
    ids = pages.select("page_id", F.unhex(digest).alias("digest")).join(largest.select(F.unhex("d").alias("digest"), "original"), "digest")
    return ids.filter("page_id is null or page_id <> original").groupBy("page_id", "digest").agg(F.max("original").alias("original"))


def payload_digest() -> Column:
    return F.sha1(F.coalesce("html", F.lit("")).cast("binary"))


def write_archives(pages: DataFrame, out: str, date: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Write all pages below ``out``; the result is the manifest of file, records and bytes."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, number, held, size, known = TaskContext.get().partitionId(), 0, [], 0, (None, None, None)

        def close() -> pd.DataFrame:
            path = f"{out}/pages-{part:06d}-{number:05d}.warc.gz"
            write_file(path, b"".join(held))
            return pd.DataFrame({"file": [path], "records": [len(held)], "bytes": [size]})

        for batch in batches:
            whole = lambda c: [None if pd.isna(x) else int(x) for x in batch[c]]
            for page_id, digest, url, html, original in zip(whole("page_id"), batch["digest"], batch["url"], batch["html"], whole("original")):
                if html is None:
                    known = page_id, digest, original
                    continue
                held.append(record(page_id, url or f"urn:page:{page_id}", html.encode("utf-8"), known[2] if known[:2] == (page_id, digest) else None, date))
                size += len(held[-1])
                if size >= FILE_BYTES:
                    yield close()
                    number, held, size = number + 1, [], 0
        if held:
            yield close()

    # The marks of revisits travel with the pages and are sorted right before them, so html is exchanged once.
    marks = revisits(pages).select("page_id", "digest", F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("html"), "original")
    rows = pages.select("page_id", F.unhex(payload_digest()).alias("digest"), "url", F.coalesce("html", F.lit("")).alias("html"), F.lit(None).cast(pages.schema["page_id"].dataType).alias("original"))
    ordered = marks.unionByName(rows).repartitionByRange("page_id", "digest").sortWithinPartitions("page_id", "digest", F.col("html").isNotNull(), "url")
    text_ids = ordered.withColumns({c: F.col(c).cast("string") for c in ("page_id", "original")})
    return stage(text_ids.mapInPandas(pack, "file string, records long, bytes long"), "warc-manifest")


def read_archives(manifest: DataFrame) -> DataFrame:
    """page_id, payload size and digest, record type and the page referred to of every archived record."""

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file in batch["file"]:
                rows = []
                for head, block in records(read_file(file)):
                    http = block.partition(b"\r\n\r\n")[0].decode()
                    to = head.get("WARC-Refers-To")
                    rows.append((
                        page_of(head["WARC-Record-ID"]), int(http.rpartition("Content-Length: ")[2]), head["WARC-Payload-Digest"].removeprefix("sha1:"),
                        head["WARC-Type"], to and page_of(to),
                    ))
                out = pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])
                yield out.astype({"page_id": "Int64", "refers_to": "Int64"})

    parts = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return manifest.repartition(4 * parts, "file").mapInPandas(
        unpack, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    )


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Every page as its archive holds it."""
    return read_archives(write_archives(read_table(spark, base, "pages"), stage_dir(spark, "warc")))
