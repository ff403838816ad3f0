"""Archive web pages as dictionary-compressed WARC files and read them back.

Every record is a Zstandard frame of its own, compressed with a dictionary built from
a sample of the records.  The dictionary is embedded in a leading skippable frame, as
in the ``.warc.zst`` convention, so a file needs nothing beside it and any record can be
read alone.  Of records with equal payloads the first is stored whole and the others
refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared import new_folder, opened, saved, written

#: Records that the dictionary is built from, and the largest payload among them.
SAMPLE_ROWS = 500
SAMPLE_BYTES = 64 << 10
DICTIONARY_BYTES = 64 << 10
_SKIPPABLE = 0x184D2A5D
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_urn(page_id: int | None, seed: str = "") -> str:
    """A record's name: a version 8 UUID that holds the page id, or one made from ``seed`` without an id."""
    if page_id is None:
        return f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, seed)}"
    bits = page_id % (1 << 64)
    return f"urn:uuid:{uuid.UUID(int=bits >> 16 << 80 | 8 << 76 | 2 << 62 | bits & 0xFFFF)}"


def page_of(urn: str) -> int | None:
    """The page id in a name of :func:`record_urn`."""
    name = uuid.UUID(urn.strip("<>").removeprefix("urn:uuid:"))
    if name.version != 8:
        return None
    bits = name.int >> 80 << 16 | name.int & 0xFFFF
    return bits - (1 << 64) if bits >> 63 else bits


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, first: int | None, date: str) -> bytes:
    """A WARC record: a response with its payload, or a revisit of page ``first``."""
    name = record_urn(page_id, f"{url} {digest(payload)}")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if first is None else http
    head = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": f"<{name}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=":/?#[]@!$&'()*+,;=%~") if url else name,
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if first is not None:
        head |= {"WARC-Refers-To": f"<{record_urn(first)}>", "WARC-Profile": _PROFILE}
    lines = "".join(f"{key}: {value}\r\n" for key, value in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def train(records: list[bytes]) -> bytes:
    """A dictionary for such records; their plain text if they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records).as_bytes()
    except zstandard.ZstdError:
        return b"".join(records)[:DICTIONARY_BYTES]


def write(out: BinaryIO, dictionary: bytes, records: Iterator[bytes]) -> int:
    """Write a file of records; returns their number."""
    out.write(struct.pack("<II", _SKIPPABLE, len(dictionary)) + dictionary)
    squeeze = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary))
    count = 0
    for count, data in enumerate(records, 1):
        out.write(squeeze.compress(data))
    return count


def read(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields and the block of each record in a file of :func:`write`."""
    mark, size = struct.unpack("<II", file.read(8))
    if mark != _SKIPPABLE:
        raise ValueError("no dictionary frame at the start of the file")
    dictionary = zstandard.ZstdCompressionDict(file.read(size))
    plain = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(file, read_across_frames=True)
    lines = io.BufferedReader(plain, 1 << 20)
    while lines.readline():
        head = {}
        while line := lines.readline().strip():
            key, _, value = line.decode().partition(": ")
            head[key] = value
        yield head, lines.read(int(head["Content-Length"]))
        lines.read(4)


def write_pages(pages: DataFrame, folder: str, least_bytes: int = 0, date: str | None = None) -> DataFrame:
    """Write rows (page_id, url, html) as WARC files in ``folder``; a null html is an empty payload.

    Of the pages with equal payloads of at least ``least_bytes`` bytes, the one with the
    smallest page_id is stored as a response and the others as revisits of it.  Rows that
    repeat this smallest id are responses too, and a page without an id is the first only
    if none of the others has one.  Returns a row (file, n_records) for each file.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url",
                         F.coalesce("html", F.lit("")).alias("html"))
    some = (pages.where(F.octet_length("html") <= SAMPLE_BYTES)
            .orderBy(F.xxhash64("page_id", "url"), "page_id", "url", "html").limit(SAMPLE_ROWS).toArrow())
    dictionary = train([record(*row, None, date) for row in
                        zip(some["page_id"].to_pylist(), some["url"].to_pylist(),
                            (html.encode() for html in some["html"].to_pylist()))])
    shared = pages.sparkSession.sparkContext.broadcast(dictionary)

    payload = F.sha2(F.col("html").cast("binary"), 256)
    firsts = (pages.where(F.octet_length("html") >= least_bytes).groupBy(payload.alias("payload"))
              .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    rows = (pages.withColumn("payload", payload).join(firsts, "payload", "left")
            .select("page_id", "url", "html", F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first"))
                    .alias("first")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[bytes]:
            for batch in batches:
                for page, url, html, first in zip(*batch.columns):
                    yield record(page.as_py(), url.as_py(), html.as_py().encode(), first.as_py(), date)

        name = f"part-{TaskContext.get().partitionId():06d}.warc.zst"
        with written(folder, name) as out:
            count = write(out, shared.value, records())
        yield pa.record_batch([pa.array([name]), pa.array([count])], ["file", "n_records"])

    return saved(rows.mapInArrow(run, "file string, n_records long"))


def read_pages(files: DataFrame, folder: str) -> DataFrame:
    """Read files of :func:`write_pages` back: a row for each record.

    Returns page_id, url, payload_bytes, payload_digest (base32 SHA-1), record_type and
    refers_to, the page_id of a revisit's response.  Size and digest of a response are
    taken from the payload itself, those of a revisit from its header.
    """
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    schema = pa.schema(zip(names, [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()]))

    def row(head: dict[str, str], block: bytes) -> tuple:
        http, _, payload = block.partition(b"\r\n\r\n")
        whole = head["WARC-Type"] == "response"
        return (page_of(head["WARC-Record-ID"]), head["WARC-Target-URI"],
                len(payload) if whole else int(http.rpartition(b"Content-Length: ")[2]),
                digest(payload) if whole else head["WARC-Payload-Digest"].removeprefix("sha1:"),
                head["WARC-Type"], None if whole else page_of(head["WARC-Refers-To"]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column("file").to_pylist():
                rows = []
                with opened(folder, name) as file:
                    for head, block in read(file):
                        rows.append(row(head, block))
                        if len(rows) == 10_000:
                            yield pa.record_batch(list(map(pa.array, zip(*rows), schema.types)), schema=schema)
                            rows = []
                if rows:
                    yield pa.record_batch(list(map(pa.array, zip(*rows), schema.types)), schema=schema)

    return files.mapInArrow(run, "page_id long, url string, payload_bytes long, payload_digest string, "
                                 "record_type string, refers_to long")


def round_trip(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Archive ``pages`` in a new shared folder and list what the archives hold."""
    folder = new_folder(pages.sparkSession, "warc")
    return read_pages(write_pages(pages, folder, least_bytes), folder)
