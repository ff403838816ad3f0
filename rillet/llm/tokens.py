"""Encode a corpus to token ids and keep them in bit-packed files in document order."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from . import packing
from .shared import give_back, new_folder, opened, saved, written
from .words import pieces, utf8

#: Bytes of text that are encoded at once.
PIECE_BYTES = 2 << 20
#: Text parts whose ids a task remembers.
MOST_KNOWN = 800_000
#: Text parts that are encoded as the lines of one text.
LINES = 5_000

# Kinds of bytes: 0 letter, 1 digit, 2 sign, 3 space, 4 other white space, 5 all others.
_KIND = np.full(256, 5, np.uint8)
_KIND[33:127] = 2
_KIND[65:91] = _KIND[97:123] = 0
_KIND[48:58] = 1
_KIND[9:14] = 4
_KIND[32] = 3
_KIND[39] = 5  # an apostrophe can join the letters after it


def safe_cuts(data: np.ndarray, at: np.ndarray, whole: tuple[bytes, ...] = ()) -> np.ndarray:
    """Where UTF-8 texts can be cut without changing their byte-level BPE ids.

    Byte-level BPE first splits a text into runs of letters, digits or signs, each with
    at most one space before it, and never merges across them.  So ids stay the same if
    a text is cut where one such run ends, or after a single line break between two.
    ``whole`` has the strings of the vocabulary's added tokens, which are never cut.
    """
    kind = _KIND[data]
    cut = np.zeros(len(data) + 1, bool)
    before, after = kind[:-1], kind[1:]
    cut[1:-1] = (before < 3) & (before != after) & (after < 5)
    single = np.flatnonzero((kind[1:-1] == 4) & (kind[:-2] < 3) & (kind[2:] < 3)) + 1
    cut[single + 1] = True
    # A space also ends a run of other letters.  Other white space begins with the bytes C2 and E1 to E3.
    wide = np.flatnonzero((kind[2:-1] == 5) & (kind[3:] == 3)) + 3
    last, second, third = (data[wide - back] for back in (1, 2, 3))
    cut[wide[(last >= 0x80) & ((second >= 0xC3) | (second < 0xC0) & (third >= 0xE4))]] = True
    text = data.tobytes() if whole else b""
    for added in whole:
        found = text.find(added)
        while found >= 0:
            cut[found + 1:found + len(added)] = False
            found = text.find(added, found + len(added))
    cut[at] = True
    return np.flatnonzero(cut)


class Encoder:
    """A byte-level BPE tokenizer that encodes each distinct part of the texts once."""

    def __init__(self, tokenizer: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.added = tuple(t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values() if t.content)
        self.line_end = self.tokenizer.token_to_id("\u010a")  # byte-level BPE writes a line feed so
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}  # the number of each part; its ids lie between two offsets
        self.ids, self.offsets = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _encode(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all parts in sequence, and the number of ids of each."""
        codes = [c.ids for c in self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)]
        return np.array([i for ids in codes for i in ids], np.uint32), np.array([len(ids) for ids in codes], np.int64)

    def _encode_lines(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for parts without white space but a leading space, which keep their ids as lines of one text."""
        ids, _ = self._encode(["\n".join(parts) + "\n"])
        ends = np.flatnonzero(ids == self.line_end) if self.line_end is not None else []
        if len(ends) != len(parts):
            return self._encode(parts)
        return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1

    def _learn(self, fresh: list[str]) -> None:
        """Encode parts that are not known yet and remember their ids."""
        fresh = pa.array(fresh, pa.large_string())
        plain = pc.match_substring_regex(fresh, r"^ ?[^\pZ\pC]+$")
        for parts, encode in ((fresh.filter(plain), self._encode_lines), (fresh.filter(pc.invert(plain)), self._encode)):
            parts = parts.to_pylist()
            coded = [encode(parts[start:start + LINES]) for start in range(0, len(parts), LINES)]
            self.known.update(zip(parts, range(len(self.known), len(self.known) + len(parts))))
            self.ids = np.concatenate([self.ids, *(ids for ids, _ in coded)])
            counts = np.concatenate([np.zeros(0, np.int64), *(count for _, count in coded)])
            self.offsets = np.append(self.offsets, self.offsets[-1] + np.cumsum(counts))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in sequence, and the number of ids of each."""
        data, at = utf8(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        cuts = safe_cuts(data, at, self.added)
        parts = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data))
        parts = parts.dictionary_encode()
        words = parts.dictionary.to_pylist()
        fresh = [w for w in words if w not in self.known]
        if len(self.known) + len(fresh) > MOST_KNOWN:
            self._forget()
            fresh = words
        if fresh:
            self._learn(fresh)
        which = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        place, size = self.offsets[which], self.offsets[which + 1] - self.offsets[which]
        which = parts.indices.to_numpy()
        place, size = place[which], size[which]
        ends = np.cumsum(size)
        ids = self.ids[np.repeat(place - ends + size, size) + np.arange(ends[-1])]
        return ids, np.diff(np.concatenate([[0], ends])[np.searchsorted(cuts, at)])


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> Encoder:
    return Encoder(tokenizer)


def write_ids(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 0) -> DataFrame:
    """Write the ids of rows (id, text) to files in ``folder``, in ascending order of id.

    ``tokenizer`` is the JSON text of a byte-level BPE tokenizer.  ``end_id`` follows each
    document.  Null texts count as empty, rows without an id are left out, and repeated ids
    are ordered by text.  Returns a row (file, start, n_docs, n_ids) for each file, with
    the number of ids in all files before it.
    """
    from tokenizers import Tokenizer

    session = docs.sparkSession
    width = packing.width_of(max(end_id + 1, Tokenizer.from_str(tokenizer).get_vocab_size()))
    shared = session.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(shared.value)

        def parts() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
            for batch in batches:
                for start, end in pieces(batch.column("text"), PIECE_BYTES):
                    ids, count = encode(batch.column("text").slice(start, end - start))
                    ids = np.insert(ids, np.cumsum(count), end_id)
                    yield batch.column("id").slice(start, end - start).to_numpy(), count + 1, ids

        name = f"part-{TaskContext.get().partitionId():06d}.ids"
        with written(folder, name) as out:
            n_docs, n_ids = packing.write(out, width, parts())
        give_back()
        yield pa.record_batch([pa.array([name]), pa.array([n_docs]), pa.array([n_ids])], ["file", "n_docs", "n_ids"])

    partitions = int(session.conf.get("spark.sql.shuffle.partitions"))
    ordered = (docs.where("id is not null").select(F.col("id").cast("long").alias("id"), "text")
               .repartitionByRange(partitions, "id").sortWithinPartitions("id", "text"))
    files = saved(ordered.mapInArrow(run, "file string, n_docs long, n_ids long"))
    # One row a file: the running total needs no more than that.
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("file", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"), "n_docs", "n_ids")


def read_ids(files: DataFrame, folder: str) -> DataFrame:
    """Read back files of :func:`write_ids`: a row for each document.

    Returns id, start (number of ids of all documents before it), n_tokens, and
    ids_crc32, the CRC-32 of its ids as little-endian unsigned 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
                with opened(folder, name) as file:
                    reader = packing.Reader(file)
                    for low in range(0, len(reader.docs), 1000):
                        at = reader.starts[low:low + 1001]
                        ids = reader.ids(int(at[0]), int(at[-1])).astype("<u4")
                        sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(at[:-1] - at[0], at[1:] - at[0])]
                        yield pa.record_batch([pa.array(reader.docs[low:low + 1000]), pa.array(at[:-1] + start),
                                               pa.array(np.diff(at)), pa.array(sums, pa.int64())],
                                              ["id", "start", "n_tokens", "ids_crc32"])
        give_back()

    # Each file is read by a task of its own.
    spread = files.repartition(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return spread.mapInArrow(run, "id long, start long, n_tokens long, ids_crc32 long")


def round_trip(docs: DataFrame, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Write the ids of ``docs`` to a new shared folder and describe what the files hold."""
    folder = new_folder(docs.sparkSession, "ids")
    return read_ids(write_ids(docs, tokenizer, folder, end_id), folder)
