"""Remove passages that repeat across documents, with windows partitioned by minimiser.

A window is a run of consecutive words.  Its minimiser is the smallest hash of the short
word groups inside it.  Neighbouring windows mostly share their minimiser, so each run of
them (a super-k-mer) travels to the minimiser's bucket as one packed string of words that
it needs only once, instead of one string a window.  Equal windows have equal minimisers and
meet in one bucket, where sorting finds the first document of each window exactly.

Windows that a task already finds in an earlier document of its own are decided there and
not sent, so a passage that very many documents share reaches its bucket about once a
task and not once a document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import mix, pieces, utf8, window_hashes, word_hashes, word_spans

#: Words in a window.
WINDOW = 13
#: Words in the groups that minimisers are chosen from.
GROUP = 3
#: Bytes of text whose windows are cut at once.
PIECE_BYTES = 4 << 20
#: Buckets for each shuffle partition.
BUCKETS_A_PARTITION = 4
_SALT = np.uint64(0x5851F42D4C957F2D)
_SPANS = ["id", "check", "start", "windows"]


def _minimum(x: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    reach = 1
    while 2 * reach <= width:
        x = np.minimum(x[:-reach], x[reach:])
        reach *= 2
    return np.minimum(x[:len(x) - (width - reach)], x[width - reach:])


def _later(hashes: np.ndarray, checks: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Which windows also start in a document with a smaller id; equal windows agree in both hashes."""
    if not len(hashes):
        return np.zeros(0, bool)
    order = np.argsort(hashes)
    fresh = np.ones(len(order), bool)
    fresh[1:] = hashes[order[1:]] != hashes[order[:-1]]
    groups = np.cumsum(fresh) - 1
    if (checks[order] != checks[order[np.flatnonzero(fresh)]][groups]).any():
        order = np.lexsort((checks, hashes))
        fresh[1:] = (hashes[order[1:]] != hashes[order[:-1]]) | (checks[order[1:]] != checks[order[:-1]])
        groups = np.cumsum(fresh) - 1
    first = np.minimum.reduceat(docs[order], np.flatnonzero(fresh))
    out = np.empty(len(order), bool)
    out[order] = docs[order] > first[groups]
    return out


def _runs(*columns: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of the runs in which all columns stay equal and no break falls."""
    if not len(breaks):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    fresh = breaks.copy()
    fresh[0] = True
    for column in columns:
        fresh[1:] |= column[1:] != column[:-1]
    first = np.flatnonzero(fresh)
    return first, np.diff(np.append(first, len(breaks)))


def _spans(docs: np.ndarray, checks: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Windows in order of document and position as rows (id, check, start, windows) of consecutive ones."""
    breaks = np.ones(len(starts), bool)
    breaks[1:] = starts[1:] != starts[:-1] + 1
    first, count = _runs(docs, checks, breaks=breaks)
    return np.stack([docs[first], checks[first], starts[first], count], 1).astype("<i8")


def _cut(ids: np.ndarray, checks: np.ndarray, texts: pa.Array,
         buckets: int) -> tuple[np.ndarray, list[tuple[int, bytes]]]:
    """Spans that repeat within these texts, and the packed runs of the other windows by bucket."""
    data, at = utf8(texts)
    starts, ends, first = word_spans(data, at)
    words = word_hashes(data, starts, ends)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    window = np.flatnonzero(owner[:max(0, len(words) - WINDOW + 1)] == owner[WINDOW - 1:])
    if not len(window):
        return _spans(ids[:0], checks[:0], window), []
    later = _later(window_hashes(words, WINDOW)[window], window_hashes(mix(words ^ _SALT), WINDOW)[window],
                   ids[owner[window]])
    place = window - first[owner[window]]
    spans = _spans(ids[owner[window[later]]], checks[owner[window[later]]], place[later])

    window, place = window[~later], place[~later]
    least = _minimum(window_hashes(words, GROUP), WINDOW - GROUP + 1)[window]
    breaks = np.ones(len(window), bool)
    breaks[1:] = window[1:] != window[:-1] + 1
    run, count = _runs(owner[window], least, breaks=breaks)
    bucket = (mix(least[run]) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    run, count, bucket = run[order], count[order], bucket[order]
    doc, low = owner[window[run]], starts[window[run]]
    size = ends[window[run] + count + WINDOW - 2] - low
    squeeze, packed = zstandard.ZstdCompressor(level=3), []
    edges = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])) if len(bucket) else []
    for a, b in zip(edges, np.append(edges[1:], len(bucket)).astype(int)):
        offsets = np.cumsum(size[a:b])
        text = data[np.repeat(low[a:b] - offsets + size[a:b], size[a:b]) + np.arange(offsets[-1])]
        head = [np.array([b - a]), ids[doc[a:b]], checks[doc[a:b]], place[run[a:b]], size[a:b]]
        packed.append((int(bucket[a]), squeeze.compress(np.concatenate(head).astype("<i8").tobytes() + text.tobytes())))
    return spans, packed


def _unpacked(runs: pa.ChunkedArray) -> Iterator[tuple[np.ndarray, ...]]:
    """Both hashes, document id, check and position of the windows in packed runs."""
    plain = zstandard.ZstdDecompressor()
    for one in runs:
        raw = plain.decompress(one.as_py())
        n = int(np.frombuffer(raw, "<i8", 1)[0])
        ids, checks, place, size = np.frombuffer(raw, "<i8", 4 * n, 8).reshape(4, n)
        data, at = np.frombuffer(raw, np.uint8, offset=8 + 32 * n), np.concatenate([[0], np.cumsum(size)])
        starts, ends, first = word_spans(data, at)
        words = word_hashes(data, starts, ends)
        owner = np.repeat(np.arange(n), np.diff(first))
        window = np.flatnonzero(owner[:len(words) - WINDOW + 1] == owner[WINDOW - 1:])
        run = owner[window]
        yield (window_hashes(words, WINDOW)[window], window_hashes(mix(words ^ _SALT), WINDOW)[window],
               ids[run], checks[run], place[run] + window - first[run])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """The windows of rows (id, check, text) that also start in a document with a smaller id.

    Returns rows (id, check, start, windows): so many consecutive windows from the word
    with number ``start`` on.
    """
    buckets = BUCKETS_A_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in pieces(batch.column("text"), PIECE_BYTES):
                some = batch.slice(start, end - start)
                ids, checks = some.column("id").to_numpy(), some.column("check").to_numpy()
                spans, packed = _cut(ids, checks, some.column("text"), buckets)
                # Spans that are already known ride along to any bucket.
                rows = [(bucket, runs, None) for bucket, runs in packed]
                if len(spans):
                    rows.append((int(ids[0]) % buckets, None, spans.tobytes()))
                if rows:
                    yield pa.record_batch([pa.array(column, kind) for column, kind in
                                           zip(zip(*rows), (pa.int64(), pa.binary(), pa.binary()))],
                                          ["bucket", "runs", "spans"])

    def match(group: pa.Table) -> pa.Table:
        found = [np.frombuffer(s.as_py(), "<i8").reshape(-1, 4) for s in group["spans"].drop_null()]
        if group["runs"].null_count < len(group):
            hashes, checks, docs, marks, places = map(np.concatenate, zip(*_unpacked(group["runs"].drop_null())))
            later = np.flatnonzero(_later(hashes, checks, docs))
            found.append(_spans(docs[later], marks[later], places[later]))
        return pa.table(list(np.concatenate(found).T), _SPANS)

    packed = docs.mapInArrow(cut, "bucket long, runs binary, spans binary")
    return packed.groupBy("bucket").applyInArrow(match, ", ".join(f"{name} long" for name in _SPANS))


def without_repeats(docs: DataFrame) -> DataFrame:
    """Remove each word in a window that also starts in a document with a smaller id.

    ``docs`` has columns id and text.  All windows are judged on the texts as they came, and
    words are taken as they are, separated by ASCII white space.  Returns id, n_words (before),
    n_removed and text, the kept words joined by single spaces.  Null texts have no words, and
    texts shorter than a window lose none.  A row without an id neither loses words nor takes
    any from others.  Rows that repeat an id count as one document, so they take nothing from
    each other.
    """
    docs = docs.select(F.col("id").cast("long").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("check", F.crc32(F.col("text").cast("binary")))
    spans = (repeated_spans(docs.where("id is not null")).groupBy("id", "check")
             .agg(F.collect_list(F.struct("start", "windows")).alias("spans")))
    rows = docs.join(spans, ["id", "check"], "left").select("id", "text", "spans")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [], [], []
            spans = batch.column("spans")
            at, inner = np.asarray(spans.value_lengths().fill_null(0)).cumsum(), spans.flatten()
            starts, windows = (np.asarray(inner.field(k)) for k in ("start", "windows"))
            for text, end, start in zip(batch.column("text"), at, np.append(0, at)):
                words = text.as_py().encode().split()
                edge = np.zeros(len(words) + 1, np.int64)
                np.add.at(edge, starts[start:end], 1)
                np.subtract.at(edge, starts[start:end] + windows[start:end] + WINDOW - 1, 1)
                keep = np.cumsum(edge)[:-1] == 0
                kept = words if keep.all() else list(compress(words, keep))
                for column, value in zip(columns, (len(words), len(words) - len(kept), b" ".join(kept))):
                    column.append(value)
            yield pa.record_batch([batch.column("id"), pa.array(columns[0], pa.int64()),
                                   pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.binary()).cast(pa.string())],
                                  ["id", "n_words", "n_removed", "text"])

    return rows.mapInArrow(run, "id long, n_words long, n_removed long, text string")
