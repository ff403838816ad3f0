"""Find benchmark items inside documents, however long the documents are.

The share of an item's word shingles that a document holds (its containment) is
searched with MinHash sketches of the items.  Items are partitioned by size, and the
size partition decides how many of an item's smallest shingle hashes its sketch keeps:
as many as could be missing at the threshold, plus one.  So a document that holds
enough of an item holds at least one hash of its sketch, and none is missed.  Each
candidate is then checked on all shingles of the item.

An item too short for a shingle is searched for as a run of its own length.

Items are broadcast a bounded number of bytes at a time, and documents are never
shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared import give_back
from .words import distinct, pieces, shingle_sets, shingles, utf8, word_spans

#: Words in a shingle.
SIZE = 5
#: Least share of an item's shingles in a document, in percent.
LEAST_PERCENT = 80
#: Bytes of item texts that are searched for at once.
ITEM_BYTES = 16 << 20
#: Items of one size partition differ in size by less than this factor.
STEP = 1.25
_FILTER = np.uint64((1 << 20) - 1)


def _equal(hashes: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``hashes`` and in the sorted ``keys`` of all equal pairs."""
    low = np.searchsorted(keys, hashes, "left")
    many = np.searchsorted(keys, hashes, "right") - low
    return (np.repeat(np.arange(len(hashes)), many),
            np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum()))


@dataclass(frozen=True)
class Index:
    """Shingles of some items, and their sketches sorted by hash.

    ``short`` has, by number of words, the sorted hashes and the numbers of the items
    that are shorter than a shingle.
    """

    ids: pa.Array
    hashes: np.ndarray
    offsets: np.ndarray
    keys: np.ndarray
    owners: np.ndarray
    present: np.ndarray
    percent: int
    short: dict[int, tuple[np.ndarray, np.ndarray]]

    def matches(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text number, item number and shared shingles of each match."""
        found = []
        for start, end in pieces(texts):
            data = utf8(texts.slice(start, end - start))
            for size, (keys, owners) in self.short.items():
                hashes, offsets = distinct(*shingles(*data, size))
                place, key = _equal(hashes, keys)
                text = np.searchsorted(offsets, place, "right") - 1
                found.extend((start + t, item, 1) for t, item in zip(text, owners[key]))
            hashes, offsets = shingles(*data, SIZE)
            hit = np.flatnonzero(self.present[hashes & _FILTER])
            place, key = _equal(hashes[hit], self.keys)
            text = np.searchsorted(offsets, hit[place], "right") - 1
            pairs = np.unique(np.stack([text, self.owners[key]], 1), axis=0) if len(key) else []
            last, own = -1, None
            for text, item in pairs:
                if text != last:
                    last, own = text, np.unique(hashes[offsets[text]:offsets[text + 1]])
                wanted = self.hashes[self.offsets[item]:self.offsets[item + 1]]
                place = np.minimum(np.searchsorted(own, wanted), len(own) - 1)
                shared = int((own[place] == wanted).sum())
                if 100 * shared >= self.percent * len(wanted):
                    found.append((start + text, item, shared))
        return tuple(np.array(found, np.int64).reshape(-1, 3).T)


def sketch_length(size: int, percent: int) -> int:
    """Smallest hashes that an item of ``size`` shingles keeps: those of its size partition's largest."""
    step = math.ceil(math.log(size, STEP) - 1e-9)
    largest = max(size, math.floor(STEP ** step))
    return min(size, largest - math.ceil(Fraction(percent * largest, 100)) + 1)


def index(ids: pa.Array, texts: pa.Array, percent: int = LEAST_PERCENT) -> Index:
    hashes, offsets = shingle_sets(texts, SIZE)
    size, words = np.diff(offsets), np.diff(word_spans(*utf8(texts))[2])
    keep = [sketch_length(int(n), percent) if many >= SIZE else 0 for n, many in zip(size, words)]
    # The shingles of an item are sorted, so its smallest hashes come first.
    keys = [hashes[start:start + n] for start, n in zip(offsets, keep)]
    keys = np.concatenate(keys) if keys else np.zeros(0, np.uint64)
    owners = np.repeat(np.arange(len(size)), keep)
    order = np.argsort(keys, kind="stable")
    present = np.zeros(int(_FILTER) + 1, bool)
    present[keys & _FILTER] = True
    short = {}
    for many in range(1, SIZE):
        if len(items := np.flatnonzero(words == many)):
            # The one shingle of a short text is the hash of its run of words plus their number.
            runs = hashes[offsets[items]] - np.uint64(many)
            by_hash = np.argsort(runs, kind="stable")
            short[many] = runs[by_hash], items[by_hash]
    return Index(ids, hashes, offsets, keys[order], owners[order], present, percent, short)


def _indexes(items: DataFrame, percent: int) -> list[Callable[[], Index]]:
    """Indexes over parts of the items of about ITEM_BYTES each, built when called."""
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-total // ITEM_BYTES)

    def build(part: int) -> Index:
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toArrow()
        rows = rows.sort_by([("item_id", "ascending"), ("text", "ascending")])
        return index(rows["item_id"].combine_chunks(), rows["text"].combine_chunks(), percent)

    return [lambda part=part: build(part) for part in range(parts)]


def search(docs: DataFrame, items: DataFrame, percent: int = LEAST_PERCENT) -> DataFrame:
    """Every pair of a document and an item of which it holds at least ``percent`` of the shingles.

    ``docs`` has columns id and text, ``items`` has item_id and text.  Returns id,
    item_id, shared (distinct shingles in both) and item_shingles.  Null and empty texts
    match nothing.  An item of fewer than five words counts as one shingle, held by every text
    in which these words follow each other.  A repeated row matches as often as it occurs.
    """
    session = docs.sparkSession
    kinds = dict(docs.dtypes)["id"], dict(items.dtypes)["item_id"]
    schema = f"id {kinds[0]}, item_id {kinds[1]}, shared long, item_shingles long"

    def part(build: Callable[[], Index]) -> DataFrame:
        shared = session.sparkContext.broadcast(build())

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = shared.value
            for batch in batches:
                text, item, common = known.matches(batch.column("text"))
                yield pa.record_batch([batch.column("id").take(pa.array(text)), known.ids.take(pa.array(item)),
                                       pa.array(common), pa.array(np.diff(known.offsets)[item])],
                                      ["id", "item_id", "shared", "item_shingles"])

        return docs.select("id", "text").mapInArrow(run, schema)

    parts = [part(build) for build in _indexes(items.select("item_id", "text"), percent)]
    return reduce(DataFrame.unionAll, parts) if parts else session.createDataFrame([], schema)


def without_items(docs: DataFrame, items: DataFrame, text_col: str = "text",
                  percent: int = LEAST_PERCENT) -> DataFrame:
    """The rows of ``docs``, all columns kept, whose text matches no item in :func:`search`."""
    for build in _indexes(items.select("item_id", "text"), percent):
        shared = docs.sparkSession.sparkContext.broadcast(build())

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(len(batch), bool)
                keep[shared.value.matches(batch.column(text_col))[0]] = False
                yield batch.filter(pa.array(keep))
            give_back()

        docs = docs.mapInArrow(run, docs.schema)
    return docs
