"""Text quality by the votes of the nearest labelled texts in a latent semantic space.

A text becomes a vector of hashed term counts.  Its terms are its words, the shape
of each word (which kinds of characters it begins and ends with) and whether a word
repeats the one before it.  A truncated singular value decomposition of a bounded
labelled sample gives the latent space (Deerwester et al., 1990).  The sample's
vectors are broadcast; every text is compared with all of them by exact cosine
products, a block of texts at a time, and the labels of the nearest ones are averaged
with the cosines as weights.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame

from .labelled import collected, sample
from .shared import give_back
from .words import mix, pieces, utf8, word_hashes, word_spans

#: Buckets of terms.
TERMS = 4096
#: Dimensions of the latent space.
DIMENSIONS = 48
#: Labelled texts that are learned from and vote.
MOST = 4000
#: Neighbours that vote.
NEIGHBOURS = 15
#: Bytes of text whose term counts are held at once.
BLOCK_BYTES = 1 << 20
#: Texts that are compared with the labelled ones at once.
BLOCK_ROWS = 512

# Kinds of bytes: 1 for lower-case and non-ASCII letters, 2 for capitals, 3 for digits, else the sign itself.
_KIND = np.arange(256, dtype=np.uint64)
_KIND[97:123] = _KIND[128:] = 1
_KIND[65:91] = 2
_KIND[48:58] = 3


@dataclass(frozen=True)
class Model:
    """Term weights, the projection to the latent space, and the voters with their labels."""

    weights: np.ndarray
    space: np.ndarray
    voters: np.ndarray
    labels: np.ndarray


def term_counts(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A row of term counts for each text."""
    starts, ends, first = word_spans(data, at)
    owner = np.repeat(np.arange(len(at) - 1), np.diff(first))
    words = word_hashes(data, starts, ends, lower=True)
    shape = _KIND[data[starts]]
    for place in (np.minimum(starts + 1, ends - 1), np.maximum(ends - 2, starts), ends - 1):
        shape = shape * np.uint64(256) + _KIND[data[place]]
    repeats = np.flatnonzero((words[1:] == words[:-1]) & (owner[1:] == owner[:-1])) + 1
    terms = np.concatenate([words, mix(shape + np.uint64(1)), np.zeros(len(repeats), np.uint64)])
    owners = np.concatenate([owner, owner, owner[repeats]])
    cells = owners * TERMS + (terms % np.uint64(TERMS)).astype(np.int64)
    return np.bincount(cells, minlength=(len(at) - 1) * TERMS).reshape(-1, TERMS)


def _unit(x: np.ndarray) -> np.ndarray:
    """Scale the rows of ``x`` in place to length 1; rows of zeros stay."""
    length = np.sqrt(np.einsum("ij,ij->i", x, x))[:, None]
    x /= np.where(length > 1e-9, length, np.inf)
    return x


def _blocks(column: pa.Array) -> Iterator[np.ndarray]:
    for start, end in pieces(column, BLOCK_BYTES):
        for low in range(start, end, BLOCK_ROWS):
            yield term_counts(*utf8(column.slice(low, min(end, low + BLOCK_ROWS) - low)))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    squeeze = zstandard.ZstdCompressor(level=1)
    for batch in batches:
        packed = [squeeze.compress(row.astype("<u4").tobytes()) for block in _blocks(batch.column("text")) for row in block]
        yield pa.record_batch([batch.column("id"), batch.column("label"), pa.array(packed, pa.binary())],
                              ["id", "label", "counts"])


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", learn: Column | None = None,
        most: int = MOST) -> Model:
    """Learn from at most ``most`` labelled texts.

    ``docs`` has columns id and text, ``labels`` has id and ``label``; ``learn`` is a
    condition on ``_id`` that says which labels may be used.
    """
    rows = sample(docs, labels, label, most, learn)
    kind = dict(rows.dtypes)["id"]
    table = collected(rows.mapInArrow(_counted, f"id {kind}, label int, counts binary"))
    plain = zstandard.ZstdDecompressor()

    def blocks() -> Iterator[np.ndarray]:
        for start in range(0, len(table), BLOCK_ROWS):
            packed = table["counts"][start:start + BLOCK_ROWS].to_pylist()
            yield np.stack([np.frombuffer(plain.decompress(row), "<u4") for row in packed]).astype(np.float32)

    return _learn(blocks, table["label"].to_numpy().astype(np.float32))


def _weigh(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    rows = np.log1p(counts, dtype=np.float32)
    rows *= weights
    return _unit(rows)


def _learn(blocks: Callable[[], Iterator[np.ndarray]], labels: np.ndarray) -> Model:
    """The model of term counts that ``blocks`` unpacks anew for each pass, so that few are held at once."""
    held = sum(((counts > 0).sum(0) for counts in blocks()), np.zeros(TERMS, np.int64))
    weights = np.log((1 + len(labels)) / (1 + held)).astype(np.float32) + 1
    # Randomised subspace iteration: the leading right singular vectors.
    space = np.random.default_rng(1).standard_normal((TERMS, DIMENSIONS + 16)).astype(np.float32)
    for _ in range(4):
        total = np.zeros_like(space)
        for counts in blocks():
            rows = _weigh(counts, weights)
            total += rows.T @ (rows @ space)
        space, _ = np.linalg.qr(total)

    def placed(space: np.ndarray) -> np.ndarray:
        return np.concatenate([np.zeros((0, space.shape[1]), np.float32),
                               *(_weigh(counts, weights) @ space for counts in blocks())])

    _, _, turn = np.linalg.svd(placed(space), full_matrices=False)
    space = np.ascontiguousarray((space @ turn.T)[:, :DIMENSIONS])
    return Model(weights, space, _unit(placed(space)), labels)


def votes(counts: np.ndarray, model: Model) -> np.ndarray:
    """The weighted share of label 1 among each text's nearest labelled texts.

    A text that resembles none of them, such as an empty one, gets the share of
    label 1 among all of them, or 0.5 if there are none.
    """
    usual = float(model.labels.mean()) if len(model.labels) else 0.5
    if not len(model.labels):
        return np.full(len(counts), usual)
    near = _unit(_weigh(counts, model.weights) @ model.space) @ model.voters.T
    k = min(NEIGHBOURS, near.shape[1])
    best = np.argpartition(near, -k, axis=1)[:, -k:]
    weight = np.maximum(np.take_along_axis(near, best, 1), 0).astype(np.float64)
    total = weight.sum(1)
    share = (weight * model.labels[best]).sum(1) / np.where(total > 0, total, 1)
    return np.clip(np.where(total > 0, share, usual), 0, 1)


def _scores(column: pa.Array, model: Model) -> np.ndarray:
    return np.concatenate([np.zeros(0), *(votes(block, model) for block in _blocks(column))])


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Score rows of (id, text) from 0 to 1; higher means more likely of good quality.

    Null texts count as empty.  Rows keep their ids, repeated or null ones too.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column("id"), pa.array(_scores(batch.column("text"), shared.value))],
                                  ["id", "score"])

    kind = dict(docs.dtypes)["id"]
    return docs.select("id", "text").mapInArrow(run, f"id {kind}, score double")


def good_rows(docs: DataFrame, text_col: str, model: Model, least: float) -> DataFrame:
    """The rows of ``docs``, all columns kept, whose text scores at least ``least``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(batch.column(text_col), shared.value) >= least))
        give_back()

    return docs.mapInArrow(run, docs.schema)
