"""Toxicity scores from character n-grams weighted by naive Bayes log-count ratios.

Each text is the set of its character n-grams, hashed into a fixed number of
buckets.  A bucket's value is the log ratio of how often it occurs in toxic and in
other labelled texts, and a logistic regression is fitted on these values (the
"NB-SVM" recipe of Wang and Manning, 2012, with a logistic loss).  Both are learned
from a bounded labelled sample; every whole text is then scored in one pass without
a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from .labelled import collected, sample

#: Lengths of the character n-grams.
LENGTHS = (3, 4, 5)
#: Buckets, as a power of two.
BITS = 20
#: Least G-statistic of a bucket that takes part (chance alone gives one in about 100,000 this much).
LEAST_GAIN = 20.0
#: Labelled texts of each class that are learned from.
MOST = 2000


@dataclass(frozen=True)
class Model:
    """The weight of each bucket and what is added to their sum."""

    weights: np.ndarray
    bias: float


class Grams:
    """Distinct n-gram buckets of one text after another."""

    def __init__(self) -> None:
        self.last = np.zeros(1 << BITS, np.int32)

    def __call__(self, text: str | None) -> np.ndarray:
        codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
        found = []
        for n in LENGTHS:
            size = len(codes) - n + 1
            if size <= 0:
                continue
            x = np.full(size, n, np.uint32)
            for k in range(n):
                x *= np.uint32(0x01000193)
                x ^= codes[k:k + size]
            x *= np.uint32(0x9E3779B1)
            found.append(x >> np.uint32(32 - BITS))
        if not found:
            return np.zeros(0, np.uint32)
        x = np.concatenate(found)
        # Of equal buckets, the one written last finds its own place again.
        place = np.arange(len(x), dtype=np.int32)
        self.last[x] = place
        return x[self.last[x] == place]


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    grams = Grams()
    for batch in batches:
        packed = [np.sort(grams(t.as_py())).tobytes() for t in batch.column("text")]
        yield pa.record_batch([batch.column("id"), batch.column("label"), pa.array(packed, pa.binary())],
                              ["id", "label", "grams"])


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", learn: Column | None = None,
        most: int = MOST) -> Model:
    """Learn from at most ``most`` texts of each class.

    ``docs`` has columns id and text, ``labels`` has id and ``label``; ``learn`` is a
    condition on ``_id`` that says which labels may be used.  Without labels of both
    classes every text gets the share of label 1, or 0.5 without any label.
    """
    rows = sample(docs, labels, label, most, learn, each_class=True)
    kind = dict(rows.dtypes)["id"]
    table = collected(rows.mapInArrow(_grams, f"id {kind}, label int, grams binary"))
    y = table["label"].to_numpy()
    texts = [np.frombuffer(g.as_py(), np.uint32) for g in table["grams"]]
    return _train(texts, y)


def _gain(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Of each bucket, the G-statistic of occurring in one class more than in the other."""
    out = np.zeros(counts.shape[1])
    for seen, size in ((counts, totals[:, None]), (totals[:, None] - counts, totals[:, None])):
        expected = seen.sum(0) * size / totals.sum()
        out += 2 * np.where(seen > 0, seen * np.log(np.maximum(seen, 1) / np.maximum(expected, 1e-9)), 0).sum(0)
    return out


def _train(texts: list[np.ndarray], y: np.ndarray, rounds: int = 300, l2: float = 1e-3) -> Model:
    size = 1 << BITS
    if len(np.unique(y)) < 2:
        share = np.clip(float(y.mean()) if len(y) else 0.5, 0.01, 0.99)
        return Model(np.zeros(size, np.float32), float(np.log(share / (1 - share))))
    counts = np.zeros((2, size))
    for x, label in zip(texts, y):
        counts[label][x] += 1
    totals = np.bincount(y, minlength=2).astype(float)
    ratio = np.log((counts[1] + 1) / (totals[1] + 2)) - np.log((counts[0] + 1) / (totals[0] + 2))
    # Buckets without a clear lean to one class would only add noise to long texts.
    clear = np.flatnonzero(_gain(counts, totals) >= LEAST_GAIN)
    place = np.full(size, -1)
    place[clear] = np.arange(len(clear))
    at = [place[x] for x in texts]
    at = [x[x >= 0] for x in at]
    owner, column = np.repeat(np.arange(len(at)), [len(x) for x in at]), np.concatenate(at)
    value, weigh = ratio[clear][column], 1 / (2 * totals[y])
    # Logistic regression on all texts at once, both classes weighing the same.
    w, step, square, bias = np.zeros(len(clear) + 1), np.zeros(len(clear) + 1), np.zeros(len(clear) + 1), len(clear)
    for k in range(1, rounds + 1):
        z = np.bincount(owner, w[column] * value, len(y)) + w[bias]
        error = weigh * (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y)
        slope = np.append(np.bincount(column, error[owner] * value, len(clear)) + l2 * w[:-1], error.sum())
        step = 0.9 * step + 0.1 * slope
        square = 0.99 * square + 0.01 * slope ** 2
        w -= 0.05 * (step / (1 - 0.9 ** k)) / (np.sqrt(square / (1 - 0.99 ** k)) + 1e-8)
    weights = np.zeros(size, np.float32)
    weights[clear] = w[:-1] * ratio[clear]
    return Model(weights, float(w[bias]))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``score``, from 0 to 1, to rows of (id, text); higher means more likely toxic.

    A null or very short text has no n-grams and gets the score of an empty text.
    Rows keep their ids, repeated or null ones too.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, known = Grams(), shared.value
        for batch in batches:
            z = np.empty(len(batch))
            for i, text in enumerate(batch.column("text")):
                x = grams(text.as_py())
                z[i] = known.weights[x].sum(dtype=np.float64) + known.bias
            yield pa.record_batch([batch.column("id"), pa.array(1 / (1 + np.exp(-np.clip(z, -30, 30))))],
                                  ["id", "score"])

    kind = dict(docs.dtypes)["id"]
    return docs.select("id", "text").mapInArrow(run, f"id {kind}, score double")
