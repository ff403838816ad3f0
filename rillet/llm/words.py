"""Word and shingle hashes of whole texts, computed on Arrow buffers.

Texts reach a task as Arrow string batches, whose bytes lie in one buffer.  The
functions here hash every word of every text in that buffer with a few numpy
passes instead of a Python loop over words.  A word is a run of characters other
than the six ASCII white-space characters (space, tab, line feed, vertical tab,
form feed, carriage return).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are hashed in pieces of about this many bytes, which bounds a task's
#: working memory; a single longer text forms a piece of its own.
PIECE_BYTES = 2 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_SAME = np.arange(1, 257, dtype=np.uint64)
_LOWER = _SAME.copy()
_LOWER[65:91] = _SAME[97:123]
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of unsigned 64-bit integers."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _BASE, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its len + 1 offsets; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[at[0]:at[-1]], at - at[0]


def pieces(column: pa.Array, most: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of a string column that hold about ``most`` bytes each."""
    _, at = utf8(column)
    start = 0
    while start < len(column):
        end = int(np.searchsorted(at, at[start] + most, "right")) - 1
        end = min(len(column), max(end, start + 1))
        yield start, end
        start = end


def word_spans(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and for each text the index of its first word."""
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(_SPACE[data], out=inside[1:-1])
    starts = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    # A word never runs from one text into the next.
    for edge in at[1:-1][inside[at[1:-1]] & inside[at[1:-1] + 1]]:
        starts[edge] = ends[edge] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    return starts, ends, np.searchsorted(starts, at)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """One 64-bit hash a word; ``lower`` treats A-Z as a-z."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    # Bytes weighted by a power of the base that restarts at each word.
    first = np.zeros(len(data), np.int64)
    first[starts[0]] = starts[0]
    first[starts[1:]] = np.diff(starts)
    place = np.arange(len(data)) - np.cumsum(first)
    np.maximum(place, 0, out=place)
    codes = (_LOWER if lower else _SAME)[data]
    codes *= _powers(int(place.max()) + 1)[place]
    codes[_SPACE[data]] = 0
    sums = np.add.reduceat(codes, starts)
    return mix(sums + (ends - starts).astype(np.uint64))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive words: len(words) - size + 1 of them."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out *= _BASE
        out += words[k:k + n]
    return mix(out)


def shingles(data: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``size``-word shingles of each text in order, A-Z lower-cased.

    A text with fewer words has its whole sequence as its one shingle, and one
    without words has none.  Returns the hashes and len(texts) + 1 offsets.
    """
    starts, ends, first = word_spans(data, at)
    words = word_hashes(data, starts, ends, lower=True)
    count = np.diff(first)
    number = np.where(count < size, np.minimum(count, 1), count - size + 1)
    offsets = np.concatenate([[0], np.cumsum(number)])
    out = np.empty(offsets[-1], np.uint64)
    short = np.flatnonzero((count > 0) & (count < size))
    regular = np.ones(len(out), bool)
    regular[offsets[short]] = False
    # Windows that begin in one text and end in another are left out.
    owner = np.repeat(np.arange(len(count)), count)
    whole = window_hashes(words, size)
    out[regular] = whole[owner[:len(whole)] == owner[size - 1:]] if len(whole) else whole
    for i in short:
        out[offsets[i]] = window_hashes(words[first[i]:first[i + 1]], int(count[i]))[0] + np.uint64(count[i])
    return out, offsets


def distinct(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort the hashes of each text and drop repeated ones."""
    hashes = hashes.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = hashes[1:] != hashes[:-1]
    fresh[offsets[:-1][np.diff(offsets) > 0]] = True
    kept = np.concatenate([[0], np.cumsum(fresh)])
    return hashes[fresh], kept[offsets]


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingles of each text of a column, and len(column) + 1 offsets."""
    parts = [distinct(*shingles(*utf8(column.slice(start, end - start)), size)) for start, end in pieces(column)]
    counts = np.concatenate([np.zeros(1, np.int64), *(np.diff(offsets) for _, offsets in parts)])
    return np.concatenate([np.zeros(0, np.uint64), *(hashes for hashes, _ in parts)]), np.cumsum(counts)
