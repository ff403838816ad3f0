"""A file of token ids, each stored in the fewest bits that hold the vocabulary.

Layout: the ids of all documents in sequence, cut into blocks of ``BLOCK`` ids; every
block is packed by itself and begins at a whole byte.  After the blocks follow the
document ids, the position of each document's first id (and of the end), and the byte
offset of each block, as little-endian 64-bit integers.  The file ends with five more of
them: bits per id, number of ids, of documents and of blocks, and a format mark.  With the
block offsets any range of ids can be read and unpacked without the rest.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import BinaryIO

import numpy as np

BLOCK = 1 << 16
_MARK = 0x5344494B434150  # "PACKIDS"


def width_of(vocabulary: int) -> int:
    """Bits that hold every id from 0 to ``vocabulary`` - 1."""
    return max(1, (vocabulary - 1).bit_length())


def pack(ids: np.ndarray, width: int) -> np.ndarray:
    """Ids as bytes; eight ids take ``width`` bytes, lowest bits first."""
    rows = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    rows.ravel()[:len(ids)] = ids
    out = np.zeros((len(rows), width + 8), np.uint8)
    for k in range(8):
        first, shift = divmod(k * width, 8)
        value = rows[:, k] << np.uint64(shift)
        for b in range(-(-(shift + width) // 8)):
            out[:, first + b] |= (value >> np.uint64(8 * b)).astype(np.uint8)
    return out[:, :width].ravel()[:-(-len(ids) * width // 8)]


def unpack(data: np.ndarray, width: int, count: int) -> np.ndarray:
    """The first ``count`` ids of packed bytes."""
    rows = np.zeros((-(-count // 8), width), np.uint8)
    rows.ravel()[:len(data)] = data
    out = np.zeros((len(rows), 8), np.uint64)
    for k in range(8):
        first, shift = divmod(k * width, 8)
        for b in range(-(-(shift + width) // 8)):
            out[:, k] |= rows[:, first + b].astype(np.uint64) << np.uint64(8 * b)
        out[:, k] >>= np.uint64(shift)
    return (out & np.uint64((1 << width) - 1)).ravel()[:count].astype(np.uint32)


def write(out: BinaryIO, width: int, parts: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[int, int]:
    """Write parts of (document ids, ids in each document, ids); returns documents and ids written."""
    docs, counts, blocks, size, rest = [], [], [], 0, np.zeros(0, np.uint32)

    def put(ids: np.ndarray) -> None:
        nonlocal size
        blocks.append(size)
        size += out.write(pack(ids, width).tobytes())

    for doc, count, ids in parts:
        docs.append(doc)
        counts.append(count)
        rest = np.concatenate([rest, ids])
        full = len(rest) // BLOCK * BLOCK
        for start in range(0, full, BLOCK):
            put(rest[start:start + BLOCK])
        rest = rest[full:]
    if len(rest):
        put(rest)
    doc = np.concatenate([np.zeros(0, np.int64), *docs])
    at = np.concatenate([[0], *counts]).cumsum()
    for numbers in (doc, at, blocks, [width, at[-1], len(doc), len(blocks), _MARK]):
        out.write(np.asarray(numbers, "<i8").tobytes())
    return len(doc), int(at[-1])


class Reader:
    """Random access to a file of :func:`write`."""

    def __init__(self, file: BinaryIO) -> None:
        self.file = file
        end = file.seek(0, 2)
        self.width, self.n_ids, n_docs, n_blocks, mark = self._numbers(end - 40, 5).tolist()
        if mark != _MARK:
            raise ValueError("not a file of packed ids")
        tail = self._numbers(end - 40 - 8 * (2 * n_docs + 1 + n_blocks), 2 * n_docs + 1 + n_blocks)
        self.docs, self.starts, self.blocks = np.split(tail, [n_docs, 2 * n_docs + 1])

    def _numbers(self, at: int, count: int) -> np.ndarray:
        self.file.seek(at)
        return np.frombuffer(self.file.read(8 * count), "<i8")

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids at positions ``start`` to ``end`` - 1 of the whole file."""
        if end <= start:
            return np.zeros(0, np.uint32)
        parts = []
        for block in range(start // BLOCK, (end - 1) // BLOCK + 1):
            count = min(BLOCK, self.n_ids - block * BLOCK)
            self.file.seek(int(self.blocks[block]))
            packed = np.frombuffer(self.file.read(-(-count * self.width // 8)), np.uint8)
            parts.append(unpack(packed, self.width, count))
        skip = start // BLOCK * BLOCK
        return np.concatenate(parts)[start - skip:end - skip]
