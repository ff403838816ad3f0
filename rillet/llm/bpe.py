"""Encode texts to token ids by byte-pair merges, and decode ids to text.

Merges are applied in order of rank with a priority queue over a doubly linked list of
symbols: a merge joins two neighbours, which makes queued merges of either one stale, and
puts the merges with the new neighbours into the queue.  So a word of n symbols takes
n log n steps, however long it is.  Texts are cut at ASCII white space, and each task
merges every distinct word once.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from .shared import give_back
from .words import pieces, utf8

#: Bytes of text that are encoded at once; a single longer text is encoded as a whole.
TEXT_BYTES = 12 << 20
#: Bytes of words and their ids that a task remembers.
KNOWN_BYTES = 96 << 20
#: What an entry of that memory takes beside its text and ids.
_ENTRY_BYTES = 200

#: Symbol ids and places in a word, packed into one number.
_ID_BITS, _PLACE_BITS = 24, 40
_ID, _PLACE = (1 << _ID_BITS) - 1, (1 << _PLACE_BITS) - 1
#: In place of a symbol that was merged into the one before it.
_GONE = -1


class Merges:
    """The vocabulary and ranked merges of a BPE tokenizer, from its JSON text."""

    def __init__(self, tokenizer: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        from tokenizers import Tokenizer

        spec = json.loads(tokenizer)
        model, added = spec["model"], spec.get("added_tokens") or []
        unknown = [name for name in ("dropout", "unk_token", "continuing_subword_prefix", "byte_fallback", "ignore_merges")
                   if model.get(name)]
        unknown += [name for name in ("lstrip", "rstrip", "single_word", "normalized") if any(t[name] for t in added)]
        if model["type"] != "BPE" or spec["decoder"] or unknown:
            raise ValueError(f"not a plain BPE tokenizer: {model['type']}, decoder {spec['decoder']}, {unknown}")
        library = Tokenizer.from_str(tokenizer)
        self.normalizer, self.splitter = library.normalizer, library.pre_tokenizer
        self.ids: dict[str, int] = model["vocab"]
        merges = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        #: By the ids of two neighbours: the rank of their merge and the id that they become.
        self.joins = {self.ids[left] << _ID_BITS | self.ids[right]: rank << _ID_BITS | self.ids[left + right]
                      for rank, (left, right) in enumerate(merges)}
        self.end = model.get("end_of_word_suffix") or ""
        self.added = {t["content"]: t["id"] for t in added}
        longest_first = sorted(map(re.escape, self.added), key=len, reverse=True)
        self.cut = re.compile(f"({'|'.join(longest_first)})") if longest_first else None
        words = {**{i: word for word, i in self.ids.items()}, **{i: word for word, i in self.added.items()}}
        #: Vocabulary strings by id; null where no id is in use.
        self.strings = pa.array([words.get(i) for i in range(max(words, default=-1) + 1)], pa.string())

    def merged(self, word: str) -> list[int]:
        """The ids of a word's symbols when no more merge applies; characters outside the vocabulary vanish."""
        joins = self.joins
        symbols = [self.ids[s] for s in (*word[:-1], word[-1] + self.end) if s in self.ids]
        count = len(symbols)
        before, after = list(range(-1, count - 1)), list(range(1, count + 1))
        # An entry holds the merge's rank, its new symbol and its place, from high bits to low.
        queue = [join << _PLACE_BITS | i for i, pair in enumerate(zip(symbols, symbols[1:]))
                 if (join := joins.get(pair[0] << _ID_BITS | pair[1])) is not None]
        heapq.heapify(queue)
        while queue:
            entry = heapq.heappop(queue)
            left, join = entry & _PLACE, entry >> _PLACE_BITS
            right = after[left]
            # Each pair has its own merge, so another one here means that a neighbour has changed.
            if right == count or joins.get(symbols[left] << _ID_BITS | symbols[right]) != join:
                continue
            symbols[left], symbols[right] = join & _ID, _GONE
            after[left] = right = after[right]
            if right < count:
                before[right] = left
                if (join := joins.get(symbols[left] << _ID_BITS | symbols[right])) is not None:
                    heapq.heappush(queue, join << _PLACE_BITS | left)
            left = before[left]
            if left >= 0 and (join := joins.get(symbols[left] << _ID_BITS | symbols[after[left]])) is not None:
                heapq.heappush(queue, join << _PLACE_BITS | left)
        return [s for s in symbols if s != _GONE]

    def words(self, text: str) -> Iterator[str | int]:
        """The words of a text to merge, and the ids of added tokens between them.

        Added tokens are found in the text as it is; all else is normalised first.
        """
        for part in self.cut.split(text) if self.cut else [text]:
            if part in self.added:
                yield self.added[part]
            elif part:
                for word, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(part)):
                    yield word


class Encoder:
    """Encodes columns of texts and remembers the ids of the words it has seen."""

    def __init__(self, tokenizer: str) -> None:
        self.merges = Merges(tokenizer)
        self.known: dict[str | int, bytes] = {}
        self.held = 0

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text; null counts as empty."""
        data, at = utf8(texts)
        # Words don't span white space, so every piece ends after such a byte or with its text.
        space = (data == 32) | ((data >= 9) & (data <= 13))
        cuts = np.unique(np.concatenate([at, np.flatnonzero(space) + 1]))
        parts = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)).dictionary_encode()
        coded = [self._ids(part) for part in parts.dictionary.to_pylist()]
        size = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
        table, place = np.frombuffer(b"".join(coded), np.int32), np.cumsum(size) - size
        which = parts.indices.to_numpy()
        size, place = size[which], place[which]
        ends = np.concatenate([[0], np.cumsum(size)])
        ids = table[np.repeat(place - ends[:-1], size) + np.arange(ends[-1])]
        return pa.ListArray.from_arrays(pa.array(ends[np.searchsorted(cuts, at)], pa.int32()), pa.array(ids))

    def _ids(self, part: str) -> bytes:
        return b"".join([self._merged(word) for word in self.merges.words(part)])

    def _merged(self, word: str | int) -> bytes:
        ids = self.known.get(word)
        if ids is None:
            ids = array("i", [word] if isinstance(word, int) else self.merges.merged(word)).tobytes()
            more = (0 if isinstance(word, int) else len(word)) + len(ids) + _ENTRY_BYTES
            if self.held + more > KNOWN_BYTES:
                self.known, self.held = {}, 0
            if more <= KNOWN_BYTES:
                self.known[word] = ids
                self.held += more
        return ids


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> Encoder:
    return Encoder(tokenizer)


def joined(ids: pa.ListArray, strings: pa.Array) -> pa.Array:
    """The text of each list of ids: their vocabulary strings, joined by single spaces."""
    words = strings.take(ids.flatten())
    sizes = ids.value_lengths().fill_null(0).to_numpy()
    offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(offsets, words), " ")


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Token ids of rows (id, text): columns id and ids.

    ``tokenizer`` is the JSON text of a BPE tokenizer without a decoder.  No special tokens
    are put around a text, and nothing is truncated or padded.  Null and empty texts have no
    ids; other columns are left out; repeated rows give a row each.
    """
    return _tokenized(docs, tokenizer, texts=False)


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Texts of rows (id, ids): columns id and text, special tokens included.  A null list gives an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strings = _encoder(shared.value).merges.strings
        for batch in batches:
            yield pa.record_batch([batch.column("id"), joined(batch.column("ids"), strings)], ["id", "text"])

    rows = encoded.select("id", encoded["ids"].cast("array<int>").alias("ids"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, text string")


def round_trip(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Rows (id, text) encoded and decoded in one pass: columns id, ids and text."""
    return _tokenized(docs, tokenizer, texts=True)


def _tokenized(docs: DataFrame, tokenizer: str, texts: bool) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    names = ["id", "ids", "text"][:3 if texts else 2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            for start, end in pieces(batch.column("text"), TEXT_BYTES):
                part = batch.slice(start, end - start)
                ids = encoder(part.column("text"))
                columns = [part.column("id"), ids]
                if texts:
                    columns.append(joined(ids, encoder.merges.strings))
                yield pa.record_batch(columns, names)
        give_back()

    rows = docs.select("id", docs["text"].cast("string").alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>"
    return rows.mapInArrow(run, schema + (", text string" if texts else ""))
