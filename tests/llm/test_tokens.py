import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from brute import made_up_texts
from tokenizers import Tokenizer

from rillet.llm import packing, tokens
from rillet.llm.jobs import tokenizer_json
from rillet.llm.shared import new_folder, opened


@pytest.mark.parametrize("width", [1, 5, 8, 11, 16, 17, 24, 31, 32])
def test_packed_ids_come_back(width):
    rng = np.random.default_rng(width)
    for count in (0, 1, 7, 8, 1000, 1003):
        ids = rng.integers(0, 1 << width, count).astype(np.uint32)
        packed = packing.pack(ids, width)
        assert len(packed) == -(-count * width // 8)
        assert (packing.unpack(packed, width, count) == ids).all()


def test_any_range_can_be_read(tmp_path):
    ids = np.random.default_rng(1).integers(0, 50_257, 200_000).astype(np.uint32)
    with open(tmp_path / "x", "wb") as out:
        counts = np.array([150_000, 0, 50_000])
        assert packing.write(out, 16, [(np.arange(3), counts, ids)]) == (3, 200_000)
    with open(tmp_path / "x", "rb") as file:
        reader = packing.Reader(file)
        for a, b in ((0, 0), (0, 5), (65_530, 65_540), (131_072, 200_000), (0, 200_000)):
            assert (reader.ids(a, b) == ids[a:b]).all()


def expected(rows):
    encoder, start, out = Tokenizer.from_str(tokenizer_json()), 0, []
    for i, text in sorted(rows, key=lambda r: (r[0], r[1] or "")):
        ids = np.array(encoder.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        out.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    return out


def test_files_hold_the_ids_of_the_tokenizer(spark):
    # Made-up texts with signs, digits, contractions and all kinds of white space.
    odd = ["don't you'll  we've 'sabc", "a\n\n\nb \n c\t\td", "x1y2 3.14,(ok)!?  end ", " lead", "<|endoftext|> in a text",
           "　wide space here", "汉字 mixed with text", "a'b 'T it'S", "trail\n", "\n", "  \n  x", "é à la carte."]
    rows = made_up_texts(3) + [(10_000 + i, t) for i, t in enumerate(odd)] + [(10_000, "again")]
    docs = spark.createDataFrame(rows + [(None, "no id")], "id long, text string").repartition(3)
    assert sorted(map(tuple, tokens.round_trip(docs, tokenizer_json()).collect()), key=lambda r: r[1]) == expected(rows)
    assert tokens.round_trip(docs.limit(0), tokenizer_json()).collect() == []


class Counting:
    """A tokenizer that counts the texts it is given."""

    def __init__(self, tokenizer):
        self.tokenizer, self.texts = tokenizer, 0

    def encode_batch_fast(self, texts, **options):
        self.texts += len(texts)
        return self.tokenizer.encode_batch_fast(texts, **options)


def test_many_new_words_take_few_texts_and_are_encoded_once(monkeypatch):
    encoder = tokens.Encoder(tokenizer_json())
    plain, encoder.tokenizer = encoder.tokenizer, Counting(encoder.tokenizer)
    # Made-up words, some with signs, digits and other letters.
    words = [f"w{chr(97 + i % 26)}{i * 7919:x}{'.,é!'[i % 4]}" for i in range(5_000)]
    texts = [" ".join(words[i:i + 50]) for i in range(0, 5_000, 50)]
    wanted = [plain.encode(t, add_special_tokens=False).ids for t in texts]

    def found():
        ids, count = encoder(pa.array(texts))
        return [part.tolist() for part in np.split(ids, np.cumsum(count)[:-1])]

    assert found() == wanted
    first = encoder.tokenizer.texts
    assert first < 100
    assert found() == wanted and encoder.tokenizer.texts == first
    monkeypatch.setattr(tokens, "MOST_KNOWN", 10)
    assert found() == wanted


def test_spaces_after_other_letters_and_white_space():
    encoder, library, rng = tokens.Encoder(tokenizer_json()), Tokenizer.from_str(tokenizer_json()), np.random.default_rng(6)
    # Made-up texts of letters, signs and white space of one to four bytes.
    signs = list(" " * 9 + "\n\t\x1c\x7f\x85\xa0\u1680\u2003\u2028\u202f\u205f\u3000\ufeffñéжאع汉字한👍—…«'s9.a\u0301\u200b")
    texts = ["é b", "é", "", " é", *("".join(rng.choice(signs, 60)) for _ in range(400))]
    ids, count = encoder(pa.array(texts))
    for text, found in zip(texts, np.split(ids, np.cumsum(count)[:-1])):
        assert found.tolist() == library.encode(text, add_special_tokens=False).ids, ascii(text)


def test_documents_are_found_by_position(spark):
    docs = spark.createDataFrame([(2, "hello there"), (1, "first one")], "id long, text string")
    folder = new_folder(spark, "ids")
    files = tokens.write_ids(docs, tokenizer_json(), folder).where("n_docs > 0").orderBy("file").collect()
    found = []
    for row in files:
        with opened(folder, row.file) as file:
            reader = packing.Reader(file)
            found += [reader.ids(a, b - 1).tolist() for a, b in zip(reader.starts[:-1], reader.starts[1:])]
    encoder = Tokenizer.from_str(tokenizer_json())
    assert [encoder.decode(ids) for ids in found] == ["first one", "hello there"]
    assert not [name for name in os.listdir(folder) if name.startswith(".")]
