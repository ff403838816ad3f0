import random

import pyarrow as pa
import pytest
from brute import made_up_texts
from tokenizers import Tokenizer

from rillet.llm import bpe
from rillet.llm.jobs import tokenizer_json

# Made-up texts with contractions, signs, marks, all kinds of white space and special tokens.
ODD = ["don't you'll  WE'VE 'sabc", "a\n\n\nb \n c\t\td", "x1y2 3.14,(ok)!?  end ", "<|endoftext|> in<|startoftext|>a text≯",
       "<|endoftext|", "　wide space here", "汉字 mixed 한국어 ẞ İ ΣΑΣ", "é a ́b ﬁ", "\U0001f600\U0001f1e9\U0001f1ea",
       "\x00\x1c\x1d\x85", "-" * 3000, "antidisestablishmentarianism " * 3, "ab" * 5000]


@pytest.fixture(scope="module")
def tokenizer():
    return tokenizer_json(name="word_bpe_49k.json")


def expected(rows, tokenizer):
    library = Tokenizer.from_str(tokenizer)
    ids = [library.encode(text or "", add_special_tokens=False).ids for _, text in rows]
    return sorted((i, found, library.decode(found, skip_special_tokens=False)) for (i, _), found in zip(rows, ids))


def test_ids_and_texts_equal_the_library(spark, tokenizer):
    rows = made_up_texts(5) + [(10_000 + i, t) for i, t in enumerate(ODD)] + [(10_000, ODD[0])]
    docs = spark.createDataFrame([(i, "other", t) for i, t in rows], "id long, ids string, text string").repartition(3)
    want = expected(rows, tokenizer)
    assert sorted(map(tuple, bpe.round_trip(docs, tokenizer).collect())) == want
    encoded = bpe.encode(docs, tokenizer)
    assert sorted(map(tuple, encoded.collect())) == [row[:2] for row in want]
    assert sorted(map(tuple, bpe.decode(encoded, tokenizer).collect())) == [(i, text) for i, _, text in want]
    assert bpe.round_trip(docs.limit(0), tokenizer).collect() == []


def test_random_words_merge_like_the_library(tokenizer):
    rng, encoder, library = random.Random(7), bpe.Encoder(tokenizer), Tokenizer.from_str(tokenizer)
    for _ in range(3000):
        text = "".join(rng.choices("aeinorst'’ .é1Z", k=rng.randint(0, 40)))
        assert encoder(pa.array([text]))[0].as_py() == library.encode(text, add_special_tokens=False).ids, text


def test_a_small_memory_gives_the_same_ids(tokenizer, monkeypatch):
    texts = pa.array([t for _, t in made_up_texts(2)])
    want = bpe.Encoder(tokenizer)(texts)
    monkeypatch.setattr(bpe, "KNOWN_BYTES", 1000)
    assert bpe.Encoder(tokenizer)(texts).equals(want)


def test_other_kinds_of_tokenizers_are_refused():
    with pytest.raises(ValueError):
        bpe.Merges(tokenizer_json())
