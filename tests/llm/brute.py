"""Plain-Python versions of the corpus operators, for small inputs, and rows to try them on."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def shingle_set(text: str | None, size: int = 5) -> set[tuple[str, ...]]:
    found = words(lower(text or ""))
    if len(found) < size:
        return {tuple(found)} if found else set()
    return {tuple(found[i:i + size]) for i in range(len(found) - size + 1)}


def made_up_texts(seed: int = 1) -> list[tuple[int, str | None]]:
    """Made-up documents: copies, near copies, shared passages, odd white space, empty, null and long texts."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeéßñ", k=rng.randint(1, 6))) for _ in range(400)]
    text = lambda n: rng.choice([" ", " ", "\n"]).join(rng.choices(vocabulary, k=n))
    passage = text(40)
    texts: list[str | None] = [None, "", " \t\n", "one", "One two", "one  two", "   x", "a\x0bb\x0cc\x1fd"]
    for _ in range(30):
        base = text(rng.randint(3, 120))
        texts += [base, base.upper() if rng.random() < 0.3 else base]
        for _ in range(rng.randint(0, 4)):
            edited = base.split(" ")
            for _ in range(rng.randint(1, 3)):
                edited[rng.randrange(len(edited))] = rng.choice(vocabulary)
            texts.append(" ".join(edited))
        if rng.random() < 0.4:
            texts.append(f"{text(30)} {passage} {text(20)}")
    texts.append(" ".join([passage, text(9000), passage]))
    rng.shuffle(texts)
    return [(3 * i, t) for i, t in enumerate(texts)]
