"""Small invented corpora for the tests: random words, copies, edits and odd rows."""

from __future__ import annotations

import random

ODD_TEXTS = [None, "", "   \n\t ", "one", "é", "\x1c", "a " * 3000, "漢字 " * 40]


def sentence_words(rng: random.Random, count: int) -> list[str]:
    """Invented words of two or three syllables."""
    syllables = "ba co du fe gi lo mu na pe ri sa ti vo zu".split()
    return ["".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(count)]


def corpus(seed: int = 1, size: int = 40, words: int = 80) -> list[str | None]:
    """Random texts followed by the odd ones."""
    rng = random.Random(seed)
    return [" ".join(sentence_words(rng, words)) for _ in range(size)] + ODD_TEXTS


def documents(spark, texts, **columns):
    """A documents table with ids in order, and extra columns whose names operators also use."""
    names = ["doc_id", "text", "n_words", "start", "label", *columns]
    kinds = "doc_id long, text string, n_words string, start string, label string" + "".join(f", {n} string" for n in columns)
    rows = [(i, text, "x", None, "y", *(values[i] for values in columns.values())) for i, text in enumerate(texts)]
    assert len(names) == kinds.count(",") + 1
    return spark.createDataFrame(rows, kinds)
