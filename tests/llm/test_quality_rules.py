"""Basic counts against plain Python, the language model against its own definition, and verdicts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from aerocast.llm.language_model import BITS, CLASSES, ORDER, KneserNey, grams, plain
from corpus_pipeline import quality_rules

WORD = re.compile("[^\x20\x09-\x0d]+")


def plain_counts(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    count, inside = Counter(windows), set()
    for i, w in enumerate(windows):
        inside |= set(range(i, i + 5)) if count[w] > 1 else set()
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside)


def prose(rng, n=80):
    return " ".join(rng.choice("the river was long and its water ran cold over many old stones near house".split()) + rng.choice(["", "", "s", ","]) for _ in range(n)) + "."


def test_grams_of_texts():
    texts = [b"ab", b"", b"x\0y", b"\xc3\xa9" * 3]
    codes, starts = grams(texts)
    assert len(codes) == sum(len(t) + 1 for t in texts)
    alone = [grams([t])[0] for t in texts]
    assert (np.concatenate(alone) == codes).all()
    assert starts.tolist() == [0, 3, 4, 8]
    assert len(grams([])[0]) == 0


def test_probabilities_add_up():
    rng = random.Random(1)
    codes, count = np.unique(grams([prose(rng).encode() for _ in range(50)])[0], return_counts=True)
    model = KneserNey(codes, count)
    for context in [int(c) >> BITS for c in codes[::97]] + [0, 5, (1 << BITS * (ORDER - 1)) - 1]:
        every = np.arange(CLASSES, dtype=np.uint32) + np.uint32(context << BITS)
        assert (2.0 ** -model.bits(every)).sum() == pytest.approx(1)


def test_corpus_step_drops_noise_of_other_scripts(spark):
    rng = random.Random(3)
    words = "дом река вода камень дорога старый холодный длинный берег лес поле город".split()
    good = [" ".join(rng.choice(words) for _ in range(rng.randrange(100, 300))) for _ in range(100)]
    # Made-up noise: each letter becomes one of four others, always of the same UTF-8 lead byte.
    noise = ["".join(chr((ord(c) & ~12) | rng.randrange(4) << 2) if c != " " else c for c in text) for text in good[:4]]
    docs = spark.createDataFrame([(i, t, "ru") for i, t in enumerate(good + noise)] + [(0, good[0], "ru")], "doc_id long, text string, lang string")
    kept = [r.doc_id for r in quality_rules(spark, docs, "").collect()]
    assert max(kept) < len(good)
    assert len(kept) > 0.8 * len(good) and kept.count(0) in (0, 2)
