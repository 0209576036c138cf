"""Divergence of sources against plain Python with whole numbers."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from aerocast.llm import source_divergence as module
from aerocast.llm.source_divergence import language_key, source_divergence
from aerocast.llm.transducer import Builder, Transducer

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def plain(rows, least=10, top=10):
    docs = [(lang or "", source or "", [t.translate(LOWER) for t in TERM.findall(text or "")]) for text, lang, source in rows]
    frequency, used = defaultdict(Counter), defaultdict(Counter)
    for lang, source, found in docs:
        frequency[lang].update(set(found))
        used[lang, source].update(found)
    out = []
    for lang in {d[0] for d in docs}:
        kept = [t for t, n in frequency[lang].items() if n >= least]
        sources = sorted({s for l, s in used if l == lang})
        counts = {s: {t: used[lang, s][t] for t in kept} for s in sources}
        whole = {t: sum(counts[s][t] for s in sources) for t in kept}

        def p(count):
            size = sum(count.values())
            return {t: 1 + 10**9 * (count[t] + 2) // (size + 2 * len(kept)) for t in kept}

        f = lambda a, b: (a - b) ** 2 // (a + b)
        shares, all_shares = {s: p(counts[s]) for s in sources}, p(whole)
        for s in sources:
            pairs = [(o, sum(f(shares[s][t], shares[o][t]) for t in kept)) for o in sources if o != s]
            words = [(t, f(shares[s][t], all_shares[t])) for t in kept if counts[s][t] and shares[s][t] > all_shares[t]]
            for part, found, most in (("pair", pairs, len(pairs)), ("term", words, top)):
                found.sort(key=lambda r: (-r[1], r[0].encode()))
                out += [(lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(found[:most])]
    return sorted(out)


def made_up_rows():
    rng = random.Random(6)
    words = ["The", "the", "Été", "日本", "x1y", "don't", "Zebra", "zebra", *(f"w{chr(97 + i % 26)}{'q' * (i // 26)}" for i in range(200))]
    rows = []
    for _ in range(700):
        source = rng.choice(["a", "a", "a", "b", "c", "é", None, "B"])
        text = rng.choice([" ", "\n", ", "]).join(rng.choice(words[: rng.choice([20, 208])]) for _ in range(rng.choice([0, 3, 40])))
        rows.append((text, rng.choice(["en", "en", "de", "en-x", None]), source))
    return rows + [(None, "en", "only nulls"), ("", "zz", "s1"), ("rare", "zz", "s2"), ("lonely", "yy", "s"), ("w" * 50_000, "en", "a"), ("the " * 30_000, "en", "b")]


SCHEMA = "text string, lang string, source string, term string, place long"


@pytest.mark.parametrize("bounds", [{}, {"HELD_COUNTS": 50, "TRANSDUCER_EDGES": 40, "PASS_EDGES": 200, "BLOCK_BITS": 4, "BLOCK_SOURCES": 2}])
def test_result_matches_plain_python(spark, monkeypatch, bounds):
    for name, value in bounds.items():
        monkeypatch.setattr(module, name, value)
    rows = made_up_rows()
    got = source_divergence(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3))
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(tuple(r) for r in got.collect()) == plain(rows)


def test_an_empty_table_gives_no_rows(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_transducer_gives_each_term_its_place():
    rng = random.Random(7)
    terms = sorted({"".join(rng.choice("abcé") for _ in range(rng.randrange(1, 9))).encode() for _ in range(3000)})
    builder = Builder()
    for term in terms:
        builder.add(term)
    found = Transducer(builder.finish())
    assert found.places(terms).tolist() == list(range(len(terms)))
    others = [b"", b"x", b"abcabcabcabc", *(t + b"z" for t in terms[:50]), *(t[:-1] for t in terms if t[:-1] not in set(terms))]
    assert set(found.places(others).tolist()) == {-1}
    assert found.places([]).tolist() == []
    assert len(found.keys) < len({t[:i] for t in terms for i in range(1, len(t) + 1)})


def test_language_keys_keep_the_order():
    langs = ["", "\0", "\0\0", "a", "a\0", "a\0b", "a-b", "b", "é"]
    keys = [language_key(lang) + term for lang in langs for term in (b"a", b"\xf4")]
    assert keys == sorted(keys)
