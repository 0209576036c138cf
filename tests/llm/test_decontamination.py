"""Edit matching against a plain dynamic program, and planted passages."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from aerocast.llm import decontamination
from aerocast.llm.decontamination import ItemSearch, benchmark_matches, decontaminated, edit_distance, plain


def plain_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


@settings(max_examples=200, deadline=None)
@given(st.text("abc ", min_size=1, max_size=90), st.text("abc ", max_size=90))
def test_bit_parallel_distance(item, text):
    assert edit_distance(item, text) == plain_distance(item, text)


def edited(text, edits, rng):
    chars = list(text)
    for _ in range(edits):
        chars[rng.randrange(len(chars))] = rng.choice(["", "q", "zz"[:1]])
    return "".join(chars)


def test_finds_every_item_within_the_budget():
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randrange(2, 8)))
    items = [(i, " ".join(word() for _ in range(rng.randrange(5, 60)))) for i in range(30)]
    search = ItemSearch(items)
    for _ in range(15):
        i, item = rng.choice(items)
        text = " ".join([*(word() for _ in range(30)), edited(item, rng.randrange(12), rng), *(word() for _ in range(30))])
        want = {(i, d) for i, t in items if (d := plain_distance(plain(t), plain(text))) <= int(0.06 * len(plain(t)))}
        assert set(search.find(text)) == want


def test_case_and_word_borders():
    search = ItemSearch([(1, "Столица Франции"), (2, "cat"), (3, "首都"), (4, "ÉTÉ")])
    found = lambda text: {i for i, _ in search.find(text)}
    assert found("где СТОЛИЦА ФРАНЦИИ?") == {1}
    assert found("concatenate cats") == set()
    assert found("A Cat, été.") == {2, 4}
    assert found("日本の首都は") == {3}


def test_tables(spark, monkeypatch):
    item = "What is the capital of the northern province, and when was it founded?"
    texts = [item, f"x. {item.upper().replace(' ', chr(10))} y", item[:40], None, "", "?!", f"{'pad ' * 50_000}{item.replace('capital', 'capitol')}"]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)] + [(0, item, "en"), (None, item, "en"), (None, "fine", "en")], "doc_id long, text string, item_id string")
    bench = spark.createDataFrame([(7, item), (8, None), (9, "?!"), (10, "a quite different question about rivers")], "item_id long, text string")
    want = sorted([(-1, 7, 0), (0, 7, 0), (0, 7, 0), (1, 7, 0), (6, 7, 1)])
    for size in (4_000_000, 30):
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", size)
        assert sorted((-1 if r.doc_id is None else r.doc_id, r.item_id, r.edits) for r in benchmark_matches(docs, bench).collect()) == want
    left = decontaminated(docs, bench)
    assert left.columns == docs.columns
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in left.collect()) == [(False, 2), (False, 3), (False, 4), (False, 5), (True, 0)]
    assert benchmark_matches(docs.limit(0), bench).count() == 0
    assert decontaminated(docs, bench.limit(0)).count() == docs.count()
