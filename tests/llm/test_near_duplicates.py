"""Near duplicates against all pairs compared by plain Python sets."""

from __future__ import annotations

import random

from aerocast.llm import crowds
from aerocast.llm.components import connected_components
from aerocast.llm.near_duplicates import near_duplicate_groups, without_near_duplicates
from aerocast.llm.shingles import shingles


def plain_set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_components(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def made_up_texts(rng):
    """Random words, with exact copies, copies with a few words changed, and odd rows."""
    texts = []
    for _ in range(40):
        base = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([3, 12, 60, 200]))]
        texts.append(" ".join(base))
        for _ in range(rng.choice([0, 1, 5, 12])):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(9)}"
            texts.append(rng.choice([" ", "\n", "  "]).join(copy).upper() if rng.random() < 0.3 else " ".join(copy))
    return [*texts, None, "", "  \n ", "one", "ONE", "one two", "long " * 30_000]


def test_shingles_match_plain_sets():
    for text in made_up_texts(random.Random(1)):
        assert len(shingles(text)) == len(plain_set(text))
    rng = random.Random(2)
    long = " ".join(str(rng.randrange(10**6)) for _ in range(40_000))
    assert set(shingles(long[-300:]).tolist()[1:]) & set(shingles(long).tolist())


def test_groups_match_all_pairs(spark):
    texts = made_up_texts(random.Random(3))
    rows = list(enumerate(texts))
    sets = {i: plain_set(t) for i, t in rows}
    links = [(i, j) for i in sets for j in sets if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    want = plain_components(sets, links)
    rows += [(None, "no id at all here", ), (5, texts[5])]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, component long").repartition(4)
    got = near_duplicate_groups(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), want[r.doc_id], want[r.doc_id] == r.doc_id)
    left = without_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect() if r.doc_id is not None) == sorted(set(want.values()))


def test_large_group_of_edited_copies_loses_no_link(spark, monkeypatch):
    """Copies far from the text they stem from are linked with each other, also across blocks."""
    monkeypatch.setattr(crowds, "BLOCK_WEIGHT", 40 * crowds.LEAST_WEIGHT)
    rng = random.Random(6)
    base = [f"w{i}" for i in range(120)]
    texts = []
    for _ in range(60):
        copy = list(base)
        for at in rng.sample(range(120), rng.randrange(9)):
            copy[at] = f"x{rng.randrange(10**6)}"
        texts.append(" ".join(copy))
        for _ in range(rng.randrange(4)):
            again = list(copy)
            for at in rng.sample(range(120), rng.randrange(4)):
                again[at] = f"y{rng.randrange(10**6)}"
            texts.append(" ".join(again))
    sets = dict(enumerate(map(plain_set, texts)))
    links = [(i, j) for i in sets for j in sets if i < j and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    want = plain_components(sets, links)
    got = near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == want
    assert 3 < len(set(want.values())) < len(texts)


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(4)
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(200, 230)] + [(7, 7), (8, 9), (9, 8)]
    links += [(rng.randrange(1000, 1100), rng.randrange(1000, 1100)) for _ in range(60)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = plain_components({n for l in links for n in l}, links)
    assert got == {n: c for n, c in want.items() if n in got}
    assert set(want) - set(got) <= {n for n in want if all(a == b for a, b in links if n in (a, b))}
