"""Mixing against repeated sharing in plain Python."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from aerocast.llm.mixing import mix_sources, mixed_documents, repetitions


def plain_targets(sizes, epochs=3):
    """Share, cap, and share the excess again until nothing is above its cap."""
    names = sorted((n for n in sizes if n is not None)) + [None] * (None in sizes)
    weights = {n: i % 3 + 1 for i, n in enumerate(names)}
    targets, left, total = {}, set(names), float(sum(sizes.values()))
    while left:
        rest = total - sum(targets.values())
        over = [n for n in left if rest * weights[n] / sum(weights[m] for m in left) > epochs * sizes[n]]
        if not over:
            return targets | {n: rest * weights[n] / sum(weights[m] for m in left) for n in left}
        targets |= {n: float(epochs * sizes[n]) for n in over}
        left -= set(over)
    return targets


def test_mix_reaches_its_targets(spark):
    count = {"a": 900, "b": 40, "c": 300, "B": 7, "é": 1, None: 60, "empty": 3}
    rows, n = [], 0
    for source, docs in count.items():
        for k in range(docs):
            rows.append((n, None if source == "empty" else "w \n" * (k % 9 + 1), source, n))
            n += 1
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target long").repartition(5)
    got = mix_sources(docs).collect()
    assert len(got) == len(rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in got:
        sizes[r.source] += r["size__"]
        taken[r.source] += r["size__"] * r["times__"]
        assert 0 <= r["times__"] <= 3
    want = plain_targets(dict(sizes))
    for r in got:
        assert r["source_size__"] == sizes[r.source]
        assert r["target__"] == pytest.approx(want[r.source])
    assert all(abs(taken[s] - want[s]) <= 9 for s in want)
    again = mixed_documents(docs)
    assert again.columns == docs.columns
    assert again.count() == sum(r["times__"] for r in got)


def test_one_document_is_most_of_its_source(spark):
    """The large document would overshoot the target, so the others are repeated instead."""
    rows = [(k, "w " * 10, "a") for k in range(100)] + [(100, "w " * 5000, "a")] + [(200 + k, "w " * 100, "b") for k in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = [r for r in mix_sources(docs).collect() if r.source == "a"]
    assert got[0]["target__"] == pytest.approx(10_000 / 3)
    assert sum(r["size__"] * r["times__"] for r in got) == 3000
    assert max(r["times__"] for r in got) == 3


def test_repetitions_take_a_large_part_when_that_is_nearer():
    assert repetitions(np.array([5000, 60, 40]), 4900.0, 3).tolist() == [1, 3, 3]


def test_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b", "s")] * 4 + [(None, "a", "s")], "doc_id long, text string, source string")
    assert {(r["size__"], r["times__"]) for r in mix_sources(docs).collect()} == {(2, 1), (1, 1)}
    assert mix_sources(docs.limit(0)).count() == 0
    assert mix_sources(docs.withColumn("text", docs.text.substr(1, 0))).agg({"times__": "sum"}).first()[0] == 0
