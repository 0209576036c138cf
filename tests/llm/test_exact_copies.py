"""Exact copies against groups built by plain Python."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from aerocast.llm import exact_copies as module
from aerocast.llm.exact_copies import exact_copies, without_exact_copies


def plain(text):
    return re.sub(r"[\x20\x09-\x0d]", "", text or "")


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[plain(text)].append((-len(text or ""), doc_id))
    out = []
    for doc_id, text in rows:
        group = groups[plain(text)]
        keep = min(group)[1]
        out.append((doc_id, keep, len(group), doc_id == keep, hashlib.sha256(plain(text).encode()).hexdigest()))
    return sorted(out)


def made_up_rows():
    rng = random.Random(4)
    texts = [None, "", " \n", "a b", "a b", "ab", "A b", "é è", "éè", " x", "x" * 100_000, "x " * 100_000]
    for _ in range(300):
        words = [str(rng.randrange(50)) for _ in range(rng.choice([1, 2, 9]))]
        texts.append(rng.choice([" ", "\n", "\t\t"]).join(words))
    return list(enumerate(texts + ["copy of many"] * 400))


def test_groups_match_plain_python(spark):
    rows = made_up_rows()
    got = exact_copies(spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, digest string"))
    assert got.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(tuple(r) for r in got.collect()) == expected(rows)


def test_a_full_filter_changes_nothing(spark, monkeypatch):
    monkeypatch.setattr(module, "filter_bits", lambda rows: 8)
    rows = made_up_rows()
    got = exact_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(tuple(r) for r in got.collect()) == expected(rows)


def test_most_rows_without_a_copy_pass_the_filter(spark):
    digests = spark.range(20_000).selectExpr("sha2(string(id % 19000), 256) as digest")
    bits = module.filter_bits(20_000)
    marked = module.with_likely_copies(digests, "digest", module.repeated_bits(digests, "digest", bits), bits)
    assert 2_000 <= marked.where("likely__").count() < 2_600


def test_rows_without_id_repeated_rows_and_empty_tables(spark):
    schema = "doc_id long, text string, part string, bitmap string"
    rows = [(None, "long  one", "a", "b"), (7, "longone", None, None), (7, "longone", None, None), (None, "x", "", ""), (None, "x", "", "")]
    docs = spark.createDataFrame(rows, schema)
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_copies(docs).collect()}
    assert got == {(None, 7, 3, False), (7, 7, 3, True), (None, None, 2, True)}
    kept = without_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == [("longone", 7), ("x", None)]
    empty = docs.limit(0)
    assert exact_copies(empty).count() == 0 and without_exact_copies(empty).count() == 0


def test_one_row_of_each_text_stays(spark):
    rows = made_up_rows()
    kept = without_exact_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(r.doc_id for r in kept.collect()) == sorted({keep for _, keep, *_ in expected(rows)})
