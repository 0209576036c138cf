"""Fill-in-the-middle examples against a version over Python strings, and the way back."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from aerocast.llm import fill_in_middle as module
from aerocast.llm.fill_in_middle import WideCharacters, fill_in_middle, restored_text


def plain(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.S)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    n = len(units)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return doc_id, n, "plain", None, None, text
    low, high = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if h4 % 100 < 20:
        return doc_id, n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def made_up_rows():
    rng = random.Random(5)
    texts = [None, "", " ", "a", "é", "😀", "has <P> in it", "<", "<S", ">>P>", "\0\n\r\t", "é", "word " * 50_000, "日本語" * 40_000]
    texts += ["".join(rng.choice("abcXYZ  \n<PSM>é漢😀9") for _ in range(rng.randrange(60))) for _ in range(600)]
    return list(enumerate(texts))


def test_output_matches_a_version_over_strings(spark, monkeypatch):
    rows = made_up_rows()
    got = fill_in_middle(spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, output string"))
    result = sorted(tuple(r) for r in got.collect())
    assert result == [plain(*row) for row in rows]
    assert {r[2] for r in result} == {"plain", "psm", "spm"}


def test_texts_are_restored(spark):
    rows = made_up_rows()
    cut = fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string"))
    back = {r.doc_id: r.text for r in cut.select("doc_id", restored_text("output", "form").alias("text")).collect()}
    assert back == {i: t or "" for i, t in rows}


def test_cuts_convert_both_ways():
    text = "ab é漢😀 c" * 30 + "x" * 200
    index = WideCharacters(np.frombuffer(text.encode(), np.uint8))
    for chars in range(len(text) + 1):
        at = len(text[:chars].encode())
        assert index.to_bytes(chars) == at and index.to_chars(at) == chars


def test_units_are_found_across_steps(monkeypatch):
    monkeypatch.setattr(module, "_STEP", 7)
    starts = module.unit_starts(np.frombuffer("one two, three é 4".encode(), np.uint8))
    where = np.flatnonzero(starts)
    assert [module.unit_offset(starts, i) for i in range(len(where) + 1)] == [*where, len(starts)]


def test_rows_without_id_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (3, "c d"), (3, "c d")], "doc_id long, text string")
    assert fill_in_middle(docs).distinct().count() == 2
    assert fill_in_middle(docs).count() == 4
    assert fill_in_middle(docs.limit(0)).count() == 0
