"""Token files: exact round trips, and the ids of whole texts."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from aerocast.llm import simple8b
from aerocast.llm.token_files import PieceEncoder, tokenize_documents, tokenizer_path

ODD = [
    "", " ", "  two  blanks ", "a\n b\t c\r\n\r\n d ", "it's we'll they'RE 'tis", "word.\n\nNext|x,y;z...", "été naïve. Ünder, ß!",
    "x <|endoftext|>  y<|endoftext|>", "12 345,67 a1b2", "　wide  blank   end", "日本語 テスト。 다음", "end\x1c here \x1f.", "a" * 5000, "ab, " * 3000, "\x00 null",
]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 2**60 - 1) | st.integers(0, 60_000) | st.just(0) | st.just(1), max_size=900))
def test_simple8b_round_trip(ids):
    ids = np.array(ids, np.uint64)
    words, offsets = simple8b.encode(ids)
    assert (simple8b.decode(words, offsets, len(ids)) == ids).all()
    assert len(offsets) == -(-len(ids) // simple8b.BLOCK)


def test_small_ids_share_a_word():
    assert len(simple8b.encode(np.ones(240, np.uint32))[0]) <= 5
    assert len(simple8b.encode(np.full(256, 30_000, np.uint32))[0]) == 64


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path())


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(st.sampled_from(" \n\t.,'s|!aBé1_ 　日"), max_size=40), max_size=5))
def test_pieces_give_the_ids_of_whole_texts(texts):
    whole, encoder = Tokenizer.from_file(tokenizer_path()), _encoder()
    got, counts = encoder.encode(pa.array(texts, pa.string()))
    assert got.tolist() == [i for t in texts for i in [*whole.encode(t, add_special_tokens=False).ids, 0]]
    assert counts.sum() == len(got) and len(counts) == len(texts)


_made = []


def _encoder():
    if not _made:
        with open(tokenizer_path(), encoding="utf-8") as f:
            _made.append(PieceEncoder(f.read()))
    return _made[0]


def test_files_hold_every_document_in_order(spark, tokenizer):
    rows = [(i * 7 % 31, t, "extra") for i, t in enumerate(ODD)] + [(3, None, "x"), (None, "no id", "x"), (7, "same id", "x"), (7, "same id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(3)
    got = sorted(tokenize_documents(docs).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda d: -1 if d is None else d)
    assert [r.start for r in got] == [sum(x.n_tokens for x in got[:i]) for i in range(len(got))]
    want = sorted((-1 if d is None else d, zlib.crc32(np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4").tobytes())) for d, t, _ in rows)
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.ids_crc32) for r in got) == want


def test_empty_table(spark):
    assert tokenize_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
