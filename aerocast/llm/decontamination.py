"""Benchmark decontamination by pigeonhole edit matching.

A test item that occurs in a document with at most k edits, cut into k + 1
pieces, has at least one piece there unchanged. All pieces are searched at
once by an automaton; around each hit, the bit-parallel edit distance of
Myers decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.llm.tables import read_text_table

#: Share of an item's characters that may be edited. Pieces are about as long as its inverse.
ERROR_RATE = 0.06
#: Items are searched in blocks of about so many bytes, each in a pass of its own over the documents.
BLOCK_BYTES = 4_000_000

#: ASCII marks and white space become blanks.
_PLAIN = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
#: Thai, Lao, Burmese, Khmer, Han and kana, which are written without blanks between words.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u2e80-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


def plain(text: str | None) -> str:
    """A text without case, marks and repeated blanks, one character for each UTF-8 byte."""
    return b" ".join((text or "").lower().encode("utf-8", "surrogatepass").translate(_PLAIN).split()).decode("latin-1")


def edit_distance(item: str, text: str, whole: bool = False) -> int:
    """Fewest edits between ``item`` and any part of ``text``, or the ``whole`` of it (Myers 1999, with one long integer as bit vector)."""
    if not item:
        return len(text) if whole else 0
    places: dict[str, int] = {}
    for i, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << i
    full, last = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, score = full, 0, len(item)
    best = score
    for c in text:
        equal = places.get(c, 0)
        across = equal | down
        diagonal = (((equal & up) + up) ^ up) | equal
        more, less = down | ~(diagonal | up) & full, up & diagonal
        score += bool(more & last) - bool(less & last)
        more, less = more << 1 | whole, less << 1
        up, down = (less | ~(across | more)) & full, more & across & full
        best = min(best, score)
    return score if whole else best


class ItemSearch:
    """Finds a block of test items in texts."""

    def __init__(self, items: list[tuple[int, str]]):
        import ahocorasick

        self.items = []
        for item_id, text in items:
            if item := plain(text):
                errors = int(ERROR_RATE * len(item))
                # A short item has to stand as words of its own, not inside a longer word.
                whole_words = errors == 0 and not _UNSPACED.search(text)
                self.items.append((item_id, f" {item} " if whole_words else item, errors))
        pieces: dict[str, list[tuple[int, int]]] = {}
        for n, (_, item, errors) in enumerate(self.items):
            cuts = [len(item) * k // (errors + 1) for k in range(errors + 2)]
            for start, end in zip(cuts, cuts[1:]):
                pieces.setdefault(item[start:end], []).append((n, start))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, (len(piece), places))
        self.automaton.make_automaton()

    def find(self, text: str | None) -> list[tuple[int, int]]:
        """Item ids in the text, each with its number of edits."""
        text = plain(text)
        if not self.items or not text:
            return []
        text = f" {text} "
        tried, found = set(), {}
        for end, (size, places) in self.automaton.iter(text):
            for n, offset in places:
                item_id, item, errors = self.items[n]
                start = end + 1 - size - offset
                if found.get(n) == 0 or (n, start) in tried:
                    continue
                tried.add((n, start))
                window = text[max(0, start - errors) : start + len(item) + errors]
                edits = 0 if item in window else edit_distance(item, window)
                if edits <= errors:
                    found[n] = min(edits, found.get(n, edits))
        return [(self.items[n][0], edits) for n, edits in found.items()]


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id`` and ``edits`` for every test item that occurs in a document.

    Case, marks and white space don't count. Items too short for any edit
    match whole words only. Items without letters or digits
    match nothing, nor do null texts. Rows with equal ids each give their
    matches. A document without ``doc_id`` gives matches with a null there.
    Memory holds one block of items, however long the benchmark is. Other
    columns are not read.
    """
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    passes = []
    for block in range(blocks):
        # A block is bounded: its items are sent to every task.
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        passes.append(_search(docs, [tuple(r) for r in rows]))
    found = passes[0]
    for more in passes[1:]:
        found = found.union(more)
    return found


def _search(docs: DataFrame, items: list[tuple[int, str]]) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = ItemSearch(items)
        for batch in batches:
            rows = [(d.as_py(), *m) for d, t in zip(batch.column("doc_id"), batch.column("text")) for m in block.find(t.as_py())]
            columns = list(zip(*rows)) or [[], [], []]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "item_id", "edits"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(search, "doc_id long, item_id long, edits long")


def decontaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no test item. Rows without ``doc_id`` are judged by their texts like all others."""
    named, unnamed = docs.where("doc_id is not null"), docs.where("doc_id is null")
    leaks = benchmark_matches(named, benchmark).select(F.col("doc_id").alias("leak__")).distinct()
    texts = benchmark_matches(unnamed.select(F.xxhash64("text").alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias("leak__")).distinct()
    return named.join(leaks, named.doc_id == F.col("leak__"), "left_anti").unionByName(unnamed.join(texts, F.xxhash64(unnamed.text) == F.col("leak__"), "left_anti"))


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in the table documents."""
    return benchmark_matches(read_text_table(spark, root, "documents"), read_text_table(spark, root, "benchmark"))
