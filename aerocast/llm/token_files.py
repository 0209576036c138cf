"""Token ids of documents as binary files of Simple-8b words, and their reader.

A file is a row of segments.  Each holds whole documents:

=============  ==========================================================
bytes          content (little-endian)
=============  ==========================================================
4              ``TOK8``
4, 8, 8        number of documents, of ids, of 64-bit words
n_docs         1 where the document has an id, else 0
8 x n_docs     document ids
8 x n_docs     ids per document, the end id included
4 x n_blocks   first word of each block of 256 ids
8 x n_words    Simple-8b words
1              line feed
=============  ==========================================================

Spark's own writer commits the files, so they can lie on any storage that
Spark writes to, and a task that is run again leaves no second copy.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerocast.llm import simple8b
from aerocast.llm.tables import read_text_table, stored
from aerocast.session import fresh_path

HEAD = struct.Struct("<4sIQQ")
END_ID = 0
#: A segment is closed at this many ids; only a longer single document makes a larger one.
SEGMENT_IDS = 1 << 20
SEGMENTS_PER_FILE = 64
DOCS_AT_ONCE = 1000
#: Distinct text pieces whose ids a task remembers.
PIECES_KEPT = 600_000

#: Texts are cut before blanks, line feeds, dots and commas. That keeps tokens whole unless white
#: space comes before a blank or line feed, or anything but a letter or digit before a mark.
_CUTS = (" ", "\n", ".", ",")
_UNSAFE = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}][ \n]|[^\p{L}\p{N}][.,]|\x01"
#: In such texts, cuts are made only at blanks after visible text.
_SAFE_CUT = re.compile(r"(?<=\S)(?= )")


class PieceEncoder:
    """Token ids of texts; every distinct piece of text goes through the tokenizer once.

    The byte-level tokenizer splits text into words and marks first and never
    joins two of them, so the ids of a text are those of its pieces in a row.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.clear()

    def clear(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.zeros(1 << 16, np.uint32)
        self.first, self.count = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64)
        self.used = 0
        self._learn([""])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each text closed by the end id, and the length of each."""
        if len(self.known) > PIECES_KEPT:
            self.clear()
        pieces = self._pieces(texts.fill_null(""))
        distinct = pieces.values.dictionary_encode()
        words = distinct.dictionary.to_pylist()
        at = np.fromiter(map(self.known.get, words, repeat(-1)), np.int64, len(words))
        if len(new := np.flatnonzero(at < 0)):
            at[new] = len(self.known) + np.arange(len(new))
            self._learn([words[i] for i in new])
        at = at[distinct.indices.to_numpy()]
        counts, first = self.count[at], self.first[at]
        ends = np.cumsum(counts)
        ids = self.ids[np.repeat(first - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)]
        closes = np.append(0, ends)[pieces.offsets.to_numpy()[1:]]
        return np.insert(ids, closes, END_ID), np.diff(closes, prepend=0) + 1

    @staticmethod
    def _pieces(texts: pa.Array) -> pa.ListArray:
        unsafe = pc.match_substring_regex(texts, _UNSAFE)
        marked = pc.if_else(unsafe, "", texts)
        for mark in _CUTS:
            marked = pc.replace_substring(marked, mark, "\x01" + mark)
        pieces = pc.split_pattern(marked, "\x01")
        if not pc.any(unsafe).as_py():
            return pieces
        odd = pa.array([_SAFE_CUT.split(t) for t in texts.filter(unsafe).to_pylist()], pieces.type)
        both, rank = pa.concat_arrays([pieces, odd]), np.cumsum(unsafe.to_numpy(zero_copy_only=False))
        return both.take(pa.array(np.where(unsafe.to_numpy(zero_copy_only=False), len(texts) + rank - 1, np.arange(len(texts)))))

    def _learn(self, pieces: list[str]) -> None:
        got = self.tokenizer.encode(pieces, is_pretokenized=True, add_special_tokens=False)
        ids, n = np.array(got.ids, np.uint32), len(self.known)
        counts = np.bincount(np.array(got.word_ids, np.int64), minlength=len(pieces))
        self.known.update(zip(pieces, range(n, n + len(pieces))))
        self.ids = _room(self.ids, self.used + len(ids))
        self.first, self.count = _room(self.first, n + len(pieces)), _room(self.count, n + len(pieces))
        self.ids[self.used : self.used + len(ids)] = ids
        self.first[n : n + len(pieces)] = self.used + np.cumsum(counts) - counts
        self.count[n : n + len(pieces)] = counts
        self.used += len(ids)


def _room(array: np.ndarray, size: int) -> np.ndarray:
    return array if size <= len(array) else np.concatenate([array, np.zeros(max(size, 2 * len(array)) - len(array), array.dtype)])


def pack_segment(doc_ids: list[int | None], counts: np.ndarray, ids: np.ndarray) -> bytes:
    """One segment of a token file."""
    words, offsets = simple8b.encode(ids)
    return b"".join([
        HEAD.pack(b"TOK8", len(doc_ids), len(ids), len(words)),
        bytes(d is not None for d in doc_ids),
        np.array([d or 0 for d in doc_ids], "<i8").tobytes(),
        counts.astype("<i8").tobytes(),
        offsets.astype("<u4").tobytes(),
        words.astype("<u8").tobytes(),
    ])


def read_segments(data: bytes) -> Iterator[tuple[list[int | None], np.ndarray, np.ndarray]]:
    """Document ids, ids per document and all ids of each segment in a file."""
    at = 0
    while at < len(data):
        magic, n_docs, n_ids, n_words = HEAD.unpack_from(data, at)
        if magic != b"TOK8":
            raise ValueError(f"no token segment at byte {at}")
        at += HEAD.size
        parts = []
        for kind, n in (("u1", n_docs), ("<i8", n_docs), ("<i8", n_docs), ("<u4", -(-n_ids // simple8b.BLOCK)), ("<u8", n_words)):
            parts.append(np.frombuffer(data, kind, n, at))
            at += parts[-1].nbytes
        has, doc_ids, counts, offsets, words = parts
        yield [int(d) if h else None for h, d in zip(has, doc_ids)], counts, simple8b.decode(words, offsets, n_ids)
        at += 1


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str) -> None:
    """Tokenise the column ``text`` of every row and write token files in ascending ``doc_id`` order.

    A null text counts as empty; each document ends with id 0.  Rows without
    ``doc_id`` come first.  Rows that share a ``doc_id`` are all written, in
    the order of a hash of their texts.  An empty table gives no segments.
    Other columns are not read.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(tokenizer_json)
        names, counts, ids, size = [], [], [], 0

        def close() -> pa.RecordBatch:
            data = pack_segment(names, np.concatenate(counts), np.concatenate(ids))
            return pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], ["segment"])

        for batch in batches:
            for start in range(0, batch.num_rows, DOCS_AT_ONCE):
                part = batch.slice(start, DOCS_AT_ONCE)
                got, lengths = encoder.encode(part.column("text"))
                names += part.column("doc_id").to_pylist()
                counts.append(lengths)
                ids.append(got)
                size += len(got)
                if size >= SEGMENT_IDS:
                    yield close()
                    names, counts, ids, size = [], [], [], 0
        if names:
            yield close()

    tie = F.xxhash64("text")
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id", tie).sortWithinPartitions("doc_id", tie)
    # The text writer puts out the bytes of a string as they are.
    ordered.mapInArrow(segments, "segment binary").select(F.col("segment").cast("string").alias("value")).write.option(
        "maxRecordsPerFile", SEGMENTS_PER_FILE
    ).text(path)


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the token files: ``doc_id``, ``start`` (ids of all documents before
    it), ``n_tokens`` and ``ids_crc32`` over its ids as 32-bit little-endian integers."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, data in zip(batch.column("path").to_pylist(), batch.column("content")):
                start = 0
                for doc_ids, counts, ids in read_segments(data.as_buffer()):
                    ends = np.cumsum(counts)
                    raw = memoryview(ids.astype("<u4")).cast("B")
                    crc = [zlib.crc32(raw[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), counts.tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([file] * len(doc_ids)), pa.array(doc_ids, pa.int64()), pa.array(start + ends - counts), pa.array(counts), pa.array(crc, pa.int64())],
                        ["file", "doc_id", "start", "n_tokens", "ids_crc32"],
                    )
                    start += int(ends[-1])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")
    index = stored(files.mapInArrow(documents, "file string, doc_id long, start long, n_tokens long, ids_crc32 long"), "token_index")
    # Names of part files ascend with the order of their documents.
    totals = index.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    before = totals.select("file", (F.sum("total").over(Window.orderBy("file")) - F.col("total")).alias("before"))
    return index.join(before, "file").select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")


def tokenizer_path() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize_documents(docs: DataFrame) -> DataFrame:
    """Write the token files of ``docs`` to new shared storage and return their index."""
    path = fresh_path(docs.sparkSession, "llm", "tokens")
    write_token_files(docs, path, tokenizer_path())
    return read_token_index(docs.sparkSession, path)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token files of the table documents: place, length and checksum of every document's ids."""
    return tokenize_documents(read_text_table(spark, root, "documents"))
