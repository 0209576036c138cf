"""Fill-in-the-middle examples: a text is cut in three, and its middle moves to the end.

Texts are handled as UTF-8 bytes. Most characters take one byte, so a sparse
index records only those that take more: where they are and how many bytes
they have beyond one. A binary search in it turns a cut between characters
into one between bytes and back; spans of ASCII cost nothing but arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.llm.tables import read_text_table

#: What stands before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Share of texts that are cut, and of those that put the suffix first, in percent.
CUT_PERCENT = 90
SUFFIX_FIRST_PERCENT = 20

#: Bytes of output in one Arrow batch, about; a longer text has a batch of its own.
_BATCH_BYTES = 1 << 25
_STEP = 1 << 16


class WideCharacters:
    """Sparse index of the characters of UTF-8 ``data`` that take more than one byte."""

    def __init__(self, data: np.ndarray):
        self.byte_at = np.flatnonzero(data >= 0xC0)
        lead = data[self.byte_at]
        extra = 1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0)
        self.extra_before = np.append(0, np.cumsum(extra))
        self.char_at = self.byte_at - self.extra_before[:-1]

    def to_bytes(self, chars: int) -> int:
        """The byte where the character number ``chars`` starts."""
        return int(chars + self.extra_before[np.searchsorted(self.char_at, chars)])

    def to_chars(self, at: int) -> int:
        """Characters before the byte ``at``, which must start one."""
        return int(at - self.extra_before[np.searchsorted(self.byte_at, at)])


def unit_starts(data: np.ndarray) -> np.ndarray:
    """True for each byte that starts a unit: a run of ASCII letters, or any other single character."""
    letter = ((data | 0x20) - np.uint8(97)) < 26
    starts = (data & 0xC0) != 0x80
    starts[1:] &= ~(letter[1:] & letter[:-1])
    return starts


def unit_offset(starts: np.ndarray, number: int) -> int:
    """The byte where the unit ``number`` (from 0) starts, or the end of the text if there are no more."""
    for at in range(0, len(starts), _STEP):
        part = starts[at : at + _STEP]
        found = np.count_nonzero(part)
        if number < found:
            return at + int(np.flatnonzero(part)[number])
        number -= found
    return len(starts)


def transformed(text: bytes, key: str) -> tuple[int, str, int | None, int | None, bytes]:
    """Units, form, characters of prefix and middle, and the output for one text; ``key`` seeds the choices."""
    data = np.frombuffer(text, np.uint8)
    starts = unit_starts(data)
    units = int(np.count_nonzero(starts))
    one, two, cut, order = (int.from_bytes(sha256(key.encode()).digest()[i : i + 4], "big") for i in range(0, 16, 4))
    if not text or cut % 100 >= CUT_PERCENT or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return units, "plain", None, None, text
    first, last = (unit_offset(starts, number) for number in sorted((one % (units + 1), two % (units + 1))))
    wide = WideCharacters(data)
    before, until = wide.to_chars(first), wide.to_chars(last)
    prefix, middle, suffix = PREFIX + text[:first], MIDDLE + text[first:last], SUFFIX + text[last:]
    if order % 100 < SUFFIX_FIRST_PERCENT:
        return units, "spm", before, until - before, suffix + prefix + middle
    return units, "psm", before, until - before, prefix + suffix + middle


def fill_in_middle(docs: DataFrame, seed: int = 1) -> DataFrame:
    """``doc_id``, ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` for every row of ``docs`` (``doc_id``, ``text``).

    A text of ``n`` units (words of ASCII letters, other characters one by
    one) is cut between units. ``form`` is psm (prefix, suffix, middle), spm
    (suffix first) or plain (unchanged; no counts of characters). Empty and
    null texts stay empty, and texts that hold a marker stay plain. The choices
    depend on ``seed`` and ``doc_id`` alone; rows without ``doc_id`` share
    theirs. An empty table gives no rows; other columns are not read.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pack(rows: list[tuple]) -> pa.RecordBatch:
            ids, units, forms, before, middle, output = zip(*rows)
            columns = [pa.array(ids, pa.int64()), pa.array(units, pa.int64()), pa.array(forms, pa.string()), pa.array(before, pa.int64()), pa.array(middle, pa.int64())]
            return pa.RecordBatch.from_arrays([*columns, pa.array(output, pa.binary()).view(pa.string())], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

        for batch in batches:
            rows, size = [], 0
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                rows.append((doc_id, *transformed(text.as_py() or b"", f"{seed}:{'' if doc_id is None else doc_id}")))
                size += len(rows[-1][-1])
                if size >= _BATCH_BYTES:
                    yield pack(rows)
                    rows, size = [], 0
            if rows:
                yield pack(rows)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary")).mapInArrow(
        cut, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"
    )


def restored_text(output: str, form: str) -> Column:
    """The original text from the columns ``output`` and ``form``."""
    parts = F.split(output, "|".join(mark.decode() for mark in (PREFIX, SUFFIX, MIDDLE)))
    order = {"psm": (1, 3, 2), "spm": (2, 3, 1)}
    text = F.when(F.col(form) == "plain", F.col(output))
    for name, places in order.items():
        text = text.when(F.col(form) == name, F.concat(*[F.get(parts, F.lit(i)) for i in places]))
    return text


def document_middles(spark: SparkSession, root: str) -> DataFrame:
    """The table documents as fill-in-the-middle examples: cuts, and hashes of the output and of the text rebuilt from it."""
    cut = fill_in_middle(read_text_table(spark, root, "documents"))
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(restored_text("output", "form"), 256).alias("restored_sha256"))
