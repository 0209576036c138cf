"""A byte language model with modified Kneser-Ney smoothing.

Its symbols are the bytes of UTF-8, so it tells apart the letters of every
script, and the code of an n-gram is exact. N-grams of up to ``ORDER`` bytes are
bounded by the alphabet: they are kept in sorted arrays that can be sent to every
task. Longer ones, up to ``LONGEST``, grow with the corpus: they stay in tables.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ORDER = 3
LONGEST = 5
BITS = 8
CLASSES = 1 << BITS

_SAME = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" + b"123456789" + b"\0\t\n\v\f\r" + b"!?;:'\"()" + b"*$%&|<>@^_=+~/\\[]{}`",
    b"abcdefghijklmnopqrstuvwxyz" + b"0" * 9 + b" " * 6 + b"-" * 8 + b"#" * 20,
)
_RUNS = re.compile(rb"([#0 -])\1+")


def plain(text: bytes) -> bytes:
    """What the model reads of a text: small letters, one sign for each kind of mark, and runs of marks, digits or blanks as one.

    A run would else be easy to predict after its first sign, and hide how odd a text full of them is.
    """
    return _RUNS.sub(rb"\1", text.translate(_SAME))


def grams(texts: list[bytes], order: int = ORDER) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the ``order``-grams that end at each byte and at the end of each text, and where each text starts."""
    gap = bytes(order - 1)
    # Zero bytes mark the borders of texts.
    texts = [t.replace(b"\0", b" ") for t in texts]
    symbols = np.frombuffer(gap + gap.join(texts) + gap, np.uint8) if texts else np.zeros(0, np.uint8)
    codes = np.zeros(max(0, len(symbols) - order + 1), np.uint64)
    for k in range(order):
        codes <<= np.uint64(BITS)
        codes |= symbols[k : k + len(codes)]
    sizes = np.array([len(t) for t in texts], np.int64)
    starts = np.cumsum(sizes + order - 1) - sizes - order + 1
    # Between texts only the first border is predicted.
    keep = np.ones(len(codes), bool)
    for k in range(1, order - 1):
        keep[starts + sizes + k] = False
    return codes[keep], np.cumsum(sizes + 1) - sizes - 1


def summed(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different codes in order, and the sum of each one's counts. Fast for codes that are sorted in long runs."""
    if not len(codes):
        return codes, counts
    order = np.argsort(codes, kind="stable")
    codes = codes[order]
    first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
    return codes[first], np.add.reduceat(counts[order], first)


def looked_up(codes: np.ndarray, known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The value of each code in ``known`` (sorted, with their ``values``), 0 for others.

    Codes are sorted first, with their places in the bits they leave free: a search in order is much faster.
    """
    out = np.zeros(len(codes))
    if not len(known):
        return out
    free = 64 - BITS * LONGEST
    for start in range(0, len(codes), 1 << free):
        part = codes[start : start + (1 << free)]
        keys = np.sort(part << np.uint64(free) | np.arange(len(part), dtype=np.uint64))
        code = keys >> np.uint64(free)
        at = np.minimum(np.searchsorted(known, code), len(known) - 1)
        out[start + (keys & np.uint64((1 << free) - 1)).astype(np.int64)] = np.where(known[at] == code, values[at], 0.0)
    return out


def discounts(seen: list[int]) -> list[float]:
    """What is taken from n-grams seen once, twice, and more often (Chen and Goodman 1998).

    ``seen`` holds how many n-grams occur once, twice, three and four times.
    """
    seen = [max(1, n) for n in seen]
    y = seen[0] / (seen[0] + 2 * seen[1])
    return [min(max(k - (k + 1) * y * seen[k] / seen[k - 1], 0.1), k - 0.1) for k in (1, 2, 3)]


class KneserNey:
    """Log probabilities (base 2) of all seen n-grams of each order, sorted by code."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray, order: int = ORDER):
        """``codes`` and ``counts`` of the highest order; those of lower orders follow from the kinds of n-grams seen."""
        tables = [(codes.astype(np.uint64), counts.astype(np.float64))]
        for n in range(order - 1, 0, -1):
            tail, kinds = np.unique(tables[0][0] & np.uint64((1 << BITS * n) - 1), return_counts=True)
            tables.insert(0, (tail, kinds.astype(np.float64)))
        self.levels = []
        for n, (code, count) in enumerate(tables, 1):
            by_code = np.argsort(code)
            code, count = code[by_code], count[by_code]
            context, where = np.unique(code >> np.uint64(BITS), return_inverse=True)
            off = np.array([0.0] + discounts([int((count == k).sum()) for k in range(1, 5)]))[np.minimum(count, 3).astype(np.int64)]
            total = np.bincount(where, count, len(context))
            backoff = np.bincount(where, off, len(context)) / total
            lower = self._probability(code & np.uint64((1 << BITS * (n - 1)) - 1), n - 1)
            self.levels.append((code, (count - off) / total[where] + backoff[where] * lower, context, backoff))

    def _probability(self, codes: np.ndarray, order: int) -> np.ndarray:
        if not order:
            return np.full(len(codes), 1 / CLASSES)
        known, probability, context, backoff = self.levels[order - 1]
        if not len(known):
            return np.full(len(codes), 1 / CLASSES)
        at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
        out = probability[at]
        if len(new := np.flatnonzero(known[at] != codes)):
            head = codes[new] >> np.uint64(BITS)
            at = np.minimum(np.searchsorted(context, head), len(context) - 1)
            weight = np.where(context[at] == head, backoff[at], 1.0)
            out[new] = weight * self._probability(codes[new] & np.uint64((1 << BITS * (order - 1)) - 1), order - 1)
        return out

    def bits(self, codes: np.ndarray) -> np.ndarray:
        """Bits needed for the last character of each n-gram."""
        return -np.log2(self._probability(codes, len(self.levels)))


def gram_bits(counts: DataFrame) -> DataFrame:
    """Bits needed for the last byte of each n-gram of ``counts`` (``code`` and ``n`` of all of ``LONGEST`` bytes)."""
    tail = lambda order: F.col("code").bitwiseAND((1 << BITS * order) - 1)
    levels = {LONGEST: counts}
    for order in range(LONGEST - 1, ORDER - 1, -1):
        levels[order] = levels[order + 1].groupBy(tail(order).alias("code")).agg(F.count(F.lit(1)).alias("n"))
    short = levels[ORDER].toArrow()
    shared = counts.sparkSession.sparkContext.broadcast(KneserNey(short["code"].to_numpy(), short["n"].to_numpy()))

    @F.arrow_udf("double")
    def short_bits(codes: pa.Array) -> pa.Array:
        return pa.array(shared.value.bits(codes.to_numpy(zero_copy_only=False).astype(np.uint64)))

    context = Window.partitionBy(F.shiftright("code", BITS))
    lower = None
    for order in range(ORDER + 1, LONGEST + 1):
        seen = dict(levels[order].where("n < 5").groupBy("n").count().collect())
        once, twice, more = discounts([seen.get(k, 0) for k in range(1, 5)])
        off = F.when(F.col("n") == 1, once).when(F.col("n") == 2, twice).otherwise(more)
        level = levels[order].select("code", tail(order - 1).alias("tail"), (F.col("n") - off).alias("left"), F.sum("n").over(context).alias("total"), F.sum(off).over(context).alias("taken"))
        level = level.withColumn("p", F.pow(F.lit(2.0), -short_bits("tail"))) if lower is None else level.join(lower, "tail")
        lower = level.select(F.col("code").alias("tail"), ((F.col("left") + F.col("taken") * F.col("p")) / F.col("total")).alias("p"))
    return lower.select(F.col("tail").alias("code"), (-F.log2("p")).cast("float").alias("bits"))
