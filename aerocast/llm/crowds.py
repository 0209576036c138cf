"""Comparing the documents of a large group in blocks.

A text with thousands of edited copies would make millions of pairs. Instead,
the group is cut into blocks of bounded size, and a task compares two blocks
at once by a matrix product of their shingles. It returns at most one link for
each document, which is enough to tell what belongs together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerocast.llm.shingles import shingles

#: Shingles in a block, about; each document counts as at least ``LEAST_WEIGHT``.
BLOCK_WEIGHT = 1 << 19
LEAST_WEIGHT = 256
_SHINGLES_AT_ONCE = 1 << 12


def paired_blocks(crowded: DataFrame, components: DataFrame, sizes: DataFrame) -> DataFrame:
    """The rows of ``crowded`` (``centre``, ``node``) for every two blocks ``x`` <= ``y`` to compare, with their own ``block``.

    Nodes in the component of their centre (``components``: ``node``,
    ``component``) are linked already, so their blocks only meet those of the
    other nodes. A crowd without others has no rows. ``sizes`` holds
    ``n_shingles`` for each node.
    """
    own = components.select(F.col("node").alias("centre"), F.col("component").alias("own"))
    rows = crowded.join(components, "node", "left").join(own, "centre", "left").join(sizes, "node")
    near = F.coalesce("component", "node") == F.coalesce("own", "centre")
    rows = rows.select("centre", "node", near.alias("near"), F.greatest("n_shingles", F.lit(LEAST_WEIGHT)).alias("weight"))
    blocks = lambda side: F.ceil(F.coalesce(F.sum(F.when(side, F.col("weight"))), F.lit(0)) / BLOCK_WEIGHT)
    counts = rows.groupBy("centre").agg(blocks(F.col("near")).alias("near_blocks"), blocks(~F.col("near")).alias("far_blocks")).where("far_blocks > 0")
    spread = lambda count: F.pmod(F.xxhash64("node"), F.greatest(F.col(count), F.lit(1)))
    block = F.when(F.col("near"), F.col("far_blocks") + spread("near_blocks")).otherwise(spread("far_blocks"))
    others = F.sequence(F.lit(0), F.when(F.col("near"), F.col("far_blocks")).otherwise(F.col("far_blocks") + F.col("near_blocks")) - 1)
    met = rows.join(counts, "centre").select("centre", "node", block.alias("block"), F.explode(others).alias("other"))
    return met.select("centre", "node", "block", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"))


def shared_counts(one: list[np.ndarray], two: list[np.ndarray]) -> np.ndarray:
    """Number of shingles that each set of ``one`` shares with each of ``two``."""
    sides = [(np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets]), len(sets)) for sets in (one, two)]
    common = np.intersect1d(sides[0][0], sides[1][0])
    both = np.zeros((len(one), len(two)), np.float32)
    for start in range(0, len(common), _SHINGLES_AT_ONCE):
        part = common[start : start + _SHINGLES_AT_ONCE]
        holds = []
        for hashes, owner, count in sides:
            at = np.minimum(np.searchsorted(part, hashes), len(part) - 1)
            hit = part[at] == hashes
            held = np.zeros((count, len(part)), np.float32)
            held[owner[hit], at[hit]] = 1
            holds.append(held)
        both += holds[0] @ holds[1].T
    return both


def lowest_linked(linked: np.ndarray, one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each row (``one``) and column (``two``) of the matrix ``linked`` reaches."""
    none = np.iinfo(np.int64).max
    while True:
        low_two = np.minimum(two, np.where(linked, one[:, None], none).min(axis=0))
        low_one = np.minimum(one, np.where(linked, low_two[None, :], none).min(axis=1))
        if (low_one == one).all() and (low_two == two).all():
            return one, two
        one, two = low_one, low_two


def linked_within(rows: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all alike texts of the two blocks, for rows of ``paired_blocks`` with ``text``.

    Two nodes linked here can be alike through others of the blocks only.
    """

    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        block, ids = table["block"].to_numpy(), table["node"].to_numpy()
        sets = [shingles(t.as_py()) for t in table["text"]]
        one, two = (np.flatnonzero(block == k.as_py()) for k in key[1:])
        a, b = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if len(one) and len(two):
            size = np.array([len(s) for s in sets])
            both = shared_counts([sets[i] for i in one], [sets[i] for i in two])
            linked = 100 * both.astype(np.int64) >= percent * (size[one][:, None] + size[two][None, :] - both.astype(np.int64))
            a, b = np.concatenate([ids[one], ids[two]]), np.concatenate(lowest_linked(linked, ids[one], ids[two]))
        return pa.table({"a": a[a != b], "b": b[a != b]})

    return rows.groupBy("centre", "x", "y").applyInArrow(compare, "a long, b long")
