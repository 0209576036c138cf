"""Simple-8b coding of token ids in numpy: a varying count of ids in each 64-bit word.

The upper 4 bits of a word are its selector, the lower 60 hold ``count`` ids
of ``width`` bits, first id lowest.  Ids are coded in blocks of ``BLOCK`` ids
that start on a word of their own; the offsets of those words let a reader
decode all blocks at once, or only the blocks that it needs.
"""

from __future__ import annotations

import numpy as np

BLOCK = 256

#: Selector n packs LAYOUT[n] = (count, width).  The last is the escape for a rare wide id.
LAYOUT = [(60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60)]
_COUNTS = np.array([c for c, _ in LAYOUT])
_LIMITS = np.array([1 << w for _, w in LAYOUT], np.uint64)


def encode(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words of ``ids`` (below 2**60), and the offset of the first word of each block."""
    if not len(ids):
        return np.zeros(0, np.uint64), np.zeros(0, np.uint32)
    blocks = -(-len(ids) // BLOCK)
    # Every block is followed by zeros, so that its last word can be filled up.
    row = BLOCK + max(_COUNTS)
    padded = np.zeros((blocks, row), np.uint64)
    filled = np.zeros(blocks * BLOCK, np.uint64)
    filled[: len(ids)] = ids
    padded[:, :BLOCK] = filled.reshape(blocks, BLOCK)
    # need[i]: narrowest layout (by position in LAYOUT) that holds the id at i.
    need = np.searchsorted(_LIMITS, padded.ravel(), side="right").astype(np.uint8).reshape(blocks, row)
    selector = _widest_run(need)

    at = np.zeros(blocks, np.int64)
    rows = np.arange(blocks)
    picked, starts = [], []
    while (open_ := at < BLOCK).any():
        chosen = selector[rows, np.minimum(at, BLOCK - 1)]
        picked.append(np.where(open_, chosen, 255))
        starts.append(at)
        at = np.where(open_, at + _COUNTS[chosen], at)
    picked, starts = np.stack(picked, 1), np.stack(starts, 1)
    used = picked != 255
    first = (starts + rows[:, None] * row)[used]
    picked = picked[used].astype(np.uint64)

    flat = padded.ravel()
    words = picked << np.uint64(60)
    for s, (count, width) in enumerate(LAYOUT):
        mine = np.flatnonzero(picked == s)
        for k in range(count if len(mine) else 0):
            words[mine] |= flat[first[mine] + k] << np.uint64(k * width)
    lengths = used.sum(1)
    return words, (np.cumsum(lengths) - lengths).astype(np.uint32)


def _widest_run(need: np.ndarray) -> np.ndarray:
    """For each position, the selector that packs most ids from there on."""
    runs = {1: need}
    best = np.full((need.shape[0], BLOCK), len(LAYOUT) - 1, np.uint8)
    for s in range(len(LAYOUT) - 2, -1, -1):
        count = LAYOUT[s][0]
        half = 1
        while half * 2 <= count:
            if half * 2 not in runs:
                runs[half * 2] = np.maximum(runs[half][:, :-half], runs[half][:, half:])
            half *= 2
        most = np.maximum(runs[half][:, :BLOCK], runs[half][:, count - half : count - half + BLOCK])
        best[most <= s] = s
    return best


def decode(words: np.ndarray, offsets: np.ndarray, n_ids: int) -> np.ndarray:
    """The ``n_ids`` ids of all blocks, decoded together."""
    if not n_ids:
        return np.zeros(0, np.uint32)
    selector = (words >> np.uint64(60)).astype(np.int64)
    counts = _COUNTS[selector]
    before = np.cumsum(counts) - counts
    lengths = np.diff(np.append(offsets, len(words)).astype(np.int64))
    block = np.repeat(np.arange(len(offsets)), lengths)
    row = BLOCK + max(_COUNTS)
    first = before - before[offsets.astype(np.int64)][block] + block * row
    out = np.zeros(len(offsets) * row, np.uint64)
    for s, (count, width) in enumerate(LAYOUT):
        mine = np.flatnonzero(selector == s)
        for k in range(count if len(mine) else 0):
            out[first[mine] + k] = (words[mine] >> np.uint64(k * width)) & np.uint64((1 << width) - 1)
    return out.reshape(-1, row)[:, :BLOCK].ravel()[:n_ids].astype(np.uint64 if (selector == len(LAYOUT) - 1).any() else np.uint32)
