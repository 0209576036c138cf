"""Minimal acyclic transducers from sorted terms to their places in the order.

Terms share their beginnings and their ends, so a large vocabulary takes few
edges. Each edge holds how many terms come before those that lead through it;
their sum along a term is its place.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

_EDGE = np.dtype([("key", "<i8"), ("target", "<i4"), ("before", "<i4")])


class Builder:
    """Takes terms (not empty) in ascending order of their bytes, each once."""

    def __init__(self) -> None:
        self.states: dict[tuple, int] = {}
        self.sizes: list[int] = []
        self.edges: list[tuple[int, int, int]] = []
        self.last = b""
        # For each open state, from the root on: whether a term ends there, and its edges (byte, target).
        self.path: list[list] = [[False, []]]

    def add(self, term: bytes) -> None:
        common, most = 0, min(len(term), len(self.last))
        while common < most and term[common] == self.last[common]:
            common += 1
        self._close(common)
        self.path.extend([False, []] for _ in term[common:])
        self.path[-1][0] = True
        self.last = term

    def _close(self, depth: int) -> None:
        """No later term passes through states below ``depth``: share those that equal earlier ones."""
        while len(self.path) > depth + 1:
            state = self._shared(*self.path.pop())
            self.path[-1][1].append((self.last[len(self.path) - 1], state))

    def _shared(self, final: bool, edges: list[tuple[int, int]]) -> int:
        look = (final, *edges)
        found = self.states.get(look)
        if found is None:
            found = self.states[look] = len(self.sizes)
            before = int(final)
            for byte, target in edges:
                self.edges.append(((found << 8) | byte, target, before))
                before += self.sizes[target]
            self.sizes.append(before)
        return found

    def finish(self) -> bytes:
        """The transducer as bytes, for ``Transducer``."""
        self._close(0)
        root = self._shared(*self.path[0])
        final = np.zeros(len(self.sizes), np.uint8)
        final[[state for look, state in self.states.items() if look[0]]] = 1
        edges = np.array(self.edges, _EDGE)
        edges.sort(order="key")
        return np.array([root, len(final)], "<i8").tobytes() + final.tobytes() + edges.tobytes()


class Transducer:
    """Looks up many terms at once."""

    def __init__(self, data: bytes):
        self.root, states = (int(n) for n in np.frombuffer(data, "<i8", 2))
        self.final = np.frombuffer(data, np.uint8, states, 16)
        edges = np.frombuffer(data, _EDGE, -1, 16 + states)
        self.keys, self.targets, self.before = (np.ascontiguousarray(edges[name]) for name in _EDGE.names)

    def places(self, terms: Iterable[bytes]) -> np.ndarray:
        """The place of each term among those of the transducer, or -1."""
        terms = list(terms)
        place, state = np.zeros(len(terms), np.int64), np.full(len(terms), self.root)
        length = np.array([len(t) for t in terms], np.int64)
        start, data = np.cumsum(length) - length, np.frombuffer(b"".join(terms), np.uint8)
        going, at = np.flatnonzero(length > 0), 0
        while len(going) and len(self.keys):
            wanted = (state[going] << 8) | data[start[going] + at]
            edge = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            known = self.keys[edge] == wanted
            state[going[~known]] = -1
            going, edge = going[known], edge[known]
            place[going] += self.before[edge]
            state[going] = self.targets[edge]
            at += 1
            going = going[length[going] > at]
        if not len(self.keys):
            state[length > 0] = -1
        return np.where((state >= 0) & (self.final[state] == 1), place, -1)
