"""A trie over sequences of small integers in two arrays.

The children of a node stand at ``base[node] + symbol``, and ``check`` at a cell
names the node that the cell belongs to, so one addition and one comparison make
a step.  Nodes of several children are placed where all of them fit; nodes of one
child fill the gaps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

ROOT = 0

# Gaps tried for a node of several children before it is placed behind all others.
_TRIES = 64


class DoubleArrayTrie:
    """The trie of sorted sequences: ``symbols`` of all end to end, and the ``lengths`` of each."""

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray):
        self.symbols, self.lengths = symbols, lengths
        self.starts = np.cumsum(lengths) - lengths
        self.base = np.zeros(len(symbols) + 2, np.int64)
        self.check = np.full(len(symbols) + 2, -1, np.int64)
        self.check[ROOT] = ROOT
        self.end = 1  # behind the last cell in use
        self.gap = 1  # no cell before it is free
        self._pack()

    def _room(self, cells: int) -> None:
        while len(self.check) < cells:
            self.base = np.append(self.base, np.zeros(len(self.base), np.int64))
            self.check = np.append(self.check, np.full(len(self.check), -1, np.int64))

    def _free(self, count: int) -> np.ndarray:
        """``count`` free cells: gaps first, then cells behind all others."""
        reach = min(self.end, self.gap + 2 * count + _TRIES)
        gaps = self.gap + np.flatnonzero(self.check[self.gap : reach] < 0)[:count]
        self.gap = int(gaps[-1]) + 1 if len(gaps) == count else reach
        return np.append(gaps, np.arange(self.end, self.end + count - len(gaps)))

    def _fit(self, symbols: np.ndarray) -> int:
        """A base at which the cells of all ``symbols`` are free."""
        reach = min(self.end, self.gap + 16 * _TRIES)
        first = np.append(self.gap + np.flatnonzero(self.check[self.gap : reach] < 0)[:_TRIES], self.end)
        self._room(int(self.end + symbols.max() - symbols.min()) + 1)
        for base in (first - symbols.min()).tolist():
            if (self.check[base + symbols] < 0).all():
                return base
        raise AssertionError("cells behind all others are free")

    def _take(self, parents: np.ndarray, cells: np.ndarray) -> None:
        self._room(int(cells.max()) + 1)
        self.check[cells] = parents
        self.end = max(self.end, int(cells.max()) + 1)

    def _pack(self) -> None:
        """Place the nodes of each depth; equal beginnings stand side by side, as the sequences are sorted."""
        at, active, depth = np.zeros(len(self.lengths), np.int64), np.flatnonzero(self.lengths > 0), 0
        while len(active):
            parent, symbol = at[active], self.symbols[self.starts[active] + depth]
            new = np.append(True, (parent[1:] != parent[:-1]) | (symbol[1:] != symbol[:-1]))
            parents, symbols = parent[new], symbol[new]
            cuts = np.flatnonzero(np.append(True, parents[1:] != parents[:-1]))
            counts = np.diff(np.append(cuts, len(parents)))
            for start, count in zip(cuts[counts > 1].tolist(), counts[counts > 1].tolist(), strict=True):
                siblings = symbols[start : start + count]
                base = self._fit(siblings)
                self.base[parents[start]] = base
                self._take(parents[start : start + count], base + siblings)
            single = cuts[counts == 1]
            if len(single):
                cells = self._free(len(single))
                self.base[parents[single]] = cells - symbols[single]
                self._take(parents[single], cells)
            at[active] = self.base[parent] + symbol
            depth += 1
            active = active[self.lengths[active] > depth]

    def walk(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Follow all sequences at once: for each depth from 1, those that reach it and the nodes they come to."""
        at, active, depth = np.zeros(len(self.lengths), np.int64), np.flatnonzero(self.lengths > 0), 0
        while len(active):
            cells = self.base[at[active]] + self.symbols[self.starts[active] + depth]
            if (self.check[cells] != at[active]).any():
                raise ValueError("a sequence is not in the trie")
            at[active] = cells
            yield active, cells
            depth += 1
            active = active[self.lengths[active] > depth]
