"""FM-index over a sequence of word numbers, searched for many phrases at once.

The Burrows-Wheeler transform is kept as a wavelet matrix; backward search and
locating run as numpy operations over all phrases together.
"""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order; each 0 is a separator of its own and ends every comparison."""
    breaks = symbols == 0
    n_breaks = int(breaks.sum())
    rank = symbols.astype(np.int64) + n_breaks
    rank[breaks] = np.arange(n_breaks)
    n, width = len(symbols), 1
    while True:
        following = np.zeros(n, np.int64)
        following[:n - width] = rank[width:] + 1
        key = rank * (max(n, int(rank.max())) + 2) + following
        order = np.argsort(key, kind="stable")
        key = key[order]
        new = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])])
        rank[order] = new
        if new[-1] == n - 1:
            return order
        width *= 2


class FMIndex:
    """Index of ``symbols`` (0 separates texts and must come last; words count from 1)."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        order = suffix_order(symbols)
        before = symbols[order - 1]
        self.first_row = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=n_symbols + 1))])
        self.bits = max(1, int(n_symbols).bit_length())
        self.ones, self.zeros, self.flags = [], [], []
        level = before
        for shift in range(self.bits - 1, -1, -1):
            flag = (level >> shift) & 1
            self.flags.append(flag.astype(np.int8))
            self.ones.append(np.concatenate([[0], np.cumsum(flag, dtype=np.int32)]).astype(np.int32))
            self.zeros.append(len(flag) - int(self.ones[-1][-1]))
            level = np.concatenate([level[flag == 0], level[flag == 1]])
        self.lowest = self._descend(np.arange(n_symbols + 1), np.zeros(n_symbols + 1, np.int64))
        # Besides every eighth position, the first word after a separator is sampled: walks never cross one.
        sampled = (order % SAMPLE_EVERY == 0) | (before == 0)
        self.sample_rank = np.cumsum(sampled) - 1
        self.sampled, self.samples = sampled, order[sampled]

    def _descend(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        for k in range(self.bits):
            ones = self.ones[k][row]
            row = np.where((symbol >> (self.bits - 1 - k)) & 1, self.zeros[k] + ones, row - ones)
        return row

    def _step(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """First row of the suffixes that put ``symbol`` before those above ``row``."""
        return self.first_row[symbol] + self._descend(symbol, row) - self.lowest[symbol]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row ranges of the phrases: one per line, right-aligned, padded with 0 on the left."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.sampled), np.int64)
        for column in phrases.T[::-1]:
            live = np.flatnonzero((column > 0) & (low < high))
            low[live], high[live] = self._step(column[live], low[live]), self._step(column[live], high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions of the suffixes in ``rows``, by walking back to the nearest sampled one."""
        found, steps = np.zeros(len(rows), np.int64), 0
        live, rows = np.arange(len(rows)), rows.copy()
        while len(live):
            done = self.sampled[rows]
            found[live[done]] = self.samples[self.sample_rank[rows[done]]] + steps
            live, rows = live[~done], rows[~done]
            symbol, at = np.zeros(len(rows), np.int64), rows
            for k in range(self.bits):
                flag, ones = self.flags[k][at], self.ones[k][at]
                symbol = symbol * 2 + flag
                at = np.where(flag, self.zeros[k] + ones, at - ones)
            rows = self.first_row[symbol] + at - self.lowest[symbol]
            steps += 1
        return found
