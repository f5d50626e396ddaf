"""An FM-index over word ids: suffix order, wavelet ranks and sampled positions."""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Rank and access over a sequence of small integers, one bit plane per level."""

    def __init__(self, symbols: np.ndarray, bits: int) -> None:
        self.shifts = range(bits - 1, -1, -1)
        self.ones: list[np.ndarray] = []
        for shift in self.shifts:
            bit = (symbols >> shift) & 1
            ones = np.zeros(len(symbols) + 1, np.int32)
            np.cumsum(bit, out=ones[1:])
            self.ones.append(ones)
            symbols = np.concatenate([symbols[bit == 0], symbols[bit == 1]])

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol stands before the position ``end``."""
        first = np.zeros_like(end)
        for shift, ones in zip(self.shifts, self.ones, strict=True):
            high, zeros = (symbol >> shift) & 1 == 1, len(ones) - 1 - ones[-1]
            first = np.where(high, zeros + ones[first], first - ones[first])
            end = np.where(high, zeros + ones[end], end - ones[end])
        return end - first

    def access(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbol at each position, and how often it stands before it."""
        first, symbol = np.zeros_like(at), np.zeros_like(at)
        for ones in self.ones:
            high, zeros = ones[at + 1] > ones[at], len(ones) - 1 - ones[-1]
            first = np.where(high, zeros + ones[first], first - ones[first])
            at = np.where(high, zeros + ones[at], at - ones[at])
            symbol = symbol * 2 + high
        return symbol, at - first


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by prefix doubling.

    A 0 is a break: breaks sort before words, by position, and end the comparison.
    """
    n = len(symbols)
    breaks = symbols == 0
    rank = np.where(breaks, np.cumsum(breaks) - 1, symbols.astype(np.int64) + int(breaks.sum()))
    step = 0
    while True:
        key = rank
        if step:
            after = np.zeros(n, np.int64)
            after[: n - step] = rank[step:]
            key = rank * n + after
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        if n == 0 or rank[order[-1]] == n - 1:
            return order
        step = step * 2 or 1


class FMIndex:
    """Finds phrases in a text of word ids (1 and up); the text ends with a 0, a break."""

    def __init__(self, symbols: np.ndarray, sample_every: int = 16) -> None:
        order = suffix_order(symbols)
        before = symbols[order - 1]
        self.size = len(symbols)
        self.less = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        self.ranks = WaveletMatrix(before, max(1, int(symbols.max()).bit_length()))
        sampled = (order % sample_every == 0) | (before == 0)
        self.samples_before = np.concatenate([[0], np.cumsum(sampled)])
        self.samples = order[sampled]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backward search of phrases of one length (a row each): first and end row of each match."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self.size, np.int64)
        alive = np.flatnonzero((phrases < len(self.less) - 1).all(axis=1))
        high[np.setdiff1d(np.arange(len(phrases)), alive)] = 0
        for column in phrases.T[::-1]:
            word = column[alive]
            low[alive] = self.less[word] + self.ranks.rank(word, low[alive])
            high[alive] = self.less[word] + self.ranks.rank(word, high[alive])
            alive = alive[high[alive] > low[alive]]
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text position of each row, by walking back to the nearest sampled position."""
        found = np.empty(len(rows), np.int64)
        waiting, steps = np.arange(len(rows)), 0
        while len(waiting):
            at = self.samples_before[rows]
            hit = self.samples_before[rows + 1] > at
            found[waiting[hit]] = self.samples[at[hit]] + steps
            waiting, rows = waiting[~hit], rows[~hit]
            symbol, rank = self.ranks.access(rows)
            rows = self.less[symbol] + rank
            steps += 1
        return found
