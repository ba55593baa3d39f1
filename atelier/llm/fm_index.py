"""A full-text index over sequences of small integers: suffix order, Burrows-Wheeler transform, wavelet ranks."""

from __future__ import annotations

import numpy as np


def suffix_order(seq: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes in sorted order, by prefix doubling. ``seq`` must end with a unique smallest symbol."""
    n, h = len(seq), 1
    rank = np.unique(seq, return_inverse=True)[1].astype(np.int64)
    while True:
        after = np.zeros(n, np.int64)
        after[: n - h] = rank[h:] + 1
        order = np.argsort(rank * (n + 1) + after, kind="stable")
        pair = rank[order] * (n + 1) + after[order]
        rank[order] = np.concatenate([[0], np.cumsum(pair[1:] != pair[:-1])])
        if rank[order[-1]] == n - 1:
            return order
        h *= 2


class WaveletRanks:
    """How often a symbol occurs before a position: one row of bit counts per binary digit of the symbols."""

    def __init__(self, seq: np.ndarray, n_symbols: int):
        self.bits = max(1, int(n_symbols - 1).bit_length())
        self.ones = np.zeros((self.bits, len(seq) + 1), np.int32)
        for level in range(self.bits):
            bit = (seq >> (self.bits - 1 - level)) & 1
            np.cumsum(bit, out=self.ones[level, 1:])
            seq = np.concatenate([seq[bit == 0], seq[bit == 1]])
        self.zeros = len(seq) - self.ones[:, -1]

    def rank(self, symbol: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Occurrences of each symbol in the first ``before`` places (both arrays)."""
        low, high = np.zeros_like(before), before
        for level in range(self.bits):
            bit = (symbol >> (self.bits - 1 - level)) & 1
            a, b = self.ones[level, low], self.ones[level, high]
            low = np.where(bit, self.zeros[level] + a, low - a)
            high = np.where(bit, self.zeros[level] + b, high - b)
        return high - low


class FMIndex:
    """Counts and finds phrases in ``seq`` (symbols from 1; 0 separates) without scanning it."""

    def __init__(self, seq: np.ndarray, n_symbols: int, sample: int = 8):
        seq = np.concatenate([seq + 1, [0]])  # the end is the one smallest symbol
        order = suffix_order(seq)
        self.last = seq[order - 1]
        self.ranks = WaveletRanks(self.last, n_symbols + 1)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(seq, minlength=n_symbols + 1))])
        self.marked = order % sample == 0
        self.places = np.where(self.marked, order, -1)[self.marked]
        self.mark_rank = np.cumsum(self.marked) - 1

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges of all phrases at once; ``phrases`` is padded on the right."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.last), np.int64)
        for step in range(int(lengths.max(initial=0))):
            at = lengths - 1 - step
            on = np.flatnonzero((at >= 0) & (low < high))
            symbol = phrases[on, at[on]] + 1
            start = self.first[symbol]
            low[on] = start + self.ranks.rank(symbol, low[on])
            high[on] = start + self.ranks.rank(symbol, high[on])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions in the sequence of suffix rows: step back until a sampled one."""
        rows, steps, out = rows.copy(), np.zeros(len(rows), np.int64), np.empty(len(rows), np.int64)
        open_ = np.arange(len(rows))
        while len(open_):
            done = self.marked[rows[open_]]
            found = open_[done]
            out[found] = self.places[self.mark_rank[rows[found]]] + steps[found]
            open_ = open_[~done]
            symbol = self.last[rows[open_]]
            rows[open_] = self.first[symbol] + self.ranks.rank(symbol, rows[open_])
            steps[open_] += 1
        return out
