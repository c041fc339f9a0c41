"""A full-text index over a sequence of numbers: find and locate phrases without scanning the text.

The text is kept as its Burrows-Wheeler transform in a wavelet matrix, whose
bit counts answer "how often does x occur before position i".  Phrases are
searched from their last symbol back to their first, all phrases at once.
"""

from __future__ import annotations

import numpy as np


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling.  The last symbol must be unique."""
    n, step = len(text), 1
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    while True:
        key = rank * (n + 1)
        key[: n - step] += rank[step:] + 1
        order = np.argsort(key, kind="stable")
        ahead = key[order]
        rank[order] = np.concatenate([[0], np.cumsum(ahead[1:] != ahead[:-1])])
        if rank[order[-1]] == n - 1:
            return order
        step *= 2


class FmIndex:
    """Index of ``text``, whose symbols are 1 or more; every ``every``-th position is kept for locating."""

    def __init__(self, text: np.ndarray, every: int = 8) -> None:
        text = np.append(text, 0).astype(np.int64)
        order = suffix_order(text)
        self.n = len(text)
        last = text[order - 1]
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.levels = []
        for bit in range(int(text.max()).bit_length() - 1, -1, -1):
            ones = (last >> bit & 1).astype(bool)
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)]), int((~ones).sum())))
            last = np.concatenate([last[~ones], last[ones]])
        self.kept = np.where(order % every == 0, order, -1)

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before each position."""
        start = np.zeros_like(at)
        for bit, ones, zeros in self.levels:
            up = (symbol >> bit & 1).astype(bool)
            at = np.where(up, zeros + ones[at], at - ones[at])
            start = np.where(up, zeros + ones[start], start - ones[start])
        return at - start

    def symbols(self, at: np.ndarray) -> np.ndarray:
        """The transform's symbols at the positions."""
        out = np.zeros_like(at)
        for bit, ones, zeros in self.levels:
            up = ones[at + 1] > ones[at]
            out |= up.astype(np.int64) << bit
            at = np.where(up, zeros + ones[at], at - ones[at])
        return out

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row of ``phrases``, the range of sorted suffixes that begin with it."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.n, np.int64)
        for symbol in phrases.T[::-1]:
            known = symbol < len(self.before) - 1
            safe = np.where(known, symbol, 0)
            low = np.where(known, self.before[safe] + self.rank(safe, low), 0)
            high = np.where(known, self.before[safe] + self.rank(safe, high), 0)
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of sorted suffixes: step back until one whose position is kept."""
        out, steps = np.full(len(rows), -1, np.int64), 0
        left, rows = np.arange(len(rows)), rows.copy()
        while len(left):
            found = self.kept[rows]
            hit = found >= 0
            out[left[hit]] = found[hit] + steps
            left, rows = left[~hit], rows[~hit]
            symbol = self.symbols(rows)
            rows = self.before[symbol] + self.rank(symbol, rows)
            steps += 1
        return out
