"""A full-text index over integer sequences: search phrases without scanning.

The suffixes of a text, sorted, put the places of any phrase side by side.
``FmIndex`` keeps only the symbol before each suffix, in a wavelet tree, and
the positions of every ``SAMPLE``-th place of the text.  A phrase is searched
from its last symbol to its first, two rank queries a symbol; an occurrence is
located by stepping left through the text until a sampled place.  All phrases
of a length are searched at the same time with numpy.
"""

from __future__ import annotations

import numpy as np

SAMPLE = 8


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``text`` in order, by doubling the
    compared length until all differ.  The last symbol must be unique and the
    smallest."""
    n = len(text)
    order = np.argsort(text, kind="stable")
    step = 1
    rank = np.zeros(n, np.int64)
    rank[order] = np.concatenate([[0], np.cumsum(np.diff(text[order]) != 0)])
    while rank[order[-1]] < n - 1:
        after = np.zeros(n, np.int64)
        after[:n - step] = rank[step:] + 1
        pair = rank * (n + 1) + after
        order = np.argsort(pair, kind="stable")
        rank[order] = np.concatenate([[0], np.cumsum(np.diff(pair[order]) != 0)])
        step *= 2
    return order


class WaveletTree:
    """Counts a symbol before a position with one lookup for each of its bits."""

    def __init__(self, symbols: np.ndarray, largest: int):
        self.bits = max(1, int(largest).bit_length())
        self.ones, self.zeros = [], []
        for bit in range(self.bits - 1, -1, -1):
            set_ = (symbols >> bit) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(set_)]).astype(np.int32))
            self.zeros.append(len(symbols) - int(set_.sum()))
            symbols = np.concatenate([symbols[set_ == 0], symbols[set_ == 1]])

    def rank(self, symbol: np.ndarray, before: np.ndarray) -> np.ndarray:
        """How often each ``symbol`` stands in the first ``before`` places."""
        low, high = np.zeros_like(before), before
        for level, (ones, zeros) in enumerate(zip(self.ones, self.zeros, strict=True)):
            bit = (symbol >> (self.bits - 1 - level)) & 1
            low = np.where(bit, zeros + ones[low], low - ones[low])
            high = np.where(bit, zeros + ones[high], high - ones[high])
        return high - low

    def symbol(self, at: np.ndarray) -> np.ndarray:
        """The symbols at the given places."""
        out = np.zeros_like(at)
        for ones, zeros in zip(self.ones, self.zeros, strict=True):
            bit = ones[at + 1] - ones[at]
            out = (out << 1) | bit
            at = np.where(bit, zeros + ones[at], at - ones[at])
        return out


class FmIndex:
    """An index of ``text``, whose symbols are 1 or more."""

    def __init__(self, text: np.ndarray):
        text = np.concatenate([text, [0]]).astype(np.int64)
        order = suffix_order(text)
        before = text[order - 1]
        self.tree = WaveletTree(before, int(text.max()))
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text))]).astype(np.int64)
        self.sampled = order % SAMPLE == 0
        self.sample_rank = np.concatenate([[0], np.cumsum(self.sampled)])
        self.samples = order[self.sampled]
        self.size = len(text)

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For a table of equally long phrases, the places of each among the
        sorted suffixes: from, up to."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self.size, np.int64)
        for k in range(phrases.shape[1] - 1, -1, -1):
            symbol = phrases[:, k]
            known = symbol < len(self.smaller) - 1
            use = np.where(known, symbol, 0)
            low, high = (np.where(known, self.smaller[use] + self.tree.rank(use, x), 0) for x in (low, high))
        return low, np.maximum(low, high)

    def locate(self, places: np.ndarray) -> np.ndarray:
        """Positions in the text of the given places among the suffixes."""
        at, steps = places.copy(), np.zeros(len(places), np.int64)
        walking = np.flatnonzero(~self.sampled[at])
        while len(walking):
            symbol = self.tree.symbol(at[walking])
            at[walking] = self.smaller[symbol] + self.tree.rank(symbol, at[walking])
            steps[walking] += 1
            walking = walking[~self.sampled[at[walking]]]
        return self.samples[self.sample_rank[at]] + steps
