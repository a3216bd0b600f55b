"""Full-text index of word sequences: a Burrows-Wheeler transform in a wavelet tree."""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8


def sorted_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Suffix positions in order. Zeros end a run and are ordered by position,
    so suffixes are told apart within their run, by prefix doubling."""
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    key = symbols[order]
    heads = np.ones(n, bool)
    heads[1:] = (key[1:] != key[:-1]) | (key[1:] == 0)
    places = np.arange(n)
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(heads, places, 0))
    ahead = 1
    while True:
        tied = ~heads
        tied[:-1] |= ~heads[1:]
        places = places[tied]
        if not len(places):
            return order
        suffixes = order[places]
        key = rank[suffixes] * n + rank[np.minimum(suffixes + ahead, n - 1)]
        by = np.argsort(key, kind="stable")
        suffixes, key = suffixes[by], key[by]
        order[places] = suffixes
        heads = np.ones(len(places), bool)
        heads[1:] = key[1:] != key[:-1]
        rank[suffixes] = np.maximum.accumulate(np.where(heads, places, 0))
        ahead *= 2


class FMIndex:
    """Backward search over runs of positive symbols, each run ended by a 0."""

    def __init__(self, symbols: np.ndarray):
        order = sorted_suffixes(symbols)
        self.size = len(symbols)
        self.last = np.where(order > 0, symbols[order - 1], 0)
        top = int(symbols.max(initial=0)) + 1
        self.before = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=top))])
        # A walk back never leaves its run: the run's first suffix is sampled.
        self.sampled = (order % SAMPLE_EVERY == 0) | (self.last == 0)
        self.sample_row = np.cumsum(self.sampled) - 1
        self.samples = order[self.sampled]
        self.levels = []
        rest = self.last
        for bit in reversed(range(max(1, top.bit_length()))):
            ones = (rest >> bit) & 1
            counts = np.concatenate([[0], np.cumsum(ones)]).astype(np.int32)
            zeros = self.size - int(counts[-1])
            self.levels.append((bit, counts, zeros))
            rest = np.concatenate([rest[ones == 0], rest[ones == 1]])

    def rank(self, symbols: np.ndarray, *rows: np.ndarray) -> list[np.ndarray]:
        """How often each symbol occurs in the transform before each of the rows."""
        at = [np.zeros(len(symbols), np.int64), *rows]
        for bit, counts, zeros in self.levels:
            one = (symbols >> bit) & 1 == 1
            at = [np.where(one, zeros + counts[x], x - counts[x]) for x in at]
        return [x - at[0] for x in at[1:]]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index and text position of every occurrence of the phrases, whose
        symbols are right-aligned in the rows of a matrix."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        alive = np.arange(len(phrases))
        for step in range(1, phrases.shape[1] + 1):
            going = alive[lengths[alive] >= step]
            symbols = phrases[going, -step]
            known = symbols < len(self.before) - 1
            high[going[~known]] = low[going[~known]]
            going, symbols = going[known], symbols[known]
            first, end = self.rank(symbols, low[going], high[going])
            low[going], high[going] = self.before[symbols] + first, self.before[symbols] + end
            alive = alive[high[alive] > low[alive]]
        counts = (high - low)[alive]
        found = np.repeat(alive, counts)
        rows = np.repeat(low[alive] - np.cumsum(counts) + counts, counts) + np.arange(len(found))
        return found, self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes, walking back to the nearest sampled one."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        walking = np.flatnonzero(~self.sampled[rows])
        while len(walking):
            symbols = self.last[rows[walking]]
            rows[walking] = self.before[symbols] + self.rank(symbols, rows[walking])[0]
            steps[walking] += 1
            walking = walking[~self.sampled[rows[walking]]]
        return self.samples[self.sample_row[rows]] + steps
