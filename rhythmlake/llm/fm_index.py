"""A full-text index over word ids: suffix order, wavelet ranks, backward search."""

from __future__ import annotations

import numpy as np

#: Every so many positions of the sequence one is stored for locating matches.
SAMPLE_EVERY = 16


class Bits:
    """A bit vector that counts the ones before any position."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(np.concatenate([bits, np.zeros(64 - len(bits) % 64, bool)]), bitorder="little")
        self.words = packed.view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) != 0

    def ones(self, at: np.ndarray) -> np.ndarray:
        below = self.words[at >> 6] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
        return self.before[at >> 6] + np.bitwise_count(below)


class Wavelet:
    """Ranks of symbols in a sequence, one bit vector for each bit of a symbol."""

    def __init__(self, symbols: np.ndarray, n_symbols: int) -> None:
        self.levels = []
        for shift in range(max(1, int(n_symbols - 1).bit_length()) - 1, -1, -1):
            ones = (symbols >> shift) & 1 != 0
            self.levels.append((shift, Bits(ones), int(len(symbols) - ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its position."""
        start = np.zeros_like(at)
        for shift, bits, zeros in self.levels:
            one = (symbols >> shift) & 1 != 0
            low, high = bits.ones(start), bits.ones(at)
            start, at = np.where(one, zeros + low, start - low), np.where(one, zeros + high, at - high)
        return at - start

    def access(self, at: np.ndarray) -> np.ndarray:
        """The symbols at positions."""
        out = np.zeros_like(at)
        for shift, bits, zeros in self.levels:
            one, ones = bits[at], bits.ones(at)
            out |= one.astype(out.dtype) << shift
            at = np.where(one, zeros + ones, at - ones)
        return out


def suffix_order(sequence: np.ndarray) -> np.ndarray:
    """Positions in the order of their suffixes, by doubling the compared length.

    Symbol 0 is a break. Breaks sort by position, so no comparison goes past one.
    """
    n = len(sequence)
    breaks = sequence == 0
    rank = np.where(breaks, np.cumsum(breaks), sequence.astype(np.int64) + int(breaks.sum()))
    length = 1
    while True:
        after = np.zeros(n, np.int64)
        after[:-length or None] = rank[length:]
        after[breaks] = 0
        key = rank * (int(rank.max(initial=0)) + 1) + after
        order = np.argsort(key, kind="stable")
        key = key[order]
        new = np.concatenate([[True], key[1:] != key[:-1]]) if n else np.zeros(0, bool)
        rank[order] = np.cumsum(new)
        if new.all():
            return order
        length *= 2


class FMIndex:
    """Finds phrases in a sequence of symbols 1 to ``n_symbols`` with 0 as a break.

    The sequence must begin and end with a break; phrases hold none.
    """

    def __init__(self, sequence: np.ndarray, n_symbols: int) -> None:
        order = suffix_order(sequence)
        self.wavelet = Wavelet(sequence[order - 1].astype(np.int64), n_symbols + 1)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(sequence, minlength=n_symbols + 1))])
        # A walk to the left ends at the latest where a stretch between breaks begins.
        kept = (order % SAMPLE_EVERY == 0) | (sequence[order - 1] == 0)
        self.sampled, self.positions = Bits(kept), order[kept]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that begin with each phrase; rows are padded at the end."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self.first[-1])
        for i in range(phrases.shape[1] - 1, -1, -1):
            live = np.flatnonzero((i < lengths) & (low < high))
            symbol = phrases[live, i]
            low[live] = self.first[symbol] + self.wavelet.rank(symbol, low[live])
            high[live] = self.first[symbol] + self.wavelet.rank(symbol, high[live])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The sequence positions of suffixes, walking left to the next stored one."""
        out, steps, live, at = np.empty(len(rows), np.int64), 0, np.arange(len(rows)), rows
        while len(live):
            stored = self.sampled[at]
            out[live[stored]] = self.positions[self.sampled.ones(at[stored])] + steps
            live, at = live[~stored], at[~stored]
            symbol = self.wavelet.access(at)
            at = self.first[symbol] + self.wavelet.rank(symbol, at)
            steps += 1
        return out
