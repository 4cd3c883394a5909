"""Byte-pair merging of many short symbol sequences at once, as ragged numpy arrays."""

from __future__ import annotations

import numpy as np

NEVER = np.iinfo(np.int64).max


class PairTable:
    """Looks up the rank and the merged symbol of symbol pairs, for whole arrays of pairs."""

    def __init__(self, left: np.ndarray, right: np.ndarray, rank: np.ndarray, merged: np.ndarray, symbols: int):
        self.symbols = symbols
        keys = left.astype(np.int64) * symbols + right
        self.shift = np.uint64(64 - max(1, len(keys) * 4 - 1).bit_length())
        slots = self._slots(keys)
        # One pair per slot, the last entry standing for no pair; pairs that lose their slot are kept in order.
        self.entry = np.full(2 ** (64 - int(self.shift)), len(keys), np.int32)
        self.entry[slots] = np.arange(len(keys))
        lost = np.flatnonzero(self.entry[slots] != np.arange(len(keys)))
        self.lost = lost[np.argsort(keys[lost])]
        self.lost_keys = keys[self.lost]
        self.crowded = np.zeros(len(self.entry), bool)
        self.crowded[slots[lost]] = True
        self.keys = np.r_[keys, -2]
        self.ranks = np.r_[rank.astype(np.int64), NEVER]
        self.merged = np.r_[merged.astype(np.int64), -1]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).view(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranks of the pairs (NEVER if they don't merge) and the symbols they merge to."""
        keys = np.where((left < 0) | (right < 0), -1, left * self.symbols + right)
        slots = self._slots(keys)
        at = self.entry[slots]
        missed = self.keys[at] != keys
        at[missed] = len(self.keys) - 1
        if len(self.lost) and len(again := np.flatnonzero(missed & self.crowded[slots])):
            place = np.minimum(np.searchsorted(self.lost_keys, keys[again]), len(self.lost) - 1)
            hit = self.lost_keys[place] == keys[again]
            at[again[hit]] = self.lost[place[hit]]
        return self.ranks[at], self.merged[at]


def merge_rows(symbols: np.ndarray, lengths: np.ndarray, table: PairTable) -> tuple[np.ndarray, np.ndarray]:
    """Merge every sequence to the end: in each step, each sequence merges its lowest-rank pair.

    ``symbols`` holds the sequences one after another, ``lengths`` their lengths; negative symbols
    never merge.  Equal ranks merge from the left.  Where one step merges several places of a
    sequence, no new pair may have a rank as low as theirs; else only the leftmost is merged, so the
    result is that of merging one pair at a time.  Returns the final symbols and lengths.
    """
    lengths = lengths.astype(np.int64)
    out = np.zeros(len(lengths), np.int64)
    done: list[tuple[np.ndarray, np.ndarray]] = []
    symbols, row = symbols.astype(np.int64), np.repeat(np.arange(len(lengths)), lengths)

    def pair_ranks(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        after = np.minimum(at + 1, len(symbols) - 1)
        ranks, merged = table.find(symbols[at], symbols[after])
        apart = (row[at] != row[after]) | (at == after)
        return np.where(apart, NEVER, ranks), merged

    ranks, merged = pair_ranks(np.arange(len(symbols)))
    while len(symbols):
        starts = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
        lowest = np.minimum.reduceat(ranks, starts)
        sizes = np.diff(np.r_[starts, len(row)])
        finished = lowest == NEVER
        if finished.any():
            over = np.repeat(finished, sizes)
            out[row[starts[finished]]] = sizes[finished]
            done.append((row[over], symbols[over]))
            symbols, row, ranks, merged = symbols[~over], row[~over], ranks[~over], merged[~over]
            continue
        here = ranks == np.repeat(lowest, sizes)
        at = np.flatnonzero(here)
        # Of overlapping places, every other one counting from the left can merge.
        first = np.r_[True, (np.diff(at) > 1) | (row[at[1:]] != row[at[:-1]])]
        run = np.maximum.accumulate(np.where(first, np.arange(len(at)), 0))
        at = at[(np.arange(len(at)) - run) % 2 == 0]
        if len(at) > len(starts):
            at = _safe(at, symbols, row, ranks, merged, table)
        symbols[at] = merged[at]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        new = np.cumsum(keep) - 1
        at = new[at]
        symbols, row, ranks, merged = symbols[keep], row[keep], ranks[keep], merged[keep]
        touched = np.r_[at, np.maximum(at - 1, 0)]
        ranks[touched], merged[touched] = pair_ranks(touched)
    if not done:
        return symbols, out
    order = np.argsort(np.concatenate([r for r, _ in done]), kind="stable")
    return np.concatenate([s for _, s in done])[order], out


def _safe(at, symbols, row, ranks, merged, table) -> np.ndarray:
    """Of the places to merge, all in sequences where no new pair would come first, else the leftmost."""
    new = symbols.copy()
    new[at] = merged[at]
    after, before = at + 2, at - 1
    chosen = np.zeros(len(symbols) + 2, bool)
    chosen[at] = True
    # The symbol before a merged place may itself be the dropped half of another merged place.
    before = np.where((at > 1) & chosen[np.maximum(at - 2, 0)], at - 2, before)
    fits = (after < len(symbols)) & (row[np.minimum(after, len(row) - 1)] == row[at])
    right, _ = table.find(new[at], new[np.minimum(after, len(new) - 1)])
    left, _ = table.find(new[np.maximum(before, 0)], new[at])
    bad = (fits & (right <= ranks[at])) | ((before >= 0) & (row[np.maximum(before, 0)] == row[at]) & (left <= ranks[at]))
    if not bad.any():
        return at
    leftmost = np.r_[True, row[at[1:]] != row[at[:-1]]]
    return at[leftmost | ~np.isin(row[at], row[at[bad]])]
