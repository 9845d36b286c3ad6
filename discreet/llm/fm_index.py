"""A compressed full-text index over word sequences, searched backwards.

The Burrows-Wheeler transform of a sequence is kept as a wavelet matrix: one
packed bit vector per bit of the word numbers, with a running count for every
64 bits.  A backward search extends matches by one word to the left; here all
streamed windows are searched side by side.
"""

from __future__ import annotations

import numpy as np

from discreet.llm.suffix_array import suffix_array


class FMIndex:
    """Index of a sequence of word numbers from 1 up; a 0 is added as its end."""

    def __init__(self, words: np.ndarray):
        words = np.append(words, 0)
        self.size = len(words)
        order = suffix_array(words)
        last = words[order - 1]  # the word before each suffix; before the first stands the end
        self.starts = np.r_[0, np.cumsum(np.bincount(words, minlength=1))]
        self.levels = []
        for bit in reversed(range(max(1, int(words.max(initial=0)).bit_length()))):
            ones = (last >> bit) & 1 == 1
            packed = np.packbits(ones, bitorder="little")
            packed = np.concatenate([packed, np.zeros(16 - len(packed) % 8, np.uint8)]).view("<u8")
            counts = np.r_[0, np.cumsum(np.bitwise_count(packed))].astype(np.int32)
            zeros = int(len(last) - ones.sum())
            self.levels.append((bit, packed, counts, zeros))
            last = np.concatenate([last[~ones], last[ones]])

        # Places of each word's first copy after all levels, so that a walk gives its rank.
        every = np.arange(len(self.starts) - 1)
        self.shift = self.starts[:-1] - self.walk(every, np.zeros(len(every), np.int64))

    def walk(self, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Follow places in the transform down the levels along each word's bits."""
        for bit, packed, counts, zeros in self.levels:
            block = at >> 6
            mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            ones = counts[block] + np.bitwise_count(packed[block] & mask)
            at = np.where((word >> bit) & 1 == 1, zeros + ones, at - ones)
        return at

    def search(self, words: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Matching statistics up to ``length``: the suffix range of each window ``[at, at + length)``.

        A window that is down to one suffix, itself, keeps the range it has.
        """
        word = words[at + length - 1]
        low, high = self.starts[word], self.starts[word + 1]
        open_ = np.arange(len(at))
        for step in reversed(range(length - 1)):
            open_ = open_[high[open_] - low[open_] > 1]
            word = words[at[open_] + step]
            both = self.walk(np.concatenate([word, word]), np.concatenate([low[open_], high[open_]]))
            low[open_], high[open_] = self.shift[word] + both[: len(open_)], self.shift[word] + both[len(open_) :]
        return low, high


def equal_windows(symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Window positions in the runs, and a number for each that equal windows of ``length`` share."""
    _, words = np.unique(symbols, return_inverse=True)
    at = np.repeat(starts - np.r_[0, np.cumsum(sizes)][:-1], sizes) + np.arange(sizes.sum())
    if not len(at):
        return at, at
    words = words + 1
    low, high = FMIndex(words).search(words, at, length)
    return at, np.where(high - low > 1, low, -1 - np.arange(len(at)))  # a single match is the window itself
