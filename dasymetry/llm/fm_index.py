"""Compressed full-text index over short stretches of numbered words.

The Burrows-Wheeler transform of all stretches is kept in a wavelet tree of bit
vectors, one for each binary digit of a word's number. A backward search
narrows the range of suffixes that start with a pattern by one word at a time;
many searches take each step together.
"""

from __future__ import annotations

import numpy as np


def _suffix_order(first: np.ndarray) -> np.ndarray:
    """Suffixes in order, from their first symbols. The last symbol of every stretch is unique, so all suffixes differ."""
    order = np.argsort(first, kind="stable")
    starts = np.append(True, first[order][1:] != first[order][:-1])
    group = np.maximum.accumulate(np.where(starts, np.arange(len(order)), 0))
    rank = np.empty(len(order), np.int64)
    rank[order] = group
    open_places, length = np.flatnonzero(~starts | ~np.append(starts[1:], True)), 1
    while len(open_places):
        # Suffixes that agree on `length` symbols are ordered by what follows; ranks only change within a group.
        suffixes = order[open_places]
        key = rank[suffixes] * len(order) + rank[suffixes + length]
        by_key = np.argsort(key)
        key, suffixes = key[by_key], suffixes[by_key]
        order[open_places] = suffixes
        starts = np.append(True, key[1:] != key[:-1])
        rank[suffixes] = np.maximum.accumulate(np.where(starts, open_places, 0))
        open_places = open_places[~starts | ~np.append(starts[1:], True)]
        length *= 2
    return order


class _Bits:
    """A bit vector that counts the ones before any place."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.append(packed, np.zeros(16 - len(packed) % 8, np.uint8)).view(np.uint64)
        self.before = np.append(0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64))
        self.zeros = len(bits) - int(bits.sum())

    def ones(self, place: np.ndarray) -> np.ndarray:
        word = place >> 6
        below = (np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class FMIndex:
    """Index of the stretches `words[starts[k]:starts[k] + lengths[k]]`; words are numbers below `n_words`."""

    def __init__(self, words: np.ndarray, starts: np.ndarray, lengths: np.ndarray, n_words: int):
        n = len(starts)
        ends = np.cumsum(lengths + 1) - 1
        self.starts = ends - lengths
        self.stretch = np.repeat(np.arange(n), lengths + 1)
        text = np.full(len(self.stretch), -1, np.int64)
        inside = np.ones(len(text), bool)
        inside[ends] = False
        at = np.arange(len(text)) - self.starts[self.stretch] + starts[self.stretch]
        text[inside] = words[at[inside]]
        self.text = text
        # Ends of stretches come before all words, each different from the others.
        order = _suffix_order(np.where(inside, text + n, self.stretch))
        self.owner = self.stretch[order]
        self.first = n + np.append(0, np.cumsum(np.bincount(text[inside], minlength=n_words)))
        symbols = text[order - 1]
        symbols[symbols < 0] = n_words
        self.levels = []
        for digit in reversed(range(max(n_words, 1).bit_length())):
            bits = symbols >> digit & 1 == 1
            self.levels.append((digit, _Bits(bits)))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])
        every = np.arange(n_words)
        self.shift = self.first[:-1] - self._down(every, np.zeros(n_words, np.int64))

    def _down(self, words: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Where places of the transform lie among those of the given words at the bottom of the tree."""
        for digit, bits in self.levels:
            ones = bits.ones(places)
            places = np.where(words >> digit & 1 == 1, bits.zeros + ones, places - ones)
        return places

    def extend(self, words: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of suffixes after one more word in front of each pattern."""
        both = self._down(np.concatenate([words, words]), np.concatenate([low, high]))
        shift = self.shift[words]
        return both[:len(words)] + shift, both[len(words):] + shift

    def repeated_windows(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(stretch, offset, low, high) of the windows of `size` words that occur more than once in the index.

        Each window is searched from its last word backwards. If the match
        breaks off, no window that holds the words read so far can repeat, so
        the search goes on behind the first of them.
        """
        n = np.diff(np.append(self.starts, len(self.text))) - size  # windows of each stretch
        stretch = np.flatnonzero(n > 0)
        offset, matched = np.zeros(len(stretch), np.int64), np.zeros(len(stretch), np.int64)
        low, high = np.zeros(len(stretch), np.int64), np.full(len(stretch), len(self.text))
        found = []
        while len(stretch):
            low, high = self.extend(self.text[self.starts[stretch] + offset + size - 1 - matched], low, high)
            matched += 1
            whole, broken = (matched == size) & (high - low > 1), high - low <= 1
            found.append((stretch[whole], offset[whole], low[whole], high[whole]))
            offset += np.where(broken, size + 1 - matched, np.where(whole, 1, 0))
            again = whole | broken
            matched[again], low[again], high[again] = 0, 0, len(self.text)
            left = offset < n[stretch]
            stretch, offset, matched, low, high = (a[left] for a in (stretch, offset, matched, low, high))
        return tuple(np.concatenate([np.empty(0, np.int64), *parts]) for parts in zip(*found, strict=True)) if found else (
            np.empty(0, np.int64),) * 4

    def least(self, values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Least value among the stretches in each range, for ranges that are equal or apart."""
        ranges, which = np.unique(low, return_index=True)
        bounds = np.stack([ranges, high[which]], axis=1).reshape(-1)
        by_suffix = np.append(values[self.owner], np.iinfo(np.int64).max)
        return np.minimum.reduceat(by_suffix, bounds)[::2][np.searchsorted(ranges, low)] if len(low) else low
