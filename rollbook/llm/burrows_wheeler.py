"""The Burrows-Wheeler transform (BWT) of one shard, stored in a wavelet tree.

A *row* is an index into the shard's suffix array. The suffixes that share a prefix form an
interval of rows, written ``[low, high)``. All functions are vectorized over intervals. Symbol 0 is
the sentinel that terminates each text in the shard, and common prefixes never extend across it.
"""

from __future__ import annotations

import numpy as np

from rollbook.llm.arrays import lengths_to_offsets, find_run_offsets
from rollbook.llm.texts import Bytes, Words


def encode_with_sentinels(texts: Bytes | Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as 0-terminated, 1-based symbols, and offsets that include the sentinels."""
    symbols = np.insert(texts.codes().astype(np.int32) + 1, texts.bounds[1:], 0)
    return symbols, texts.bounds + np.arange(len(texts.bounds))


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only suffixes that are still tied."""
    size, prefix_length = len(symbols), 1
    keys = symbols.astype(np.int64) + 1
    bits_per_symbol = int(keys.max()).bit_length()
    while 2 * prefix_length * bits_per_symbol < 64:
        next_keys = keys[prefix_length:]
        keys = keys << prefix_length * bits_per_symbol
        keys[: len(next_keys)] |= next_keys
        prefix_length *= 2

    suffix_array = np.empty(size, np.int64)
    rank = np.full(size + 1, -1, np.int32)
    rows, suffixes = np.arange(size), np.argsort(keys)
    keys = keys[suffixes]
    while len(rows):
        suffix_array[rows] = suffixes
        run_offsets = find_run_offsets(keys)
        run_lengths = np.diff(run_offsets)
        first_row = np.repeat(rows[run_offsets[:-1]], run_lengths)
        rank[suffixes] = first_row
        tied = np.flatnonzero(np.repeat(run_lengths > 1, run_lengths))
        rows, suffixes = rows[tied], suffixes[tied]
        keys = first_row[tied] * (size + 1) + rank[suffixes + prefix_length]
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        suffixes = suffixes[order]
        prefix_length = 2 * prefix_length
    return suffix_array


class _RankBitVector:
    """A bit vector with one bit per symbol and cumulative popcounts for rank queries."""

    def __init__(self, bits: np.ndarray):
        padded = np.append(bits, np.zeros(64 - len(bits) % 64, bool))
        words = np.packbits(padded, bitorder="little").view("<u8")
        self._ones = lengths_to_offsets(np.bitwise_count(words)).astype(np.int32)
        self._words = words.view(np.int64)
        self.zeros = np.int64(len(bits) - self._ones[-1])

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        lower_bits = self._words.take(word_idx) & ~(-1 << (positions & 63))
        return self._ones.take(word_idx) + np.bitwise_count(lower_bits)


class WaveletTree:
    """A pointerless, level-wise wavelet tree storing a BWT in 1.5 log2(alphabet) bits per symbol.

    Levels partition on the least significant bit first, so the leaves are in symbol order and a
    root-to-leaf traversal is one full step of backward search.
    """

    def __init__(self, bwt: np.ndarray):
        self.size = len(bwt)
        self.texts = self.size - np.count_nonzero(bwt)
        self._levels = []
        for level in range(max(1, int(bwt.max()).bit_length())):
            bits = bwt & (1 << level) != 0
            self._levels.append(_RankBitVector(bits))
            bwt = np.concatenate([bwt.compress(~bits), bwt.compress(bits)])

    def extend(
        self, low: np.ndarray, high: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Return the interval of each string after prepending the corresponding symbol."""
        endpoints = np.stack([low, high])
        for bit, level in enumerate(self._levels):
            ones = level.ones_before(endpoints)
            endpoints = np.where(
                symbols & (1 << bit), level.zeros + ones, endpoints - ones
            )
        return endpoints

    def extensions(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the non-empty intervals of all one-symbol left extensions of the given strings."""
        for level in self._levels:
            ones_low = level.ones_before(low)
            ones_high = level.ones_before(high)
            low = np.concatenate([low - ones_low, level.zeros + ones_low])
            high = np.concatenate([high - ones_high, level.zeros + ones_high])
            non_empty = np.flatnonzero(low < high)
            low = low.take(non_empty)
            high = high.take(non_empty)
        return low, high


def build_lcp_array(tree: WaveletTree, max_lcp: int) -> np.ndarray:
    """Return each row's longest common prefix (LCP) length with the previous row, up to ``max_lcp``.

    This is the breadth-first expansion of Beller et al., "Computing the longest common prefix
    array based on the Burrows-Wheeler transform" (2013), stopped at ``max_lcp``. Step ``n`` holds
    intervals of strings of ``n + 1`` symbols. If one is the first to end at a row, that row shares
    exactly ``n`` symbols with its predecessor, and only such intervals need to be extended.
    The result has a 0 for the first row and an extra 0 after the last row.
    """
    lcp = np.full(tree.size + 1, max_lcp, np.min_scalar_type(max_lcp))
    low, high = tree.extensions(np.array([0]), np.array([tree.size]))
    # Treat each text's sentinel as a distinct symbol.
    sentinel_rows = np.arange(tree.texts)
    low = np.append(sentinel_rows, low[1:])
    high = np.append(sentinel_rows + 1, high[1:])
    for length in range(max_lcp):
        unvisited = np.flatnonzero(lcp[high] == max_lcp)
        low, high = low[unvisited], high[unvisited]
        lcp[high] = length
        low, high = tree.extensions(low, high)
    lcp[0] = 0
    return lcp
