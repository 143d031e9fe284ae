"""Views of a batch of texts as a flat sequence of bytes, characters or words.

Each view's ``bounds`` holds the offsets of the texts in that sequence. Nulls are treated as empty.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from rollbook.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    byte_view,
    extract_byte_ranges,
    mix64,
    group_indices,
)

# Lookup table marking the bytes that can be part of a word: everything except ASCII whitespace.
NON_SPACE_MASK = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))


def find_class_runs(
    classes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of runs of the same nonzero class, split at ``offsets``."""
    is_boundary = np.empty(len(classes) + 1, bool)
    np.not_equal(classes[1:], classes[:-1], out=is_boundary[1:-1])
    is_boundary[offsets] = True
    in_run = classes != 0
    return (
        np.flatnonzero(is_boundary[:-1] & in_run),
        np.flatnonzero(is_boundary[1:] & in_run) + 1,
    )


class Bytes:
    """View of texts as UTF-8 bytes."""

    TYPICAL_BYTES = 1

    def __init__(self, texts: pa.Array):
        self.data, self.bounds = byte_view(texts)
        self.byte_bounds = self.bounds

    def hashes(self, selection: slice = slice(None)) -> np.ndarray:
        """Return the byte values, which serve as hashes that are stable across batches."""
        return self.data[selection]

    def codes(self) -> np.ndarray:
        """Dictionary-encode the bytes as dense, zero-based integer codes."""
        return (np.cumsum(np.bincount(self.data) > 0) - 1)[self.data]

    def byte_spans(
        self, start: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the spans unchanged, since they are already byte offsets into ``data``."""
        return start, end


class Words:
    """View of texts as words, defined as maximal runs of the bytes marked in ``word_mask``."""

    TYPICAL_BYTES = 6

    def __init__(self, texts: pa.Array, word_mask: bytes = NON_SPACE_MASK):
        self.data, self.byte_bounds = byte_view(texts)
        byte_classes = np.frombuffer(self.data.tobytes().translate(word_mask), np.uint8)
        self.starts, self.ends = find_class_runs(byte_classes, self.byte_bounds)
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)

    def values(self) -> pa.Array:
        """Return the words as a binary array."""
        return extract_byte_ranges(self.data, self.starts, self.ends)

    def hashes(self, selection: slice = slice(None)) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        starts = self.starts[selection]
        ends = self.ends[selection]
        if not len(starts):
            return np.zeros(0, np.uint64)
        padded = np.append(self.data[starts[0] : ends[-1]], np.zeros(7, np.uint8))
        uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        lengths = ends - starts
        block_counts = (lengths + 7) >> 3
        word_idx = group_indices(block_counts)
        first_block = lengths_to_offsets(block_counts)[:-1]
        offset_in_word = (np.arange(len(word_idx)) - first_block[word_idx]) << 3
        remaining = (lengths[word_idx] - offset_in_word).astype(np.uint64)
        blocks = uint64_view[starts[word_idx] - starts[0] + offset_in_word]
        blocks <<= 64 - 8 * np.minimum(remaining, 8)
        return np.add.reduceat(mix64(blocks + remaining * GOLDEN_RATIO_64), first_block)

    def codes(self) -> np.ndarray:
        """Dictionary-encode the words as dense, zero-based integer codes."""
        return self.values().dictionary_encode().indices.to_numpy()

    def byte_spans(
        self, start: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert non-empty word spans to byte offsets into ``data``."""
        return self.starts[start], self.ends[end - 1]


class Characters:
    """View of valid UTF-8 texts as Unicode code points, stored in ``points``."""

    def __init__(self, texts: pa.Array):
        self.data, byte_offsets = byte_view(texts)
        self.points = np.frombuffer(
            str(self.data, "utf-8").encode("utf-32-le"), np.uint32
        )
        self.byte_at = np.flatnonzero(np.append((self.data & 0xC0) != 0x80, True))
        self.bounds = np.searchsorted(self.byte_at, byte_offsets)
