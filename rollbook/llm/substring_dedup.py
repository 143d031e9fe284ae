"""Word-level exact substring deduplication using a compressed FM-index per shard.

The matching statistics follow Ohlebusch, Gog and Kuegel, "Computing matching statistics and
maximal exact matches on compressed full-text indexes" (2010). See ``passages`` for sharding.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rollbook.llm import arrays
from rollbook.llm.burrows_wheeler import (
    WaveletTree,
    build_lcp_array,
    build_suffix_array,
    encode_with_sentinels,
)
from rollbook.llm.passages import ShardingConfig, remove_repeated_spans
from rollbook.llm.texts import Words

# Long passages are split into overlapping lanes of this many windows, processed in lockstep.
_LANE_WINDOWS = 96


def remove_repeated_words(
    documents: DataFrame, window: int = 35, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once.

    Words are split on ASCII whitespace and compared exactly. Duplicates are detected in the
    original input, and all occurrences are removed, including those within a single document.
    Returns one row per input row with ``doc_id``, the remaining ``text``, ``n_words``,
    ``n_removed``, and the ``removed`` spans as word offsets.

    Null text is treated as empty, and text shorter than the window is unchanged. Duplicate rows
    count as repeats of each other. ``doc_id`` is passed through, so it may be null or non-unique.
    Texts are searched in full regardless of length. Empty input returns an empty DataFrame.
    """
    find_spans = partial(_find_repeated_spans, window)
    return remove_repeated_spans(
        documents, Words, window, find_spans, sharding, spare_first=False
    ).selectExpr(
        "doc_id", "string(kept) AS text", "length AS n_words", "n_removed", "removed"
    )


class FMIndex:
    """FM-index for backward search over a wavelet tree. Stores neither text nor suffix array."""

    def __init__(self, symbols: np.ndarray, limit: int):
        self._limit = limit
        self._tree = WaveletTree(symbols[build_suffix_array(symbols) - 1])
        self._shared = build_lcp_array(self._tree, limit)
        self._parent_low = _find_previous_smaller(self._shared)
        self._parent_high = (
            len(symbols) - _find_previous_smaller(self._shared[::-1])[::-1]
        )

    def matching_statistics(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        min_counts: np.ndarray,
    ) -> np.ndarray:
        """Return the length of the longest match starting at each position, capped at the limit.

        Each range of ``symbols`` is scanned backward, and a match must occur in the index at least
        as often as that range's entry in ``min_counts``. If the next symbol cannot be prepended,
        the match is shortened to its parent interval and the symbol is retried.
        """
        match_lengths = np.zeros(len(symbols), np.int64)
        pos, length = ends - 1, np.zeros_like(ends)
        low = np.zeros_like(ends)
        high = np.full_like(ends, self._tree.size)
        while len(active := np.flatnonzero(pos >= starts)):
            pos = pos[active]
            starts = starts[active]
            min_counts = min_counts[active]
            low = low[active]
            high = high[active]
            length = length[active]

            extended_low, extended_high = self._tree.extend(low, high, symbols[pos])
            can_extend = extended_high - extended_low >= min_counts
            consumed = can_extend | (length == 0)
            boundary = np.where(self._shared[low] >= self._shared[high], low, high)
            low = np.where(can_extend, extended_low, self._parent_low[boundary])
            high = np.where(can_extend, extended_high, self._parent_high[boundary])
            length = np.where(can_extend, length + 1, self._shared[boundary])
            np.maximum.at(match_lengths, pos[can_extend], length[can_extend])
            pos = pos - consumed
        return np.minimum(match_lengths, self._limit)


def _find_previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of each element's previous smaller value, or 0. ``values[0]`` must be 0."""
    previous = np.where(values > 0, np.arange(len(values), dtype=np.int32) - 1, 0)
    pending = np.flatnonzero(values)
    while len(pending := pending[values[previous[pending]] >= values[pending]]):
        previous[pending] = previous[previous[pending]]
    return previous


def _find_repeated_spans(window: int, shard: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    symbols, offsets = encode_with_sentinels(Words(shard["passage"]))
    lane_counts = -((window - np.diff(offsets)) // _LANE_WINDOWS)
    passage_idx = arrays.group_indices(lane_counts)
    starts = offsets[passage_idx] + arrays.concat_ranges(0, lane_counts) * _LANE_WINDOWS
    ends = np.minimum(starts + _LANE_WINDOWS + window, offsets[passage_idx + 1]) - 1
    # Every passage matches itself, which only counts as a duplicate if it has multiple copies.
    min_counts = np.where(shard["copies"].to_numpy() > 1, 1, 2)[passage_idx]
    match_lengths = FMIndex(symbols, window).matching_statistics(
        symbols, starts, ends, min_counts
    )

    start, end = arrays.find_true_runs(match_lengths >= window)
    passage_idx = np.searchsorted(offsets, start, "right") - 1
    first_id = shard["first_id"].to_numpy()[passage_idx]
    return (
        passage_idx,
        start - offsets[passage_idx],
        end - offsets[passage_idx] + window - 1,
        first_id,
    )
