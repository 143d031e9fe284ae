"""Byte-level exact substring deduplication across documents using a suffix array per shard.

Breadth-first backward extension on a shard's Burrows-Wheeler transform computes the longest common
prefix (LCP) of adjacent suffixes in increasing order, stopping at the minimum length. Suffixes not
yet distinguished at that point share a prefix of that length. See ``passages`` for sharding.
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
from rollbook.llm.texts import Bytes


def remove_duplicate_substrings(
    documents: DataFrame,
    min_length: int = 50,
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Remove substrings of at least ``min_length`` bytes that occur in a document with a lower id.

    Duplicates are detected in the original input, and the first document keeps its copy. Returns
    one row per input row with ``doc_id``, the ``kept`` bytes, ``n_bytes``, ``n_removed``, and the
    maximal ``removed`` spans as byte offsets. ``kept`` is binary because removing a span may split
    a UTF-8 character.

    Null text is treated as empty, and text shorter than ``min_length`` is unchanged. Rows with the
    same id, including duplicate rows, are not deduplicated against each other. Null ids sort last.
    Texts are searched in full regardless of length. Empty input returns an empty DataFrame.
    """
    find_spans = partial(_find_first_occurrences, min_length)
    deduplicated = remove_repeated_spans(
        documents, Bytes, min_length, find_spans, sharding, spare_first=True
    )
    return deduplicated.withColumnRenamed("length", "n_bytes")


def _find_first_occurrences(
    length: int, shard: pa.RecordBatch
) -> tuple[np.ndarray, ...]:
    """Return each passage's duplicate spans with the id of the first document containing them."""
    symbols, offsets = encode_with_sentinels(Bytes(shard["passage"]))
    suffix_array = build_suffix_array(symbols)
    lcp = build_lcp_array(WaveletTree(symbols[suffix_array - 1]), length)
    group_offsets = np.flatnonzero(lcp < length)

    passage_idx = arrays.group_indices(np.diff(offsets))
    doc_id = shard["first_id"].to_numpy()[passage_idx]
    first_id = np.empty_like(doc_id)
    group_min_id = np.minimum.reduceat(doc_id[suffix_array], group_offsets[:-1])
    first_id[suffix_array] = np.repeat(group_min_id, np.diff(group_offsets))

    run_offsets = arrays.find_run_offsets(passage_idx, first_id)
    start = run_offsets[:-1]
    passage_idx = passage_idx[start]
    doc_id = doc_id[start]
    first_id = first_id[start]
    end = np.minimum(run_offsets[1:] + length, offsets[passage_idx + 1]) - 1
    is_duplicate = (first_id < doc_id) | (shard["copies"].to_numpy()[passage_idx] > 1)
    mask = is_duplicate & (end - start >= length)
    start = start - offsets[passage_idx]
    end = end - offsets[passage_idx]
    return passage_idx[mask], start[mask], end[mask], first_id[mask]
