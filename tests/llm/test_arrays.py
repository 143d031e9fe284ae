"""Property-based tests of the executor-side helpers against pure-Python references."""

from __future__ import annotations

from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm import arrays
from rollbook.llm.burrows_wheeler import (
    WaveletTree,
    build_lcp_array,
    build_suffix_array,
    encode_with_sentinels,
)
from rollbook.llm.decontamination import winnow
from rollbook.llm.substring_dedup import FMIndex
from rollbook.llm.texts import Bytes, Words

hypothesis_settings = settings(deadline=None, derandomize=True, database=None)
uint64_arrays = st.lists(st.integers(0, 3), max_size=40).map(
    lambda values: np.array(values, np.uint64)
)
shard_lists = st.lists(st.text("abc", min_size=1, max_size=40), min_size=1, max_size=5)


@hypothesis_settings
@given(uint64_arrays, st.integers(1, 12))
def test_sliding_window_helpers_match_reference(values, width):
    windows = [tuple(values[i : i + width]) for i in range(len(values) - width + 1)]
    assert arrays.sliding_min(values, width).tolist() == list(map(min, windows))
    hashes = arrays.hash_ngrams(values, width).tolist()
    assert (
        len(set(zip(hashes, windows, strict=True)))
        == len(set(hashes))
        == len(set(windows))
    )
    minima = {
        i + k
        for i, win in enumerate(windows)
        for k in range(width)
        if win[k] == min(win)
    }
    assert winnow(values, width).tolist() == sorted(minima)


@hypothesis_settings
@given(st.lists(st.none() | st.text("ab\x00é \n", max_size=60)))
def test_words_respect_text_boundaries_and_hash_by_content(texts):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:])
    tokenized = [(text or "").encode().split() for text in texts]
    expected = [word for tokens in tokenized for word in tokens]
    assert words.values().to_pylist() == expected
    assert np.diff(words.bounds).tolist() == list(map(len, tokenized))
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(hashes, expected, strict=True)))
        == len(set(hashes))
        == len(set(expected))
    )


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 30), st.integers(1, 6))))
def test_merged_spans_preserve_coverage_and_are_maximal(spans):
    groups, starts, lengths = np.array(spans, int).reshape(-1, 3).T
    merged = list(zip(*arrays.merge_spans(groups, starts, starts + lengths)))
    covered = {
        (g, i) for g, start, length in spans for i in range(start, start + length)
    }
    assert [(g, i) for g, start, end in merged for i in range(start, end)] == sorted(
        covered
    )
    assert not any((g, end) in covered for g, _, end in merged)


@hypothesis_settings
@given(shard_lists, st.integers(1, 12))
def test_suffix_array_and_capped_lcp_array_match_reference(texts, limit):
    symbols, _ = encode_with_sentinels(Bytes(pa.array(texts)))
    symbol_list = symbols.tolist()
    suffix_array = build_suffix_array(symbols)
    assert suffix_array.tolist() == sorted(
        range(len(symbol_list)), key=lambda i: symbol_list[i:]
    )
    suffixes = [symbol_list[i : symbol_list.index(0, i)] for i in suffix_array]
    lcp = [min(limit, len(commonprefix(pair))) for pair in zip(suffixes, suffixes[1:])]
    assert build_lcp_array(WaveletTree(symbols[suffix_array - 1]), limit).tolist() == [
        0,
        *lcp,
        0,
    ]


@hypothesis_settings
@given(shard_lists, st.integers(1, 12), st.integers(1, 3))
def test_backward_search_computes_matching_statistics(texts, limit, min_count):
    def longest_match(suffix: str) -> int:
        def count(pattern: str) -> int:
            return sum(
                text.startswith(pattern, i) for text in texts for i in range(len(text))
            )

        return sum(
            count(suffix[:n]) >= min_count
            for n in range(1, min(limit, len(suffix)) + 1)
        )

    symbols, bounds = encode_with_sentinels(Bytes(pa.array(texts)))
    actual = FMIndex(symbols, limit).matching_statistics(
        symbols, bounds[:-1], bounds[1:] - 1, np.full(len(texts), min_count)
    )
    assert actual.tolist() == [
        longest_match(text[i:]) for text in texts for i in range(len(text) + 1)
    ]
