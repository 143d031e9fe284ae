"""Tests for word- and byte-level substring deduplication against references that index every window."""

from __future__ import annotations

import math
import random
from collections import Counter
from hashlib import sha256
from itertools import compress

import pytest

from rollbook.llm import queries
from rollbook.llm.passages import ShardingConfig
from rollbook.llm.substring_dedup import remove_repeated_words
from rollbook.llm.suffix_dedup import remove_duplicate_substrings
from tests.helpers import row_multiset, listed
from tests.llm.corpus import Rows, documents, edge_case_rows, random_text, stored

# Small limits let a few kilobytes exercise many home partitions, buckets, relay hops and shards,
# as well as all three anchor types.
TINY_SHARDING = ShardingConfig(
    1 << 12, 1 << 8, 1 << 11, common_anchor=3, hot_anchor=12, fan_out=3
)


def reference_word_dedup(rows: Rows, window: int) -> list[tuple]:
    def extract_ngrams(words: list[bytes]) -> list[tuple]:
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    tokenized_docs = [(text or "").encode().split() for _, text in rows]
    counts = Counter(
        ngram for words in tokenized_docs for ngram in extract_ngrams(words)
    )
    result = []
    for (doc_id, _), words in zip(rows, tokenized_docs):
        keep_mask = [True] * len(words)
        for start, ngram in enumerate(extract_ngrams(words)):
            if counts[ngram] > 1:
                keep_mask[start : start + window] = [False] * window
        result.append(
            (
                doc_id,
                len(words),
                keep_mask.count(False),
                b" ".join(compress(words, keep_mask)),
            )
        )
    return result


def reference_byte_dedup(rows: Rows, length: int) -> list[tuple]:
    ranked = [
        (math.inf if i is None else i, i, (text or "").encode()) for i, text in rows
    ]
    first_seen_rank, result = {}, []
    for rank, doc_id, text in sorted(ranked, key=lambda row: row[0]):
        keep_mask = [True] * len(text)
        for start in range(len(text) - length + 1):
            if first_seen_rank.setdefault(text[start : start + length], rank) < rank:
                keep_mask[start : start + length] = [False] * length
        num_spans = sum(
            previous and not current
            for previous, current in zip([True, *keep_mask], keep_mask)
        )
        result.append(
            (
                doc_id,
                len(text),
                keep_mask.count(False),
                num_spans,
                bytes(compress(text, keep_mask)),
            )
        )
    return result


def assert_word_dedup_matches_reference(
    rows: Rows, window: int, sharding: ShardingConfig = ShardingConfig()
) -> None:
    result_df = remove_repeated_words(documents(rows), window, sharding)
    assert Counter(
        (*counts, b" ".join(text.encode().split()))
        for *counts, text in listed(result_df, "doc_id n_words n_removed text")
    ) == Counter(reference_word_dedup(rows, window))


def assert_byte_dedup_matches_reference(
    rows: Rows, length: int, sharding: ShardingConfig = ShardingConfig()
) -> None:
    result_df = remove_duplicate_substrings(documents(rows), length, sharding)
    assert Counter(
        (*counts, len(removed_spans), bytes(kept_bytes))
        for *counts, removed_spans, kept_bytes in listed(
            result_df, "doc_id n_bytes n_removed removed kept"
        )
    ) == Counter(reference_byte_dedup(rows, length))


def repetitive_rows() -> Rows:
    """Generate texts with a three-word vocabulary, a shared passage or exact duplicates (a third each)."""
    rng = random.Random(1)
    passage = random_text("passage", 15)
    texts = [random_text(n, rng.randrange(40), vocabulary=3) for n in range(60)]
    texts += [
        f"{random_text(n, n % 7)} {passage}\n{random_text(-n, n % 5)}"
        for n in range(60)
    ]
    texts += [random_text("copy", 30)] * 60 + [
        "a" * 300,
        "ab" * 200,
        "x " * 7,
        "y " * 8,
        "z" * 20,
    ]
    return [(rng.randrange(150), text) for text in texts]


@pytest.mark.parametrize("window", [1, 7])
def test_word_dedup_across_many_shards(as_if_large, window):
    assert_word_dedup_matches_reference(repetitive_rows(), window, TINY_SHARDING)


@pytest.mark.parametrize("length", [1, 20])
def test_byte_dedup_across_many_shards(as_if_large, length):
    assert_byte_dedup_matches_reference(repetitive_rows(), length, TINY_SHARDING)


def test_handles_edge_case_rows_and_duplicates_at_large_offsets():
    long_text = random_text("long", 70_000)
    cross_block_text = " ".join(long_text.split()[65_500:65_600])
    rows = [
        *edge_case_rows(),
        (1, long_text[65_500:65_600]),
        (2, cross_block_text),
        (999, long_text[-400:]),
    ]
    rows.append((998, random_text("no id", 40)))
    assert_word_dedup_matches_reference(rows, 35)
    assert_byte_dedup_matches_reference(rows, 50)


def test_preserves_whitespace_in_remaining_text():
    rows = [(1, "Intro:\none two\tthree\nend"), (2, "one  two three")]
    result_df = remove_repeated_words(documents(rows), 3).orderBy("doc_id")
    assert listed(result_df, "text removed") == [
        ("Intro:\n\nend", [(1, 4)]),
        ("", [(0, 3)]),
    ]


@pytest.mark.parametrize("rows", [[], [(1, "short"), (2, random_text(2, 99))]])
def test_handles_input_without_duplicates(rows):
    assert_word_dedup_matches_reference(rows, 35)
    assert_byte_dedup_matches_reference(rows, 50)


def test_queries_return_hash_of_remaining_text(small_dir, spark):
    def hash_remaining_text(rows: list[tuple]) -> Counter:
        return Counter(
            (*counts, sha256(kept_bytes).hexdigest()) for *counts, kept_bytes in rows
        )

    rows = stored(small_dir, "documents", "doc_id text")
    assert row_multiset(
        queries.repeated_word_removal(spark, small_dir)
    ) == hash_remaining_text(reference_word_dedup(rows, 35))
    assert row_multiset(
        queries.earlier_byte_removal(spark, small_dir)
    ) == hash_remaining_text(reference_byte_dedup(rows, 50))
