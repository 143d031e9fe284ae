"""Tests of winnowing-based decontamination against a brute-force n-gram lookup."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from unittest import mock

import pytest

from rollbook.llm import queries, tasks
from rollbook.llm.decontamination import drop_contaminated, find_contamination
from tests.helpers import row_multiset, make_df, listed, get_physical_plan
from tests.llm.corpus import Rows, documents, edge_case_rows, random_text, stored

parametrize_join_strategy = pytest.mark.parametrize(
    "limit", [1 << 23, 1], ids=["broadcast", "join"]
)


def benchmark(rows: Rows):
    return make_df("item_id bigint, text string, key int", [(*row, 0) for row in rows])


def brute_force_contamination(docs: Rows, items: Rows, window: int) -> list[tuple]:
    def tokenize(text: str | None) -> tuple[bytes, ...]:
        return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))

    ngram_index = defaultdict(set)
    for item_id, item_tokens in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(item_tokens) - window + 1, bool(item_tokens))):
            ngram_index[item_tokens[start : start + window]].add(item_id)
    lengths, result = set(map(len, ngram_index)), []
    for doc_id, doc_tokens in ((doc_id, tokenize(text)) for doc_id, text in docs):
        hit_positions, item_ids = set(), set()
        for length in lengths:
            for start in range(len(doc_tokens) - length + 1):
                if ids := ngram_index.get(doc_tokens[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    item_ids |= ids
        result.append(
            (
                doc_id,
                len(doc_tokens),
                len(hit_positions),
                tuple(sorted(item_ids - {None})),
            )
        )
    return result


def assert_contamination_matches_reference(
    docs: Rows, items: Rows, window: int, limit: int
) -> None:
    actual_df = find_contamination(documents(docs), benchmark(items), window, limit)
    assert Counter(
        (*counts, tuple(ids))
        for *counts, ids in listed(actual_df, "doc_id n_words n_hit item_ids")
    ) == Counter(brute_force_contamination(docs, items, window))


@parametrize_join_strategy
@pytest.mark.parametrize("window", [3, 10])
def test_finds_all_shared_ngrams_with_small_vocabulary(limit, window):
    rng = random.Random(window)
    docs = [(n, random_text(n, rng.randrange(80), vocabulary=2)) for n in range(80)]
    items = [(n, random_text(-n, 5 + n, vocabulary=2 + n % 2)) for n in range(1, 20)]
    assert_contamination_matches_reference(docs, items, window, limit)


@parametrize_join_strategy
def test_handles_edge_case_documents_and_items(limit):
    long_doc_suffix = random_text("long", 70_000)[-90:].upper().replace(" ", ", ")
    duplicate = random_text("twice", 12)
    items = [
        (1, long_doc_suffix),
        (2, duplicate),
        (2, duplicate),
        (10, duplicate),
        (None, random_text("no id", 10)),
    ]
    items += [(3, None), (4, "?!"), (5, "漢字"), (6, "üNÏ cödé"), (7, "IT S")]
    assert_contamination_matches_reference(edge_case_rows(), items, 10, limit)


@parametrize_join_strategy
def test_handles_empty_corpus_or_benchmark(limit):
    assert_contamination_matches_reference([], [(1, "one two")], 10, limit)
    assert_contamination_matches_reference([(1, "one two")], [], 10, limit)


def test_common_phrase_does_not_cause_join_explosion(as_if_large):
    docs = [(n, f"{random_text('phrase', 9)} {random_text(n, 20)}") for n in range(200)]
    items = [(n, f"{random_text('phrase', 9)} item{n}") for n in range(200)] + [
        (200, docs[7][1])
    ]
    with mock.patch.object(tasks, "map_texts", wraps=tasks.map_texts) as map_texts_spy:
        assert_contamination_matches_reference(docs, items, 10, 1)
    assert max(call.args[0].count() for call in map_texts_spy.call_args_list) == len(
        items
    )
    clean_df = drop_contaminated(documents(docs), benchmark(items), broadcast_bytes=1)
    assert row_multiset(clean_df, "doc_id text") == Counter(docs[:7] + docs[8:])


def test_preserves_clean_rows_without_shuffle():
    df = make_df(
        "doc_id bigint, text string, row int",
        [(1, "Two, one!", 7), (2, "a One-two", 8)],
    )
    clean_df = drop_contaminated(df, benchmark([(1, "one two")]))
    assert listed(clean_df) == [
        (1, "Two, one!", 7)
    ] and "Exchange" not in get_physical_plan(clean_df)


def test_contamination_query_hashes_matched_item_ids(spark, data_dir):
    def hash_ids(ids: tuple[int, ...]) -> str:
        return sha256(",".join(sorted(map(str, ids))).encode()).hexdigest()

    docs = stored(data_dir, "documents", "doc_id text")
    reference = brute_force_contamination(
        docs, stored(data_dir, "benchmark", "item_id text"), 10
    )
    expected = Counter(
        (i, n, hits, len(ids), hash_ids(ids), hits > 0) for i, n, hits, ids in reference
    )
    assert row_multiset(queries.benchmark_contamination(spark, data_dir)) == expected
    assert any(row[-1] for row in expected)
