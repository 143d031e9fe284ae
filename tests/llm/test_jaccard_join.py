"""Tests for the n-gram Jaccard join against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations
from unittest import mock

import pytest

from rollbook.llm import queries, tasks
from rollbook.llm.jaccard_join import (
    JaccardJoinConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from tests.helpers import row_multiset, listed
from tests.llm.corpus import Rows, documents, edge_case_rows, random_text, stored


def brute_force_jaccard_join(rows: Rows) -> Counter:
    def extract_ngrams(text: str | None) -> set[tuple]:
        words = (text or "").lower().encode().split()
        return {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }

    ngram_sets = [extract_ngrams(text) for _, text in rows]
    link_counts = Counter()
    clusters = [{row} for row in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(ngram_sets[a] & ngram_sets[b])
        if overlap and 5 * overlap >= 4 * (
            len(ngram_sets[a]) + len(ngram_sets[b]) - overlap
        ):
            link_counts.update([a, b])
            merged = clusters[a] | clusters[b]
            for row in merged:
                clusters[row] = merged
    ids = [doc_id for doc_id, _ in rows]
    cluster_ids = [
        min({ids[row] for row in cluster} - {None}, default=None)
        for cluster in clusters
    ]
    return Counter(
        (ids[row], cluster_ids[row], link_counts[row]) for row in range(len(rows))
    )


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def count_tile_rows(map_groups_spy: mock.Mock) -> int:
    """Count the input rows of the last ``map_groups`` call, which verifies the tiles."""
    return map_groups_spy.call_args.args[0].count()


@pytest.mark.parametrize("threshold", [0.3, 0.8, 0.95, 1.0])
def test_banding_meets_target_recall_within_max_hashes(threshold):
    config = JaccardJoinConfig(threshold=threshold)
    bands, rows_per_band = config.banding()
    assert bands * rows_per_band <= config.max_hashes
    assert 1 - (1 - threshold**rows_per_band) ** bands >= config.recall


def test_clusters_chains_and_edge_cases_match_brute_force_with_small_cells(as_if_large):
    rng = random.Random(0)
    base_text = random_text("crowd", 100)
    chain_words = random_text("chain", 400).split()
    texts = [apply_random_edits(base_text, rng.randrange(4), rng) for _ in range(90)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [
        "Too short",
        "too  SHORT",
        "too short too",
        *(random_text(n, 30) for n in range(30)),
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts),
        *edge_case_rows(),
        (None, base_text),
        (999, random_text("long", 69_000)),
    ]
    result_df = cluster_near_duplicates(
        documents(rows), JaccardJoinConfig(cell_texts=16, cell_bytes=1 << 17)
    )
    assert row_multiset(result_df) == brute_force_jaccard_join(rows)


def test_texts_sharing_only_boilerplate_are_pruned_before_verification():
    rows = [
        (n, f"{random_text('notice', 140)} {random_text(n, 60)}") for n in range(300)
    ]
    rows.append((300, f"{rows[0][1]} more"))
    with mock.patch.object(
        tasks, "map_groups", wraps=tasks.map_groups
    ) as map_groups_spy:
        pairs_df = find_similar_pairs(documents(rows))
    assert listed(pairs_df, "left_id right_id") == [(0, 300)]
    assert count_tile_rows(map_groups_spy) == 2


def test_counts_dense_cluster_links_exactly_with_linear_work():
    rng = random.Random(1)
    text = random_text("tight", 120)
    rows = [(n, apply_random_edits(text, 1 if n < 800 else 2, rng)) for n in range(810)]
    rows += rows[:20]
    with mock.patch.object(
        tasks, "map_groups", wraps=tasks.map_groups
    ) as map_groups_spy:
        result_df = cluster_near_duplicates(
            documents(rows), JaccardJoinConfig(cell_texts=16)
        )
    assert row_multiset(result_df) == brute_force_jaccard_join(rows)
    assert count_tile_rows(map_groups_spy) < 2 * len(rows)


def test_deduplicates_star_shaped_cluster_with_linear_work():
    rng = random.Random(2)
    text = random_text("loose", 100)
    rows = [(n, apply_random_edits(text, 2 if n < 600 else 4, rng)) for n in range(610)]
    rows.append((999, text))
    with mock.patch.object(
        tasks, "map_groups", wraps=tasks.map_groups
    ) as map_groups_spy:
        deduped_df = drop_near_duplicates(
            documents(rows), JaccardJoinConfig(cell_texts=16)
        )
    assert row_multiset(deduped_df, "doc_id") == Counter(
        {(min_id,) for _, min_id, _ in brute_force_jaccard_join(rows)}
    )
    assert count_tile_rows(map_groups_spy) < 2 * len(rows)


def test_similarity_threshold_is_inclusive():
    rows = [
        (1, random_text(1, 14)),
        (2, random_text(1, 12)),
        (3, random_text(1, 14)),
        (4, random_text(1, 10)),
    ]
    assert row_multiset(find_similar_pairs(documents(rows))) == Counter([(1, 2, 0.8)])


def test_keeps_one_unchanged_row_per_cluster():
    text = random_text(1, 80)
    rows = [
        (3, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (None, text),
        (5, ""),
        (6, None),
    ]
    input_df = documents(rows)
    deduped_df = drop_near_duplicates(input_df)
    assert deduped_df.columns == input_df.columns
    assert row_multiset(deduped_df, "doc_id text key") == Counter(
        (*row, "extra") for row in [rows[1], *rows[4:]]
    )


def test_empty_input_returns_no_rows():
    assert drop_near_duplicates(documents([])).collect() == []


def test_similar_documents_query_matches_brute_force(spark, small_dir):
    rows = stored(small_dir, "documents", "doc_id text")
    assert row_multiset(
        queries.similar_documents(spark, small_dir)
    ) == brute_force_jaccard_join(rows)
