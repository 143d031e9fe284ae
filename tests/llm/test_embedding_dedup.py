"""Tests for NN-descent against brute-force cosine similarity, using synthetic vectors."""

from __future__ import annotations

from collections import Counter
from unittest import mock

import numpy as np
import pytest

from rollbook.llm import embedding_dedup, queries, tasks
from rollbook.llm.embedding_dedup import NNDescentConfig, find_near_duplicate_vectors
from tests.helpers import row_multiset, make_df
from tests.llm.corpus import stored, with_conflicting_columns

RESULT_COLUMNS = "vec_id n_links component_id kept"


def embeddings(rows):
    return with_conflicting_columns(
        make_df("vec_id bigint, embedding array<float>, label int", rows)
    )


def brute_force_dedup(rows) -> Counter:
    ids, vectors, labels = map(np.array, zip(*rows))
    vectors = vectors.astype(np.float32).astype(float)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    component_ids = ids
    while (
        (min_ids := np.where(adjacency, component_ids, ids.max()).min(axis=1))
        < component_ids
    ).any():
        component_ids = min_ids
    columns = ids, adjacency.sum(axis=1) - 1, component_ids, ids == component_ids
    return Counter(zip(*(column.tolist() for column in columns)))


def clustered_rows(sizes: list[int], noise: float):
    """Generate clusters whose centroids share a directional bias, as real embeddings do."""
    rng = np.random.default_rng(0)
    centroids = np.repeat(rng.normal(size=(len(sizes), 32)) + 1, sizes, axis=0)
    vectors = centroids + noise * rng.normal(size=centroids.shape)
    labels = np.repeat(np.arange(len(sizes)) % 2, sizes)
    ids = rng.permutation(len(vectors))
    return list(zip(ids.tolist(), vectors.tolist(), labels.tolist()))


def test_matches_brute_force_including_cluster_above_max_neighbours():
    rows = clustered_rows([400, 25, 12, 5] + [2] * 40 + [1] * 600, noise=0.1)
    rows += [(5000 + n, *row[1:]) for n, row in enumerate(rows[395:450:3])]
    result_df = find_near_duplicate_vectors(
        embeddings(rows), NNDescentConfig(block_vectors=150)
    )
    assert row_multiset(result_df, RESULT_COLUMNS) == brute_force_dedup(rows)


def test_counts_dense_cluster_links_exactly_with_linear_work():
    rows = clustered_rows([2000], noise=0.03)
    rows += [
        (5000 + n, *row[1:]) for n, row in enumerate(clustered_rows([30], noise=0.25))
    ]
    rows += [(6000 + n, *row[1:]) for n, row in enumerate(rows[::100])]
    with mock.patch.object(
        tasks, "map_many_groups", wraps=tasks.map_many_groups
    ) as map_many_groups_spy:
        result_df = find_near_duplicate_vectors(
            embeddings(rows), NNDescentConfig(block_vectors=64)
        )
    assert row_multiset(result_df, RESULT_COLUMNS) == brute_force_dedup(rows)
    assert map_many_groups_spy.call_args.args[0].count() < 3 * len(rows)


def test_reaches_target_recall_after_poor_initialization():
    rows = clustered_rows([6] * 60 + [2] * 60, noise=0.18)
    config = NNDescentConfig(
        tables=2, bucket_vectors=4, target_recall=0.95, converged_share=0.2
    )
    results = find_near_duplicate_vectors(embeddings(rows), config).collect()
    true_links = {vec_id: links for vec_id, links, *_ in brute_force_dedup(rows)}
    assert all(row.n_links <= true_links[row.vec_id] for row in results)
    recalls = [
        row.n_links / true_links[row.vec_id]
        for row in results
        if true_links[row.vec_id]
    ]
    assert (
        results[0].audited_recall == pytest.approx(np.mean(recalls))
        and np.mean(recalls) >= 0.95
    )


def test_audit_detects_low_recall_despite_large_cluster_and_small_initial_sample():
    rows = clustered_rows([300] + [2] * 30 + [1] * 120, noise=0.1)
    config = NNDescentConfig(tables=1, bucket_vectors=2, max_passes=1, audit_vectors=25)
    with pytest.warns(UserWarning, match="recall is only"):
        results = find_near_duplicate_vectors(embeddings(rows), config).collect()
    true_links = {vec_id: links for vec_id, links, *_ in brute_force_dedup(rows)}
    dense_components = {
        row.component_id for row in results if row.n_links >= config.max_neighbours
    }
    recalls_by_stratum = {True: [], False: []}
    for row in (row for row in results if true_links[row.vec_id]):
        recalls_by_stratum[row.component_id in dense_components].append(
            row.n_links / true_links[row.vec_id]
        )
    assert all(recalls_by_stratum.values())
    assert results[0].audited_recall == pytest.approx(
        min(map(np.mean, recalls_by_stratum.values()))
    )


def test_initial_lsh_buckets_capture_similar_pairs_of_anisotropic_vectors():
    def normalize(vectors):
        return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

    rng = np.random.default_rng(1)
    base = normalize(rng.normal(size=(1000, 64)) + 2)
    perturbation = rng.normal(size=(1000, 64))
    perturbation = normalize(
        perturbation - (perturbation * base).sum(axis=1, keepdims=True) * base
    )
    vectors = np.concatenate(
        [base, 0.981 * base + np.sqrt(1 - 0.981**2) * perturbation]
    )
    rows = [(node, 0, vector) for node, vector in enumerate(vectors.tolist())]
    nodes_df = make_df("node bigint, space bigint, embedding array<float>", rows)
    with_centroids_df = embedding_dedup._with_centroids(nodes_df)
    buckets = embedding_dedup._build_lsh_buckets(
        with_centroids_df, NNDescentConfig(bucket_vectors=1), 0
    ).collect()
    endpoint_counts = Counter((row.group, row.node % 1000) for row in buckets)
    assert (
        len({pair for (_, pair), count in endpoint_counts.items() if count == 2}) >= 990
    )


def test_invalid_or_incomparable_vectors_have_no_links():
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0], 2)]
    rows += [(23, [1.0, 1.0, 0.0], 1)]
    linked = [(31, [1.0, 1.0], 1)] * 2 + [(30, [3e38, 3e38], 1), (None, [2.0, 2.1], 1)]
    expected = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows]
    expected += [(vec_id, 3, 30, vec_id == 30) for vec_id, *_ in linked]
    assert row_multiset(
        find_near_duplicate_vectors(embeddings(rows + linked)), RESULT_COLUMNS
    ) == Counter(expected)


def test_empty_input_returns_no_rows():
    assert find_near_duplicate_vectors(embeddings([])).collect() == []


def test_similar_embeddings_query_matches_brute_force(spark, small_dir):
    rows = stored(small_dir, "embeddings", "vec_id embedding label")
    assert row_multiset(
        queries.similar_embeddings(spark, small_dir), RESULT_COLUMNS
    ) == brute_force_dedup(rows)
