import math
from collections import Counter

import numpy as np
import pytest

from reportflow.llm.dense_cores import DenseCores
from reportflow.llm.embedding_dedup import (
    IndexSettings,
    measure_recall,
    near_duplicate_vectors,
)
from reportflow.llm.multi_index import MultiIndex, normalize_rows
from tests.compare import make_df, collect_tuples
from tests.llm.corpora import (
    expected_component_ids,
    collect_multiset,
    with_clashing_columns,
)

SCHEMA = "vec_id long, embedding array<double>"


def rotate_vectors(unit_vectors, cosine, rng):
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal = normalize_rows(
        orthogonal
        - unit_vectors * np.sum(orthogonal * unit_vectors, axis=1, keepdims=True)
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_high_recall_at_threshold_and_no_matches_below_it(spark):
    rng = np.random.default_rng(0)
    originals = normalize_rows(rng.standard_normal((4000, 64)))
    near = rotate_vectors(originals[:1500], 0.9501, rng)
    far = rotate_vectors(originals[1500:2000], 0.9499, rng)
    vectors = np.vstack([originals, near, far]) * rng.uniform(0.1, 9, (6000, 1))
    embeddings = make_df(spark, SCHEMA, list(enumerate(vectors.tolist())))
    result_df = near_duplicate_vectors(embeddings)
    duplicates = {
        n: component_id
        for n, _, component_id, kept in collect_tuples(result_df)
        if not kept
    }
    assert all(
        component_id == n - 4000 and n < 5500 for n, component_id in duplicates.items()
    )
    assert len(duplicates) >= 0.93 * 1500
    assert measure_recall(embeddings, result_df, max_queries=6000) == pytest.approx(
        len(duplicates) / 1500
    )


@pytest.mark.parametrize("least_crowd", [4, 10**6], ids=["as a core", "cut into parts"])
def test_dense_cluster_counts_each_link_exactly_once(spark, monkeypatch, least_crowd):
    monkeypatch.setattr("reportflow.llm.dense_cores._LEAST_CROWD", least_crowd)
    rng = np.random.default_rng(1)
    background = normalize_rows(rng.standard_normal((600, 32)))
    cluster = rotate_vectors(np.tile(background[0], (300, 1)), 0.9999, rng)
    duplicates = [cluster[:20], np.tile(background[1], (50, 1))]
    vectors = rng.permutation(np.vstack([background, cluster, *duplicates]))
    embeddings = make_df(spark, SCHEMA, list(enumerate(vectors.tolist())))
    result_df = near_duplicate_vectors(
        embeddings, settings=IndexSettings(part_values=32 * 200)
    )
    adjacency = vectors @ vectors.T >= 0.95
    component_ids = expected_component_ids(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, adjacency[n].sum() - 1, root, n == root)
        for n, root in component_ids.items()
    ]
    assert sorted(collect_tuples(result_df)) == expected


def test_vectors_near_dense_core_are_compared_with_all_core_members(spark):
    rng = np.random.default_rng(3)
    centroid = np.tile(normalize_rows(rng.standard_normal((1, 16))), (150, 1))
    vectors = np.vstack(
        [rotate_vectors(centroid, cosine, rng) for cosine in (0.999, 0.99, 0.97, 0.9)]
    )
    core_ids = DenseCores.find(vectors, 0.95).of(vectors)
    assert (core_ids[:300] == 0).all() and (core_ids[300:] == -1).all()
    embeddings = make_df(spark, SCHEMA, list(enumerate(vectors.tolist())))
    result_df = near_duplicate_vectors(
        embeddings, settings=IndexSettings(max_centroids=1)
    )
    link_counts = (vectors @ vectors.T >= 0.95).sum(axis=1) - 1
    assert sorted(collect_tuples(result_df, "vec_id", "n_links")) == list(
        enumerate(link_counts)
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    duplicate_rows = [
        (10, [1.0, 2.0]),
        (10, [1.0, 2.0]),
        (11, [1e300, 2e300]),
        (12, [1e-300, 2e-300]),
    ]
    unmatched_rows = [
        (13, [-1.0, -2.0]),
        (14, [1.0, 2.0, 0.0]),
        (None, [1.0, 2.0]),
        *enumerate(invalid_vectors),
    ]
    rows = [*duplicate_rows, *unmatched_rows, (20, [3.0]), (21, [4.0])]
    result_df = near_duplicate_vectors(
        with_clashing_columns(make_df(spark, SCHEMA, rows))
    )
    expected = [(n, 3, 10, n == 10) for n, _ in duplicate_rows] + [
        (n, 0, n, True) for n, _ in unmatched_rows
    ]
    assert collect_multiset(result_df) == Counter(
        [*expected, (20, 1, 20, True), (21, 1, 20, False)]
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_vectors(make_df(spark, SCHEMA, [])).count() == 0


def test_traverse_returns_cells_within_margin_in_distance_order():
    unit_vectors = normalize_rows(np.random.default_rng(2).standard_normal((300, 10)))
    index = MultiIndex.fit(unit_vectors, 9, 0.9, 0.97)
    centroids = np.array(
        [[*a, *b] for a in index.codebooks[0] for b in index.codebooks[1]]
    )
    rows, cells = index.traverse(unit_vectors)
    for n, vector in enumerate(unit_vectors):
        distances = np.sum((centroids - vector) ** 2, axis=1)
        n_within_margin = np.count_nonzero(distances <= distances.min() + index.margin)
        assert (
            cells[rows == n].tolist()
            == np.argsort(distances)[:n_within_margin].tolist()
        )
