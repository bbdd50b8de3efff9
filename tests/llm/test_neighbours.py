from __future__ import annotations

import math

import numpy as np
import pytest

from clicksieve.llm import neighbours
from clicksieve.llm.kd_tree import KdTree
from clicksieve.llm.neighbours import (
    ProjectedIndex,
    ProjectedSearchSettings,
    chi_square_quantile,
    find_nearest_neighbours,
)
from tests.llm.made_up import table, with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def test_chi_square_quantiles_match_known_values():
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)
    assert chi_square_quantile(0.95, 12) == pytest.approx(21.026, abs=1e-3)
    assert chi_square_quantile(0.5, 2) == pytest.approx(2 * math.log(2))


def test_kd_tree_shell_returns_points_within_distance_range():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(500, 4))
    queries = rng.normal(size=(30, 4))
    min_sq_dist = rng.random(30)
    shell = KdTree(points, leaf_size=8).shell(
        queries, min_sq_dist, min_sq_dist + 1, np.arange(30)
    )
    excess_sq_dist = ((queries[:, None] - points) ** 2).sum(axis=2) - min_sq_dist[
        :, None
    ]
    expected = list(
        map(tuple, np.argwhere((excess_sq_dist >= 0) & (excess_sq_dist <= 1)))
    )
    assert sorted(pair for pairs in shell for pair in zip(*pairs)) == expected


@pytest.mark.parametrize(
    ("spread", "lengths", "most_verified"), [(0.2, 0, 0.1), (9, 0.5, 1)]
)
def test_search_has_high_recall_and_stops_early_on_clustered_data(
    spread, lengths, most_verified
):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(40, 48)).repeat(100, 0) + rng.normal(
        0, spread, (4000, 48)
    )
    points *= (
        rng.lognormal(0, lengths, (4000, 1)) / np.linalg.norm(points, axis=1)[:, None]
    )
    ids = np.arange(4000)
    top_k = ProjectedIndex(ids, points, ProjectedSearchSettings()).nearest(
        ids[::20], points[::20], 20
    )
    scores = points[::20] @ points.T
    scores[np.arange(200), ids[::20]] = -np.inf
    kth_scores = np.sort(scores)[:, -20]
    assert np.mean(top_k.score >= kth_scores[top_k.query] - 1e-12) >= 0.95
    assert (
        len(top_k.score) == 200 * 20 and top_k.verified <= most_verified * scores.size
    )


def test_full_confidence_returns_exact_ranking_with_ties_and_invalid_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "_QUERIES_AT_ONCE", 3)
    rng = np.random.default_rng(3)
    valid = dict(enumerate(rng.choice([-2.0, -1.0, 1.0, 3.0], (150, 3)).tolist()))
    valid |= {200: [1.0], 201: [-5.0]}
    invalid = [
        None,
        [],
        [0.0] * 3,
        *([1.0, 1.0, value] for value in (None, math.nan, -math.inf)),
    ]
    rows = [
        *valid.items(),
        (0, valid[0]),
        (None, [9.0] * 3),
        *zip(range(300, 999, 10), invalid),
    ]
    vectors_df = with_conflicting_columns(
        table(spark, rows, VECTORS_SCHEMA), "vector", "score"
    )
    settings = ProjectedSearchSettings(confidence=1, leaf_size=4, tile_components=40)
    actual = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 10 = 0"), 7, settings
    ).collect()

    expected = []
    for query_id in (key for key in valid if key % 10 == 0):
        candidates = (
            key
            for key in valid
            if key != query_id and len(valid[key]) == len(valid[query_id])
        )
        ranked = sorted(
            (-np.dot(valid[query_id], valid[key]), key) for key in candidates
        )[:7]
        expected += [
            (query_id, rank, key, -neg_score)
            for rank, (neg_score, key) in enumerate(ranked, 1)
        ]
    assert sorted(map(tuple, actual)) == expected


def test_breaks_duplicate_vector_ties_by_smallest_id(spark):
    vectors_df = table(
        spark, [(n, [0.1, 0.7, -0.3]) for n in range(2000)], VECTORS_SCHEMA
    )
    actual = (
        find_nearest_neighbours(vectors_df, vectors_df.filter("vec_id = 1"), 3)
        .orderBy("rank")
        .collect()
    )
    assert [row.vec_id for row in actual] == [0, 2, 3]


def test_empty_tables_and_single_vector_return_no_neighbours(spark):
    empty_df = table(spark, [], VECTORS_SCHEMA)
    single_df = table(spark, [(0, [1.0])], VECTORS_SCHEMA)
    for vectors_df, queries_df in [
        (empty_df, single_df),
        (single_df, empty_df),
        (single_df, single_df),
    ]:
        assert find_nearest_neighbours(vectors_df, queries_df, 5).collect() == []
